"""Tests comparing approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import rows, run_sql
from tillhouse.plain_sql import load_sql
from tillhouse.plans.analytics import queries


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, samples, awkward_dir):
    return str(samples / "sf0.1") if request.param == "sample" else awkward_dir


def test_buyer_estimates_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""SELECT product_id, count(DISTINCT [date_trunc('month', date_placed)]) FILTER (customer_id IS NOT NULL),
                   count(DISTINCT customer_id)
            FROM shop_product LEFT JOIN ({load_sql("purchases")}) USING (product_id) GROUP BY product_id""",
    )
    estimated = rows(queries.approx_buyers_per_product(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (*_, estimate), (*_, n_buyers) in zip(estimated, exact):
        assert (estimate == 0) == (n_buyers == 0)
        assert abs(estimate - n_buyers) <= max(2, 0.05 * n_buyers)


def test_quantiles_are_observed_totals_within_one_percent_rank_error(spark, data_dir):
    _, state_totals = run_sql(
        data_dir,
        f"""SELECT state_code, list(order_total ORDER BY order_total) FROM ({load_sql("order_totals")})
            JOIN shop_customer USING (customer_id) JOIN shop_city USING (zip) GROUP BY state_code""",
    )
    estimated = rows(queries.approx_order_total_quantiles(spark, data_dir))
    assert [row[:3] for row in estimated] == [
        (s, pct, len(totals)) for s, totals in state_totals for pct in (50, 90, 99)
    ]
    for state, pct, n_orders, estimate in estimated:
        min_rank = bisect_left(dict(state_totals)[state], estimate) + 1
        max_rank = bisect_right(dict(state_totals)[state], estimate)
        tolerance = n_orders / 100 + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= n_orders * pct / 100 <= max_rank + tolerance
