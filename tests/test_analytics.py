"""Boundary tests for the analytics queries, using synthetic rows and hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import rows, write_data_dir
from tillhouse.plans.analytics import queries
from tillhouse.schema import CITY, CUSTOMER, ORDER, ORDERLINE, PRICE_UPDATES, PRODUCT

DAY = date(2024, 6, 10)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a query runner for a dataset with one customer and one product. `sales` are (placed, shipped, quantity)."""

    def run_query(query, sales=(), updates=(), stock=0):
        tables = {
            CITY: [(1, "Rye", "NY")],
            CUSTOMER: [(1, "Ada", "Moss", "", "", None, None, None, 1)],
            PRODUCT: [(1, "Stool", Decimal(10), stock)],
            ORDER: [
                (order_id, placed, shipped, 1)
                for order_id, (placed, shipped, _) in enumerate(sales)
            ],
            ORDERLINE: [
                (order_id, 1, quantity)
                for order_id, (_, _, quantity) in enumerate(sales)
            ],
            PRICE_UPDATES: [
                (seq, 1, Decimal(price), ts, 1)
                for seq, (price, ts) in enumerate(updates)
            ],
        }
        return rows(query(spark, write_data_dir(tmp_path, tables)))

    return run_query


def test_last_price_update_of_day_takes_effect_next_day(ask):
    updates = [
        (11, datetime(2024, 6, 9, 23)),
        (12, datetime(2024, 6, 9, 0)),
        (12, datetime(2024, 6, 20)),
        (13, None),
    ]
    assert ask(queries.price_intervals, updates=updates) == [
        (1, 1, 10, None, DAY),
        (1, 2, 12, DAY, None),
    ]


def test_order_placed_on_update_day_uses_previous_price(ask):
    sales = [(DAY - timedelta(1), None, 1), (DAY, None, 2)]
    updates = [(12, datetime(2024, 6, 9))]
    assert ask(queries.revenue_at_order_price, sales, updates) == [
        (1, date(2024, 6, 1), 3, 34, 30)
    ]


def test_windows_before_and_after_price_change_span_28_days(ask):
    sales = [
        (DAY + timedelta(days), None, 2**n)
        for n, days in enumerate((-29, -28, -1, 0, 27, 28))
    ]
    assert ask(queries.price_change_effect, sales, [(12, datetime(2024, 6, 9))]) == [
        (1, DAY, 10, 12, 2 + 4, 8 + 16)
    ]


def test_elasticity_is_minus_one_when_doubling_price_halves_demand(ask):
    sales = [(date(2024, month, 15), None, 2 ** (6 - month)) for month in range(1, 7)]
    updates = [(2**month, datetime(2024, month, 1)) for month in range(1, 7)]
    assert ask(queries.price_elasticity, sales, updates) == [(1, 6, pytest.approx(-1))]


def test_restock_shortfall_uses_90_day_lookback_and_includes_undated_pending_orders(
    ask,
):
    sales = [
        (DAY, DAY, 3),
        (DAY - timedelta(89), DAY, 4),
        (DAY - timedelta(90), DAY, 100),
        (None, None, 5),
    ]
    assert ask(queries.restock_shortfall, sales, stock=6) == [(1, 6, 5, 7, 0, 90 // 7)]


def test_lead_time_percentiles_exclude_pending_orders_and_negative_lead_times(ask):
    sales = [
        (DAY, None, 1),
        *(
            (DAY, DAY + timedelta(days), 1)
            for days in (-1, 0, 1, 1, 2, 3, 4, 5, 6, 7, 21)
        ),
    ]
    assert ask(queries.shipping_lead_times, sales) == [
        ("NY", date(2024, 6, 1), 12, 1, 1, 5.0, 3, 7)
    ]


def test_abc_class_uses_cumulative_share_of_higher_ranked_products(spark, tmp_path):
    units = [80, 15, 5, 0, -50]
    tables = {
        PRODUCT: [(product_id, "Stool", Decimal(1), 0) for product_id in range(5)],
        ORDERLINE: [
            (1, product_id, quantity)
            for product_id, quantity in enumerate(units)
            if quantity
        ],
    }
    assert rows(
        queries.product_abc_classes(spark, write_data_dir(tmp_path, tables))
    ) == [
        (0, 80, 1, 80, "A"),
        (1, 15, 2, 95, "B"),
        (2, 5, 3, 100, "C"),
        (3, 0, 4, 100, "C"),
        (4, -50, 5, 50, "C"),
    ]
