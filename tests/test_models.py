"""Tests for the models: holdout accuracy, no data leakage, and valid output on edge-case data."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, when

from tests.support import assert_equals_sql, get_operator_inputs, rows, run_sql
from tillhouse.operators.skew import MAX_GROUP_ROWS
from tillhouse.plain_sql import load_sql
from tillhouse.plans.models import demand, queries, recommendations, shipping
from tillhouse.plans.models.queries import TRAINING_CUTOFF
from tillhouse.sources.tables import Shop

LEAD_TIME_SQL = "CASE WHEN date_shipped >= date_placed THEN (date_shipped - date_placed)::INTEGER END"


@pytest.mark.parametrize(
    "query",
    [
        queries.demand_forecast,
        queries.ship_delay_model,
        queries.recommend_products,
        queries.customer_segments,
    ],
)
def test_empty_dataset_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


@pytest.mark.parametrize("size, allowed", [("sf0.01", 1.0), ("sf0.1", 0.95)])
def test_forecast_beats_previous_month_baseline(spark, samples, size, allowed):
    _, actual, previous, forecast = np.array(
        rows(queries.demand_forecast(spark, str(samples / size)))
    ).T
    assert np.abs(forecast - actual).sum() < allowed * np.abs(previous - actual).sum()


def test_forecast_is_valid_and_does_not_leak_target_month(spark, awkward_dir):
    shop = Shop.read(spark, awkward_dir)
    forecast_df = demand.forecast_demand(shop)
    assert_equals_sql(
        forecast_df.drop("forecast_units"),
        awkward_dir,
        """WITH sold AS (
             SELECT *, date_diff('month', date_placed, (SELECT max(date_placed) FROM shop_order)) AS age
             FROM shop_orderline JOIN shop_order USING (order_id))
           SELECT product_id, coalesce(sum(quantity) FILTER (age = 0), 0) AS actual_units,
                  coalesce(sum(quantity) FILTER (age = 1), 0) AS previous_units
           FROM shop_product LEFT JOIN sold USING (product_id) GROUP BY product_id""",
    )
    forecast_units = [row[-1] for row in rows(forecast_df)]
    assert all(0 <= value < float("inf") for value in forecast_units)

    target_month = shop.order.agg(trunc(F.max("date_placed"), "month")).first()[0]
    history_df = shop.orderline.join(
        shop.order.filter(col("date_placed") >= target_month), "order_id", "left_anti"
    )
    history_only_forecast_df = demand.forecast_demand(shop.using(orderline=history_df))
    assert [row[-1] for row in rows(history_only_forecast_df)] == pytest.approx(
        forecast_units
    )


def test_predicted_lead_times_beat_median_baseline(spark, samples):
    data_dir = str(samples / "sf0.01")
    _, [(median,)] = run_sql(
        data_dir,
        f"SELECT median({LEAD_TIME_SQL}) FROM shop_order WHERE date_placed < '2024-07-01'",
    )
    _, actual, predicted = np.array(
        rows(queries.ship_delay_model(spark, data_dir).dropna())
    ).T
    assert np.abs(predicted - actual).mean() <= 0.8 * np.abs(median - actual).mean()


def test_predicts_lead_times_for_all_holdout_orders_without_leaking_ship_date(
    spark, awkward_dir
):
    shop = Shop.read(spark, awkward_dir)
    scored_df = shipping.predict_lead_times(shop, TRAINING_CUTOFF)
    holdout_sql = f"SELECT order_id, {LEAD_TIME_SQL} AS actual_days FROM shop_order WHERE date_placed >= '2024-07-01'"
    assert_equals_sql(scored_df.drop("predicted_days"), awkward_dir, holdout_sql)
    predicted_days = [row[-1] for row in rows(scored_df)]
    assert all(0 <= value < float("inf") for value in predicted_days)

    def predict_with_ship_dates_where(condition):
        orders_df = shop.order.withColumn(
            "date_shipped", when(condition, col("date_shipped"))
        )
        return [
            row[-1]
            for row in rows(
                shipping.predict_lead_times(
                    shop.using(order=orders_df), TRAINING_CUTOFF
                )
            )
        ]

    assert predict_with_ship_dates_where(
        col("date_placed") < TRAINING_CUTOFF
    ) == pytest.approx(predicted_days)
    assert set(
        predict_with_ship_dates_where(col("date_placed") >= TRAINING_CUTOFF)
    ) == {0}


def purchases_by_customer(data_dir):
    """Return each customer's purchased product IDs, split into before and on or after the training cutoff."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    sql = f"SELECT DISTINCT customer_id, product_id, date_placed < '2024-07-01' FROM ({load_sql('purchase_facts')})"
    for customer_id, product_id, is_train in run_sql(
        data_dir, f"{sql} WHERE date_placed IS NOT NULL"
    )[1]:
        (train if is_train else holdout)[customer_id].add(product_id)
    return train, holdout


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recommendations_beat_popularity_baseline(spark, samples, size):
    train, holdout = purchases_by_customer(str(samples / size))
    buyer_counts = Counter(
        product_id for purchased in train.values() for product_id in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    baseline_hits = sum(
        product_id in holdout[customer_id]
        for customer_id, purchased in train.items()
        for product_id in islice(
            (product_id for product_id in best_sellers if product_id not in purchased),
            5,
        )
    )
    assert (
        queries.recommend_products(spark, str(samples / size)).filter("hit").count()
        > baseline_hits
    )


def test_recommends_up_to_five_unpurchased_products_per_customer(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(recommendations, "_RANKS_PER_ROW", 4)
    train, holdout = purchases_by_customer(awkward_dir)
    sold_products = set().union(*train.values())
    recommended = defaultdict(list)
    for customer_id, rank_no, product_id, hit in rows(
        queries.recommend_products(spark, awkward_dir)
    ):
        recommended[customer_id].append(product_id)
        assert (rank_no, hit) == (
            len(recommended[customer_id]),
            product_id in holdout[customer_id],
        )
        assert product_id in sold_products - train[customer_id]
    expected = {
        customer_id: min(5, len(sold_products - purchased))
        for customer_id, purchased in train.items()
    }
    assert {
        customer_id: len(set(recommended[customer_id])) for customer_id in train
    } == expected
    assert min(expected.values()) < 5


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segmentation_converges_to_compact_clusters(spark, samples, size):
    result = np.array(
        rows(queries.customer_segments(spark, str(samples / size))), dtype=float
    )
    features, segments = np.log1p(result[:, 1:4].clip(0)), result[:, 4].astype(int)
    features = (features - features.mean(0)) / features.std(0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_segments_cover_every_customer_with_a_dated_order(spark, awkward_dir):
    segments_df = queries.customer_segments(spark, awkward_dir)
    assert_equals_sql(
        segments_df.filter("segment between 0 and 4").drop("segment"),
        awkward_dir,
        f"""SELECT customer_id, max(max(date_placed)) OVER () - max(date_placed) AS recency_days,
                   count(*) AS n_orders, sum(order_total) AS spend
            FROM ({load_sql("order_totals")}) SEMI JOIN shop_customer USING (customer_id)
            WHERE date_placed IS NOT NULL GROUP BY customer_id""",
    )


@pytest.mark.parametrize(
    "group_rows", [2, 100], ids=["with_a_hot_customer", "ordinary"]
)
def test_shuffles_candidate_pairs_only_for_hot_customers(spark, group_rows):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS.setting, group_rows)
    purchases = [
        (order_id, 1, product_id) for order_id in range(4) for product_id in (1, 2, 3)
    ]
    purchases += [(4, 2, 1), *((order_id, 3, 9) for order_id in range(5, 11))]
    purchases_df = session.createDataFrame(
        purchases, "order_id bigint, customer_id bigint, product_id bigint"
    )
    ranked_df = recommendations.rank_unpurchased_products(purchases_df, 2)
    pair_shuffles = [
        columns
        for columns in get_operator_inputs("Exchange", ranked_df)
        if columns[:2] == ["customer_id", "companion"]
    ]
    assert len(pair_shuffles) == (group_rows == 2)
    assert rows(ranked_df) == [(1, 1, 9), (2, 1, 2), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
