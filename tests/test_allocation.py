"""Tests comparing stock allocation with a sequential FIFO reference implementation."""

from datetime import date
from decimal import Decimal

from tests.support import rows, run_sql, watching_writers, write_data_dir, writes_noted
from tillhouse.operators.skew import MAX_GROUP_ROWS
from tillhouse.plans.analytics import allocation
from tillhouse.plans.analytics.queries import fill_orders_oldest_first
from tillhouse.schema import ORDER, ORDERLINE, PRODUCT


def expected_allocations(data_dir):
    stock = dict(
        run_sql(data_dir, "SELECT product_id, available_quantity FROM shop_product")[1]
    )
    _, pending_orders = run_sql(
        data_dir,
        "SELECT date_placed, order_id FROM shop_order WHERE date_shipped IS NULL",
    )
    demand_by_order = {order_id: {} for _, order_id in pending_orders}
    for order_id, product_id, quantity in run_sql(data_dir, "FROM shop_orderline")[1]:
        if order_id in demand_by_order and product_id in stock and quantity > 0:
            demand_by_order[order_id][product_id] = quantity
    allocations = []
    for order_id, lines in demand_by_order.items():
        can_fill = all(
            quantity <= stock[product_id] for product_id, quantity in lines.items()
        )
        if can_fill:
            stock |= {
                product_id: stock[product_id] - quantity
                for product_id, quantity in lines.items()
            }
        allocations.append((order_id, sum(lines.values()), can_fill))
    return sorted(allocations)


def test_matches_reference_on_sample_and_empty_data(spark, samples, empty_dir):
    for data_dir in (str(samples / "sf0.01"), empty_dir):
        assert rows(fill_orders_oldest_first(spark, data_dir)) == expected_allocations(
            data_dir
        )


def test_matches_reference_on_edge_case_data(huge_spark, awkward_dir):
    assert rows(
        fill_orders_oldest_first(huge_spark, awkward_dir)
    ) == expected_allocations(awkward_dir)


def test_pass_count_does_not_grow_with_number_of_dependency_chains(spark, tmp_path):
    write_counts = []
    for n_chains in (1, 600):
        order_ids = [100 * chain + n for chain in range(n_chains) for n in range(60)]
        tables = {
            PRODUCT: [(n, "last one", Decimal(1), 1) for n in range(100 * n_chains)],
            ORDER: [(n, date(2024, 1, 1), None, 1) for n in order_ids],
            ORDERLINE: [
                (n, product_id, 1) for n in order_ids for product_id in (n, n + 1)
            ],
        }
        with watching_writers(), writes_noted() as written_dfs:
            allocations_df = fill_orders_oldest_first(
                spark, write_data_dir(tmp_path / str(n_chains), tables)
            )
        assert rows(allocations_df) == [(n, 2, n % 2 == 0) for n in order_ids]
        write_counts.append(len(written_dfs))
    assert write_counts[0] == write_counts[1]


def check_and_count_sequential_lines(spark, monkeypatch, output_dir, stock, baskets):
    """Verify the allocation with a 20-line large-group threshold and return how many lines were processed sequentially."""
    session = spark.newSession()
    original_fn = allocation._walk_groups
    line_counts = []
    session.conf.set(MAX_GROUP_ROWS.setting, 20)
    monkeypatch.setattr(
        allocation,
        "_walk_groups",
        lambda lines: line_counts.append(lines.count()) or original_fn(lines),
    )
    tables = {
        PRODUCT: [
            (product_id, "scarce", Decimal(1), units)
            for product_id, units in stock.items()
        ],
        ORDER: [(n, date(2024, 1, 1), None, 1) for n in range(len(baskets))],
        ORDERLINE: [
            (n, product_id, 1)
            for n, basket in enumerate(baskets)
            for product_id in basket
        ],
    }
    data_dir = write_data_dir(output_dir, tables)
    assert rows(fill_orders_oldest_first(session, data_dir)) == expected_allocations(
        data_dir
    )
    return sum(line_counts)


def test_skewed_group_for_low_stock_product_is_not_processed_in_single_task(
    spark, monkeypatch, tmp_path
):
    stock = dict.fromkeys(range(31), 1) | {99: 3}
    baskets = [(99, n // 2) for n in range(60)] + [(30,)] * 5
    assert (
        check_and_count_sequential_lines(spark, monkeypatch, tmp_path, stock, baskets)
        == 4
    )


def test_long_chain_falls_back_to_sequential_allocation_when_passes_stall(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(allocation, "_MAX_SLOW_PASSES", 2)
    baskets = [(n, n + 1) for n in range(60)]
    assert (
        100
        < check_and_count_sequential_lines(
            spark, monkeypatch, tmp_path, dict.fromkeys(range(61), 1), baskets
        )
        < 117
    )
