"""The command line: `python -m tillhouse <command> ...`, or the same arguments under spark-submit."""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tillhouse.plans.exports.reading import reconcile
from tillhouse.plans.exports.writing import export_reports
from tillhouse.plans.integrity import deletes, key_changes, rekeying, retiring
from tillhouse.plans.integrity.queries import PLACEHOLDER_EMAILS
from tillhouse.plans.integrity.requests import claim_requests
from tillhouse.plans.loading import merging, nightly, refresh
from tillhouse.plans.maintenance import derived
from tillhouse.plans.maintenance.batches import apply_changes
from tillhouse.plans.reports import buyers
from tillhouse.schema import (
    CUSTOMER,
    KEY_CHANGES,
    LINE_CHANGES,
    PARENT_TABLES,
    PRICE_UPDATES,
    Table,
)
from tillhouse.session import build_session
from tillhouse.sources.csv_files import read_delivery
from tillhouse.sources.snapshots import Snapshot
from tillhouse.sources.tables import Shop, copy_into_store
from tillhouse.streaming import changes
from tillhouse.streaming.publishing import StoreSink, read_feed_stream

QUERY_PACKAGES = (
    "loading",
    "integrity",
    "reports",
    "exports",
    "maintenance",
    "analytics",
    "models",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every job that runs on a data folder, by name."""
    modules = [
        importlib.import_module(f"tillhouse.plans.{subject}.queries")
        for subject in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go from four CSV files to the tables, the stored buyers view and the four reports."""
    nightly.load_and_report(spark, args.csv_dir, args.out_dir, args.line_end)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a store's tables from four CSV files."""
    if not args.strict:
        refresh.load_csv_files(spark, args.csv_dir, args.store, args.line_end)
        return
    with refresh.staged(read_delivery(spark, args.csv_dir, args.line_end)) as delivery:
        before = Snapshot.latest(spark, args.store)
        refresh.load_strictly(before, delivery, args.strict).show()
    if Snapshot.latest(spark, args.store).version == before.version:
        raise SystemExit(
            f"the delivery was refused; the offending rows are in {args.strict}"
        )


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a store's tables by copies of those in a data folder."""
    copy_into_store(spark, args.data_dir, args.store).publish()


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge four CSV files into a store's tables."""
    with refresh.staged(read_delivery(spark, args.csv_dir, args.line_end)) as delivery:
        derived.repair_derived_tables(
            merging.merge_delivery(
                _load_published_snapshot(spark, args.store), delivery
            )
        ).publish()


def _derive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a derived table in full. Changes to the store keep it current from then on."""
    (table,) = (table for table in derived.DERIVED_TABLES if table.name == args.table)
    derived.stage_derived_tables(
        _load_published_snapshot(spark, args.store), table
    ).publish()


def _apply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply one batch of line changes, price updates or both."""
    lines = _read_feed(spark, args.lines, LINE_CHANGES)
    prices = _read_feed(spark, args.prices, PRICE_UPDATES)
    apply_changes(_load_published_snapshot(spark, args.store), lines, prices).publish()


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply line changes, price updates or both as their files land."""
    sink = StoreSink(
        _load_published_snapshot(spark, args.store).store,
        args.checkpoint,
        args.interval,
    )
    lines = read_feed_stream(spark, args.lines, LINE_CHANGES) if args.lines else None
    prices = (
        read_feed_stream(spark, args.prices, PRICE_UPDATES) if args.prices else None
    )
    if prices is None:
        query = changes.stream_line_changes(lines, sink)
    elif lines is None:
        query = changes.stream_price_updates(prices, sink)
    else:
        query = changes.stream_line_and_price_changes(lines, prices, sink)
    query.awaitTermination()


def _delete(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry out the delete requests of a key change feed, refusing those that would leave orphans."""
    requests = _read_feed(spark, args.requests, KEY_CHANGES)
    derived.repair_derived_tables(
        deletes.apply_deletes(_load_published_snapshot(spark, args.store), requests)
    ).publish()


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the customers that a key change feed asks to delete, with their orders."""
    logged, fresh = claim_requests(
        _load_published_snapshot(spark, args.store),
        _read_feed(spark, args.requests, KEY_CHANGES),
        "erase",
        [CUSTOMER],
    )
    deletes.erase_customers(logged, fresh.select("customer_id")).publish()


def _rekey(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry out the renumbering requests of a key change feed."""
    requests = _read_feed(spark, args.requests, KEY_CHANGES)
    derived.repair_derived_tables(
        rekeying.rekey(
            _load_published_snapshot(spark, args.store), requests, PARENT_TABLES
        )
    ).publish()


def _keys(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry out the deletes and then the renumberings of a key change feed, and publish them together."""
    key_changes.apply_key_changes(
        _load_published_snapshot(spark, args.store),
        _read_feed(spark, args.requests, KEY_CHANGES),
    ).publish()


def _dedupe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold each person's repeated sign-ups into one customer, who takes over their orders."""
    key_changes.merge_duplicate_customers(
        _load_published_snapshot(spark, args.store), args.placeholders
    ).publish()


def _retire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move the newest states out of all files that hold retired rows, and list the paths that can now be deleted."""
    for path in retiring.vacuum(
        spark, _load_published_snapshot(spark, args.store).store, args.keep
    ):
        print(path)


def _buyers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look up the current buyers of some products."""
    asked = spark.range(1).select(explode(lit(args.product_ids)).alias("product_id"))
    _show_or_save(
        buyers.get_buyers_for_products(
            Shop.of(_load_published_snapshot(spark, args.store)), asked
        ),
        args.save,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL on a store's tables, the buyers view and its stored copy."""
    buyers.register_store_views(
        spark, _load_published_snapshot(spark, args.store).store
    )
    _show_or_save(spark.sql(args.statement), args.save)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the four reports from a store, and check them against it."""
    shop = Shop.of(_load_published_snapshot(spark, args.store))
    export_reports(shop, args.out_dir)
    if wrong := reconcile(shop, args.out_dir).filter("not agrees").first():
        raise SystemExit(f"{wrong.file_name} does not agree with the tables")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one named job on a data folder."""
    _show_or_save(named_queries()[args.name](spark, args.data_dir), args.save)


def _show_or_save(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show(truncate=60)


def _load_published_snapshot(spark: SparkSession, store: str) -> Snapshot:
    snapshot = Snapshot.latest(spark, store)
    if not snapshot.version:
        raise SystemExit(f"nothing has been published in {store}")
    return snapshot


def _read_feed(spark: SparkSession, path: str | None, feed: Table) -> DataFrame | None:
    return spark.read.schema(feed.ddl).parquet(path) if path else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="Load, maintain and report on retail order data."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for name in positionals:
            added.add_argument(name)
        if "csv_dir" in positionals:
            crlf = {
                "dest": "line_end",
                "action": "store_const",
                "const": "\r\n",
                "default": "\n",
            }
            added.add_argument(
                "--crlf",
                **crlf,
                help="lines end with a carriage return and a line feed",
            )
        return added

    command(_run, "csv_dir", "out_dir")
    load = command(_load, "csv_dir", "store")
    load.add_argument(
        "--strict",
        metavar="REPORT_DIR",
        help="refuse the delivery if a key is broken, and report here",
    )
    command(_adopt, "data_dir", "store")
    command(_merge, "csv_dir", "store")
    command(_derive, "store").add_argument(
        "table", choices=[table.name for table in derived.DERIVED_TABLES]
    )
    apply = command(_apply, "store")
    follow = command(_follow, "store", "checkpoint")
    for reads_feeds in (apply, follow):
        reads_feeds.add_argument(
            "--lines", metavar="PATH", help="Parquet files of order line changes"
        )
        reads_feeds.add_argument(
            "--prices", metavar="PATH", help="Parquet files of price updates"
        )
    follow.add_argument(
        "--interval", help='keep running, with a batch this often, such as "1 minute"'
    )
    for action in (_delete, _erase, _rekey, _keys):
        command(action, "store", "requests")
    dedupe = command(_dedupe, "store")
    retire = command(_retire, "store")
    lookup = command(_buyers, "store")
    dedupe.add_argument(
        "--placeholders",
        nargs="*",
        default=PLACEHOLDER_EMAILS,
        help="emails that link nobody",
    )
    retire.add_argument(
        "--keep", type=int, default=1, help="the number of states that stay readable"
    )
    lookup.add_argument("product_ids", nargs="+", type=int)
    command(_export, "store", "out_dir")
    query = command(_query)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")
    for answers in (query, lookup, command(_sql, "store", "statement")):
        answers.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.action in (_apply, _follow) and not (args.lines or args.prices):
        parser.error("give --lines, --prices or both")
    args.action(spark or build_session(), args)
