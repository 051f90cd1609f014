"""Access to the two sets of tables that jobs use: the stored shop tables and a raw delivery."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse import schema
from tillhouse.operators.keyed import semi_join, approx_semi_join
from tillhouse.operators.sieve import estimate_size_bytes
from tillhouse.schema import Table
from tillhouse.sources.snapshots import Replace, Snapshot
from tillhouse.workspace import materialize, resolve_output_folder


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of `table` in `data_dir`: `shop_<name>.parquet` for shop tables, else `<name>.parquet`."""
    prefix = "shop_" if table in schema.SHOP_TABLES else ""
    return f"{data_dir}/{prefix}{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    null_columns = (
        lit(None).cast(field.sql_type).alias(field.name) for field in table.fields
    )
    return spark.range(0).select(*null_columns).limit(0)


def stored_table(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read a table's declared columns from a snapshot, or return an empty DataFrame if it was never written."""
    if table.name not in snapshot:
        return empty_table(snapshot.spark, table)
    return snapshot.table(table.name).select(*table.columns)


class Shop:
    """The six stored tables, each loaded lazily on first use."""

    def __init__(self, load_table: Callable[[Table], DataFrame]) -> None:
        self.table = functools.cache(load_table)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Shop:
        """Read the tables in a data directory, with an empty price history."""

        def load_table(table: Table) -> DataFrame:
            if table == schema.PRICE_HISTORY:
                return empty_table(spark, table)
            return read_table(spark, data_dir, table)

        return cls(load_table)

    @classmethod
    def of(cls, snapshot: Snapshot) -> Shop:
        return cls(functools.partial(stored_table, snapshot))

    def register_views(self) -> None:
        """Register the tables as temp views named `shop_city`, `shop_customer` and so on."""
        for table in schema.SHOP_TABLES:
            self.table(table).createOrReplaceTempView(f"shop_{table.name}")

    def using(self, **overrides: DataFrame) -> Shop:
        """Return a shop with the named tables replaced by the given DataFrames."""
        return Shop(
            lambda table: (
                overrides[table.name] if table.name in overrides else self.table(table)
            )
        )

    def only_products(self, keys: DataFrame) -> Shop:
        """Return a shop filtered to the products in `keys`, their order lines and the related orders."""
        return self._narrowed(schema.PRODUCT, keys)

    def only_orders(self, keys: DataFrame) -> Shop:
        """Return a shop filtered to the orders in `keys` and their order lines."""
        return self._narrowed(schema.ORDER, keys)

    def _narrowed(self, parent: Table, keys: DataFrame) -> Shop:
        """Filter the shop to the `parent` rows in `keys`, materializing the filtered order lines and orders.

        Materializing gives Spark their actual size, so it broadcasts them instead of shuffling the large tables.
        With very many keys, the filter is approximate and a few unrelated lines remain as orphans. Orders are
        left unfiltered if most of them are needed.
        """

        def load_table(table: Table) -> DataFrame:
            df = self.table(table)
            if table == parent:
                df = semi_join(df, keys, parent.key)
            elif table == schema.ORDERLINE:
                df = approx_semi_join(df, keys, parent.key)
            elif table == schema.ORDER:
                if estimate_size_bytes(filtered_shop.orderline) >= estimate_size_bytes(
                    df
                ):
                    return df
                df = approx_semi_join(df, filtered_shop.orderline, table.key)
            return materialize(df) if table in (schema.ORDER, schema.ORDERLINE) else df

        filtered_shop = Shop(load_table)
        return filtered_shop

    @property
    def city(self) -> DataFrame:
        return self.table(schema.CITY)

    @property
    def customer(self) -> DataFrame:
        return self.table(schema.CUSTOMER)

    @property
    def product(self) -> DataFrame:
        return self.table(schema.PRODUCT)

    @property
    def order(self) -> DataFrame:
        return self.table(schema.ORDER)

    @property
    def orderline(self) -> DataFrame:
        return self.table(schema.ORDERLINE)

    @property
    def price_history(self) -> DataFrame:
        return self.table(schema.PRICE_HISTORY)


class Delivery:
    """The four files of a delivery as tables of string columns, each loaded lazily on first use."""

    def __init__(self, load_table: Callable[[Table], DataFrame]) -> None:
        self.table = functools.cache(load_table)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Delivery:
        """Read a delivery that is already staged as Parquet in a data directory."""
        return cls(functools.partial(read_table, spark, data_dir))

    @property
    def customers(self) -> DataFrame:
        return self.table(schema.RAW_CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.table(schema.RAW_PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.table(schema.RAW_ORDERS)

    @property
    def orderlines(self) -> DataFrame:
        return self.table(schema.RAW_ORDERLINES)


def copy_into_store(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> Snapshot:
    """Stage copies of a data directory's six tables in `store`, replacing all of its existing tables."""
    shop = Shop.read(spark, data_dir)
    snapshot = Snapshot.latest(spark, resolve_output_folder(spark, store)).emptied()
    return snapshot.stage(
        {
            table.name: Replace(shop.table(table), sort_by=table.key)
            for table in schema.SHOP_TABLES
        }
    )


def open_store(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> Snapshot:
    """Return the latest snapshot of `store`, which defaults to a new directory in the shared directory.

    A store with no snapshots is initialized from the tables in `data_dir`. It references their files
    without copying or modifying them.
    """
    snapshot = Snapshot.latest(spark, resolve_output_folder(spark, store))
    if snapshot.version:
        return snapshot
    for table in schema.INGESTED_TABLES:
        snapshot = snapshot.pointing_to(
            table.name, table_path(data_dir, table), table.types
        )
    return snapshot.publish()
