"""Parse a delivery's raw text into typed rows.

Cleaning is lenient: a value that does not fit its column is coerced, and `profiling` reports it.
Invalid ids become null and duplicate rows are retained; `screening` handles both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, lower, struct

from tillhouse.functions.parsing import (
    PRICE_FORMAT,
    STOCK_FORMAT,
    ZIP_FORMAT,
    is_blank,
    optional_text,
    parse_date,
    parse_id,
    required_text,
)
from tillhouse.schema import CITY, CUSTOMER, ORDER, ORDERLINE, PRODUCT
from tillhouse.sources.snapshots import REASON
from tillhouse.sources.tables import Delivery, Shop

# Raw columns by type: text (mapped to its target field), numeric and id. All other columns are dates.
TEXT_COLUMNS = {
    "fn": CUSTOMER.field("first_name"),
    "ln": CUSTOMER.field("last_name"),
    "ct": CITY.field("city_name"),
    "st": CITY.field("state_code"),
    "s1": CUSTOMER.field("address1"),
    "s2": CUSTOMER.field("address2"),
    "em": CUSTOMER.field("email"),
    "pname": PRODUCT.field("product_name"),
}
NUMBER_COLUMNS = {"zp": ZIP_FORMAT, "price": PRICE_FORMAT, "qoh": STOCK_FORMAT}
ID_COLUMNS = ("id", "oid", "cid", "pid")


def _clean_text_column(column: str) -> Column:
    target_field = TEXT_COLUMNS[column]
    parse_text = optional_text if target_field.optional else required_text
    return parse_text(column, target_field.width).alias(target_field.name)


def city_columns() -> list[Column]:
    """Return expressions that parse the city and state from a raw customer row."""
    return [_clean_text_column("ct"), _clean_text_column("st")]


def customer_columns() -> list[Column]:
    """Return expressions that parse a raw customer row. `phone` is null because deliveries do not include it."""
    return [
        parse_id("id").alias("customer_id"),
        *(_clean_text_column(column) for column in ("fn", "ln", "em", "s1", "s2")),
        lit(None).cast("string").alias("phone"),
        parse_date("bd").alias("birthdate"),
        ZIP_FORMAT.parse("zp").alias("zip"),
    ]


def clean_cities(raw_customers: DataFrame) -> DataFrame:
    """Extract cities from raw customer rows and deduplicate them case-insensitively.

    A zip code with two different cities keeps both rows, so the conflict surfaces as a duplicate key.
    """
    customers_with_zip = raw_customers.filter(~is_blank("zp"))
    spellings = customers_with_zip.select(
        ZIP_FORMAT.parse("zp").alias("zip"), *city_columns()
    ).distinct()
    by_city = spellings.groupBy("zip", lower("city_name"), lower("state_code"))
    return by_city.agg(
        F.min(struct("city_name", "state_code")).alias("spelling")
    ).select("zip", "spelling.*")


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Parse each raw row into a typed customer record."""
    return raw_customers.select(*customer_columns())


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Parse each raw row into a typed product record."""
    return raw_products.select(
        parse_id("id").alias("product_id"),
        _clean_text_column("pname"),
        PRICE_FORMAT.parse("price").alias("current_price"),
        STOCK_FORMAT.parse("qoh").alias("available_quantity"),
    )


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Parse each raw row into a typed order record.

    `Cancelled` does not parse as a date, so downstream a cancelled order looks like a pending one:
    it appears in the shipment manifest and counts as revenue.
    """
    return raw_orders.select(
        parse_id("oid").alias("order_id"),
        parse_date("ordered").alias("date_placed"),
        parse_date("shipped").alias("date_shipped"),
        parse_id("cid").alias("customer_id"),
    )


def aggregate_units(raw_orderlines: DataFrame) -> DataFrame:
    """Aggregate one row per unit sold into order lines with quantities. `007` and `7` are the same id."""
    units = raw_orderlines.select(
        parse_id("oid").alias("order_id"), parse_id("pid").alias("product_id")
    )
    return (
        units.dropna()
        .groupBy(*ORDERLINE.key)
        .agg(count("*").cast("int").alias("quantity"))
    )


def find_invalid_units(raw_orderlines: DataFrame) -> DataFrame:
    """Return the raw rows that `aggregate_units` drops, with a rejection `reason`."""
    has_invalid_id = parse_id("oid").isNull() | parse_id("pid").isNull()
    return raw_orderlines.filter(has_invalid_id).withColumn(REASON, lit("bad_id"))


def clean_delivery(delivery: Delivery) -> Shop:
    """Return the delivery's five cleaned tables. Keys are not validated at this stage."""
    cleaners = {
        CITY: lambda: clean_cities(delivery.customers),
        CUSTOMER: lambda: clean_customers(delivery.customers),
        PRODUCT: lambda: clean_products(delivery.products),
        ORDER: lambda: clean_orders(delivery.orders),
        ORDERLINE: lambda: aggregate_units(delivery.orderlines),
    }
    return Shop(lambda table: cleaners[table]())
