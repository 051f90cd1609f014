"""Flat reports over the stored tables.

Order lines have no price column, so all amounts use the product's current price. Orders have no
status column, so cancelled orders are treated as pending. Inner joins drop orphan rows, whose
parent is not stored.
"""

from __future__ import annotations

from functools import cache
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, datediff

from tillhouse.functions.printing import (
    format_city_line,
    customer_name,
    format_street_line,
)
from tillhouse.functions.values import to_money, value_at_current_price
from tillhouse.schema import PRODUCT
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize_shuffles


class SharedShop(Shop):
    """A shop shared by concurrent reports. The `purchases` join is computed on first use and then reused."""

    def __init__(self, shop: Shop) -> None:
        super().__init__(shop.table)
        self._joining = Lock()
        self._joined = cache(lambda: materialize_shuffles(purchases(shop)))

    def purchases(self) -> DataFrame:
        with self._joining:
            return self._joined()


def is_shared(shop: Shop) -> bool:
    return isinstance(shop, SharedShop)


def customers_in_cities(shop: Shop) -> DataFrame:
    # Safe to broadcast at any scale: the five-digit zip key limits the city table to 100,000 small rows.
    return shop.customer.join(broadcast(shop.city), "zip")


def orders_with_state(shop: Shop) -> DataFrame:
    """Return orders with the `state_code` of their customer's city."""
    return shop.order.join(
        customers_in_cities(shop).select("customer_id", "state_code"), "customer_id"
    )


def unshipped_orders(shop: Shop) -> DataFrame:
    return shop.order.filter(col("date_shipped").isNull())


def dated_orders(shop: Shop) -> DataFrame:
    return shop.order.filter(col("date_placed").isNotNull())


def latest_order_date(shop: Shop) -> Column:
    """Return the latest order date, which reports use as their as-of date to keep reruns deterministic."""
    return shop.order.agg(F.max("date_placed")).scalar()


def mailing_labels(shop: Shop) -> DataFrame:
    """Return a name and two address lines for every customer with a matching city."""
    return customers_in_cities(shop).select(
        "customer_id",
        customer_name().alias("customer_name"),
        format_street_line().alias("line_1"),
        format_city_line().alias("line_2"),
    )


def pending_orders(shop: Shop) -> DataFrame:
    """Return unshipped orders with their mailing label and the number of days they have been pending."""
    days_waiting = datediff(latest_order_date(shop), "date_placed").alias(
        "days_waiting"
    )
    orders = unshipped_orders(shop).join(mailing_labels(shop), "customer_id")
    return orders.select(
        "order_id",
        "date_placed",
        days_waiting,
        "customer_id",
        "customer_name",
        "line_1",
        "line_2",
    )


def customer_names(shop: Shop) -> DataFrame:
    return shop.customer.select("customer_id", customer_name().alias("customer_name"))


def purchases(shop: Shop) -> DataFrame:
    """Return order lines with their order's dates and their buyer's id and `customer_name`."""
    if is_shared(shop):
        return shop.purchases()
    return shop.orderline.join(
        shop.order.join(customer_names(shop), "customer_id"), "order_id"
    )


def priced_lines(shop: Shop) -> DataFrame:
    """Return order lines with their product name, current price and line total."""
    lines = shop.orderline.join(shop.product, "product_id")
    line_total = value_at_current_price("quantity").alias("line_total")
    return lines.select(
        "order_id",
        "product_id",
        "product_name",
        "current_price",
        "quantity",
        line_total,
    )


def purchase_facts(shop: Shop) -> DataFrame:
    """Build the purchase fact table: one row per order line, with customer, product, dates, quantity and total."""
    return (
        purchases(shop)
        .join(shop.product, "product_id")
        .select(
            "order_id",
            "product_id",
            "date_placed",
            "date_shipped",
            "customer_id",
            "customer_name",
            "product_name",
            "current_price",
            "quantity",
            value_at_current_price("quantity").alias("line_total"),
        )
    )


def product_customers(shop: Shop) -> DataFrame:
    """Aggregate purchases to one row per product and buyer."""
    per_buyer = purchases(shop).groupBy("product_id", "customer_id", "customer_name")
    buyer_totals = per_buyer.agg(
        count("*").alias("n_orders"),
        F.sum("quantity").alias("units"),
        F.min("date_placed").alias("first_date"),
        F.max("date_placed").alias("last_date"),
    )
    return buyer_totals.join(shop.product, "product_id", "left_semi")


def order_amounts(shop: Shop) -> DataFrame:
    """Compute `units` and `order_total` per order id from the lines that match a stored product."""
    per_order = priced_lines(shop).groupBy("order_id")
    return per_order.agg(
        F.sum("quantity").alias("units"),
        to_money(F.sum("line_total")).alias("order_total"),
    )


def order_totals(shop: Shop) -> DataFrame:
    """Return stored orders with their totals, excluding orders with no line for a stored product."""
    orders = shop.order.join(order_amounts(shop), "order_id")
    return orders.select(
        "order_id", "customer_id", "order_total", "date_placed", "date_shipped"
    )


def dated_customer_orders(shop: Shop) -> DataFrame:
    """Return the rows of `order_totals` that have an order date and a matching customer."""
    return order_totals(
        shop.using(
            order=dated_orders(shop).join(shop.customer, "customer_id", "left_semi")
        )
    )


def product_sales(shop: Shop) -> DataFrame:
    """Return every product with its order count, units and revenue over all its lines, or zeros if unsold."""
    # An order has at most one line per product, so the line count equals the distinct order count.
    per_product = shop.orderline.groupBy("product_id")
    totals = per_product.agg(
        count("*").alias("total_orders"), F.sum("quantity").alias("total_units_sold")
    )
    sales = shop.product.join(totals, "product_id", "left").fillna(
        0, ["total_orders", "total_units_sold"]
    )
    revenue = value_at_current_price("total_units_sold").alias("total_revenue")
    return sales.select(*PRODUCT.columns, "total_orders", "total_units_sold", revenue)
