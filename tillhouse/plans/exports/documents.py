"""The four nested JSON reports. Downstream consumers depend on the exact key names and key order."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, struct, when

from tillhouse.functions.printing import (
    JSON_LIST_END,
    json_object_prefix,
    json_object,
    named_struct,
)
from tillhouse.functions.values import to_money
from tillhouse.operators.lists import ListSpec, prepare_lists
from tillhouse.plans.reports import facts
from tillhouse.plans.reports.buyers import build_buyer_entries
from tillhouse.schema import MONEY, PRICE
from tillhouse.sources.json_lines import Documents
from tillhouse.sources.tables import Shop
from tillhouse.workspace import materialize

# Mappings from JSON key to source column for each type of list entry, in output order.
BUYER_FIELDS = {"CustomerID": "customer_id", "CustomerName": "customer_name"}
ITEM_FIELDS = {
    "ProductID": "product_id",
    "Quantity": "quantity",
    "ProductName": "product_name",
}
PULL_LIST_FIELDS = {
    "ProductID": "product_id",
    "ProductName": "product_name",
    "Quantity": "quantity",
}
HISTORY_FIELDS = {
    "OrderID": "order_id",
    "OrderDate": "date_placed",
    "ShippingDate": "date_shipped",
    "QuantityOrdered": "quantity",
    "CustomerID": "customer_id",
    "CustomerName": "customer_name",
}


def product_catalog(shop: Shop) -> Documents:
    """Build one document per product, listing its distinct buyers."""
    fields = {
        "ProductID": "product_id",
        "currentPrice": "current_price",
        "productName": "product_name",
    }
    prefixes = shop.product.select(
        "product_id", json_object_prefix(fields, "customers").alias("head")
    )
    return Documents(prefixes, catalog_buyers(shop))


def catalog_buyers(shop: Shop) -> ListSpec:
    """Build the list spec for each product's distinct buyers, sorted by customer id."""
    return build_buyer_entries(shop, json_object(BUYER_FIELDS), ",")


def customer_histories(shop: Shop) -> Documents:
    """Build one document per customer with their address, orders and order items. Empty orders are excluded."""
    fields = {
        "CustomerID": "customer_id",
        "customer_name": "customer_name",
        "printed_address_1": "line_1",
        "printed_address_2": "line_2",
    }
    prefixes = facts.mailing_labels(shop).select(
        "customer_id", json_object_prefix(fields, "orders").alias("head")
    )
    return Documents(prefixes, customer_orders(shop, may_split=True))


def customer_orders(shop: Shop, may_split: bool = False) -> ListSpec:
    """Build the list spec for each customer's orders with totals and items, sorted by order id (not serialized).

    With `may_split`, an order with too many items to fit in one value is split across multiple entries.
    """
    order_lines = facts.priced_lines(shop)
    item_spec = ListSpec(
        order_lines,
        "order_id",
        "product_id",
        json_object(ITEM_FIELDS),
        shop.orderline,
        sums=["line_total"],
    )
    item_lists = prepare_lists(item_spec, may_split)
    orders = item_lists.of(shop.order).filter(col("n_entries") > 0)
    if item_lists.parts is not None:
        order_totals = item_lists.parts.groupBy("order_id").agg(
            F.sum("line_total").alias("of_all_parts")
        )
        orders = orders.join(order_totals, "order_id", "left")
        orders = orders.withColumn("line_total", coalesce("of_all_parts", "line_total"))
    # Materialize because the outer list reads these entries more than once and they are expensive to compute.
    orders = materialize(
        orders.withColumnsRenamed(
            {"n_entries": "n_items", "text": "items", "part_no": "item_part"}
        )
    )
    fields = {
        "Order Total": to_money(col("line_total")),
        "Order Date": "date_placed",
        "Shipping Date": "date_shipped",
    }
    is_first_part = col("item_part") == 1
    is_last_part = col("item_part") == col("n_parts")
    entry_json = concat_ws(
        "",
        when(is_first_part, json_object_prefix(fields, "Items")),
        "items",
        when(is_last_part, JSON_LIST_END),
    )
    orders_with_sort_key = orders.withColumn("place", struct("order_id", "item_part"))
    return ListSpec(
        orders_with_sort_key,
        "customer_id",
        "place",
        entry_json,
        sized_by=orders,
        weight="n_items",
    )


def shipment_manifest(shop: Shop) -> Documents:
    """Build one document per unshipped order, oldest first, with its shipping label and pull list."""
    label_fields = {
        "CustomerID": "customer_id",
        "CustomerName": "customer_name",
        "address_line_1": "line_1",
        "address_line_2": "line_2",
    }
    fields = {
        "OrderID": "order_id",
        "OrderDate": "date_placed",
        "ShipTo": named_struct(label_fields),
    }
    prefixes = facts.pending_orders(shop).select(
        "order_id", "date_placed", json_object_prefix(fields, "pull_list").alias("head")
    )
    return Documents(prefixes, build_pull_list_items(shop))


def build_pull_list_items(shop: Shop) -> ListSpec:
    """Build the list spec for each unshipped order's items, sorted by product id. Shipped lines are filtered first."""
    pending_lines = shop.orderline.join(facts.unshipped_orders(shop), "order_id")
    items = pending_lines.join(shop.product, "product_id")
    entry_json = json_object(PULL_LIST_FIELDS)
    return ListSpec(
        items,
        "order_id",
        "product_id",
        entry_json,
        pending_lines,
        sums=["quantity"],
        sort_first=["date_placed"],
    )


def sales_report(shop: Shop) -> Documents:
    """Build one document per product with its stock, sales summary and full order history."""
    fields = {
        "ProductID": "product_id",
        "productName": "product_name",
        "currentPrice": "current_price",
        "availableQuantity": "available_quantity",
        "revenue_summary": struct("total_orders", "total_units_sold", "total_revenue"),
    }
    prefixes = facts.product_sales(shop).select(
        "product_id", json_object_prefix(fields, "order_history").alias("head")
    )
    return Documents(prefixes, order_history(shop))


def order_history(shop: Shop) -> ListSpec:
    """Build the list spec for each product's purchases, sorted by order id."""
    entry_json = json_object(HISTORY_FIELDS)
    return ListSpec(
        facts.purchases(shop),
        "product_id",
        "order_id",
        entry_json,
        shop.orderline,
        costly=not facts.is_shared(shop),
    )


@dataclass(frozen=True)
class Report:
    """An export definition: file name, document builder and the DDL schema used to read it back."""

    file_name: str
    documents: Callable[[Shop], Documents]
    ddl: str


PRODUCT_CATALOG = Report(
    "prod.json",
    product_catalog,
    f"""ProductID bigint, currentPrice {PRICE}, productName string,
        customers array<struct<CustomerID bigint, CustomerName string>>""",
)
CUSTOMER_HISTORIES = Report(
    "cust.json",
    customer_histories,
    f"""CustomerID bigint, customer_name string, printed_address_1 string, printed_address_2 string,
        orders array<struct<`Order Total` {MONEY}, `Order Date` date, `Shipping Date` date,
                            Items array<struct<ProductID bigint, Quantity int, ProductName string>>>>""",
)
SHIPMENT_MANIFEST = Report(
    "custom1.json",
    shipment_manifest,
    """OrderID bigint, OrderDate date,
       ShipTo struct<CustomerID bigint, CustomerName string, address_line_1 string, address_line_2 string>,
       pull_list array<struct<ProductID bigint, ProductName string, Quantity int>>""",
)
SALES_REPORT = Report(
    "custom2.json",
    sales_report,
    f"""ProductID bigint, productName string, currentPrice {PRICE}, availableQuantity int,
        revenue_summary struct<total_orders bigint, total_units_sold bigint, total_revenue {MONEY}>,
        order_history array<struct<OrderID bigint, OrderDate date, ShippingDate date, QuantityOrdered int,
                                   CustomerID bigint, CustomerName string>>""",
)
REPORTS = (PRODUCT_CATALOG, CUSTOMER_HISTORIES, SHIPMENT_MANIFEST, SALES_REPORT)
