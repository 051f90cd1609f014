"""The shop's data model: columns, string length limits, primary keys and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

ID = "bigint"
ZIP = "decimal(5,0)"
PRICE = "decimal(6,2)"
MONEY = "decimal(28,2)"


@dataclass(frozen=True)
class Field:
    """A column definition. `width` is the maximum length of a string column, in code points."""

    name: str
    sql_type: str = "string"
    width: int | None = None
    optional: bool = False


@dataclass(frozen=True)
class Table:
    """A table's schema and primary key."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.sql_type for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from a child table to its parent. The column has the same name in both tables.

    Updates to the parent's key always cascade to the child rows. Deletes cascade if `cascades`
    is set, and are restricted otherwise.
    """

    name: str
    child: Table
    parent: Table
    cascades: bool = False

    @property
    def column(self) -> str:
        return self.parent.key[0]


CITY = Table(
    "city",
    (Field("zip", ZIP), Field("city_name", width=32), Field("state_code", width=4)),
    key=("zip",),
)
CUSTOMER = Table(
    "customer",
    (
        Field("customer_id", ID),
        Field("first_name", width=32),
        Field("last_name", width=30),
        Field("email", width=128),
        Field("address1", width=100),
        Field("address2", width=50, optional=True),
        Field("phone", width=32, optional=True),
        Field("birthdate", "date", optional=True),
        Field("zip", ZIP),
    ),
    key=("customer_id",),
)
PRODUCT = Table(
    "product",
    (
        Field("product_id", ID),
        Field("product_name", width=128),
        Field("current_price", PRICE),
        Field("available_quantity", "int"),
    ),
    key=("product_id",),
)
ORDER = Table(
    "order",
    (
        Field("order_id", ID),
        Field("date_placed", "date", optional=True),
        Field("date_shipped", "date", optional=True),
        Field("customer_id", ID),
    ),
    key=("order_id",),
)
ORDERLINE = Table(
    "orderline",
    (Field("order_id", ID), Field("product_id", ID), Field("quantity", "int")),
    key=("order_id", "product_id"),
)
PRICE_HISTORY = Table(
    "price_history",
    (
        Field("history_id", ID),
        Field("old_price", PRICE),
        Field("new_price", PRICE),
        Field("ts", "timestamp_ntz"),
        Field("product_id", ID),
    ),
    key=("history_id",),
)

# Parent tables come before their children. A delivery populates every table except the price history.
INGESTED_TABLES = (CITY, CUSTOMER, PRODUCT, ORDER, ORDERLINE)
SHOP_TABLES = (*INGESTED_TABLES, PRICE_HISTORY)

FOREIGN_KEYS = (
    ForeignKey("customer_city", CUSTOMER, CITY),
    ForeignKey("order_customer", ORDER, CUSTOMER),
    ForeignKey("orderline_order", ORDERLINE, ORDER, cascades=True),
    ForeignKey("orderline_product", ORDERLINE, PRODUCT),
    ForeignKey("price_product", PRICE_HISTORY, PRODUCT, cascades=True),
)
PARENT_TABLES = (CITY, CUSTOMER, PRODUCT, ORDER)


def foreign_keys_from(child: Table) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child == child]


def foreign_keys_to(parent: Table) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.parent == parent]


def _define_raw_table(name: str, *columns: str) -> Table:
    return Table(name, tuple(Field(column, optional=True) for column in columns))


# The four files of a delivery, with their fields in file order.
RAW_CUSTOMERS = _define_raw_table(
    "raw_customers", "id", "fn", "ln", "ct", "st", "zp", "s1", "s2", "em", "bd"
)
RAW_PRODUCTS = _define_raw_table("raw_products", "id", "pname", "price", "qoh")
RAW_ORDERS = _define_raw_table("raw_orders", "oid", "cid", "ordered", "shipped")
RAW_ORDERLINES = _define_raw_table("raw_orderlines", "oid", "pid")
RAW_TABLES = (RAW_CUSTOMERS, RAW_PRODUCTS, RAW_ORDERS, RAW_ORDERLINES)

# In every change feed, `seq` defines the order of changes, and rows with the same `seq` are duplicates.
INSERT, DELETE, UPDATE_KEY = "I", "D", "U"

LINE_CHANGES = Table(
    "orderline_changes",
    (
        Field("seq", ID),
        Field("op"),
        Field("order_id", ID),
        Field("product_id", ID),
        Field("quantity", "int", optional=True),
        Field("ts", "timestamp_ntz", optional=True),
        Field("batch_no", "int"),
    ),
    key=("seq",),
)
PRICE_UPDATES = Table(
    "price_updates",
    (
        Field("seq", ID),
        Field("product_id", ID),
        Field("new_price", PRICE),
        Field("ts", "timestamp_ntz", optional=True),
        Field("batch_no", "int"),
    ),
    key=("seq",),
)
KEY_CHANGES = Table(
    "key_changes",
    (
        Field("seq", ID),
        Field("op"),
        Field("zip", ZIP, optional=True),
        Field("new_zip", ZIP, optional=True),
        Field("customer_id", ID, optional=True),
        Field("new_customer_id", ID, optional=True),
        Field("order_id", ID, optional=True),
        Field("new_order_id", ID, optional=True),
        Field("product_id", ID, optional=True),
        Field("new_product_id", ID, optional=True),
    ),
    key=("seq",),
)
