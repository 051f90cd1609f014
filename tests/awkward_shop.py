"""Generate a small random shop dataset covering the edge cases that the schemas allow.

All names, addresses and malformed values are synthetic. The stored tables contain orphaned foreign keys,
extreme numbers and dates, and skewed keys: a product in most orders, a customer with a third of the orders,
and an order that contains every product.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tillhouse import schema
from tillhouse.schema import Table

EDGE_CASE_TEXTS = (
    "Ada",
    "ada",
    " Bo ",
    "",
    " ",
    'say "hi"',
    "a,b",
    "back\\slash",
    "tab\there",
    "two\nlines",
    "Åsa",
    "åsa",
    "😀 \u2028",
    "\x1f\x7f",
    "[x]}",
    "a|b",
    "x" * 29 + " é😀z",
)
EDGE_CASE_IDS = (
    None,
    "",
    " ",
    "-3",
    "+4",
    "1.0",
    "abc",
    "١٢",
    "5\n",
    "9223372036854775808",
    "9223372036854775807.5",
    "-0",
)
EDGE_CASE_NUMBERS = (
    None,
    "",
    " ",
    "12.7",
    "-12.5",
    "+3",
    ".75",
    "5.",
    ".",
    "1,150",
    "$ 1,299.005",
    "9999.994",
    "9999.995",
    "-$10,000",
    "1e3",
    "ten",
    "7 each",
    "9" * 50,
    "-" + "9" * 50,
    "0." + "0" * 45 + "1",
    "2147483648",
    "-2147483648",
    "9999.99" + "0" * 40 + "1",
    "99999.5",
    "-0.4",
    "$",
    "\t4",
    "1.2.3",
)
EDGE_CASE_DATES = (
    None,
    "",
    "0000-00-00",
    " 0000-00-00 00:00:00",
    "Cancelled",
    " CANCELLED ",
    "2024-02-29",
    "2023-02-29",
    "3/7/1985",
    "03/07/85",
    "13/1/2020",
    "2024-1-5 9:30:00",
    "2024-01-05T23:59:59-08:00",
    "1/2/20245",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "12/31/9999 x\ny",
    "2024-01-123",
    "20240105",
    "5 Jan 2024",
)
MAX_BIGINT = 2**63 - 1


def generate_edge_case_tables(seed: int) -> dict[Table, list[tuple]]:
    rng = Random(seed)
    keys = {
        "zip": [0, 501, 99999, *range(70000, 70009)],
        "customer_id": [*range(40), 2**40, MAX_BIGINT],
        "product_id": [*range(30), 2**33, MAX_BIGINT],
        "order_id": [*range(240), MAX_BIGINT],
    }
    return (
        _generate_stored_tables(rng, keys)
        | _generate_raw_tables(rng, keys)
        | _generate_change_feeds(rng, keys)
    )


def _random_price(rng: Random) -> Decimal:
    return Decimal(
        rng.choice(
            ("0.00", "9999.99", "-5.50", "10.00", "10.00", "10.50", "12.35", "99.99")
        )
    )


def _random_date(rng: Random) -> date | None:
    typical_date = date(2023, 10, 1) + timedelta(rng.randrange(450))
    return rng.choices(
        (typical_date, None, date(1, 1, 1), date(2024, 3, 1)), (20, 2, 0.3, 4)
    )[0]


def _generate_stored_tables(
    rng: Random, keys: dict[str, list[int]]
) -> dict[Table, list[tuple]]:
    def sample_keys(column: str) -> list[int]:
        return [key for key in keys[column] if key == 7 or rng.random() < 0.9]

    def random_text(max_length: int) -> str:
        return rng.choice(EDGE_CASE_TEXTS)[:max_length]

    def generate_order(order_id: int) -> tuple:
        order_date = _random_date(rng)
        ship_date = max(order_date or date.min, date(2023, 10, 1)) + timedelta(
            rng.randrange(-2, 15)
        )
        customer_id = 7 if rng.random() < 1 / 3 else rng.choice(keys["customer_id"][3:])
        return (
            order_id,
            order_date,
            rng.choice((ship_date, ship_date, None)),
            customer_id,
        )

    baskets = {
        order_id: rng.sample(keys["product_id"][3:], rng.randrange(4))
        for order_id in keys["order_id"]
    }
    line_keys = {
        (order_id, item)
        for order_id, items in baskets.items()
        if items
        for item in (7, *items)
    }
    line_keys |= {(7, product_id) for product_id in keys["product_id"][3:]}
    quantities = (1, 1, 1, 1, 2, 2, 3, 7, 0, -2)
    return {
        schema.CITY: [
            (zip_code, random_text(32), rng.choice(("NY", "ny", "", "a/=", "01")))
            for zip_code in sample_keys("zip")
        ],
        schema.CUSTOMER: [
            (
                key,
                random_text(32),
                random_text(30),
                random_text(128),
                random_text(100),
                rng.choice((None, random_text(50))),
                rng.choice((None, "555-0100")),
                _random_date(rng),
                rng.choice(keys["zip"][:-2]),
            )
            for key in sample_keys("customer_id")
        ],
        schema.PRODUCT: [
            (
                key,
                random_text(128),
                _random_price(rng),
                40 if key == 7 else rng.choice((-(2**31), -1, 0, 2, 4, 6, 2**31 - 1)),
            )
            for key in sample_keys("product_id")
        ],
        schema.ORDER: [generate_order(key) for key in sample_keys("order_id")],
        schema.ORDERLINE: [
            (*line_key, 2**31 - 1 if rng.random() < 0.01 else rng.choice(quantities))
            for line_key in sorted(line_keys)
        ],
    }


def _shuffle_with_duplicates(rng: Random, records: list[tuple]) -> list[tuple]:
    with_duplicates = records + rng.choices(records, k=len(records) // 12)
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_raw_tables(
    rng: Random, keys: dict[str, list[int]]
) -> dict[Table, list[tuple]]:
    def to_raw_id(key: int) -> str | None:
        return (
            rng.choice(EDGE_CASE_IDS)
            if rng.random() < 0.08
            else rng.choice(("{}", "{}", " 00{} ")).format(key)
        )

    def random_text() -> str | None:
        return rng.choice((*EDGE_CASE_TEXTS, None, "long " * 40))

    def random_location() -> tuple:
        zip_code = rng.choice((*keys["zip"], 123, 456))
        if rng.random() < 0.15:
            return random_text(), random_text(), rng.choice(EDGE_CASE_NUMBERS)
        return (
            rng.choice(("Åby", "ÅBY ", "åby")),
            "NY",
            rng.choice(("{}", "{:05d}", "{}.0", "{}-0417")).format(zip_code),
        )

    customer_ids, product_ids, order_ids = (
        [*keys[name][2:], *range(300, 330)] for name in list(keys)[1:]
    )
    tables = {
        schema.RAW_CUSTOMERS: [
            (
                to_raw_id(key),
                random_text(),
                random_text(),
                *random_location(),
                random_text(),
                random_text(),
                random_text(),
                rng.choice(EDGE_CASE_DATES),
            )
            for key in customer_ids
        ],
        schema.RAW_PRODUCTS: [
            (
                to_raw_id(key),
                random_text(),
                rng.choice(EDGE_CASE_NUMBERS),
                rng.choice(EDGE_CASE_NUMBERS),
            )
            for key in product_ids
        ],
        schema.RAW_ORDERS: [
            (
                to_raw_id(key),
                to_raw_id(rng.choice((*customer_ids, 0, 999))),
                rng.choice(EDGE_CASE_DATES),
                rng.choice(EDGE_CASE_DATES),
            )
            for key in order_ids[::2]
        ],
        schema.RAW_ORDERLINES: [
            (
                to_raw_id(rng.choice(order_ids)),
                to_raw_id(rng.choice((7, rng.choice((*product_ids, 0, 999))))),
            )
            for _ in range(900)
        ],
    }
    return {
        table: _shuffle_with_duplicates(rng, [*records, (None,) * len(table.fields)])
        for table, records in tables.items()
    }


def _generate_change_feeds(
    rng: Random, keys: dict[str, list[int]]
) -> dict[Table, list[tuple]]:
    def random_timestamp_and_batch(index: int, total: int) -> tuple:
        timestamp = datetime(2023, 10, 1) + timedelta(
            days=rng.randrange(60) * 7, hours=rng.choice((0, 12, 23))
        )
        return rng.choice((timestamp,) * 9 + (None,)), min(
            4, 1 + index * 4 // total + (rng.random() < 0.1)
        )

    def random_line_key() -> tuple:
        if rng.random() < 0.2:
            return 7, 7
        return rng.choice((*keys["order_id"][:60], 999)), rng.choice(
            (7, rng.choice((*keys["product_id"], 999)))
        )

    def random_product_id() -> int:
        return rng.choice((7, *rng.choices((*keys["product_id"], 999), k=2)))

    def random_key_change() -> list:
        fields = []
        for column, probability in (
            ("zip", 0.1),
            ("customer_id", 0.45),
            ("order_id", 0.35),
            ("product_id", 0.25),
        ):
            choices = (*keys[column], *range(300, 312))
            fields += (
                [rng.choice(choices), rng.choice((*choices, None))]
                if rng.random() < probability
                else [None, None]
            )
        return fields

    feeds = {
        schema.LINE_CHANGES: [
            (
                n * 10**9 - 5,
                rng.choice("IIIIDDDiU"),
                *random_line_key(),
                rng.choice((1, 2, 5, 0, -1, None)),
                *random_timestamp_and_batch(n, 300),
            )
            for n in range(300)
        ],
        schema.PRICE_UPDATES: [
            (
                n * 3 - 5,
                random_product_id(),
                _random_price(rng),
                *random_timestamp_and_batch(n, 300),
            )
            for n in range(300)
        ],
        schema.KEY_CHANGES: [
            (n * 7 - 5, rng.choice("UUUUDDd"), *random_key_change()) for n in range(160)
        ],
    }
    return {
        feed: _shuffle_with_duplicates(rng, records) for feed, records in feeds.items()
    }
