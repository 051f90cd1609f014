"""Tests for the lenient parsers, using synthetic and deliberately malformed input."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tillhouse.functions import parsing


def read(spark, parser, texts):
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select("text", parser("text"))
    return dict(map(tuple, parsed_df.collect()))


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "legacy"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_parses_ids(session):
    valid = {"0": 0, " 007 ": 7, "9223372036854775807": 2**63 - 1, "0" * 40 + "5": 5}
    invalid = dict.fromkeys(
        [None, "", "-1", "+1", "1.0", "1 2", "5\n", "\t5", "١٢", "9223372036854775808"]
    )
    assert read(session, parsing.parse_id, valid | invalid) == valid | invalid


def test_parses_dates(session):
    valid = {
        "3/7/1985": date(1985, 3, 7),
        " 03/07/1985 10:00:00": date(1985, 3, 7),
        "2024-2-29": date(2024, 2, 29),
        "2024-01-05T23:59:59-08:00": date(2024, 1, 5),
        "0001-01-01": date(1, 1, 1),
        "10/10/1582\nnote": date(1582, 10, 10),
    }
    invalid = [
        None,
        "",
        "0000-00-00",
        "0000-01-01",
        "2023-02-29",
        "3/7/85",
        "2024-01-123",
        "1/2/20245",
        "Cancelled",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert read(session, parsing.parse_date, expected) == expected


def test_parses_prices(session):
    expected = {
        "$1,299.00": "1299.00",
        "$ 5.": "5.00",
        ".755 each": "0.76",
        "-0.005": "-0.01",
        "0.00" + "4" + "9" * 60: "0.00",
        "9999.995": "9999.99",
        "-" + "9" * 60: "-9999.99",
        "1e3": "1.00",
        "free": "0.00",
        None: "0.00",
    }
    assert read(session, parsing.PRICE_FORMAT.parse, expected) == {
        text: Decimal(v) for text, v in expected.items()
    }


def test_parses_zip_codes_and_stock_levels(session):
    zip_codes = {
        "00412": 412,
        "412.0": 412,
        "412-0417": 412,
        "412.5": 413,
        "123456": 99999,
        "-5": 0,
        "x": 0,
        None: 0,
    }
    assert read(session, parsing.ZIP_FORMAT.parse, zip_codes) == zip_codes
    stock_levels = {
        "12.7": 12,
        "1,150": 1,
        "+3": 3,
        "-3": -3,
        ".5": 0,
        "9" * 50: 2**31 - 1,
        "-2147483649": -(2**31),
    }
    assert read(session, parsing.STOCK_FORMAT.parse, stock_levels) == stock_levels


def test_text_is_trimmed_once_and_truncated_by_code_points(session):
    texts = [" a😀 b ", "\ta", " ", None]
    assert list(
        read(session, lambda column: parsing.required_text(column, 3), texts).values()
    ) == ["a😀 ", "\ta", "", ""]
    assert list(
        read(session, lambda column: parsing.optional_text(column, 3), texts).values()
    ) == ["a😀 ", "\ta", None, None]


def test_range_check_is_exact_at_arbitrary_precision(session):
    expected = {
        "9999.99" + "0" * 60: False,
        "9999.99" + "0" * 60 + "1": True,
        "9999.98" + "9" * 60: False,
        "1x": None,
    }
    assert (
        read(
            session,
            lambda column: parsing.parse_for_range_check(col(column), 2)
            > Decimal("9999.99"),
            expected,
        )
        == expected
    )
