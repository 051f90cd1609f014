"""Formatting for names, addresses and JSON. Stored text is always output verbatim."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lpad,
    regexp_replace,
    struct,
    to_json,
    when,
)

from tillhouse.functions.parsing import is_blank

JSON_LIST_END = "]}"


def customer_name() -> Column:
    """Format a customer's full name, e.g. `Ada Moss`."""
    return concat("first_name", lit(" "), "last_name")


def format_street_line() -> Column:
    """Format a customer's street address, e.g. `1 Elm St #4B`, omitting the unit if it is blank."""
    with_unit = concat("address1", lit(" #"), "address2")
    return when(is_blank("address2"), col("address1")).otherwise(with_unit)


def format_city_line() -> Column:
    """Format a city row as an address line, e.g. `Holtsville, NY   00501`."""
    padded_zip = lpad(col("zip").cast("string"), 5, "0")
    return concat("city_name", lit(", "), "state_code", lit("   "), padded_zip)


def named_struct(fields: Mapping[str, Column | str]) -> Column:
    """Build a struct with the given field names, in the given order."""
    columns = {
        name: col(value) if isinstance(value, str) else value
        for name, value in fields.items()
    }
    return struct(*(column.alias(name) for name, column in columns.items()))


def json_object(fields: Mapping[str, Column | str]) -> Column:
    """Serialize `fields` as compact JSON, preserving key order and null values."""
    return to_json(named_struct(fields), {"ignoreNullFields": "false"})


def json_object_prefix(fields: Mapping[str, Column | str], list_key: str) -> Column:
    """Build the prefix of a JSON object whose last field is a list, up to and including the list's `[`.

    Append the list's entries and `JSON_LIST_END` to complete the object.
    """
    return regexp_replace(json_object(fields), r"\}\z", f',"{list_key}":[')
