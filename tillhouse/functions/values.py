"""Small column expressions shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, month, trunc, when, year

from tillhouse.schema import MONEY


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_money(amount: Column) -> Column:
    """Cast `amount` to the exact numeric type used for all report totals."""
    return amount.cast(MONEY)


def value_at_current_price(units_col: str) -> Column:
    """Multiply `units_col` by `current_price` and cast to the money type."""
    return to_money(col(units_col) * col("current_price"))


def month_start(date: Column | str) -> Column:
    """Truncate `date` to the first day of its month."""
    return trunc(date, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if none matches."""
    return coalesce(*(when(condition, name) for name, condition in rules.items()))
