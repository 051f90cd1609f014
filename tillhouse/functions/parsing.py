"""Lenient parsers for raw text. They never raise, regardless of the input or the ANSI setting."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    regexp_replace,
    regexp_substr,
    substring,
    translate,
    trim,
    when,
)

from tillhouse.schema import ID, PRICE, ZIP

# Sentinel values in the source data for a missing date and for the ship date of a cancelled order.
ZERO_DATES = ("0000-00-00", "0000-00-00 00:00:00")
CANCELLED = "Cancelled"

# Exclusive upper bound for ids.
ID_LIMIT = Decimal(2**63)

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?![0-9])"
_MONTH_FIRST_PATTERN = r"(?s)\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?![0-9]).*"
_OVERFLOW_SENTINEL = Decimal(10**30)


def parse_id(raw: Column | str) -> Column:
    """Parse a string of ASCII digits as an id. Return null for other input or values of 2^63 and above."""
    text = trim(raw)
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast(ID))


def parse_date(raw: Column | str) -> Column:
    """Parse a leading yyyy-M-d or M/d/yyyy date, ignoring trailing text. Return null if it is invalid."""
    year_first = regexp_replace(trim(raw), _MONTH_FIRST_PATTERN, "$3-$1-$2")
    return regexp_substr(year_first, lit(_YEAR_FIRST_PATTERN)).try_cast("date")


def required_text(raw: Column | str, width: int) -> Column:
    """Trim `raw` and truncate it to `width` code points. Null becomes an empty string."""
    return coalesce(substring(trim(raw), 1, width), lit(""))


def optional_text(raw: Column | str, width: int) -> Column:
    """Trim `raw` and truncate it to `width` code points. Return null for null or blank input."""
    return when(~is_blank(raw), substring(trim(raw), 1, width))


def is_blank(raw: Column | str) -> Column:
    """Return whether `raw` is null, empty or only spaces."""
    return coalesce(trim(raw), lit("")) == ""


def is_zero_date(raw: Column | str) -> Column:
    return trim(raw).isin(*ZERO_DATES)


def is_cancelled(raw: Column | str) -> Column:
    return trim(raw).rlike(rf"(?i)\A{CANCELLED}\z")


def _as_decimal(digits: Column, scale: int) -> Column:
    """Cast `digits` to a decimal rounded to `scale`. On overflow, return a signed out-of-range sentinel."""
    overflow = when(digits.startswith("-"), -_OVERFLOW_SENTINEL).when(
        digits.isNotNull(), _OVERFLOW_SENTINEL
    )
    return coalesce(digits.try_cast(f"decimal(38,{scale})"), overflow)


def parse_for_range_check(text: Column, scale: int = 0) -> Column:
    """Parse `text` for comparison with bounds of the given `scale`. Return null unless it is entirely numeric.

    Any non-zero digits past the scale collapse to a single 1 (a sticky digit), which keeps those
    comparisons exact for fractions of any length.
    """
    number = regexp_substr(text, lit(rf"\A{_DECIMAL_PATTERN}\z"))
    return _as_decimal(
        regexp_replace(number, rf"(?<=\.[0-9]{{{scale}}})0*[1-9][0-9]*", "1"), scale + 1
    )


@dataclass(frozen=True)
class NumberFormat:
    """Parsing rules for a numeric column.

    `marks` lists formatting characters to strip before parsing, such as a currency symbol.
    """

    sql_type: str
    low: Decimal
    high: Decimal
    scale: int = 0
    syntax: str = _DECIMAL_PATTERN
    marks: str = ""

    def parse(self, raw: Column | str) -> Column:
        """Parse the leading number in `raw`, rounded half up and clamped to the range. Default to 0."""
        number = coalesce(self._leading_number(raw), lit(0))
        return least(greatest(number, lit(self.low)), lit(self.high)).cast(
            self.sql_type
        )

    def is_clamped(self, raw: Column | str) -> Column:
        """Return whether the rounded number is out of range, so that `parse` clamps it."""
        return ~self._leading_number(raw).between(self.low, self.high)

    def is_read_whole(self, raw: Column | str) -> Column:
        """Return whether `parse` consumes the entire text."""
        return self.bare_text(raw).rlike(rf"\A{self.syntax}\z")

    def bare_text(self, raw: Column | str) -> Column:
        """Strip formatting characters and surrounding spaces from `raw`."""
        return trim(translate(raw, self.marks, "") if self.marks else raw)

    def _leading_number(self, raw: Column | str) -> Column:
        return _as_decimal(
            regexp_substr(self.bare_text(raw), lit(rf"\A{self.syntax}")), self.scale
        )


ZIP_FORMAT = NumberFormat(ZIP, Decimal(0), Decimal(99999))
PRICE_FORMAT = NumberFormat(
    PRICE, Decimal("-9999.99"), Decimal("9999.99"), scale=2, marks="$,"
)
STOCK_FORMAT = NumberFormat(
    "int", Decimal(-(2**31)), Decimal(2**31 - 1), syntax=_INTEGER_PATTERN
)
