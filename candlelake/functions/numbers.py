"""Reading decimal text as doubles, and writing doubles back as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text the lake accepts: optional sign, plain or exponent notation,
# or NaN / Infinity, with outer white space ignored.  Thousands separators,
# empty text and suffixes such as '1.5d' are rejected.
DECIMAL_TEXT_PATTERN = (
    r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\s*$"
)


def parse_decimal_text(text: Column) -> Column:
    """Decimal text as a double; null for null or unreadable text.

    Values beyond the double range become infinity, values too small 0.0.
    """
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))


def is_readable_decimal(text: Column) -> Column:
    """True when the text parses as a decimal number (NaN and Infinity included)."""
    return text.rlike(DECIMAL_TEXT_PATTERN)


def is_finite_decimal(text: Column) -> Column:
    """True when the text parses as a finite decimal number."""
    value = parse_decimal_text(text)
    return F.when(text.isNotNull(), F.coalesce(
        ~F.isnan(value) & (F.abs(value) < float("inf")), F.lit(False)))


def double_to_text(value: Column) -> Column:
    """A double as the shortest decimal text that reads back as the same value.

    Zero becomes '0.0' and null stays null.  Java writes some values with digits
    they do not need (2e23 as 1.9999999999999998E23), so long texts are tried
    with 15 to 17 digits first.
    """
    text = value.cast("string")
    shorter = []
    for digits in (14, 15, 16):
        tried = F.format_string(f"%.{digits}e", value)
        exponent = F.regexp_replace(tried, r"^(-?\d\.\d+?)0*e\+?(-?)0*(\d+)$", "$1E$2$3")
        shorter.append(F.when(tried.try_cast("double") == value, exponent))
    long_exponent = text.rlike(r"^-?\d\.\d{14,}E")
    return (F.when(value == 0, F.lit("0.0"))
            .when(long_exponent, F.coalesce(*shorter, text)).otherwise(text))
