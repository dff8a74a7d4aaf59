"""Strict timestamp and number parsers that return null on malformed input instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, LongType

DECIMAL_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:Z|[+-]\d\d(?::?\d\d)?)"
_FIELD_PATTERNS = {
    IntegerType(): r"[+-]?\d+",
    LongType(): r"[+-]?\d+",
    DoubleType(): DECIMAL_NUMBER + "|NaN|[+-]?Infinity",
    DateType(): _DATE_PATTERN,
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_instant(text: Column) -> Column:
    """Parse a `yyyy-MM-ddTHH:mm:ss` timestamp followed by `Z`, `±HH`, `±HHmm` or `±HH:mm`.

    Timestamps without an offset return null, so the session time zone never affects the result.
    """
    return F.when(is_full_match(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def is_measurement(text: Column) -> Column:
    """Check whether a lab result is a finite decimal, ignoring commas and surrounding spaces."""
    cleaned = _strip_separators(text)
    is_finite = F.abs(cleaned.try_cast("double")) < float("inf")
    return F.when(is_full_match(cleaned, DECIMAL_NUMBER), is_finite).otherwise(False)


def parse_measurement(text: Column) -> Column:
    """Parse a lab result accepted by `is_measurement` into a double."""
    return _strip_separators(text).try_cast("double")


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a text field to `data_type`, returning null if it is empty or malformed."""
    if data_type not in _FIELD_PATTERNS:
        return F.nullif(text, F.lit("")).try_cast(data_type)
    is_valid = is_full_match(F.trim(text), _FIELD_PATTERNS[data_type])
    return F.when(is_valid, text.try_cast(data_type))


def _strip_separators(text: Column) -> Column:
    return F.trim(F.replace(text, F.lit(",")))
