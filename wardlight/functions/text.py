"""Column expressions for normalizing and matching manually entered names and codes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"


def lower(text: Column | str) -> Column:
    """Lowercase text using Unicode rules, since Spark's default `lower` is locale-dependent."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def normalize_name(text: Column | str) -> Column:
    """Trim and lowercase a name for matching against code lists."""
    return lower(F.trim(text))


def normalize_entries(entries: Iterable[str]) -> list[str]:
    """Return sorted, distinct, non-blank entries, normalized as in `normalize_name`."""
    return sorted({entry.strip(" ").lower() for entry in entries} - {""})


def is_listed(
    normalized: Column, entries: Iterable[str], prefixes: Iterable[str] = ()
) -> Column:
    """Check whether a normalized name equals any entry or starts with any prefix."""
    is_match = normalized.isin(normalize_entries(entries))
    for prefix in normalize_entries(prefixes):
        is_match = is_match | normalized.startswith(prefix)
    return is_match


def strip_white_space(text: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def icd9_category(code: Column) -> Column:
    """Extract the ICD-9 category: four characters for external cause (E) codes, otherwise three."""
    return F.substring(code, 1, F.when(code.startswith("E"), 4).otherwise(3))
