"""Expressions for parsing and normalising the catalog's raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    struct,
    trim,
    when,
)

# Represents a null value in the raw files.
NULL_MARKER = "\\N"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_present(value: Column | str) -> Column:
    """Return false for null, an empty string or the null marker, and true otherwise. Never returns null."""
    text = as_column(value).cast("string")
    return text.isNotNull() & ~text.isin("", NULL_MARKER)


def known(value: Column | str) -> Column:
    """Convert empty strings and the null marker to null, leaving other values unchanged."""
    return when(is_present(value), as_column(value))


def fill_null_marker(value: Column | str) -> Column:
    """Replace null with the null marker, as text files and reports have no other way to represent it."""
    return coalesce(value, lit(NULL_MARKER))


def split_tsv_fields(line: Column | str) -> Column:
    """Split a tab-separated line into fields, keeping empty ones. Quotes are treated as literal text."""
    return split(line, "\t", -1)


def parse_comma_separated(value: Column | str) -> Column:
    """Split a comma-separated field into its distinct, non-missing entries. A missing field gives an empty array."""
    entries = array_distinct(split(coalesce(value, lit("")), ","))
    return array_remove(array_remove(entries, ""), NULL_MARKER)


def folded(value: Column | str) -> Column:
    """Lowercase the text, collapse repeated spaces and trim it. Return null if the result is empty."""
    return nullif(trim(regexp_replace(lower(value), " +", " ")), lit(""))


def parse_year(value: Column | str) -> Column:
    """Parse a year as an integer, returning null unless the text is exactly four ASCII digits."""
    value = as_column(value)
    return when(value.rlike(r"\A[0-9]{4}\z"), value.try_cast("bigint"))


def longest_text(value: Column | str) -> Column:
    """Aggregate to the longest string in a group, breaking ties by the greatest. Null only if all values are null."""
    return F.max(struct(length(value), as_column(value).alias("text")))["text"]
