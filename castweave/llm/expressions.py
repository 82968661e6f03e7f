"""Column expressions for strings and arrays. All run in subquadratic time in the text length."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    least,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the prefix sums or maxima of an array of non-negative integers, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return bind_once(numbers.cast("array<int>"), scan)


def extract_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches with `start`, `end` (in code points, end exclusive) and `value`."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value)),
            lambda a, b: a + b,
        )
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind_once(extract_matches(text, pattern), to_spans)


def count_covered_positions(starts: Column, length: int) -> Column:
    """Count the positions covered by at least one interval of the given `length` beginning at one of `starts`."""

    def sum_coverage(sorted_starts: Column) -> Column:
        increments = transform(
            sorted_starts,
            lambda start, i: least(start - get(sorted_starts, i - 1), lit(length)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return bind_once(sort_array(starts), sum_coverage)
