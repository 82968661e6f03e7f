"""Column expressions for detecting and replacing fixed-format personally identifiable information (PII).

The patterns use possessive quantifiers and only start where a match is possible, so they run in
linear time and do not overflow the stack, even on a run of a million digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    forall,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from castweave.llm.expressions import bind_once, extract_match_spans, prefix_scan


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (index_from_right % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return length(_extract_digits(value)).between(16, 19) & (
        aggregate(terms, lit(0), lambda a, b: a + b) % 10 == 0
    )


class IdentifierRule(NamedTuple):
    """A regex `pattern`, a cheaper prefilter regex (`hint`) found in every valid match, and an `is_valid` check."""

    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]


IDENTIFIER_RULES = {
    "email": IdentifierRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        isnotnull,
    ),
    "ip": IdentifierRule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_valid_ipv4
    ),
    "card": IdentifierRule(r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_valid_card_number),
    "phone": IdentifierRule(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
}


def span(kind: Column, start: Column, end: Column, value: Column) -> Column:
    return struct(
        kind.alias("kind"), start.alias("start"), end.alias("end"), value.alias("value")
    )


def find_identifier_spans(text: Column) -> Column:
    """Return the `kind`, `start`, `end` and `value` of each identifier, in `IDENTIFIER_RULES` order, then by start.

    Matches are leftmost and do not overlap within a kind. Invalid matches are dropped, not truncated.
    """

    def apply_rule(kind: str, rule: IdentifierRule) -> Column:
        valid_matches = F.filter(
            extract_match_spans(text, rule.pattern),
            lambda match: rule.is_valid(match.value),
        )
        spans = transform(
            valid_matches,
            lambda match: span(lit(kind), match.start, match.end, match.value),
        )
        return when(text.rlike(rule.hint), spans).otherwise(array())

    all_spans = concat(
        *(apply_rule(kind, rule) for kind, rule in IDENTIFIER_RULES.items())
    )
    return when(text.rlike("[0-9@]"), all_spans).otherwise(array())


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace the text covered by each span with the span's `value`. Spans contained in another span are skipped."""

    def build_text(
        characters: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(current: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            prefix = array_join(
                F.slice(
                    characters, prev_end + 1, greatest(current.start - prev_end, lit(0))
                ),
                "",
            )
            return when(
                current.end > prev_end, concat(prefix, current.value)
            ).otherwise("")

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        bindings = struct(split(text, "").alias("characters"), max_ends.alias("reach"))
        return bind_once(
            bindings,
            lambda bound: build_text(bound.characters, sorted_spans, bound.reach),
        )

    sortable_spans = transform(
        spans,
        lambda s: struct(
            s.start.alias("start"), -s.end, s.end.alias("end"), s.value.alias("value")
        ),
    )
    return when(
        size(spans) > 0, bind_once(sort_array(sortable_spans), replace_sorted_spans)
    ).otherwise(text)
