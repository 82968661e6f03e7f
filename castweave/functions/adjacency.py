"""Expressions for the adjacency list text format, where each line is `id<TAB>name<TAB>[id, id, ...]`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    size,
    split,
    struct,
    substring,
    when,
)

from castweave.functions.text import as_column, fill_null_marker

PERSON = "person"
TITLE = "title"

# Lines do not store the vertex kind; it is inferred from the id prefix.
KIND_PREFIXES = {PERSON: "n", TITLE: "t"}
ENTRY_SEPARATOR = ", "


def get_vertex_kind(
    vertex_id: Column | str, prefixes: Mapping[str, str] = KIND_PREFIXES
) -> Column:
    """Return the vertex kind for the id's prefix, or null if no prefix matches."""
    vertex_id = as_column(vertex_id)
    return coalesce(
        *(when(vertex_id.startswith(prefix), kind) for kind, prefix in prefixes.items())
    )


def is_list(text: Column) -> Column:
    return text.startswith("[") & text.endswith("]")


def parse_list(text: Column) -> Column:
    """Parse a bracketed list into an array of its non-empty entries, preserving order and duplicates."""
    contents = substring(text, 2, length(text) - 2)
    return array_remove(split(contents, ENTRY_SEPARATOR), "")


def format_adjacency_line(
    vertex_id: Column | str, name: Column | str, entries: Column | str
) -> Column:
    list_text = concat(lit("["), array_join(entries, ENTRY_SEPARATOR), lit("]"))
    return concat_ws("\t", vertex_id, fill_null_marker(name), list_text)


def longest_list(entries: Column | str) -> Column:
    """Aggregate to the longest array in a group, breaking ties by the lexicographically greatest."""
    return F.max(struct(size(entries), as_column(entries).alias("entries")))["entries"]
