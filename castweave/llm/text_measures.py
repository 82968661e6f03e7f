"""Per-document text metrics, computed row by row with built-in DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from castweave.llm.corpus import text_or_empty
from castweave.llm.expressions import (
    WORD_PATTERN,
    count_covered_positions,
    bind_once,
    extract_matches,
)


def compute_text_metrics(documents: DataFrame, window: int = 8) -> DataFrame:
    """Replace the `text` column with the following metrics, all of which are 0 for null or blank text.

    - `n_words`: number of words.
    - `word_chars`: number of code points in words.
    - `n_symbols`: number of characters from `#*$%&|<>`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a repeated n-gram of `window` words.
    - `n_lines`: number of non-blank lines.
    - `n_capitals`: number of uppercase letters.
    - `n_stutters`: number of words equal to the preceding word.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = documents.withColumn("text", text_or_empty()).withColumns(
        {
            "words": extract_matches(text, WORD_PATTERN),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, window),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
    }
    passthrough_cols = documents.drop("text").columns
    return tokenized_df.select(
        *passthrough_cols,
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )


def _count_repeated_words(words: Column, window: int) -> Column:
    starts = sequence(lit(1), size(words) - window + 1)
    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, window))
    )

    def count_covered_words(bound_ngrams: Column) -> Column:
        # Fast path: most texts have no repeated n-grams, and a hash set detects that faster than sorting.
        all_distinct = size(array_distinct(bound_ngrams)) == size(bound_ngrams)
        return when(all_distinct, 0).otherwise(
            count_covered_positions(_find_repeat_positions(bound_ngrams), window)
        )

    return when(size(words) > window, bind_once(ngrams, count_covered_words)).otherwise(
        0
    )


def _find_repeat_positions(values: Column) -> Column:
    def get_duplicate_positions(sorted_entries: Column) -> Column:
        def matches_at(entry: Column, i: Column) -> Column:
            return entry["value"] == get(sorted_entries, i)["value"]

        return F.filter(
            sorted_entries,
            lambda entry, i: matches_at(entry, i - 1) | matches_at(entry, i + 1),
        )["position"]

    indexed_values = transform(
        values, lambda value, i: struct(value.alias("value"), i.alias("position"))
    )
    return bind_once(sort_array(indexed_values), get_duplicate_positions)
