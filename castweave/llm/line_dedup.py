"""Cross-document line deduplication using only DataFrame functions.

Lines are shuffled as 128-bit hashes, range-partitioned with a secondary sort by document and
position. First occurrences can then be found in a streaming pass, and a hot line (say, one in a
third of all documents) is spread across partitions to avoid skew. The result is a keep bitmap per document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    get,
    getbit,
    length,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from castweave.llm.corpus import doc_key, select_keyed_texts, text_or_empty
from castweave.llm.expressions import WHITE_SPACE, bind_once, lower_ascii
from castweave.plans.filters import BloomFilter
from castweave.plans.snapshots import Snapshot, table_snapshot

_HASH_COLUMNS = ["hash_high", "hash_low"]
_WORD_BITS = 64


def compute_keep_bitmaps(
    documents: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Return `doc_key` and `keep_bitmap` for each document with at least one line to drop.

    Lines are normalized by trimming whitespace and lower-casing A-Z. A line is dropped if it has at
    least `min_length` code points and occurs in at least `min_documents` documents. With `keep_first`,
    its earliest occurrence in the document with the smallest `doc_id` (nulls first) is kept.
    Rows with the same id and text count as one document.

    The bitmap is run-length encoded in 64-bit words. Each entry represents `full_words` all-ones words
    followed by the word `bits`, whose lowest bit is its first line. Lines past the last entry are kept.
    """
    occurrences_df = table_snapshot(
        _extract_line_occurrences(documents, min_length)
    ).frame
    duplicate_lines = table_snapshot(
        _find_first_occurrences(occurrences_df).filter(
            col("documents") >= min_documents
        )
    )
    dropped_df = occurrences_df.join(duplicate_lines.for_join(), _HASH_COLUMNS)
    if keep_first:
        dropped_df = dropped_df.filter(struct("doc_key", "position") != col("first"))
    return _encode_bitmaps(dropped_df)


def _extract_line_occurrences(documents: DataFrame, min_length: int) -> DataFrame:
    lines_df = select_keyed_texts(documents).select(
        "doc_key", posexplode(split("text", "\n")).alias("position", "line")
    )
    return (
        lines_df.withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length("line") >= min_length)
        .withColumn("key", lower_ascii(col("line")))
        .selectExpr(
            "xxhash64(key) AS hash_high",
            "xxhash64(1, key) AS hash_low",
            "doc_key",
            "position",
        )
    )


def _find_first_occurrences(occurrences_df: DataFrame) -> DataFrame:
    """Return each hash's `documents` count and `first` occurrence. Each range partition emits one row per hash."""
    sorted_df = occurrences_df.repartitionByRange(
        *_HASH_COLUMNS, "doc_key"
    ).sortWithinPartitions(*_HASH_COLUMNS, "doc_key", "position")
    occurrence_rank = row_number().over(
        Window.partitionBy(*_HASH_COLUMNS, "doc_key").orderBy("position")
    )
    return (
        sorted_df.withColumn("is_first", occurrence_rank == 1)
        .groupBy(*_HASH_COLUMNS)
        .agg(
            count_if("is_first").alias("documents"),
            F.min(struct("doc_key", "position")).alias("first"),
        )
    )


def _encode_bitmaps(dropped_df: DataFrame) -> DataFrame:
    words_df = dropped_df.groupBy(
        "doc_key", expr(f"int(position div {_WORD_BITS}) AS word")
    ).agg(expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS})) AS bits"))
    word_arrays_df = words_df.groupBy("doc_key").agg(
        sort_array(collect_list(struct("word", "bits"))).alias("words")
    )

    def encode_run(entry: Column, index: Column) -> Column:
        previous_word = coalesce(get("words", index - 1)["word"], lit(-1))
        return struct(
            (entry["word"] - previous_word - 1).alias("full_words"),
            entry["bits"].alias("bits"),
        )

    return word_arrays_df.select(
        "doc_key", transform("words", encode_run).alias("keep_bitmap")
    )


def filter_lines_by_bitmap(lines: Column, bitmap: Column) -> Column:
    """Filter `lines` by a keep bitmap. A null bitmap keeps every line."""
    all_ones = lit(-1).cast("long")
    words = flatten(
        transform(
            bitmap,
            lambda run: array_append(array_repeat(all_ones, run.full_words), run.bits),
        )
    )

    def is_kept(decoded_words: Column, position: Column) -> Column:
        word = coalesce(
            get(decoded_words, (position / _WORD_BITS).cast("int")), all_ones
        )
        return getbit(word, position % _WORD_BITS) == 1

    return bind_once(
        words,
        lambda decoded_words: F.filter(
            lines, lambda _, position: is_kept(decoded_words, position)
        ),
    )


def _join_bitmaps(keyed_df: DataFrame, bitmaps: Snapshot) -> DataFrame:
    """Left-join each row to its bitmap. If that needs a shuffle, a Bloom filter lets unaffected texts bypass it."""
    if bitmaps.is_small:
        return keyed_df.join(bitmaps.for_join(), "doc_key", "left")
    bloom_filter = BloomFilter(bitmaps, "doc_key")
    joined_df = bloom_filter.passing(keyed_df).join(bitmaps.frame, "doc_key", "left")
    return joined_df.unionByName(
        bloom_filter.failing(keyed_df), allowMissingColumns=True
    )


def apply_bitmaps(
    documents: DataFrame, bitmaps: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, the filtered `text`, `n_lines`, `n_dropped` and the `passthrough_columns` for each row.

    A null or empty text counts as one empty line and is returned unchanged.
    """
    keyed_df = documents.select(
        doc_key().alias("doc_key"),
        "text",
        struct("doc_id", *passthrough_columns).alias("own"),
    )
    lines_df = _join_bitmaps(keyed_df, table_snapshot(bitmaps)).withColumn(
        "lines", split(text_or_empty(), "\n")
    )
    return lines_df.withColumn(
        "kept", filter_lines_by_bitmap(col("lines"), col("keep_bitmap"))
    ).select(
        "own.doc_id",
        when(col("text").isNotNull(), array_join("kept", "\n")).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept")).cast("long").alias("n_dropped"),
        *(col("own")[name].alias(name) for name in passthrough_columns),
    )
