"""Detect benchmark contamination in a corpus with greedy string tiling, even when passages are reordered.

A *seed* is an n-gram of `min_match` words, the minimum tile length. Documents and benchmark items
are joined on their seeds, and a pair is tiled only if its shared seeds cover enough of the item to
reach a threshold. The benchmark can be any size: only a bounded Bloom filter of its seeds is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    count,
    expr,
    lit,
    make_valid_utf8,
    struct,
)

from castweave.llm.batches import (
    from_arrow_hash_lists,
    to_arrow_hash_lists,
    map_batches,
    map_slices,
    expand_ranges,
    to_utf8_bytes,
)
from castweave.llm.corpus import DOC_KEY, doc_key, text_or_empty
from castweave.llm.expressions import count_covered_positions
from castweave.llm.tiling import greedy_string_tiling
from castweave.llm.words import ALPHANUMERIC_TABLE, RollingHash, WordBatch
from castweave.plans.settings import get_shuffle_partitions
from castweave.plans.snapshots import Snapshot, table_snapshot

# Non-ASCII punctuation and spaces from the Latin-1, General Punctuation and CJK punctuation blocks.
_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# Seeds that occur in the benchmark more often than this are treated as template text.
_TEMPLATE_MIN_COUNT = 8

# Maximum Bloom filter size in 64-bit words (8 MB). A saturated filter only sends more false positives to the join.
_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)

_TILES_TYPE = "array<struct<item_start: int, doc_start: int, length: int>>"
_ARROW_TILES_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("item_start", "doc_start", "length")])
)


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for treating a benchmark item as leaked.

    An item has leaked if tiles of at least `min_match` words cover at least `percent` of it, or if
    any single tile has at least `long_match` words.
    """

    min_match: int = 4
    percent: int = 60
    long_match: int = 13

    def reached(
        self, covered_words: Column, longest_tile: Column, item_words: Column
    ) -> Column:
        return (100 * covered_words >= self.percent * item_words) | (
            longest_tile >= self.long_match
        )

    def within_reach(self, seed_positions: Column, item_words: Column) -> Column:
        """Return whether seeds at these item positions could cover enough words to reach a threshold."""
        covered_words = count_covered_positions(seed_positions, self.min_match)
        return self.reached(covered_words, covered_words, item_words)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, `item_id` and `coverage` for each input row.

    `n_items` counts the leaked items. `item_id` and `coverage` describe the one with the highest
    coverage, with ties broken by smallest id. Clean rows have a null `item_id` and zero coverage.
    """
    top_item_id = F.min(struct(-col("coverage"), "item_id"))["item_id"].alias("item_id")
    leaks_by_doc = find_leaks(documents, benchmark, overlap).groupBy("doc_key")
    leak_stats = table_snapshot(
        leaks_by_doc.agg(
            count("*").alias("n_items"),
            top_item_id,
            F.max("coverage").alias("coverage"),
        )
    )
    return (
        documents.select("doc_id", doc_key().alias("doc_key"))
        .join(leak_stats.for_join(), "doc_key", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "item_id",
            "coalesce(coverage, 0) AS coverage",
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Drop rows that contain a leaked benchmark item, preserving all columns."""
    contaminated_keys = table_snapshot(
        find_leaks(documents, benchmark, overlap).select("doc_key").distinct()
    ).for_join()
    return documents.join(
        contaminated_keys, doc_key() == contaminated_keys["doc_key"], "anti"
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return `doc_key`, `item_id`, `coverage` and `tiles` (measured in words) for each document and leaked item.

    `benchmark` must have `item_id` and `text` columns. Words are lowercased runs of letters and
    digits. Documents and items with fewer than `min_match` words, including null texts, never match.
    Both inputs are deduplicated by id and text.
    """
    item_rows = _select_valid_utf8_texts(
        benchmark.selectExpr("item_id AS doc_id", "text")
    ).distinct()
    items = map_slices(
        item_rows,
        partial(_extract_seeds, overlap=overlap),
        f"{DOC_KEY}, words array<long>, seeds array<long>",
    )
    items = table_snapshot(items.toDF("item_key", "item", "seeds"))
    seeds = table_snapshot(
        items.frame.selectExpr(
            "item_key",
            "size(item) AS item_words",
            "posexplode(seeds) AS (position, seed)",
        )
    )
    candidate_docs = _prefilter_documents(
        _select_valid_utf8_texts(documents), seeds, overlap
    )
    pairs = (
        table_snapshot(_generate_candidate_pairs(candidate_docs, seeds.frame, overlap))
        .frame.join(items.for_join().drop("seeds"), "item_key")
        .repartition(get_shuffle_partitions(documents.sparkSession), "doc_key")
        .join(candidate_docs.drop("seeds"), "doc_key")
    )
    schema = f"{DOC_KEY}, item_id long, item_words int, tiles {_TILES_TYPE}"
    tiled = map_batches(
        pairs, partial(_compute_tiles, min_match=overlap.min_match), schema
    )
    covered_words = aggregate("tiles.length", lit(0), lambda acc, length: acc + length)
    leaks = tiled.filter(
        overlap.reached(covered_words, array_max("tiles.length"), col("item_words"))
    )
    return leaks.select(
        "doc_key",
        "item_id",
        (covered_words / col("item_words")).alias("coverage"),
        "tiles",
    )


def _select_valid_utf8_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        doc_key().alias("doc_key"), make_valid_utf8(text_or_empty()).alias("text")
    )


def _extract_seeds(
    batch: pa.RecordBatch,
    overlap: OverlapThresholds,
    seed_filter: np.ndarray | None = None,
) -> dict:
    """Return hashed `words` and `seeds` for texts that have a seed left after the optional `seed_filter`."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(batch["text"]), _PUNCTUATION, " "
    )
    words = WordBatch(to_utf8_bytes(normalized), ALPHANUMERIC_TABLE)
    rows, starts = expand_ranges(
        words.bounds[:-1], np.maximum(words.counts - overlap.min_match + 1, 0)
    )
    seeds = RollingHash(words.hashes).windows(overlap.min_match)[starts]
    if seed_filter is not None:
        hits = _probe_bloom_filter(seeds, seed_filter)
        rows, seeds = rows[hits], seeds[hits]
    rows_with_seeds, seed_offsets = np.unique(rows, return_index=True)
    return {
        "doc_key": batch["doc_key"].take(rows_with_seeds),
        "words": to_arrow_hash_lists(
            [
                words.hashes[words.bounds[row] : words.bounds[row + 1]]
                for row in rows_with_seeds
            ]
        ),
        "seeds": to_arrow_hash_lists(
            [seeds[start:end] for start, end in pairwise([*seed_offsets, len(seeds)])]
        ),
    }


def _build_bloom_filter(seeds: Snapshot) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets four bits of a single 64-bit word."""
    size = min(1 << (4 * seeds.rows).bit_length(), _BLOOM_FILTER_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    word_masks = (
        seeds.frame.groupBy(expr(f"seed & {size - 1} AS word"))
        .agg(expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return words.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, seed_filter: np.ndarray) -> np.ndarray:
    words = seed_filter[seeds.view(np.int64) & (len(seed_filter) - 1)]
    hits = np.flatnonzero(words)
    for shift in _BLOOM_FILTER_SHIFTS:
        bit = (seeds[hits] >> np.uint64(shift)) & np.uint64(63)
        hits = hits[(words[hits] >> bit) & np.uint64(1) == 1]
    return hits


def _prefilter_documents(
    texts: DataFrame, seeds: Snapshot, overlap: OverlapThresholds
) -> DataFrame:
    """Return documents that may share a seed with the benchmark. The rest are never shuffled or materialized."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(seeds)
    )
    candidate_docs = map_slices(
        texts,
        lambda batch: _extract_seeds(batch, overlap, broadcast_filter.value),
        f"{DOC_KEY}, words array<long>, seeds array<long>",
    )
    return table_snapshot(candidate_docs.dropDuplicates(["doc_key"])).frame


def _generate_candidate_pairs(
    candidate_docs: DataFrame, seeds: DataFrame, overlap: OverlapThresholds
) -> DataFrame:
    """Return the (`doc_key`, `item_key`) pairs that could reach an overlap threshold.

    Joining on template seeds would pair every item that uses a template with every document that
    contains it. If an item's template seeds cannot reach a threshold on their own, they are excluded
    from the join and assumed to match in all of that item's pairs.
    """
    frequent_seeds = table_snapshot(
        seeds.groupBy("seed")
        .count()
        .filter(col("count") > _TEMPLATE_MIN_COUNT)
        .drop("count")
    )
    template_seeds = seeds.join(frequent_seeds.for_join(), "seed", "semi").groupBy(
        "item_key", "item_words"
    )
    assumed_matches = template_seeds.agg(collect_list("position").alias("granted"))
    below_threshold = ~overlap.within_reach(col("granted"), col("item_words"))
    assumed_matches = table_snapshot(
        assumed_matches.filter(below_threshold).drop("item_words")
    )
    excluded_positions = assumed_matches.frame.selectExpr(
        "item_key", "explode(granted) AS position"
    )
    join_seeds = table_snapshot(
        seeds.join(excluded_positions, ["item_key", "position"], "anti")
    )

    matches = candidate_docs.selectExpr(
        "doc_key", "explode(array_distinct(seeds)) AS seed"
    ).join(join_seeds.for_join(), "seed")
    pairs = matches.groupBy("doc_key", "item_key", "item_words").agg(
        collect_list("position").alias("positions")
    )
    positions = expr("concat(positions, coalesce(granted, array()))")
    pairs = pairs.join(assumed_matches.for_join(), "item_key", "left")
    candidate_pairs = pairs.filter(overlap.within_reach(positions, col("item_words")))
    return candidate_pairs.select("doc_key", "item_key")


def _compute_tiles(batch: pa.RecordBatch, min_match: int) -> dict:
    pairs = zip(
        from_arrow_hash_lists(batch["item"]), from_arrow_hash_lists(batch["words"])
    )
    return {
        "doc_key": batch["doc_key"],
        "item_id": batch["item_key"].field("doc_id"),
        "item_words": batch["item"].value_lengths(),
        "tiles": pa.array(
            [greedy_string_tiling(item, words, min_match) for item, words in pairs],
            _ARROW_TILES_TYPE,
        ),
    }
