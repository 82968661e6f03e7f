"""Substring deduplication by compacting the De Bruijn graph of the corpus.

Each k-word sequence is an edge from the node of its first k - 1 words to the node of its last k - 1,
and each document is a walk. A *junction* is a node that is visited more than once and where walks
merge, diverge, start or end. The graph does not branch between junctions, so a repeated edge leaving
a junction starts a path whose edges are all repeated. Joining each such edge to the next junction on
the same walk compacts the path into one span, using a fixed number of joins regardless of its length.
The spans are then verified against the source text.

Nodes are counted with partial aggregation and looked up in materialised tables, so even a passage that
occurs in a third of all documents does not skew a single task. These tables grow with the corpus, so
none of them is broadcast.
"""

from __future__ import annotations

import hashlib
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    monotonically_increasing_id,
    row_number,
    struct,
)

from castweave.llm.batches import (
    flatten_struct_lists,
    map_slices,
    offsets,
    expand_ranges,
    find_run_starts,
    to_utf8_bytes,
)
from castweave.llm.corpus import (
    DOC_KEY,
    materialize_and_clean_up,
    heavy_step,
    select_keyed_texts,
)
from castweave.llm.words import RollingHash, WordBatch
from castweave.plans.snapshots import table_snapshot

# Marks the missing neighbour before a text's first word and after its last.
_NO_WORD_SENTINEL = np.iinfo(np.int64).min


def remove_repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove repeated passages, returning `doc_id`, `n_words`, `n_removed` and the remaining `text` for each row.

    A word is removed if it is part of a `window`-word sequence that also occurs elsewhere in the input,
    including in the same document. All occurrences are removed, and the remaining words are joined by
    single spaces. Texts shorter than `window` keep all their words, and null or blank texts become empty.
    Rows with the same id and text are treated as one document, not as repeats of each other.
    """
    spans = materialize_and_clean_up(
        lambda: _collect_spans_by_document(find_repeated_spans(documents, window))
    ).frame
    texts_with_spans = select_keyed_texts(documents).join(spans, "doc_key", "left")
    return map_slices(
        texts_with_spans,
        _remove_spans,
        "doc_id long, n_words long, n_removed long, text string",
    )


def find_repeated_spans(documents: DataFrame, window: int = 50) -> DataFrame:
    """Return `digest`, `doc_key`, `start` and `end` for each occurrence of a repeated non-branching path.

    `start` and `end` are word offsets, and `end` is exclusive.
    """
    if window < 2:
        raise ValueError("an edge needs a window of at least two words")
    texts = select_keyed_texts(documents)
    node_words = window - 1
    candidate_docs = texts.join(
        materialize_and_clean_up(_find_branching_segments, texts, node_words).frame,
        "doc_key",
    )
    # Use a numeric surrogate key: it is smaller than `doc_key`, and every step of a walk produces a row.
    walks = heavy_step(
        candidate_docs.dropDuplicates(["doc_key"]).withColumn(
            "walk", monotonically_increasing_id()
        )
    ).frame
    texts_with_spans = walks.drop("spans").join(
        materialize_and_clean_up(_compacted, walks, node_words).frame, "walk"
    )
    span_digests = heavy_step(
        map_slices(
            texts_with_spans,
            _compute_span_digests,
            f"digest binary, {DOC_KEY}, start int, end int",
        )
    ).frame
    singleton_digests = table_snapshot(
        span_digests.groupBy("digest").count().filter("count = 1")
    )
    return span_digests.join(singleton_digests.for_join(), "digest", "anti")


def _collect_spans_by_document(spans: DataFrame, key: str = "doc_key") -> DataFrame:
    return spans.groupBy(key).agg(collect_set(struct("start", "end")).alias("spans"))


def _find_branch_points(
    visits: DataFrame, key_col: str, context_cols: list[str]
) -> DataFrame:
    """Return the `key_col` values with multiple visits that differ in any of `context_cols` or include a text boundary."""
    branch_conditions = [
        (F.min(col_name) != F.max(col_name)) | (F.min(col_name) == _NO_WORD_SENTINEL)
        for col_name in context_cols
    ]
    branch_flags = visits.groupBy(key_col).agg(
        ((count("*") > 1) & reduce(or_, branch_conditions)).alias("branches")
    )
    return heavy_step(branch_flags.filter("branches").select(key_col)).frame


def _find_branching_segments(texts: DataFrame, node_words: int) -> DataFrame:
    """Return each `doc_key` that may visit a junction, with the `spans` of the candidate positions.

    Equal nodes have equal minimisers. If all segments with a given minimiser contain the same words and
    have the same neighbouring words, no walk branches there and their nodes need not be counted. This
    prefilter avoids most of the shuffle, for both unique and duplicated text, with no false negatives.
    """
    schema = f"minimiser long, wording long, {DOC_KEY}, start int, end int"
    segments = table_snapshot(
        map_slices(texts, partial(_split_by_minimiser, node_words=node_words), schema)
    ).frame
    return _collect_spans_by_document(
        segments.join(
            _find_branch_points(segments, "minimiser", ["wording"]), "minimiser", "semi"
        )
    )


def _compacted(walks: DataFrame, node_words: int) -> DataFrame:
    """Return the `spans` of the repeated paths in each `walk`. Edges are keyed by source node and next word."""
    schema = "node long, walk long, position int, word_in long, word_out long"
    visits = map_slices(
        walks, partial(_extract_node_visits, node_words=node_words), schema
    )
    junctions = _find_branch_points(visits, "node", ["word_in", "word_out"])
    visit_number = row_number().over(Window.partitionBy("walk").orderBy("position"))
    junction_visits = heavy_step(
        visits.drop("word_in")
        .join(junctions, "node", "semi")
        .withColumn("turn", visit_number)
    ).frame

    edges = junction_visits.groupBy("node", "word_out").agg(
        count("*").alias("uses"), F.min("walk"), F.min("turn")
    )
    singleton_edges = (
        edges.filter("uses = 1").select("min(walk)", "min(turn)").toDF("walk", "turn")
    )
    path_starts = junction_visits.selectExpr("walk", "turn", "position AS start").join(
        singleton_edges, ["walk", "turn"], "anti"
    )
    path_ends = junction_visits.selectExpr(
        "walk", "turn - 1 AS turn", f"position + {node_words} AS end"
    )
    return _collect_spans_by_document(
        path_starts.join(path_ends, ["walk", "turn"]), "walk"
    )


def _split_by_minimiser(batch: pa.RecordBatch, node_words: int) -> dict:
    """Split each walk into segments wherever the minimiser (the lowest-hash n-gram within a node) changes."""
    words = WordBatch(to_utf8_bytes(batch["text"]))
    rolling_hash = RollingHash(words.hashes)
    ngram_size = max(node_words // 3, 1)
    ngram_hashes = rolling_hash.windows(ngram_size)
    rows, nodes = expand_ranges(
        words.bounds[:-1], np.maximum(words.counts - node_words + 1, 0)
    )
    minimiser_positions = _sliding_argmin(ngram_hashes, node_words - ngram_size + 1)[
        nodes
    ]
    run_starts = find_run_starts(minimiser_positions)
    rows, starts = rows[run_starts], nodes[run_starts]
    ends = starts + np.diff(run_starts, append=len(minimiser_positions))
    text_starts = words.bounds[rows]
    is_interior = (starts > text_starts) & (ends + node_words <= words.bounds[rows + 1])
    context_hashes = np.full(len(rows), _NO_WORD_SENTINEL)
    context_hashes[is_interior] = rolling_hash.between(
        starts[is_interior] - 1, ends[is_interior] + node_words
    ).view(np.int64)
    return {
        "minimiser": ngram_hashes[minimiser_positions[run_starts]].view(np.int64),
        "wording": context_hashes,
        "doc_key": batch["doc_key"].take(rows),
        "start": (starts - text_starts).astype(np.int32),
        "end": (ends - text_starts).astype(np.int32),
    }


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `width` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & index_mask).astype(np.int64)


def _extract_node_visits(batch: pa.RecordBatch, node_words: int) -> dict:
    words = WordBatch(to_utf8_bytes(batch["text"]))
    span_rows, starts, ends = flatten_struct_lists(batch["spans"], "start", "end")
    span_indices, positions = expand_ranges(starts, ends - starts)
    rows = span_rows[span_indices]
    word_indices = words.bounds[rows] + positions
    hashes = np.append(words.hashes.view(np.int64), _NO_WORD_SENTINEL)
    return {
        "node": RollingHash(words.hashes)
        .windows(node_words)[word_indices]
        .view(np.int64),
        "walk": batch["walk"].take(rows),
        "position": positions.astype(np.int32),
        "word_in": np.where(positions > 0, hashes[word_indices - 1], _NO_WORD_SENTINEL),
        "word_out": np.where(
            positions + node_words < words.counts[rows],
            hashes[word_indices + node_words],
            _NO_WORD_SENTINEL,
        ),
    }


def _compute_span_digests(batch: pa.RecordBatch) -> dict:
    """Hash each span's source words with SHA-256, so that graph hash collisions cannot cause false matches."""
    words = WordBatch(to_utf8_bytes(batch["text"]))
    joined_text = memoryview(
        words.joined(np.arange(len(words)), np.array([0, len(words)]))[0].as_py()
    )
    byte_offsets = offsets(words.ends - words.starts + 1)
    rows, starts, ends = flatten_struct_lists(batch["spans"], "start", "end")
    byte_ranges = zip(
        byte_offsets[words.bounds[rows] + starts].tolist(),
        byte_offsets[words.bounds[rows] + ends].tolist(),
    )
    digests = [
        hashlib.sha256(joined_text[byte_start : byte_end - 1]).digest()[:16]
        for byte_start, byte_end in byte_ranges
    ]
    doc_keys = batch["doc_key"].take(rows)
    return {
        "digest": pa.array(digests, pa.binary()),
        "doc_key": doc_keys,
        "start": starts,
        "end": ends,
    }


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = WordBatch(to_utf8_bytes(batch["text"]))
    rows, starts, ends = flatten_struct_lists(batch["spans"], "start", "end")
    start_counts, end_counts = (
        np.bincount(words.bounds[rows] + positions, minlength=len(words) + 1)
        for positions in (starts, ends)
    )
    kept_indices = np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)
    bounds = np.searchsorted(kept_indices, words.bounds)
    return {
        "doc_id": batch["doc_key"].field("doc_id"),
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(bounds),
        "text": words.joined(kept_indices, bounds).cast(pa.binary()).view(pa.string()),
    }
