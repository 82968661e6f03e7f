"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

1. Split the sketches into segments per size band. A text with more unique segments than allowed
   differences cannot match, which prunes most texts. The texts themselves are not shuffled.
2. Deduplicate identical shingle sets, regardless of the number of copies.
3. Apply prefix filtering: by the pigeonhole principle, similar sets share one of their rarest
   `differences + 1` segments. Using the rarest keeps boilerplate from pairing unrelated texts.
4. Group the sets that share such a segment by their smallest id (the pivot), then compare them
   within each group, first by Hamming distance and then exactly (see `neighbourhoods`).
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    size,
    struct,
)

from castweave.llm.batches import (
    from_arrow_hash_lists,
    to_arrow_hash_lists,
    map_batches,
    map_slices,
    find_run_starts,
    slice_by_bytes,
    to_utf8_bytes,
)
from castweave.llm.corpus import (
    DOC_KEY,
    materialize_and_clean_up,
    doc_key,
    heavy_step,
    select_keyed_texts,
)
from castweave.llm.memory import release_memory_after_group
from castweave.llm.neighbourhoods import SETS_PER_BLOCK, CandidateIndex
from castweave.llm.parity_sketch import SimilarityConfig
from castweave.llm.words import RollingHash, WordBatch
from castweave.operators.components import label_connected_components
from castweave.plans.filters import BloomFilter
from castweave.plans.settings import get_shuffle_partitions
from castweave.plans.snapshots import table_snapshot

# Segments per allowed difference. Coarse segments are cheap enough for every text; fine ones tolerate more boilerplate.
_COARSE, _FINE = 1.25, 2.5

_SKETCH_SCHEMA = "id long, band int, differences long, segments array<long>"

# Bytes of source text per batch when bucketing segments, and per bucket when comparing them.
BUCKET_TEXT_BYTES = 8 << 20

# `holder` identifies a segment's owner, a (text, band) pair. It needs `lacking` more shared segments to be a candidate.
_POSTING_COLUMNS = {"segment": "int", "holder": "long"}
_REQUIREMENT_COLUMNS = {"needy_holder": "long", "text_hash": "long", "lacking": "long"}

# Sentinel owner id for a segment that is already shared within one batch.
_MULTIPLE_OWNERS = 0


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `doc_key` and `is_first` for each input row.

    Texts are tokenized on whitespace, with A-Z lower-cased. A text shorter than one shingle counts
    as a single shingle, null or blank texts match nothing, and the threshold is inclusive.
    `component_id` is the smallest `doc_id` in the connected component (null only if all are null),
    and `is_first` flags that document. Repeated rows are treated as duplicates of each other.

    `count_links` adds `n_links`, the number of other rows that each row matches. Unlike clustering
    alone, this requires comparing every pair of distinct texts in a near-duplicate cluster.
    """
    shingled_df = materialize_and_clean_up(
        _shingle_texts, select_keyed_texts(documents), similarity
    ).frame
    distinct_df = (
        shingled_df.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            _first_by_key("doc_key"),
            max_by("shingles", size("shingles")).alias("shingles"),
        )
    )
    sets = heavy_step(distinct_df.withColumn("id", monotonically_increasing_id())).frame
    candidates_df = sets.filter("size(shingles) > 0")
    vertices_df = sets.drop("shingles")
    candidate_index = CandidateIndex(
        candidates_df,
        materialize_and_clean_up(
            _select_blocking_keys, candidates_df, similarity
        ).frame,
        similarity,
        block_sets,
    )
    labelled_df = (
        _label_linked_sets(vertices_df, candidate_index.all_links())
        if count_links
        else candidate_index.components(vertices_df)
    )

    representatives = table_snapshot(
        labelled_df.groupBy("component").agg(_first_by_key("first"))
    )
    clusters_df = labelled_df.drop("first").join(
        representatives.for_join(), "component"
    )
    representative_key = coalesce("first", "doc_key")
    return shingled_df.join(clusters_df, "digest", "left").select(
        "doc_key.doc_id",
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        "doc_key",
        (representative_key == col("doc_key")).alias("is_first"),
        *(
            [expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links")]
            if count_links
            else []
        ),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest `doc_id` in each cluster. Blank texts form their own clusters.

    Additional columns may have any name and type. Ties between rows with the same id and text go
    to the row whose other columns sort first when cast to a string.
    """
    key_counts_df = (
        cluster_near_duplicates(documents, similarity)
        .groupBy("doc_key", "is_first")
        .count()
    )
    duplicate_keys = heavy_step(key_counts_df.filter("count > 1 OR NOT is_first"))
    duplicate_filter = BloomFilter(duplicate_keys, "doc_key")
    keyed_df = documents.select(doc_key().alias("doc_key"), struct("*").alias("row"))
    representatives_df = duplicate_filter.passing(keyed_df).join(
        duplicate_keys.for_join().filter("NOT is_first"), "doc_key", "anti"
    )
    min_row = min_by("row", col("row").dropFields("text").cast("string")).alias("row")
    return (
        duplicate_filter.failing(keyed_df)
        .unionByName(representatives_df.groupBy("doc_key").agg(min_row))
        .select("row.*")
    )


def _label_linked_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    link_counts_df = links.groupBy("id").agg(F.sum("links").alias("links"))
    return table_snapshot(
        label_connected_components(sets, links).join(link_counts_df, "id", "left")
    ).frame


def _first_by_key(key: str) -> Column:
    return min_by(key, struct(col(key)["doc_id"].isNull(), key)).alias("first")


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordBatch([text.lower() for text in to_utf8_bytes(texts)])
    shingles = RollingHash(words.hashes).windows(shingle_words)

    def get_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start < shingle_words:
            return RollingHash(words.hashes[start:end]).windows(max(end - start, 1))
        sorted_hashes = np.sort(shingles[start : end - shingle_words + 1])
        return sorted_hashes[find_run_starts(sorted_hashes)]

    return [
        get_shingle_set(start, end) for start, end in pairwise(words.bounds.tolist())
    ]


def _compute_sketches(
    ids: pa.Array,
    sets: list[np.ndarray],
    similarity: SimilarityConfig,
    granularity: float,
) -> dict:
    """Return one row per (set, band) pair, with its segment keys."""
    row_band_pairs = [
        (row, band)
        for row, shingles in enumerate(sets)
        for band in similarity.bands(len(shingles))
    ]
    return {
        "id": ids.take(pa.array([row for row, _ in row_band_pairs], pa.int64())),
        "band": pa.array([band for _, band in row_band_pairs], pa.int32()),
        "differences": pa.array(
            [
                similarity.differences(len(sets[row]), band)
                for row, band in row_band_pairs
            ],
            pa.int64(),
        ),
        "segments": to_arrow_hash_lists(
            [
                similarity.segment_keys(sets[row], band, granularity)
                for row, band in row_band_pairs
            ]
        ),
    }


def _shingle_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `doc_key`, `n_shingles` and a `digest` of the shingle set for each row.

    If a set may match another text, `shingles` is populated on at least one of its rows.
    """

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        may_link = batch["may_link"].to_pylist()
        row_by_digest = {digest: row for row, digest in enumerate(digests)}
        candidate_rows = {row for row in row_by_digest.values() if may_link[row]}
        return {
            "doc_key": batch["doc_key"],
            "n_shingles": pa.array([len(shingles) for shingles in sets], pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "shingles": to_arrow_hash_lists(
                [
                    shingles if row in candidate_rows else shingles[:0]
                    for row, shingles in enumerate(sets)
                ]
            ),
        }

    schema = "holder long, shared long, text_hash long, lacking long"
    counts_df = (
        _build_segment_buckets(texts, similarity)
        .groupBy("bucket")
        .applyInArrow(release_memory_after_group(_count_shared_segments), schema)
    )
    has_enough = expr("coalesce(sum(shared), 0) >= max(lacking) AS has_enough")
    owners_df = counts_df.groupBy("holder").agg(
        F.max("text_hash").alias("text_hash"), has_enough
    )
    candidate_filter = BloomFilter(
        heavy_step(owners_df.filter("has_enough").select("text_hash")), "text_hash"
    )
    flagged_df = candidate_filter.marked(
        texts.withColumn("text_hash", col("doc_key.text_hash")), "may_link"
    )
    return map_slices(
        flagged_df,
        shingle_batch,
        f"{DOC_KEY}, n_shingles long, digest binary, shingles array<long>",
    )


def _build_segment_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return coarse segment postings and each owner's remaining required overlap, as arrays per `bucket`.

    The bucket count grows with the corpus, so bucket size stays constant. Each batch pre-aggregates
    its locally shared segments and emits each segment once, so boilerplate causes no skew. The high
    half of a key selects the bucket and only the low half is shuffled: collisions cause no false negatives.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        text_bytes // BUCKET_TEXT_BYTES, 2 * get_shuffle_partitions(texts.sparkSession)
    )

    def sketch_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        sketches = _compute_sketches(
            batch["doc_key"].field("text_hash"), sets, similarity, _COARSE
        )
        segments = sketches.pop("segments")
        return tuple(
            column.to_numpy()
            for column in (
                *sketches.values(),
                segments.value_lengths(),
                segments.values,
            )
        )

    def bucket_segments(batch: pa.RecordBatch) -> dict:
        chunks = (sketch_batch(batch[rows]) for rows in slice_by_bytes(batch["text"]))
        text_hashes, bands, differences, sizes, segments = map(
            np.concatenate, zip(*chunks)
        )
        owner_ids = text_hashes + bands
        sketch_indices = np.repeat(np.arange(len(sizes)), sizes)
        is_shared, distinct_indices = _find_shared_segments(
            segments, owner_ids[sketch_indices]
        )
        remaining_overlap = np.maximum(sizes - differences, 1) - np.bincount(
            sketch_indices[is_shared], minlength=len(sizes)
        )
        postings = segments[distinct_indices].astype(np.int32), np.where(
            is_shared[distinct_indices],
            _MULTIPLE_OWNERS,
            owner_ids[sketch_indices[distinct_indices]],
        )
        segment_buckets = (segments[distinct_indices] >> 32) % num_buckets
        owner_buckets = owner_ids % num_buckets
        buckets = np.union1d(segment_buckets, owner_buckets)
        return {
            "bucket": buckets,
            **dict(
                zip(
                    _POSTING_COLUMNS,
                    _group_by_bucket(buckets, segment_buckets, *postings),
                )
            ),
            **dict(
                zip(
                    _REQUIREMENT_COLUMNS,
                    _group_by_bucket(
                        buckets,
                        owner_buckets,
                        owner_ids,
                        text_hashes,
                        remaining_overlap,
                    ),
                )
            ),
        }

    schema = ", ".join(
        [
            "bucket long",
            *(
                f"{name} array<{data_type}>"
                for name, data_type in (_POSTING_COLUMNS | _REQUIREMENT_COLUMNS).items()
            ),
        ]
    )
    return map_slices(texts, bucket_segments, schema, BUCKET_TEXT_BYTES)


def _group_by_bucket(
    buckets: np.ndarray, row_buckets: np.ndarray, *columns: np.ndarray
) -> list[pa.ListArray]:
    """Group each column's values by `row_buckets`, returning one list per entry of the sorted `buckets`."""
    order = np.argsort(row_buckets)
    bounds = np.append(np.searchsorted(row_buckets[order], buckets), len(order))
    return [pa.ListArray.from_arrays(bounds, values[order]) for values in columns]


def _find_shared_segments(
    segments: np.ndarray, owner_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the postings whose segment has multiple owners, and one posting index per distinct segment."""
    order = np.argsort(segments)
    starts = find_run_starts(segments[order])
    ordered_owners = owner_ids[order]
    has_multiple_owners = np.minimum.reduceat(
        ordered_owners, starts
    ) != np.maximum.reduceat(ordered_owners, starts)
    is_shared = np.empty(len(order), bool)
    is_shared[order] = np.repeat(
        has_multiple_owners, np.diff(starts, append=len(order))
    )
    return is_shared, order[starts]


def _count_shared_segments(bucket: pa.Table) -> pa.Table:
    """Return per-owner `shared` counts and requirement rows. Duplicates may be counted twice, which loses no matches."""
    segments, owner_ids, *requirements = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in _POSTING_COLUMNS | _REQUIREMENT_COLUMNS
    )
    matched_owners, counts = np.unique(
        owner_ids[_find_shared_segments(segments, owner_ids)[0]], return_counts=True
    )
    tables = pa.table({"holder": matched_owners, "shared": counts}), pa.table(
        requirements, names=["holder", "text_hash", "lacking"]
    )
    return pa.concat_tables(tables, promote_options="default")


def _select_blocking_keys(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the blocking keys (`pivots`) of each set `id`. Any two matching sets share at least one."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        return _compute_sketches(
            batch["id"], from_arrow_hash_lists(batch["shingles"]), similarity, _FINE
        )

    sketches_df = table_snapshot(
        map_batches(sets.select("id", "shingles"), sketch_batch, _SKETCH_SCHEMA)
    ).frame
    suffix_length_expr = "size(segments) - differences - 1 AS spare"
    segments = sketches_df.selectExpr(
        "id", "band", suffix_length_expr, "explode(segments) AS segment"
    )
    shared_segments = heavy_step(
        segments.groupBy("segment").count().filter("count > 1")
    )
    frequency_rank = row_number().over(
        Window.partitionBy("id", "band").orderBy(desc("count"), "segment")
    )
    ranked_df = segments.join(shared_segments.for_join(), "segment").withColumn(
        "commonness", frequency_rank
    )
    prefix_df = heavy_step(
        ranked_df.filter("commonness > spare").select("segment", "id")
    ).frame

    segment_pivots_df = (
        prefix_df.groupBy("segment")
        .agg(F.min("id").alias("pivot"), count("*").alias("sets"))
        .filter("sets > 1")
    )
    set_pivots_df = prefix_df.join(
        table_snapshot(segment_pivots_df.drop("sets")).for_join(), "segment"
    )
    return set_pivots_df.groupBy("id").agg(collect_set("pivot").alias("pivots"))
