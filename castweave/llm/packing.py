"""Pack tokenised documents into training sequences using best-fit decreasing bin packing.

The result matches a single best-fit pass over the whole corpus rather than one pass per partition.
Pieces (document chunks) of equal length are interchangeable, so the pass only needs a length histogram
of at most `capacity` entries. Spark then ranks the pieces within each length and looks up placements by rank.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from castweave.llm.batches import offsets, expand_ranges, slice_by_bytes, to_utf8_bytes
from castweave.llm.best_fit import best_fit_decreasing
from castweave.llm.corpus import text_or_empty
from castweave.llm.memory import release_memory_after_task
from castweave.llm.tokenising import Encoder
from castweave.plans.skew import with_exclusive_running_total
from castweave.plans.snapshots import table_snapshot

_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)


def tokenise_and_chunk(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Only documents longer than `capacity` are split, and their first piece holds the remainder.
    Returns one row per piece: `doc_id`, the zero-based `piece` index, `start` and `length` in tokens,
    the token `ids`, and `ids_crc32`, their checksum as little-endian 32-bit integers.

    Null or empty text yields only the end token, and duplicate rows yield duplicate pieces.
    The tokenizer's JSON file only needs to exist on the driver.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has a single core, so tokenizer threads would only contend with each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                ids, bounds = encoder.encode(to_utf8_bytes(batch["text"][rows]))
                yield _build_pieces_batch(
                    batch["doc_id"][rows],
                    np.insert(ids, bounds[1:], end_id),
                    np.diff(bounds) + 1,
                    capacity,
                )

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(release_memory_after_task(tokenise_batches), _PIECES_SCHEMA)


def _build_pieces_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    rows, piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = doc_lengths[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
    starts = np.maximum(ends - capacity, 0)
    bounds = offsets(ends - starts)
    checksums = [
        zlib.crc32(piece) for piece in np.split(ids.astype("<u4"), bounds[1:-1])
    ]
    columns = {
        "doc_id": doc_ids.take(rows),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids_crc32": pa.array(checksums, pa.int64()),
        "ids": pa.ListArray.from_arrays(bounds, ids),
    }
    return pa.record_batch(columns)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    `pieces` is the output of `tokenise_and_chunk`, with or without the `ids` column.
    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    ordered by hash, which also mixes the sources within a sequence.
    """
    snapshot_df = table_snapshot(pieces).frame
    length_counts = dict(snapshot_df.groupBy("length").count().collect())
    schema = "length long, first_rank long, first_bin long, per_bin long, filled long"
    placements = pieces.sparkSession.createDataFrame(
        best_fit_decreasing(length_counts, capacity), schema
    )
    placements_by_length = placements.groupBy("length").agg(
        collect_list(struct(*placements.columns[1:])).alias("placements")
    )
    assigned_df = (
        with_exclusive_running_total(
            snapshot_df, "length", ["doc_id", "piece", "ids_crc32"], lit(1), "rank"
        )
        .join(broadcast(placements_by_length), "length")
        .withColumn(
            "run", expr("array_max(filter(placements, run -> run.first_rank <= rank))")
        )
    )
    return assigned_df.selectExpr(
        *pieces.columns,
        "run.first_bin + (rank - run.first_rank) div run.per_bin AS sequence_id",
        "run.filled + (rank - run.first_rank) % run.per_bin * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the token `ids` per `sequence_id`, keeping the pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
