"""Helpers for processing Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from castweave.llm.memory import release_memory, release_memory_after_task

# Intermediate arrays use roughly 30 times as much memory as the input text.
SLICE_BYTES = 1 << 20


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices of at most `slice_bytes`, not counting each slice's first text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    slice_ids = (ends - 1) // slice_bytes
    return [
        slice(start, end)
        for start, end in pairwise([*find_run_starts(slice_ids).tolist(), len(texts)])
    ]


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to each record batch. It must return a dict of columns matching `schema`."""
    return df.mapInArrow(
        release_memory_after_task(
            lambda batches: map(pa.record_batch, map(func, batches))
        ),
        schema,
    )


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `map_batches`, but first slice each batch by the byte size of its `text` column."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], slice_bytes):
                yield pa.record_batch(func(batch[rows]))

    return df.mapInArrow(release_memory_after_task(apply), schema)


def apply_text_scorer(
    scorer: Callable[[Iterator[list[bytes]]], Iterator[np.ndarray]],
    text: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Score each text. Each task passes `scorer` an iterator of text slices and gets one score array per slice."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            to_utf8_bytes(texts[rows])
            for texts in batches
            for rows in slice_by_bytes(texts, slice_bytes)
        )
        yield from (pa.array(scores, pa.float64()) for scores in scorer(slices))
        release_memory()

    return arrow_udf(apply, "double")(text.cast("string"))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, with nulls converted to empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the value of every element in the given ranges, in order."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices)) + (starts - offsets(counts)[:-1])[range_indices],
    )


def to_arrow_hash_lists(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert arrays of 64-bit hashes to an Arrow column of type `array<long>`."""
    values = np.concatenate([np.empty(0, np.uint64), *rows]).view(np.int64)
    return pa.ListArray.from_arrays(offsets([len(row) for row in rows]), values)


def from_arrow_hash_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert an `array<long>` column to arrays of hashes. Inverse of `to_arrow_hash_lists`."""
    values = lists.values.to_numpy().view(np.uint64)
    return [values[start:end] for start, end in pairwise(lists.offsets.to_pylist())]


def flatten_struct_lists(
    lists: pa.ListArray, *field_names: str
) -> tuple[np.ndarray, ...]:
    """Flatten a column of struct lists into an array of row indices, followed by one array per requested field."""
    structs = lists.flatten()
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, *(structs.field(name).to_numpy() for name in field_names)


class MemoizedFunction:
    """Caches an expensive function's result per distinct string. The cache resets once it reaches `limit` entries."""

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], limit: int = 1_000_000
    ) -> None:
        self._function = func
        self._limit = limit
        self._keys = self._results = None

    def __call__(self, keys: pa.Array) -> pa.Array:
        if self._keys is None or len(self._keys) >= self._limit:
            self._keys, self._results = keys[:0], self._function(keys[:0])
        # Look up the cached keys in the input, so that the hash table is built on the smaller side.
        encoded = keys.dictionary_encode()
        matches = pc.index_in(self._keys, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))
        new_keys = encoded.dictionary.take(misses)
        self._results = pa.concat_arrays([self._results, self._function(new_keys)])
        self._keys = pa.concat_arrays([self._keys, new_keys])
        return self._results.take(pa.array(cache_indices).take(encoded.indices))
