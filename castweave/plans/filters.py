"""Bloom filter prefiltering, to avoid shuffling wide rows when only a few of them match a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from castweave.plans.snapshots import Snapshot, table_snapshot

# Each key sets four bits in one 64-bit word. At this many keys per word, the false positive rate is about 1 in 200.
_KEYS_PER_WORD = 4
_HASH_BIT_OFFSETS = (40, 46, 52, 58)

# Cap the word count because the filter is broadcast. Past the cap, more keys raise the false positive rate.
MOST_WORDS = 1 << 20


class BloomFilter:
    """Matches rows against `keys` on `columns`, with occasional false positives. Column types must be identical."""

    def __init__(self, keys: Snapshot, *columns: str) -> None:
        key_hash = xxhash64(*columns)
        self._word = pmod(
            key_hash, lit(min(keys.rows // _KEYS_PER_WORD + 1, MOST_WORDS))
        )
        bit_positions = (
            (shiftrightunsigned(key_hash, offset) % 64).cast("int")
            for offset in _HASH_BIT_OFFSETS
        )
        mask = reduce(
            Column.bitwiseOR,
            (
                call_function("shiftleft", lit(1).cast("long"), bit)
                for bit in bit_positions
            ),
        )
        self._words = keys.frame.groupBy(self._word.alias("filter_word")).agg(
            bit_or(mask).alias("filter_bits")
        )
        self._passes = col("filter_bits").bitwiseAND(mask).eqNullSafe(mask)

    def marked(self, frame: DataFrame, name: str) -> DataFrame:
        """Add a boolean column `name` indicating whether each row passes the filter, without shuffling `frame`."""
        joined = frame.join(
            broadcast(self._words), self._word == col("filter_word"), "left"
        )
        return joined.withColumn(name, self._passes).drop("filter_word", "filter_bits")

    def passing(self, frame: DataFrame) -> DataFrame:
        return (
            self.marked(frame, "passes_filter")
            .filter("passes_filter")
            .drop("passes_filter")
        )

    def failing(self, frame: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed not to match any key."""
        return (
            self.marked(frame, "passes_filter")
            .filter("NOT passes_filter")
            .drop("passes_filter")
        )


def prefiltered_join(
    frame: DataFrame, other: Snapshot, columns: list[str], how: str = "inner"
) -> DataFrame:
    """Run a selective inner or semi join, pruning `frame` before any shuffle. Join key types must be identical."""
    if not other.is_small:
        frame = BloomFilter(other, *columns).passing(frame)
    return frame.join(other.for_join(), columns, how)


def prefilter_by_keys(
    frame: DataFrame, keys: Snapshot, columns: list[str]
) -> DataFrame:
    """Filter `frame` by `keys` without shuffling it, allowing false positives. Key types must be identical."""
    if keys.is_small:
        return frame.join(keys.for_join(), columns, "semi")
    return BloomFilter(keys, *columns).passing(frame)


def snapshot_and_explode(
    frame: DataFrame, array_col: str, position_col: str, element_col: str
) -> tuple[DataFrame, Snapshot]:
    """Materialise `frame` and return it along with a snapshot of its rows exploded on `array_col`, for joining."""
    materialised = table_snapshot(
        frame, entries=coalesce(F.sum(array_size(array_col)), lit(0))
    )
    exploded = materialised.frame.select(
        "*", posexplode(array_col).alias(position_col, element_col)
    ).drop(array_col)
    row_count = materialised.facts["entries"]
    return materialised.frame, Snapshot(
        exploded, row_count, row_count * materialised.widest, materialised.widest
    )
