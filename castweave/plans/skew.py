"""Skew-resistant joins and aggregations for data in which one key holds a large share of the rows.

Spark already applies map-side partial aggregation, and adaptive query execution (AQE) splits skewed
partitions in joins between stored tables. These helpers cover the cases where neither is enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from castweave.plans.settings import get_shuffle_partitions
from castweave.plans.snapshots import Snapshot, snapshot, sorted_checkpoint

# Target rows per shard when salting a hot key. Keys at or below this size are not split.
SHARD_ROWS = 10_000

# Approximate rows per block in a grid join, so each pair of blocks outputs about the square of this.
BLOCK_ROWS = 128


def prepare_lookup_table(table: DataFrame | Snapshot) -> DataFrame:
    """Materialise a per-key table, such as an aggregate, for a join with potentially skewed data.

    Joined directly, the table would keep its existing partitioning, which prevents AQE from
    splitting skewed partitions. Once materialised, it is broadcast if small enough; otherwise
    AQE can apply its skew join optimisation.
    """
    if isinstance(table, Snapshot):
        return table.for_join() if table.is_small else prepare_lookup_table(table.frame)
    return snapshot(table).for_join()


def find_hot_keys(frame: DataFrame, key: str, shard_rows: int = SHARD_ROWS) -> Snapshot:
    """Return the keys large enough to need salting, each with its number of `shards`.

    With P shuffle partitions, only the P largest keys can exceed the average partition size, so
    the result has at most P rows regardless of input size and is always safe to broadcast.
    """
    num_partitions = get_shuffle_partitions(frame.sparkSession)
    largest_keys = (
        frame.groupBy(key)
        .count()
        .filter(col("count") > shard_rows)
        .orderBy(desc("count"), key)
    )
    num_shards = least(ceil(col("count") / shard_rows), lit(num_partitions))
    return snapshot(
        largest_keys.limit(num_partitions).select(key, num_shards.alias("shards"))
    )


def _assign_shard(*columns: str) -> Column:
    return pmod(xxhash64(*columns), coalesce("shards", lit(1)))


def _explode_shards() -> Column:
    return expr("explode(sequence(0L, coalesce(shards, 1) - 1))")


class RepeatedJoin:
    """A large materialised table that is joined on the same key in every iteration of a loop.

    The other side is broadcast when small. The first time it is too large to broadcast, the table
    is salted on its hot keys, partitioned, sorted and checkpointed; from then on only the other
    side is shuffled.
    """

    def __init__(
        self,
        frame: DataFrame,
        key: str,
        shard_rows: int = SHARD_ROWS,
        least_partitions: int = 1,
    ) -> None:
        self.frame = frame
        self._key = key
        self._shard_rows = shard_rows
        self._least_partitions = least_partitions

    def join(self, other: Snapshot, how: str = "inner") -> DataFrame:
        """Run an inner, semi or anti join with `other`, which must share only the join key with the table."""
        if other.is_small:
            return self.frame.join(other.for_join(), self._key, how)
        replicated = self._with_shard(other.frame, _explode_shards())
        return self._partitioned.join(
            replicated.hint("merge"), [self._key, "shard"], how
        ).drop("shard")

    @cached_property
    def _hot_keys(self) -> DataFrame:
        return find_hot_keys(self.frame, self._key, self._shard_rows).frame

    @cached_property
    def _partitioned(self) -> DataFrame:
        salted = self._with_shard(self.frame, _assign_shard(*self.frame.columns))
        num_partitions = max(
            self._least_partitions, get_shuffle_partitions(salted.sparkSession)
        )
        return sorted_checkpoint(salted, num_partitions, self._key, "shard")

    def _with_shard(self, frame: DataFrame, shard: Column) -> DataFrame:
        return (
            frame.join(broadcast(self._hot_keys), self._key, "left")
            .withColumn("shard", shard)
            .drop("shards")
        )


def collect_sorted_lists(
    frame: DataFrame, key: str, value_col: str, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Collect each key's values into an ascending `entries` array, keeping duplicates.

    Use this only for output formats that need a whole list in one value; compute on rows otherwise.
    A hot key's values are range-partitioned and sorted in parallel, and the sorted chunks are
    then concatenated.
    """
    frame = frame.select(key, value_col)
    sorted_values = sort_array(collect_list(value_col)).alias("entries")
    hot_keys = find_hot_keys(frame, key, shard_rows)
    if not hot_keys.rows:
        return frame.groupBy(key).agg(sorted_values)
    unskewed_lists = (
        frame.join(broadcast(hot_keys.frame), key, "anti")
        .groupBy(key)
        .agg(sorted_values)
    )
    concatenated_values = flatten(sort_array(collect_list("entries"))).alias("entries")
    sorted_chunks = (
        frame.join(broadcast(hot_keys.frame), key, "semi")
        .groupBy(key, value_col)
        .count()
        .repartitionByRange(key, value_col)
        .select(
            key,
            spark_partition_id().alias("piece"),
            expr(f"array_repeat({value_col}, int(count)) AS entries"),
        )
        .groupBy(key, "piece")
        .agg(concatenated_values)
    )
    return unskewed_lists.unionByName(
        sorted_chunks.groupBy(key).agg(concatenated_values)
    )


def grid_join(
    left: DataFrame, right: DataFrame, key: str, block_members: int = BLOCK_ROWS
) -> DataFrame:
    """Run a many-to-many inner join on a key that may be skewed on both sides.

    A hot key's rows are hashed into blocks, and each pair of left and right blocks becomes a
    separate join key. This spreads the output evenly across tasks, which AQE would not do
    because it only sees the small input size.
    """
    left_blocks, right_blocks = (
        side.groupBy(key)
        .agg(ceil(count("*") / block_members).alias("shards"))
        .filter("shards > 1")
        for side in (left, right)
    )
    grid_sizes = snapshot(
        left_blocks.withColumnRenamed("shards", "left_shards").join(
            right_blocks.withColumnRenamed("shards", "right_shards"), key, "full"
        )
    )
    if not grid_sizes.rows:
        return left.join(right.hint("merge"), key)

    def salt_and_replicate(
        side: DataFrame, prefix: str, other_prefix: str
    ) -> DataFrame:
        return (
            side.join(grid_sizes.for_join(), key, "left")
            .withColumn("shards", col(f"{prefix}_shards"))
            .withColumn(f"{prefix}_block", _assign_shard(*side.columns))
            .withColumn("shards", col(f"{other_prefix}_shards"))
            .select(
                *side.columns,
                f"{prefix}_block",
                _explode_shards().alias(f"{other_prefix}_block"),
            )
        )

    join_keys = [key, "left_block", "right_block"]
    num_partitions = get_shuffle_partitions(left.sparkSession)
    salted_left = salt_and_replicate(left, "left", "right")
    salted_right = salt_and_replicate(right, "right", "left")
    joined = salted_left.repartition(num_partitions, *join_keys).join(
        salted_right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("left_block", "right_block")


def with_exclusive_running_total(
    materialised: DataFrame,
    group_col: str,
    hash_cols: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `amount` over the preceding rows in each group.

    Rows are ordered by a hash of `hash_cols`. Each hash range is summed separately, so groups
    may be arbitrarily skewed. The result does not depend on the number of ranges.
    """
    row_hash = shiftrightunsigned(xxhash64(*hash_cols), 33)
    sharded = materialised.withColumn(
        "shard",
        shiftright(row_hash * get_shuffle_partitions(materialised.sparkSession), 31),
    )
    shard_totals = sharded.groupBy(group_col, "shard").agg(
        F.sum(amount).alias(output_col)
    )
    shard_offset = F.sum(output_col).over(
        Window.partitionBy(group_col).orderBy("shard")
    ) - col(output_col)
    running_window = (
        Window.partitionBy(group_col, "shard")
        .orderBy(row_hash, *hash_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = sharded.join(
        prepare_lookup_table(shard_totals.withColumn(output_col, shard_offset)),
        [group_col, "shard"],
    )
    return joined.select(
        *materialised.columns,
        (col(output_col) + F.sum(amount).over(running_window) - amount).alias(
            output_col
        ),
    )


def top_n_per_group(
    frame: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `place`.

    Spark also applies this window limit before the shuffle, so a skewed group sends at most
    `n` rows from each map task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    ranked = frame.withColumn("place", rank).filter(col("place") <= n)
    return ranked.withColumn("place", col("place").cast("bigint"))


def top_n(frame: DataFrame, score_col: str, tie_break_col: str, n: int) -> DataFrame:
    """Return the top `n` rows by descending score, then ascending tie-breaker, with their 1-based rank in `place`.

    Each task keeps only its local top rows, so at most `n` rows per task reach the final merge.
    """
    top_rows = frame.orderBy(desc(score_col), tie_break_col).limit(n)
    sorted_rows = sort_array(
        collect_list(struct(-col(score_col), tie_break_col, struct("*").alias("row")))
    )
    ranked = top_rows.agg(sorted_rows["row"].alias("rows")).select(posexplode("rows"))
    return ranked.selectExpr("col.*", "pos + 1L AS place")
