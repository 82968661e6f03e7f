"""Integer surrogate keys that replace vertex ids during a search.

They preserve the sort order of the ids, so tie-breaking by smallest id gives the same result, and
they are cheaper than strings to join, compare and store in a path.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
)

from castweave.plans.filters import snapshot_and_explode, prefiltered_join
from castweave.plans.snapshots import Snapshot, snapshot

# `monotonically_increasing_id` stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


def assign_dense_ids(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> Snapshot:
    """Add consecutive, zero-based 32-bit row numbers as `output_column`, ordered by `order_by`."""
    sorted_snapshot = snapshot(
        df.orderBy(*order_by).withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, _ROW_BITS).cast("int")
    partition_counts = dict(
        sorted_snapshot.frame.groupBy(partition_id).count().collect()
    )
    offsets = list(
        accumulate(
            (
                partition_counts.get(index, 0)
                for index in range(max(partition_counts, default=0))
            ),
            initial=0,
        )
    )
    dense_id = get(lit(offsets), partition_id) + col(output_column) % (1 << _ROW_BITS)
    return sorted_snapshot.bounding(
        sorted_snapshot.frame.withColumn(output_column, dense_id.cast("int"))
    )


class VertexIndexer:
    """Assigns a 32-bit surrogate key, `number`, to each vertex. The `id` of `vertices` must be unique."""

    def __init__(self, vertices: DataFrame) -> None:
        self._saved = assign_dense_ids(
            vertices.withColumnRenamed("id", "given_id"), ["given_id"], "number"
        )

    def by_number(self) -> DataFrame:
        """Return the vertices keyed by `number` instead of id, prepared for a join."""
        return self._saved.for_join().drop("given_id")

    def described(self, df: DataFrame, id_column: str) -> DataFrame:
        """Inner-join `df` to the vertices on `id_column`, adding each vertex's `number` and other columns."""
        return df.join(self._saved.for_join(), col(id_column) == col("given_id")).drop(
            "given_id"
        )

    def numbered(self, df: DataFrame, id_column: str, output_column: str) -> DataFrame:
        """Inner-join `df` to the vertices on `id_column`, adding only the vertex number as `output_column`."""
        return self.described(df, id_column).select(
            *df.columns, col("number").alias(output_column)
        )

    def spelled_out(self, df: DataFrame, key: str, array_column: str) -> DataFrame:
        """Decode the vertex numbers in `array_column` to ids, per unique `key`. Rows with a null or empty array are dropped."""
        if self._saved.is_small:
            exploded = df.select(key, posexplode(array_column).alias("place", "number"))
            decoded = exploded.join(self._saved.for_join(), "number")
        else:
            _, exploded_snapshot = snapshot_and_explode(
                df.select(key, array_column), array_column, "place", "number"
            )
            decoded = prefiltered_join(self._saved.frame, exploded_snapshot, ["number"])
        ids = sort_array(collect_list(struct("place", "given_id")))["given_id"]
        return decoded.groupBy(key).agg(ids.alias(array_column))
