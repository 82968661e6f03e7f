"""Pairwise comparison of sets that share a pivot (blocking key), in tiles of bounded size.

Each tile filters pairs by Hamming distance, then verifies them exactly. It returns one edge and one
link count per set, so pairs are never materialized as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from castweave.llm.batches import from_arrow_hash_lists
from castweave.llm.memory import release_memory_after_group
from castweave.llm.parity_sketch import SimilarityConfig, intersection_sizes
from castweave.operators.components import label_connected_components
from castweave.plans.settings import get_shuffle_partitions
from castweave.plans.snapshots import Snapshot, table_snapshot

# Target number of sets per block (one side of a tile). Blocks hold fewer if sets exceed `_TYPICAL_SHINGLE_COUNT`.
SETS_PER_BLOCK = 128
_TYPICAL_SHINGLE_COUNT = 4096

# In a ring of up to this many blocks, comparing adjacent blocks already covers every pair.
_COMPLETE_RING = 3


class CandidateIndex:
    """Groups candidate sets by pivot. `sets_df` has `id`, `copies` and `shingles`; `pivots_df` lists each `id`'s pivots, if any."""

    def __init__(
        self,
        sets_df: DataFrame,
        pivots_df: DataFrame,
        similarity: SimilarityConfig,
        block_sets: int,
    ) -> None:
        self._sets = sets_df.select("id", "copies", "shingles")
        self._similarity = similarity
        weights_df = sets_df.selectExpr(
            "id",
            f"greatest(size(shingles) / {_TYPICAL_SHINGLE_COUNT}, 1) / {block_sets} AS weight",
        )
        members_df = weights_df.join(pivots_df, "id").withColumn(
            "pivot", explode("pivots")
        )
        earlier_pivots_expr = (
            "filter(pivots, earlier -> earlier < pivot) AS earlier_pivots"
        )
        self._members = members_df.selectExpr(
            "id", "pivot", "weight", earlier_pivots_expr, "false AS settled"
        )

    def all_links(self) -> DataFrame:
        """Return the matching row count (`links`) and a connected `neighbour` per `id` and tile. Each link counts once."""
        return self._compared(
            _build_block_pairs(_assign_blocks(self._members).frame)
        ).frame

    def components(self, vertices_df: DataFrame) -> DataFrame:
        """Label each vertex with its connected `component`, using far fewer comparisons than `all_links`.

        The first pass compares each block only with the next one, which connects a near-duplicate
        cluster of any size in linear time. Sets in a pivot's largest component are then marked `settled`
        and compared only with the remaining sets, since an edge within a component is redundant.
        """
        assignments = _assign_blocks(self._members)
        ring_df = assignments.frame.selectExpr(
            "*", "explode(array_distinct(array(block, (block + 1) % blocks))) AS low"
        )
        edges_df = self._compared(ring_df.withColumn("high", col("low"))).frame
        labelled_df = table_snapshot(
            label_connected_components(vertices_df, edges_df)
        ).frame
        if (assignments.facts["most_blocks"] or 0) <= _COMPLETE_RING:
            return labelled_df

        large_groups_df = assignments.frame.filter(col("blocks") > _COMPLETE_RING).join(
            labelled_df.select("id", "component"), "id"
        )
        sizes_by_pivot = (
            large_groups_df.groupBy("pivot", "component").count().groupBy("pivot")
        )
        largest_components = table_snapshot(
            sizes_by_pivot.agg(
                expr("max(struct(count, component)).component AS largest")
            )
        )
        flagged_df = large_groups_df.join(
            largest_components.for_join(), "pivot"
        ).withColumn("settled", expr("component = largest"))
        extra_edges = self._compared(
            _build_block_pairs(
                _assign_blocks(flagged_df.select(self._members.columns)).frame
            )
        )
        if not extra_edges.rows:
            return labelled_df
        return table_snapshot(
            label_connected_components(vertices_df, edges_df.union(extra_edges.frame))
        ).frame

    def _compared(self, tile_members_df: DataFrame) -> Snapshot:
        similarity = self._similarity
        tile_keys = ["pivot", "low", "high"]
        tile_sets_df = tile_members_df.select(
            *tile_keys, "block", "id", "earlier_pivots"
        ).join(self._sets, "id")
        tiles = tile_sets_df.repartition(
            get_shuffle_partitions(tile_members_df.sparkSession), *tile_keys
        ).groupBy(*tile_keys)
        compare_tile = release_memory_after_group(
            lambda table: _find_tile_links(table, similarity)
        )
        links_df = tiles.applyInArrow(
            compare_tile, "id long, neighbour long, links long"
        )
        return table_snapshot(links_df)


def _assign_blocks(members_df: DataFrame) -> Snapshot:
    """Hash each member to a `block` among its pivot's `blocks`. Settled blocks are numbered after the `open_blocks`."""
    block_counts_df = members_df.groupBy("pivot").agg(
        expr("ceil(sum(if(settled, 0, weight))) AS open_blocks"),
        expr("ceil(sum(if(settled, weight, 0))) AS settled_blocks"),
    )
    split_pivots = table_snapshot(
        block_counts_df.filter("open_blocks > 1 OR settled_blocks > 0")
    )
    joined_df = members_df.join(split_pivots.for_join(), "pivot", "left").fillna(
        {"open_blocks": 1, "settled_blocks": 0}
    )
    block_expr = "if(settled, open_blocks + pmod(xxhash64(id), settled_blocks), pmod(xxhash64(id), open_blocks)) AS block"
    assignments_df = joined_df.selectExpr(
        "*", block_expr, "open_blocks + settled_blocks AS blocks"
    )
    return table_snapshot(assignments_df, most_blocks=F.max("blocks"))


def _build_block_pairs(assignments_df: DataFrame) -> DataFrame:
    """Replicate members into a tile (`low`, `high`) for each pair of a pivot's blocks, unless both are settled."""
    other_block_expr = (
        "explode(sequence(0L, if(settled, open_blocks, blocks) - 1)) AS other"
    )
    pairs_df = assignments_df.filter("open_blocks > 0").selectExpr(
        "*", other_block_expr
    )
    return pairs_df.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )


def _find_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    ids, blocks, copies = (tile[name].to_numpy() for name in ("id", "block", "copies"))
    sides = ids if tile["low"][0] == tile["high"][0] else blocks
    # Compare a pair that shares several pivots only under the smallest one, to avoid double counting.
    is_first_shared_pivot = (
        intersection_sizes(
            from_arrow_hash_lists(tile["earlier_pivots"].combine_chunks())
        )
        == 0
    )
    adjacency = is_first_shared_pivot & (sides[:, None] != sides)
    if adjacency.any():
        adjacency = similarity.links(
            from_arrow_hash_lists(tile["shingles"].combine_chunks()), adjacency
        )
    edges = pa.table(
        {
            "id": ids,
            "neighbour": ids[_find_component_roots(adjacency, np.argsort(ids))],
            "links": adjacency @ copies,
        }
    )
    return edges.filter(adjacency.any(axis=1))


def _find_component_roots(adjacency: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each vertex of a symmetric adjacency matrix, return the first vertex in `order` from its connected component."""
    roots = np.full(len(adjacency), -1)
    for root in order:
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
