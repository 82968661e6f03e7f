"""Sample one shortest path uniformly at random for each of many trials.

Each trial runs a balanced bidirectional BFS: the side with fewer frontier edges expands next, so a
side that has reached a hub waits for the other (Borassi and Natale, 2019). Rows do not store paths,
which keeps them narrow and lets Spark combine them in a hash aggregate. Each new vertex samples one
parent, and only the two half-paths from the meeting point are reconstructed.

A row is a vertex `id` in a `trial`, with its degree as `fanout`. For each side that has reached it:

- `age`: the number of hops that side has taken since, so 0 on its frontier;
- `chains`: the number of shortest paths from that endpoint;
- `parent`: the hash of the preceding vertex, set only in the step that reached it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    count,
    explode,
    expr,
)

from castweave.operators.graph import LinkGraph
from castweave.plans.skew import RepeatedJoin, prepare_lookup_table
from castweave.plans.snapshots import Snapshot, snapshot, union_all

# Each step has a fixed overhead, so the costlier sides also expand, within this edge budget shared by all trials.
SPARE_EDGES = 50_000

# Snapshot the partial paths after this many steps to bound the plan size and its broadcasts.
_STEPS_PER_TRACE = 8

_SIDES = ("source", "target")
_TOTAL_DEPTH_SQL = "source_age + target_age"


def _format_per_side(*templates: str) -> list[str]:
    return [template.format(side=side) for side in _SIDES for template in templates]


def _weighted_sampling_key(hash_input: str, weight: str) -> str:
    """Return SQL for an exponential key whose minimum selects a row with probability proportional to `weight`."""
    return f"-ln((shiftrightunsigned(xxhash64({hash_input}), 11) + 1) / {2**53}D) / ({weight})"


class RandomPathSampler:
    """Samples shortest paths from a graph that is prepared once. Ids must be unique across people and titles."""

    def __init__(self, graph: LinkGraph) -> None:
        self._fanouts = snapshot(
            graph.edges.groupBy("id").agg(count("*").alias("fanout"))
        ).for_join()
        neighbour_fanouts = self._fanouts.withColumnRenamed("id", "neighbour")
        edges = graph.edges.select("id", "neighbour").join(
            neighbour_fanouts, "neighbour"
        )
        self._routes = RepeatedJoin(snapshot(edges).frame, "id")

    def draw(self, trials: DataFrame) -> DataFrame:
        """Add a sampled `path` from `source_id` to `target_id` to each row, or null if none exists.

        `trial` must be unique. Sampling is hash-based, so task retries and reruns give the same result.
        """
        saved_trials = snapshot(trials)
        steps = [_snapshot_step(self._ends(saved_trials.frame))]
        while steps[-1].rows:
            steps.append(_snapshot_step(self._advanced(steps[-1], saved_trials)))
        return saved_trials.frame.join(
            _reconstruct_paths(_sample_meeting_points(steps), steps), "trial", "left"
        ).select(*trials.columns, "path")

    def _ends(self, trials: DataFrame) -> DataFrame:
        pairs = trials.select("trial", "source_id", "target_id")
        endpoints = pairs.withColumn(
            "id", explode(array_distinct(array("source_id", "target_id")))
        )
        return endpoints.join(self._fanouts, "id", "left").selectExpr(
            "trial",
            "id",
            "coalesce(fanout, 0) AS fanout",
            *_format_per_side(
                "if(id = {side}_id, 0, NULL) AS {side}_age",
                "if(id = {side}_id, 1D, NULL) AS {side}_chains",
                "if(id = {side}_id, xxhash64(id), NULL) AS {side}_parent",
            ),
        )

    def _advanced(self, step: Snapshot, trials: Snapshot) -> DataFrame:
        """Advance the active trials by one hop. The graph is undirected, so two levels per side are enough."""
        visited = step.frame.join(
            prepare_lookup_table(trials.bounding(_select_sides_to_expand(step))),
            "trial",
        )
        frontier_exprs = _format_per_side(
            "if({side}_grows AND {side}_age = 0, {side}_chains, NULL) AS {side}_chains"
        )
        frontiers = visited.selectExpr("trial", "id", *frontier_exprs).filter(
            "coalesce(source_chains, target_chains) IS NOT NULL"
        )
        candidate_exprs = _format_per_side(
            "nvl2({side}_chains, 0, NULL) AS {side}_age", "{side}_chains"
        )
        visited_exprs = _format_per_side(
            "{side}_age + int({side}_grows)", "{side}_chains"
        )
        candidates = self._routes.join(step.bounding(frontiers)).selectExpr(
            "trial",
            "neighbour AS id",
            "fanout",
            "xxhash64(id) AS parent",
            *candidate_exprs,
        )
        sampling_key = _weighted_sampling_key(
            "'{side}', trial, id, parent", "{side}_chains"
        )
        agg_exprs = _format_per_side(
            "max({side}_age) AS {side}_age",
            "coalesce(max(if(parent IS NULL, {side}_chains, NULL)), sum({side}_chains)) AS {side}_chains",
            "if(max({side}_age) = 0, min_by(parent, "
            + sampling_key
            + "), NULL) AS {side}_parent",
        )
        rows = candidates.union(
            visited.selectExpr("trial", "id", "fanout", "NULL", *visited_exprs)
        )
        expanded = rows.groupBy("trial", "id", "fanout").agg(*map(expr, agg_exprs))
        return expanded.filter("least(source_age, target_age) < 2")


def _snapshot_step(rows: DataFrame) -> Snapshot:
    return snapshot(rows, trials=approx_count_distinct("trial"))


def _select_sides_to_expand(step: Snapshot) -> DataFrame:
    """Return the trials whose sides have not met and can both still expand, with a `grows` flag per side."""
    costs = map(
        expr, _format_per_side("sum(if({side}_age = 0, fanout, 0)) AS {side}_cost")
    )
    trials = step.frame.groupBy("trial").agg(
        expr(f"count({_TOTAL_DEPTH_SQL}) AS meetings"), *costs
    )
    min_cost = "least(source_cost, target_cost)"
    edge_budget = SPARE_EDGES // step.facts["trials"]
    expand_flags = [
        f"{side}_cost <= greatest({min_cost}, {edge_budget}) AS {side}_grows"
        for side in _SIDES
    ]
    return trials.filter(f"meetings = 0 AND {min_cost} > 0").selectExpr(
        "trial", *expand_flags
    )


def _sample_meeting_points(steps: Sequence[Snapshot]) -> DataFrame:
    """Sample one `id` per trial that both sides reached, weighted by the number of shortest paths through it."""
    candidates = union_all([step.frame for step in steps]).filter(
        f"{_TOTAL_DEPTH_SQL} IS NOT NULL"
    )
    sampling_key = _weighted_sampling_key("trial, id", "source_chains * target_chains")
    return candidates.groupBy("trial").agg(
        expr(f"min_by(id, struct(-({_TOTAL_DEPTH_SQL}), {sampling_key})) AS id")
    )


def _reconstruct_paths(
    meeting_points: DataFrame, steps: Sequence[Snapshot]
) -> DataFrame:
    """Build each trial's `path` by following parents from its meeting point. A parent is always in an earlier step."""
    half_paths = meeting_points.selectExpr(
        "trial",
        "explode(array(true, false)) AS to_source",
        "xxhash64(id) AS next",
        "slice(array(id), 1, 0) AS way",
    )
    unpivot_parents = (
        "stack(2, true, source_parent, false, target_parent) AS (to_source, parent)"
    )
    for step_count, step in enumerate(reversed(steps), start=1):
        reached = step.frame.selectExpr(
            "trial", "id", "xxhash64(id) AS next", unpivot_parents
        ).filter("parent IS NOT NULL")
        half_paths = half_paths.join(
            step.bounding(reached).for_join(), ["trial", "to_source", "next"], "left"
        ).selectExpr(
            "trial",
            "to_source",
            "coalesce(parent, next) AS next",
            "if(id IS NULL, way, array_append(way, id)) AS way",
        )
        if step_count % _STEPS_PER_TRACE == 0:
            half_paths = snapshot(half_paths).frame
    halves_sql = "reverse(max(if(to_source, way, NULL))), max(if(to_source, NULL, slice(way, 2, size(way))))"
    return half_paths.groupBy("trial").agg(expr(f"concat({halves_sql}) AS path"))
