"""Approximate betweenness centrality, computed by sampling shortest paths until the requested accuracy is reached.

Only non-adjacent pairs (`strangers`: connected people with no shared title) have intermediate people
on their shortest paths. These pairs are counted exactly and sampling targets them, so neither many
small components nor one very large cast dilutes the sample. Sampling is hash-based, so task retries
and reruns draw the same samples.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from castweave.operators.collaboration import collaborator_counts
from castweave.operators.components import label_person_components
from castweave.operators.graph import LinkGraph
from castweave.operators.random_paths import RandomPathSampler
from castweave.plans.skew import prepare_lookup_table, with_exclusive_running_total
from castweave.plans.snapshots import Snapshot, snapshot, union_all


@dataclass(frozen=True)
class Tolerance:
    """Error bounds for the betweenness estimates.

    Each estimate may be off by `absolute` plus `relative` times its value, and the sum of all
    estimates by the fraction `total`. Each margin must be at least `deviations` standard errors wide.
    """

    absolute: float = 0.02
    relative: float = 0.1
    total: float = 0.15
    deviations: float = 4.0

    @property
    def even_draws(self) -> float:
        """The number of equally weighted samples needed to keep a single estimate within its margin in the worst case."""
        return self.deviations**2 / (
            4 * self.absolute * (self.absolute + self.relative)
        )


def betweenness(
    graph: LinkGraph, tolerance: Tolerance = Tolerance(), seed: int = 0
) -> DataFrame:
    """Estimate the fraction of shortest paths between other people that pass through each linked person.

    Each trial samples two people and one shortest path between them (Riondato and Kornaropoulos, 2016),
    weighted by its inverse sampling probability. Trials are added until the estimated error is within `tolerance`.
    """
    people = snapshot(graph.links.select("person_id").distinct())
    endpoints = _find_eligible_endpoints(graph, people.frame)
    if not endpoints.rows:
        return people.frame.withColumn("betweenness", lit(0.0))

    sampler = RandomPathSampler(graph)
    batches = []
    trial_count = 0
    required_trials = tolerance.even_draws
    while required_trials > trial_count:
        batch_size = math.ceil(1.2 * required_trials - trial_count)
        trials = _sample_trials(endpoints, batch_size, f"{seed}/{len(batches)}")
        paths = sampler.draw(trials).filter("size(path) > 3")
        intermediates_expr = "filter(slice(path, 2, size(path) - 2), (id, position) -> position % 2 = 1) AS between"
        batches.append(snapshot(paths.selectExpr("weight", intermediates_expr)).frame)
        trial_count += batch_size
        total_weight, trial_multiplier = _estimate_precision(
            union_all(batches), tolerance
        )
        required_trials = trial_count * trial_multiplier

    scale_factor = (
        endpoints.facts["pairs"]
        / ((people.rows - 1) * (people.rows - 2))
        / total_weight
    )
    weights_by_person = (
        union_all(batches)
        .selectExpr("explode(between) AS person_id", "weight")
        .groupBy("person_id")
    )
    scores = weights_by_person.agg(
        least(F.sum("weight") * scale_factor, lit(1.0)).alias("betweenness")
    )
    return people.frame.join(scores, "person_id", "left").fillna({"betweenness": 0.0})


def _find_eligible_endpoints(graph: LinkGraph, people: DataFrame) -> Snapshot:
    """Return the people who can reach at least one non-adjacent person, with that count in `strangers`.

    `slot` is a person's index among the `slots` eligible people in their component. The snapshot's
    `pairs` aggregate is the sum of `strangers`.
    """
    person_stats = label_person_components(graph, people).join(
        collaborator_counts(graph), "person_id"
    )
    endpoints = person_stats.selectExpr(
        "person_id",
        "component_id",
        "component_people - 1 - collaborator_count AS strangers",
    )
    endpoints = snapshot(endpoints.filter("strangers > 0")).frame
    slot_counts = prepare_lookup_table(
        endpoints.groupBy("component_id").agg(count("*").alias("slots"))
    )
    indexed_endpoints = with_exclusive_running_total(
        endpoints, "component_id", ["person_id"], lit(1), "slot"
    )
    return snapshot(
        indexed_endpoints.join(slot_counts, "component_id"),
        pairs=F.sum(col("strangers").cast("double")),
    )


def _sample_trials(endpoints: Snapshot, trial_count: int, seed: str) -> DataFrame:
    """Sample about `trial_count` source-target pairs.

    Sources are sampled in proportion to `strangers`, and targets uniformly from the other endpoints
    in the source's component.
    """
    uniform_expr = f"shiftrightunsigned(xxhash64('{seed}', person_id), 11) / {2**53}D"
    repeat_count_expr = (
        f"int(strangers * {trial_count / endpoints.facts['pairs']}D + {uniform_expr})"
    )
    sources = endpoints.frame.selectExpr(
        "*", f"posexplode(array_repeat(0, {repeat_count_expr})) AS (turn, unused)"
    ).selectExpr(
        f"concat_ws('/', '{seed}', turn, person_id) AS trial",
        "person_id AS source_id",
        "strangers AS source_strangers",
        "component_id",
        f"pmod(slot + 1 + pmod(xxhash64('{seed}', turn, person_id), slots - 1), slots) AS slot",
    )
    return sources.join(endpoints.frame, ["component_id", "slot"]).selectExpr(
        "trial",
        "source_id",
        "person_id AS target_id",
        "(slots - 1) / (source_strangers + strangers) AS weight",
    )


def _estimate_precision(trials: DataFrame, tolerance: Tolerance) -> tuple[float, float]:
    """Return the total trial weight and the factor by which to scale the trial count to meet `tolerance`."""
    # In the sums below, w is a trial's weight and x is the number of intermediate people on its path.
    terms = [
        "weight",
        "weight * size(between)",
        *(f"weight * weight * pow(size(between), {n})" for n in range(3)),
    ]
    sum_w, sum_wx, sum_w2, sum_w2x, sum_w2x2 = trials.selectExpr(
        *(f"sum({term})" for term in terms)
    ).first()
    if sum_w is None:
        return 0.0, 4.0
    mean = sum_wx / sum_w
    variance = max(sum_w2x2 - 2 * mean * sum_w2x + mean**2 * sum_w2, 0) / sum_w**2
    per_person_multiplier = tolerance.even_draws * sum_w2 / sum_w**2
    total_multiplier = variance * (tolerance.deviations / (tolerance.total * mean)) ** 2
    return sum_w, max(per_person_multiplier, total_multiplier)
