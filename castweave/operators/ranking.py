"""Rank people by the ratings of their titles and by PageRank.

Each random walk step goes from a person to one of their titles, then to one of that title's people.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, struct, when

from castweave.operators.graph import LinkGraph
from castweave.operators.numbering import assign_dense_ids
from castweave.plans.blocks import Arrivals, Columns, LinkBlocks, is_first, kept
from castweave.plans.snapshots import Snapshot, snapshot

DAMPING = 0.85
ITERATIONS = 20

# There is no convergence check between iterations, so several can run as one query plan.
_ITERATIONS_PER_SNAPSHOT = 4

# Each link carries a single value, so blocks can be larger than usual, which reduces the number of routes.
_BLOCK_SIZE = 8


def compute_rating_profiles(links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each linked person's title and vote counts, vote-weighted rating and top-rated title."""
    rated_links = links.join(ratings.filter("num_votes > 0"), "title_id", "left")
    sort_key = when(
        isnotnull("num_votes"),
        struct(-col("average_rating"), -col("num_votes"), "title_id"),
    )
    return rated_links.groupBy("person_id").agg(
        count("*").alias("title_count"),
        count("num_votes").alias("rated_count"),
        expr("coalesce(sum(num_votes), 0) AS total_votes"),
        expr(
            "double(sum(average_rating * num_votes)) / sum(num_votes) AS weighted_rating"
        ),
        F.min(sort_key)["title_id"].alias("best_title_id"),
    )


def pagerank(
    graph: LinkGraph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return the PageRank `score` of every linked person, using uniform restarts. Scores sum to 1."""
    people = _index_people(graph)
    return _run_pagerank(
        graph, people, lit(1 / max(people.rows, 1)), iterations, damping
    )


def personalized_pagerank(
    graph: LinkGraph,
    source_id: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return the positive PageRank scores for walks that always restart at `source_id`."""
    restart_prob = (col("id") == source_id).cast("double")
    return _run_pagerank(
        graph, _index_people(graph), restart_prob, iterations, damping
    ).filter("score > 0")


def _index_people(graph: LinkGraph) -> Snapshot:
    return assign_dense_ids(
        graph.title_counts().withColumnRenamed("person_id", "id"), ["id"], "person"
    )


def _run_pagerank(
    graph: LinkGraph,
    people: Snapshot,
    restart_prob: Column,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Run power iteration. In every iteration, each person sends one value to each block with a title of theirs.

    Both the sending and the receiving block know which people they have in common, so a message
    holds only the score shares, in person order.
    """
    links = graph.links.selectExpr("person_id AS id", "title_id").join(
        people.for_join(), "id"
    )
    links = links.select(
        "person", "title_id", "title_count", restart_prob.alias("restart")
    )
    blocks = LinkBlocks(links, graph.saved.rows, _select_route_attributes, _BLOCK_SIZE)
    shares = blocks.at_people(partial(_update_scores, blocks.count, 0, iterations == 0))
    for iteration in range(1, iterations + 1):
        received = blocks.at_titles(partial(_propagate_shares, blocks.count), shares)
        shares = blocks.at_people(
            partial(_update_scores, blocks.count, damping, iteration == iterations),
            received,
        )
        if iteration % _ITERATIONS_PER_SNAPSHOT == 0:
            shares = snapshot(shares).frame
    scores = kept(shares, "person int, score double")
    return scores.join(people.for_join(), "person").selectExpr(
        "id AS person_id", "score"
    )


def _select_route_attributes(links: Columns) -> Columns:
    return {name: links[name] for name in ("title_count", "restart")}


def _update_scores(
    blocks: int, damping: float, is_last: bool, routes: Columns, arrived: Arrivals
) -> Iterator[Columns]:
    is_first_route = is_first(routes["person"])
    received = np.bincount(
        routes["slot"], _gather_shares(routes["block"], arrived(0), "title_block")
    )
    scores = (1 - damping) * routes["restart"][is_first_route] + damping * received
    if is_last:
        yield {"person": routes["person"][is_first_route], "score": scores}
    else:
        routing_columns = {
            "block": routes["block"],
            "title_block": routes["block"],
            "person_block": routes["person"] % blocks,
        }
        yield {
            **routing_columns,
            "share": scores[routes["slot"]] / routes["title_count"],
        }


def _propagate_shares(
    blocks: int, links: Columns, arrived: Arrivals
) -> Iterator[Columns]:
    messages = arrived(0)
    person_blocks = np.empty(len(messages["share"]), np.int32)
    person_blocks[links["slot"]] = links["person"] % blocks
    incoming_shares = _gather_shares(person_blocks, messages, "person_block")
    share_per_member = np.bincount(
        links["title"], incoming_shares[links["slot"]]
    ) / np.bincount(links["title"])
    shares = np.bincount(links["slot"], share_per_member[links["title"]])
    yield {
        "title_block": messages["title_block"],
        "person_block": person_blocks,
        "share": shares,
    }


def _gather_shares(
    senders: np.ndarray, messages: Columns, sender_col: str
) -> np.ndarray:
    """Align shares with `senders` by `sender_col`, keeping each sender's order. Return zeros if there are no messages."""
    shares = np.zeros(len(senders))
    if len(messages["share"]):
        shares[np.argsort(senders, kind="stable")] = messages["share"][
            np.argsort(messages[sender_col], kind="stable")
        ]
    return shares
