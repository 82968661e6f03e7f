"""Graphs for iterative algorithms: edge tables that are materialised once and joined at every hop.

Edges are stored as (`id`, `neighbour`) rows rather than adjacency lists, so the edges of a vertex
can span any number of partitions. Ids are opaque values of any orderable type.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from castweave.functions.adjacency import PERSON, TITLE
from castweave.operators.vertices import get_bipartite_edges, get_listed_edges
from castweave.plans.settings import get_shuffle_partitions
from castweave.plans.skew import RepeatedJoin, top_n
from castweave.plans.snapshots import Snapshot, union_snapshots, snapshot, union_all

# Target rows per task when deduplicating links and sorting edges.
TASK_LINKS = 500_000


def join_link_ratings(links: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left-join title ratings onto the links and repartition the result for graph construction.

    Partitioning by title satisfies link construction, this join and graph construction alike. By default,
    Spark would run all three in one task, which holds all their sort buffers and hash tables at once.
    """
    links_snapshot = snapshot(links)
    return repartition_links(
        links_snapshot.frame.join(ratings, "title_id", "left"), links_snapshot.rows
    )


def repartition_links(links: DataFrame, max_rows: int) -> DataFrame:
    """Repartition the links so that deduplication runs in tasks of bounded size, separate from upstream joins."""
    num_partitions = max(
        max_rows // TASK_LINKS + 1, get_shuffle_partitions(links.sparkSession)
    )
    return links.repartition(num_partitions, "person_id", "title_id")


def _save_edges(edges: DataFrame) -> Snapshot:
    """Deduplicate and materialise the edges. The shuffle also spreads a high-degree vertex's edges across partitions."""
    return snapshot(edges.distinct())


class Graph:
    """A directed graph in which any extra edge columns are edge attributes.

    A bipartite (two-sided) graph has two edge tables, which a traversal alternates between, so that
    each hop reads only the edges it can follow. `symmetric` means that every edge has a reverse edge,
    and `side_rows` is the row count of each edge table, if known.
    """

    def __init__(
        self, sides: Sequence[DataFrame], symmetric: bool = False, side_rows: int = 0
    ) -> None:
        self.sides = [
            RepeatedJoin(side, "id", least_partitions=side_rows // TASK_LINKS + 1)
            for side in sides
        ]
        self.symmetric = symmetric

    @staticmethod
    def of_edges(edges: DataFrame) -> Graph:
        """Build a graph with a single edge table that is used at every hop."""
        return Graph([_save_edges(edges).frame])

    @staticmethod
    def of_alternating_edges(edges: DataFrame) -> Graph:
        """Build a bipartite graph traversed from people. `kind` describes an edge's `id`; `neighbour` is the other kind."""
        distinct_edges = _save_edges(edges).frame
        return Graph(
            [
                distinct_edges.filter(col("kind") == kind).drop("kind")
                for kind in (PERSON, TITLE)
            ]
        )

    @property
    def two_sided(self) -> bool:
        return len(self.sides) == 2

    @property
    def edges(self) -> DataFrame:
        return union_all([side.frame for side in self.sides])

    @property
    def links(self) -> DataFrame:
        """The edges from people to titles, as `person_id` and `title_id`."""
        return self.sides[0].frame.withColumnsRenamed(
            {"id": "person_id", "neighbour": "title_id"}
        )

    @property
    def unchecked_edges(self) -> DataFrame:
        """The unvalidated edges, which may include dangling or same-kind edges. Use `with_kinds` to detect those."""
        return self.edges

    @property
    def unchecked_links(self) -> DataFrame:
        """The unvalidated links, which may include rows whose `title_id` matches no title."""
        return self.links

    def with_kinds(self, endpoints: DataFrame) -> DataFrame:
        """Keep the unchecked edge `endpoints` whose `id` is a vertex, adding `is_title` if the edges need validation."""
        return endpoints

    def reversed(self) -> Graph:
        """Return the graph with every edge reversed, for a traversal that may start at either kind of vertex."""
        return Graph(
            [self.edges.selectExpr("neighbour AS id", "id AS neighbour")],
            self.symmetric,
        )

    def follow(self, vertices: Snapshot, hops: int) -> DataFrame:
        """Return the outgoing edges of `vertices` at traversal depth `hops`, joined with the vertex columns."""
        return self.sides[hops % len(self.sides)].join(vertices)

    def without(self, levels: Sequence[Snapshot]) -> Graph:
        """Return the graph without the outgoing edges of the vertices in `levels`, which must start at hop 0."""
        num_sides = len(self.sides)
        pruned_sides = [
            snapshot(side.join(union_snapshots(levels[hops::num_sides]), "anti"))
            for hops, side in enumerate(self.sides)
        ]
        return Graph(
            [pruned_side.frame for pruned_side in pruned_sides], self.symmetric
        )


class AdjacencyListGraph(Graph):
    """A graph of the edges that `get_bipartite_edges` extracts from the adjacency lists of materialised `vertices`.

    Edges are validated and materialised lazily, when a traversal first needs them. Callers that look up
    both endpoints of each edge anyway can read the unchecked edges directly from the adjacency lists.
    """

    symmetric = False
    two_sided = True

    def __init__(self, vertices: DataFrame) -> None:
        self._vertices = vertices

    @cached_property
    def sides(self) -> list[RepeatedJoin]:
        return Graph.of_alternating_edges(get_bipartite_edges(self._vertices)).sides

    @property
    def unchecked_edges(self) -> DataFrame:
        return get_listed_edges(self._vertices).drop("kind")

    @property
    def unchecked_links(self) -> DataFrame:
        people = self._vertices.filter(col("kind") == PERSON)
        return get_listed_edges(people).selectExpr(
            "id AS person_id", "neighbour AS title_id"
        )

    def with_kinds(self, endpoints: DataFrame) -> DataFrame:
        valid_vertices = self._vertices.filter(col("kind").isin(PERSON, TITLE))
        return endpoints.join(
            valid_vertices.select("id", (col("kind") == TITLE).alias("is_title")), "id"
        )


class LinkGraph(Graph):
    """An undirected bipartite graph of distinct (`person_id`, `title_id`) links, traversed from people.

    Person ids and title ids are never compared with each other, so they may overlap.
    """

    def __init__(self, links: DataFrame) -> None:
        self.saved = _save_edges(links)
        to_titles = self.saved.frame.withColumnsRenamed(
            {"person_id": "id", "title_id": "neighbour"}
        )
        to_people = self.saved.frame.withColumnsRenamed(
            {"title_id": "id", "person_id": "neighbour"}
        )
        super().__init__(
            [to_titles, to_people], symmetric=True, side_rows=self.saved.rows
        )

    def from_titles(self) -> Graph:
        """Return the same graph for traversals that start at titles."""
        return Graph([side.frame for side in reversed(self.sides)], symmetric=True)

    def to_titles(self, people: Snapshot) -> DataFrame:
        return self.follow(people, 0)

    def to_people(self, titles: Snapshot) -> DataFrame:
        return self.follow(titles, 1)

    def title_counts(self) -> DataFrame:
        """Return `person_id` and `title_count` for each linked person."""
        return self.links.groupBy("person_id").agg(F.count("*").alias("title_count"))

    def cast_sizes(self) -> DataFrame:
        """Return `title_id` and `cast_size` for each linked title."""
        return self.links.groupBy("title_id").agg(F.count("*").alias("cast_size"))

    def most_credited(
        self, count: int, other_than: DataFrame | None = None
    ) -> DataFrame:
        """Return the top people by title count, then smallest id, ranked by `place`. Excludes each `id` in `other_than`."""
        people = self.title_counts()
        if other_than is not None:
            people = people.join(
                other_than.selectExpr("id AS person_id"), "person_id", "anti"
            )
        return top_n(people, "title_count", "person_id", count)
