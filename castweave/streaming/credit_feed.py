"""Streaming jobs for the credit change feed, whose events may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    struct,
    when,
)

from castweave.functions.clock import utc_hour
from castweave.operators.build import to_bidirectional_edges
from castweave.operators.catalog import Catalog, project_credits
from castweave.operators.chains import build_bfs_forest
from castweave.operators.changes import (
    ADD,
    CHANGE_ORDER,
    PAIR,
    REMOVE,
    deciding_changes,
    is_usable_change,
)
from castweave.operators.collaboration import PEOPLE_PAIR, strangers
from castweave.operators.graph import Graph, LinkGraph
from castweave.operators.repair import EditedGraph, repair_tree
from castweave.operators.traversal import MAX_DEGREES, union_levels, degrees_to_max_hops
from castweave.plans.skew import grid_join
from castweave.plans.snapshots import snapshot, temporary_steps
from castweave.sources.files import exists, publish_once, publish_table
from castweave.sources.keyed_table import KeyedTable
from castweave.streaming.job import StreamJob, batch_label


class CreditUpsert(StreamJob):
    """Upserts credit changes into the `pairs` table.

    Removed pairs are kept as tombstones so that an older, late-arriving addition cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str, credits: DataFrame) -> None:
        super().__init__(spark, folder)
        self.pairs = KeyedTable(spark, f"{folder}/pairs", PAIR, precedence=CHANGE_ORDER)
        default_exprs = [
            "timestamp(NULL) AS changed_at",
            "bigint(NULL) AS change_id",
            "true AS present",
        ]
        self.pairs.create(
            project_credits(credits).distinct().selectExpr("*", *default_exprs)
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pairs.merge(deciding_changes(batch_df), batch_label(batch_id))

    def result(self) -> DataFrame:
        """Return the active pairs, each with its latest change, if any."""
        return (
            self.pairs.read().filter("present").select(*PAIR, "change_id", "changed_at")
        )


class ChangeActivity(StreamJob):
    """Maintains change counts per UTC hour in the `hours` table. Deduplication state retains every change id."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = KeyedTable(spark, f"{folder}/hours", ["hour_start"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        changes_df = stream_df.select(
            "change_id",
            utc_hour("changed_at").alias("hour_start"),
            when(is_usable_change(), col("change_kind")).alias("kind"),
            expr("logged_at > changed_at + INTERVAL 1 HOUR AS is_late"),
        )
        return (
            changes_df.dropDuplicates(["change_id"])
            .groupBy("hour_start")
            .agg(
                count_if(col("kind") == ADD).alias("adds"),
                count_if(col("kind") == REMOVE).alias("removes"),
                count_if(isnull("kind")).alias("unusable"),
                count_if("is_late").alias("late"),
            )
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.merge(batch_df, batch_label(batch_id))

    def result(self) -> DataFrame:
        """Return counts per event-time hour of adds, removes, invalid changes and changes logged over an hour late."""
        return self.hours.read()


class NewCollaborations(StreamJob):
    """Maintains the `introductions` table: pairs of people who first share a title through an added credit."""

    def __init__(self, spark: SparkSession, folder: str, catalog: Catalog) -> None:
        super().__init__(spark, folder)
        self._people = catalog.people
        self._links = publish_once(catalog.links, f"{folder}/links")
        earliest_first = ["~unix_micros(changed_at)", "~change_id"]
        self.introductions = KeyedTable(
            spark,
            f"{folder}/introductions",
            ["person_a", "person_b"],
            precedence=earliest_first,
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        earliest_change = F.min("change").alias("change")
        additions_df = batch_df.filter(col("change_kind") == ADD).withColumn(
            "change", struct(*CHANGE_ORDER, "title_id")
        )
        # Skip existing links: a person already linked to the title has collaborated with its whole cast.
        new_links = snapshot(
            additions_df.groupBy(PAIR)
            .agg(earliest_change)
            .join(self._people, "person_id", "semi")
            .join(self._links, PAIR, "anti")
        )
        casts_df = self._links.join(
            new_links.for_join(), "title_id", "semi"
        ).withColumnRenamed("person_id", "member_id")
        candidate_pairs_df = (
            grid_join(new_links.frame, casts_df, "title_id")
            .select(
                least("person_id", "member_id"),
                greatest("person_id", "member_id"),
                "change",
            )
            .toDF(*PEOPLE_PAIR, "change")
            .groupBy(PEOPLE_PAIR)
            .agg(earliest_change)
        )
        new_pairs_df = strangers(
            snapshot(candidate_pairs_df).frame, self._links
        ).selectExpr(
            "person_id AS person_a",
            "other_id AS person_b",
            "change.change_id",
            "change.changed_at",
            "change.title_id",
        )
        self.introductions.merge(new_pairs_df, batch_label(batch_id))

    def result(self) -> DataFrame:
        """Return each new pair of collaborators with the earliest change that connects them."""
        return self.introductions.read()


class DegreeUpdates(StreamJob):
    """Maintains the BFS `tree` table: `hops` from the source and a `parent_id` for every reachable vertex.

    The base links are written once, and the latest change per pair is applied as an overlay. Each batch
    recomputes only the paths it breaks or shortens, and writes only the affected vertices.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        source_id: str,
        max_degrees: int = MAX_DEGREES,
    ) -> None:
        super().__init__(spark, folder)
        self._catalog = catalog
        self._max_hops = degrees_to_max_hops(max_degrees)
        links_df = publish_once(catalog.links, f"{folder}/links")
        self._unchanged = Graph(
            [to_bidirectional_edges(links_df).drop("kind")], symmetric=True
        )
        self._changes = KeyedTable(
            spark, f"{folder}/changes", PAIR, precedence=CHANGE_ORDER
        )
        self.tree = KeyedTable(spark, f"{folder}/tree", ["id"])
        if not self.tree.exists():
            self.tree.create(
                union_levels(
                    build_bfs_forest(
                        LinkGraph(links_df), catalog.person(source_id), self._max_hops
                    )
                )
            )
        if not exists(spark, f"{folder}/degrees_before"):
            publish_table(self.degrees(), f"{folder}/degrees_before")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        if self.tree.has_merged(label):
            return
        batch_changes = snapshot(
            self._catalog.with_known_ids(deciding_changes(batch_df))
        )
        self._changes.merge(batch_changes.frame, label)
        latest_changes_df = self._changes.read()
        graph = EditedGraph(
            self._unchanged,
            to_bidirectional_edges(latest_changes_df, "present").drop("kind"),
        )
        changed_edges_df = to_bidirectional_edges(
            latest_changes_df.join(batch_changes.for_join(), PAIR, "semi"), "present"
        )
        with temporary_steps():
            reachable_df = self.tree.read().filter("hops IS NOT NULL")
            self.tree.merge(
                repair_tree(graph, reachable_df, changed_edges_df, self._max_hops),
                label,
            )

    def degrees(self) -> DataFrame:
        """Return the current `degrees` of separation for every reachable `person_id`."""
        return (
            self.tree.read()
            .filter("hops % 2 = 0")
            .selectExpr("id AS person_id", "hops div 2 AS degrees")
        )

    def result(self) -> DataFrame:
        """Return the people whose current `degrees_after` differs from their initial `degrees_before`."""
        baseline_df = self.spark.read.parquet(f"{self.folder}/degrees_before").toDF(
            "person_id", "degrees_before"
        )
        joined_df = baseline_df.join(
            self.degrees().toDF("person_id", "degrees_after"), "person_id", "full"
        )
        return joined_df.filter("degrees_before IS DISTINCT FROM degrees_after")
