"""Validity periods of credited pairs (SCD Type 2), for point-in-time reconstruction of the graph."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    struct,
    unix_seconds,
    when,
)

from castweave.functions.clock import utc_hour
from castweave.operators.catalog import project_credits
from castweave.operators.changes import ADD, PAIR, is_usable_change
from castweave.plans.skew import prepare_lookup_table
from castweave.plans.snapshots import snapshot


def build_credit_periods(credits: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per pair and contiguous validity `period`, numbered from 1.

    `valid_from` and `opened_by` are null for a period that starts in the initial `credits`.
    `valid_to` (exclusive) and `closed_by` are null while the period is open. Among changes to a
    pair with the same timestamp, the highest `change_id` wins. No-op changes are ignored.
    """
    latest_change = F.max(
        struct("change_id", (col("change_kind") == ADD).alias("present"))
    ).alias("decision")
    deduped_changes = (
        changes.filter(is_usable_change())
        .groupBy(*PAIR, "changed_at")
        .agg(latest_change)
    )
    deduped_changes = snapshot(
        deduped_changes.select(*PAIR, "changed_at", "decision.*")
    )
    initial_pairs = project_credits(credits).distinct().withColumn("present", lit(True))
    events = deduped_changes.frame.unionByName(
        initial_pairs.join(deduped_changes.for_join(), PAIR, "semi"),
        allowMissingColumns=True,
    )

    def boundary_value(column: str, is_opening: bool, alias: str) -> Column:
        return F.max(when(col("present") == is_opening, col(column))).alias(alias)

    periods = (
        _find_period_boundaries(events)
        .groupBy(*PAIR, "period")
        .agg(
            boundary_value("changed_at", True, "valid_from"),
            boundary_value("changed_at", False, "valid_to"),
            boundary_value("change_id", True, "opened_by"),
            boundary_value("change_id", False, "closed_by"),
        )
    )
    unchanged_pairs = initial_pairs.join(
        deduped_changes.for_join(), PAIR, "anti"
    ).selectExpr(*PAIR, "1L AS period")
    return periods.unionByName(unchanged_pairs, allowMissingColumns=True)


def _find_period_boundaries(events: DataFrame) -> DataFrame:
    """Return the events that open or close a `period`.

    Each pair's events are sorted within hourly buckets, and only one summary row per hour enters
    the per-pair window, so a frequently changed pair does not cause skew.
    """
    hour_window = Window.partitionBy(*PAIR, "hour").orderBy("changed_at")
    pair_window = Window.partitionBy(*PAIR).orderBy("hour")
    bucketed_events = events.withColumn(
        "hour", coalesce(unix_seconds(utc_hour("changed_at")), lit(-(2**63)))
    )
    bucketed_events = snapshot(
        bucketed_events.withColumn("before", lag("present").over(hour_window))
    ).frame
    hourly_summaries = bucketed_events.groupBy(*PAIR, "hour").agg(
        expr("bool_or(before IS NULL AND present) AS begins_present"),
        expr("max(struct(changed_at, present)).present AS ends_present"),
        expr("count_if(present AND NOT before) AS reopened"),
    )
    hour_start_state = hourly_summaries.withColumn(
        "was_present", lag("ends_present", default=False).over(pair_window)
    )
    periods_opened = expr("reopened + int(begins_present AND NOT was_present)")
    hour_start_state = hour_start_state.select(
        *PAIR,
        "hour",
        "was_present",
        (F.sum(periods_opened).over(pair_window) - periods_opened).alias("earlier"),
    )
    transitions = bucketed_events.join(
        prepare_lookup_table(hour_start_state), [*PAIR, "hour"]
    ).filter("present != coalesce(before, was_present)")
    return transitions.withColumn(
        "period", col("earlier") + F.sum(col("present").cast("int")).over(hour_window)
    )


def get_pairs_as_of(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Return the pairs that were valid at `as_of`. The result can be used as `credits` in a `Catalog`."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    return periods.filter(
        has_started & (col("valid_to").isNull() | (col("valid_to") > as_of))
    ).select(PAIR)
