"""Test streaming jobs over several micro-batches, with one failure injected between a batch's write and its commit."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, unix_seconds
from castweave.sources.tables import stream_table
from castweave.streaming.credit_feed import (
    ChangeActivity,
    CreditUpsert,
    DegreeUpdates,
    NewCollaborations,
)
from castweave.streaming.deliveries import DeliveryIngest
from castweave.streaming.requests import RequestTrends
from tests.builders import (
    timestamp_at,
    multiset,
    cast_links,
    catalog,
    make_changes_df,
    dump_lines,
    requests,
    rows,
    chain_links,
)


@pytest.fixture
def feed(spark, folder):
    """Provide a helper that processes each input batch with a new job instance and returns the last job."""

    def run_batches(make_job, table_name, *batches):
        for batch_index, batch_df in enumerate(batches):
            batch_df.write.parquet(
                f"{folder}/input/{table_name}.parquet", mode="append"
            )
            stream_df = stream_table(spark, f"{folder}/input", table_name)
            if batch_index == 1:
                with pytest.raises(StreamingQueryException):
                    inject_failure_after_save(make_job(f"{folder}/job")).catch_up(
                        stream_df
                    )
            job = make_job(f"{folder}/job")
            job.catch_up(stream_df)
        return job

    return run_batches


def inject_failure_after_save(job):
    process_batch = job.take_in

    def process_batch_then_fail(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise RuntimeError("stopped")

    job.take_in = process_batch_then_fail
    return job


def test_deliveries_are_stored_and_counted_exactly_once(spark, feed):
    # Synthetic test data; some lines are intentionally malformed.
    first_batch_df = dump_lines(
        spark,
        ("ratings", 2, 0, "t1\t7.5\t12"),
        ("posters", 1, 0, "header"),
        ("posters", 2, 0, "x"),
    )
    later_lines = [
        ("ratings", 1, 0, "header"),
        ("ratings", 3, 0, "t1\t7.5\t12"),
        ("ratings", 4, 0, ""),
    ]
    second_batch_df = dump_lines(spark, *later_lines, first_id=4)
    job = feed(
        lambda folder: DeliveryIngest(spark, folder),
        "dump_lines",
        first_batch_df,
        second_batch_df,
    )
    assert rows(
        job.result()
        .withColumn("delivered_at", unix_seconds("delivered_at"))
        .drop("file_name")
    ) == multiset(
        ("ratings", 1, 2, 1, timestamp_at(6).timestamp()),
        ("posters", 1, 0, 1, timestamp_at(3).timestamp()),
    )
    assert rows(
        job.appended("ratings").select("line_id", "title_id", "num_votes")
    ) == multiset((1, "t1", 12), (5, "t1", 12))
    assert rows(job.appended("quarantine").select("line_id", "reason")) == multiset(
        (3, "unknown_kind"), (6, "short")
    )


def test_out_of_order_add_does_not_restore_deleted_credit(spark, feed):
    credits_df = catalog(spark, cast_links(t1="n1 n2")).credits.filter(
        "title_id = 't1' OR title_id IS NULL"
    )
    first_batch_df = make_changes_df(
        spark,
        (5, 5, "remove", "t1", "n2"),
        (6, 5, "add", "t2", "n1"),
        (7, 5, None, "t1", "n1"),
    )
    second_batch_df = make_changes_df(
        spark,
        (9, 4, "add", "t1", "n2"),
        (4, 5, "remove", "t2", "n1"),
        (8, 9, "add", "\\N", "n1"),
    )
    job = feed(
        lambda folder: CreditUpsert(spark, folder, credits_df),
        "credit_changes",
        first_batch_df,
        second_batch_df,
    )
    assert rows(job.result().drop("changed_at")) == multiset(
        ("t1", "n1", None), ("t2", "n1", 6)
    )


def test_duplicate_and_late_changes_count_once_in_their_event_time_hour(spark, feed):
    first_batch_df = make_changes_df(
        spark, (1, 0.2, "add", "t1", "n1"), (2, 500, "remove", "t1", "n1")
    )
    late_batch_df = make_changes_df(
        spark, (3, 0.9, "add", "", "n1"), (4, 1, "add", "t1", "n1")
    ).withColumn("logged_at", lit(timestamp_at(2)))
    job = feed(
        lambda folder: ChangeActivity(spark, folder),
        "credit_changes",
        first_batch_df,
        late_batch_df.unionByName(first_batch_df),
    )
    assert rows(
        job.result().withColumn("hour_start", unix_seconds("hour_start"))
    ) == multiset(
        (timestamp_at(0).timestamp(), 1, 0, 1, 1),
        (timestamp_at(1).timestamp(), 1, 0, 0, 0),
        (timestamp_at(500).timestamp(), 0, 1, 0, 0),
    )


def test_new_collaboration_uses_earliest_change_even_if_it_arrives_last(spark, feed):
    input_catalog = catalog(spark, cast_links(t1="n1 n2", t2="n2 n3", t3="n1"))
    first_batch_df = make_changes_df(
        spark,
        (1, 9, "add", "t1", "n3"),
        (2, 9, "add", "t1", "nUnknown"),
        (3, 9, "add", "t1", "n1"),
    )
    second_batch_df = make_changes_df(
        spark, (4, 2, "add", "t3", "n3"), (5, 1, "remove", "t1", "n3")
    )
    job = feed(
        lambda folder: NewCollaborations(spark, folder, input_catalog),
        "credit_changes",
        first_batch_df,
        second_batch_df,
    )
    assert rows(job.result().drop("changed_at")) == multiset(("n1", "n3", 4, "t3"))


def test_degrees_update_when_links_are_added_and_removed(spark, feed):
    input_catalog = catalog(
        spark,
        chain_links(6)
        + cast_links(tSide="n0 nSide", tDetour="n2 nSide", tLeaf="n0 nLeaf"),
    )

    def make_job(folder):
        return DegreeUpdates(spark, folder, input_catalog, "n0", max_degrees=3)

    additions_df = make_changes_df(
        spark, (1, 1, "add", "t3", "n0"), (2, 1, "add", "tUnknown", "n5")
    )
    stale_change = (5, 0, "remove", "t3", "n0")
    removals_df = make_changes_df(
        spark,
        (3, 2, "remove", "tSide", "n0"),
        (4, 2, "remove", "tLeaf", "nLeaf"),
        stale_change,
    )
    job = feed(make_job, "credit_changes", additions_df, removals_df)
    decreased = [("n3", 3, 1), ("n4", None, 1), ("n5", None, 2)]
    increased = [("nSide", 1, 3), ("nLeaf", 1, None)]
    assert rows(job.result()) == multiset(*decreased, *increased)

    restore_changes = [(7, 3, "add", "tSide", "n0"), (8, 3, "add", "tLeaf", "nLeaf")]
    revert_df = make_changes_df(spark, (6, 3, "remove", "t3", "n0"), *restore_changes)
    assert rows(feed(make_job, "credit_changes", revert_df).result()) == multiset()


def test_rows_written_by_single_degree_update_are_independent_of_graph_size(
    spark, folder, saved_rows
):
    rows_written = []
    for num_spokes in (5, 500):
        input_catalog = catalog(
            spark,
            [
                (f"t{i}", person)
                for i in range(num_spokes)
                for person in ("nHost", f"n{i}")
            ],
        )
        job = DegreeUpdates(spark, f"{folder}/{num_spokes}", input_catalog, "nHost")
        saved_rows.clear()
        job.take_in(make_changes_df(spark, (1, 1, "remove", "t3", "nHost")), 0)
        rows_written.append(
            (
                sum(saved_rows),
                spark.read.parquet(f"{folder}/{num_spokes}/tree/*batch-0").count(),
            )
        )
        assert rows(job.result()) == multiset(("n3", 1, None))
    assert rows_written[0] == rows_written[1]


def test_late_requests_update_top_names_for_their_utc_day(spark, feed):
    def make_target_requests(*names, first_id):
        return requests(
            spark, *((None, None, name, None) for name in names), first_id=first_id
        )

    first_batch_df = make_target_requests("Bo", "Bo", "Cy", "Di", first_id=21)
    late_batch_df = make_target_requests("Al", "Al", "\\N", None, "Bo ", first_id=1)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        job = feed(
            lambda folder: RequestTrends(spark, folder, names_per_day=2),
            "requests",
            first_batch_df,
            late_batch_df,
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    monday = date(2025, 2, 3)
    tuesday = date(2025, 2, 4)
    assert rows(job.result()) == multiset(
        (monday, 1, "Al", 2), (monday, 2, "Bo", 2), (tuesday, 1, "Di", 1)
    )
