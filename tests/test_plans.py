from functools import reduce
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    sort_array,
    spark_partition_id,
)

from castweave.plans.settings import get_broadcast_threshold
from castweave.plans.skew import (
    RepeatedJoin,
    grid_join,
    find_hot_keys,
    prepare_lookup_table,
    collect_sorted_lists,
    top_n_per_group,
    with_exclusive_running_total,
)
from castweave.plans.snapshots import (
    get_shared_folder,
    snapshot,
    sorted_checkpoint,
    table_snapshot,
    temporary_steps,
)
from castweave.sources.files import exists, publish_table
from tests.builders import multiset, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a 3,000-row DataFrame in which two thirds of the rows have key 0."""
    return snapshot(
        spark.range(3_000).selectExpr(
            "if(id < 2000, 0, id % 500 + 1) AS key", "id AS value"
        )
    ).frame


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_snapshot_records_row_count_size_and_metrics(spark):
    result = snapshot(
        spark.range(10).selectExpr("id", "array(repeat('é', 500)) AS texts"),
        greatest=F.max("id"),
    )
    assert (result.rows, result.facts) == (10, {"greatest": 9})
    assert 10_000 < result.size < 11_000
    assert snapshot(result.frame.filter("id < 0")).size == 0


def test_few_but_wide_rows_are_not_broadcast(spark):
    assert snapshot(spark.range(1_000)).is_small
    wide_df = spark.range(2).selectExpr(
        f"repeat(string(id), {get_broadcast_threshold(spark)}) AS text"
    )
    assert not snapshot(wide_df).is_small


def test_checkpoint_and_publish_never_modify_session_config(spark, folder, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "set", lambda *setting: pytest.fail(f"changed {setting}")
    )
    assert (
        publish_table(
            sorted_checkpoint(snapshot(spark.range(3)).frame, 2, "id"),
            f"{folder}/table",
        ).count()
        == 3
    )


def test_cleanup_removes_only_temporary_snapshots(spark):
    persistent_files = table_snapshot(spark.range(3)).frame.inputFiles()
    with temporary_steps():
        temporary_files = table_snapshot(spark.range(3)).frame.inputFiles()
    assert exists(spark, persistent_files[0]) and not exists(spark, temporary_files[0])


def test_plan_log_detects_cross_join_upstream_of_snapshot(spark, plans):
    assert (
        len(
            plans.with_cross_joins(
                snapshot(spark.range(2).crossJoin(spark.range(2).toDF("other"))).frame
            )
        )
        == 1
    )


def test_exclusive_running_totals_form_contiguous_ranges_per_group(skewed):
    totals_df = with_exclusive_running_total(
        skewed, "key", ["value"], col("value") + 1, "earlier"
    )
    next_offsets = {}
    for key, value, offset in totals_df.orderBy("earlier").collect():
        assert offset == next_offsets.get(key, 0)
        next_offsets[key] = offset + value + 1


@pytest.mark.parametrize("copies", [4, 8])
def test_iterative_self_joins_stay_fast_to_plan(spark, copies):
    state_df = spark.range(2)
    for _ in range(16):
        state_df = snapshot(
            reduce(lambda acc, df: acc.join(df, "id"), [state_df] * copies)
        ).frame
    assert state_df.count() == 2


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_only_high_frequency_keys_are_hot(skewed):
    assert rows(find_hot_keys(skewed, "key", shard_rows=1_000).frame) == multiset(
        (0, 2)
    )


def test_repeated_join_distributes_hot_key_and_shuffles_only_right_side(
    spark, skewed, no_broadcasts, capsys
):
    right_snapshot = snapshot(
        spark.range(0, 400).selectExpr("id AS key", "-id AS note")
    )
    repeated_join = RepeatedJoin(skewed, "key", shard_rows=100)
    left_plan, _, right_plan = capture_plan(
        repeated_join.join(right_snapshot), capsys
    ).partition("Scan ExistingRDD")
    assert "Exchange" not in left_plan and "Exchange" in right_plan
    assert (
        max_partition_share(repeated_join.join(right_snapshot).filter("key = 0")) < 0.8
    )
    for how in ("inner", "anti"):
        assert rows(repeated_join.join(right_snapshot, how)) == rows(
            skewed.join(right_snapshot.frame, "key", how)
        )


def test_large_lookup_table_uses_aqe_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skewed_df = session.range(50_000).selectExpr("if(id % 50 > 0, 0, id) AS key", "id")
    joined_df = skewed_df.join(
        prepare_lookup_table(skewed_df.groupBy("key").count()), "key"
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in capture_plan(joined_df, capsys)


def test_collected_list_for_hot_key_is_complete_and_sorted(skewed):
    entries_df = skewed.selectExpr("key", "string(value % 700) AS entry")
    expected_df = entries_df.groupBy("key").agg(sort_array(collect_list("entry")))
    assert rows(
        collect_sorted_lists(entries_df, "key", "entry", shard_rows=100)
    ) == rows(expected_df)


def test_grid_join_distributes_hot_key_pairs_across_partitions(skewed):
    left_df = skewed.filter("value >= 1900")
    right_df = skewed.filter("value >= 1950").toDF("key", "other")
    joined_df = grid_join(left_df, right_df, "key", block_members=8)
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert max_partition_share(joined_df) < 0.4


def test_top_n_per_group_limits_before_shuffle(skewed, capsys):
    top_df = top_n_per_group(skewed, ["key"], [desc("value")], 2)
    assert "2, Partial" in capture_plan(top_df, capsys)
    assert rows(top_df.filter("key = 0")) == multiset((0, 1999, 1), (0, 1998, 2))
