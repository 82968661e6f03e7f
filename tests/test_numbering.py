from castweave.operators.numbering import VertexIndexer
from tests.builders import multiset, frame, rows
from tests.shuffles import shuffled_rows

IDS = [*(f"n{i}" for i in range(300)), "", "N1", "é", "😀", "t1"]


def test_indices_preserve_id_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    vertices_df = frame(session, [(vertex,) for vertex in IDS], "id string")
    indexer = VertexIndexer(vertices_df.repartition(5))
    index_by_id = dict(indexer.numbered(vertices_df, "id", "own").collect())
    assert indexer.by_number().rdd.getNumPartitions() > 1
    assert [index_by_id[vertex] for vertex in sorted(IDS)] == sorted(
        set(index_by_id.values())
    )


def test_decoding_preserves_path_order_and_unknown_ids_are_not_indexed(
    spark, no_broadcasts
):
    indexer = VertexIndexer(frame(spark, [(vertex,) for vertex in IDS], "id string"))
    walks_df = frame(
        spark,
        [(1, "t1", "n10"), (2, "n2", "nx"), (3, None, "n2")],
        "walk int, start string, end string",
    )
    indexed_df = indexer.numbered(
        indexer.numbered(walks_df, "start", "first"), "end", "last"
    )
    paths_df = indexed_df.selectExpr("walk", "array(first, last, first) AS path")
    assert rows(indexer.spelled_out(paths_df, "walk", "path")) == multiset(
        (1, ("t1", "n10", "t1"))
    )


def test_decoding_shuffles_only_ids_used_in_paths(spark, no_broadcasts):
    indexer = VertexIndexer(
        frame(spark, [(f"n{i:04}",) for i in range(3_000)], "id string")
    )
    paths_df = frame(
        spark, [(1, [2_999, 7]), (2, None), (3, [])], "walk int, path array<int>"
    )
    with shuffled_rows(spark) as shuffle_counts:
        assert rows(indexer.spelled_out(paths_df, "walk", "path")) == multiset(
            (1, ("n2999", "n0007"))
        )
    assert 0 < sum(shuffle_counts) < 300
