from castweave.operators.components import label_connected_components


def test_sparse_graph_converges_in_few_iterations(spark, saved_steps):
    # Build a random tree by linking each vertex to one with a lower ID.
    tree_edges_df = spark.range(1, 50_000).selectExpr(
        "id", "pmod(xxhash64(7, id), id) AS neighbour"
    )
    cross_edges_df = spark.range(50_000).selectExpr(
        "id % 10000 AS id", "pmod(xxhash64(8, id), 10000) AS neighbour"
    )
    components_df = label_connected_components(
        spark.range(50_000), tree_edges_df.union(cross_edges_df)
    )
    assert components_df.select("component").distinct().count() == 1
    assert (
        sum(step.rows > 0 for step in saved_steps if "neighbour" in step.frame.columns)
        <= 4
    )
