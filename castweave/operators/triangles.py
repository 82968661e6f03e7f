"""Exact triangle counting on the collaboration graph, without enumerating triangles inside dense titles.

Each edge is either *dense* (the two people share a dense title, or `crowd`) or *sparse* (they do not).
Triangles with three sparse edges are found by intersecting adjacency lists.
The rest are counted per group (`troupe`) of people who share the same dense titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, try_divide

from castweave.operators.collaboration import TROUPE_PAIR, Collaborations
from castweave.operators.numbering import assign_dense_ids
from castweave.plans.skew import grid_join, prepare_lookup_table
from castweave.plans.snapshots import snapshot, table_snapshot, union_all


def clustering(collaborations: Collaborations) -> DataFrame:
    """Return the triangle count and local clustering coefficient of each person with at least one collaborator."""
    sparse_counts = _count_sparse_triangles(collaborations)
    partial_counts = [sparse_counts.drop("others")]
    if collaborations.has_crowds:
        partial_counts += [
            _count_triangles_with_one_dense_edge(collaborations),
            _count_triangles_with_multiple_dense_edges(collaborations),
        ]
    triangles = (
        union_all(partial_counts)
        .groupBy("person_id")
        .agg(F.sum("triangles").alias("triangles"))
    )
    possible_triangles = (
        col("collaborator_count") * (col("collaborator_count") - 1.0) / 2
    )
    person_counts = (
        collaborations.counts(sparse_counts)
        .join(triangles, "person_id", "left")
        .fillna({"triangles": 0})
    )
    return person_counts.withColumn(
        "clustering", try_divide("triangles", possible_triangles)
    )


def _count_sparse_triangles(collaborations: Collaborations) -> DataFrame:
    """Count the sparse edges (`others`) and the `triangles` made only of sparse edges for each `person_id`.

    Each triangle is found from its lowest-degree vertex. With m co-occurrences, no vertex has more than
    sqrt(m) higher-degree neighbours, so adjacency lists stay short and a hub's neighbours are never
    paired. Members of the vertex's `clique` are known to be adjacent, so their pairs are counted, not enumerated.
    """
    sized_links = collaborations.ordinary.join(
        prepare_lookup_table(collaborations.ordinary.groupBy("title_id").count()),
        "title_id",
    )
    cooccurrences = sized_links.groupBy("person_id").agg(
        expr("sum(count - 1) AS meetings")
    )
    person_ranks = (
        assign_dense_ids(cooccurrences, ["meetings", "person_id"], "number")
        .for_join()
        .drop("meetings")
    )
    adjacency = table_snapshot(
        _build_forward_adjacency(collaborations, person_ranks)
    ).frame

    edges = adjacency.selectExpr("*", "array_except(above, clique) AS rest")
    edges = edges.selectExpr("*", "posexplode(above) AS (place, middle)")
    edges = edges.withColumn(
        "clique_place", expr("int(array_position(clique, middle))")
    )
    non_clique_tail = "slice(rest, place - clique_place + 2, size(rest))"
    full_tail = "slice(above, place + 2, size(above))"
    wedges = edges.selectExpr(
        "number AS low",
        "middle",
        f"if(clique_place > 0, {non_clique_tail}, {full_tail}) AS highs",
    )
    triangle_vertices = (
        wedges.filter("size(highs) > 0")
        .join(adjacency.selectExpr("number AS middle", "above").hint("merge"), "middle")
        .selectExpr(
            "concat(array(low, middle), array_intersect(above, highs)) AS corners"
        )
        .selectExpr(
            "size(corners) - 2L AS found",
            "posexplode_outer(corners) AS (corner, number)",
        )
    )
    partial_counts = [
        triangle_vertices.selectExpr(
            "number", "0L AS others", "if(corner < 2, found, 1) AS triangles"
        ).filter("triangles > 0"),
        edges.selectExpr(
            "middle AS number",
            "1L AS others",
            "if(clique_place > 0, size(clique) - 1L, 0) AS triangles",
        ),
        adjacency.selectExpr(
            "number",
            "size(above) AS others",
            "size(clique) * (size(clique) - 1L) div 2 AS triangles",
        ),
    ]
    totals = (
        union_all(partial_counts)
        .groupBy("number")
        .agg(*(F.sum(name).alias(name) for name in ("others", "triangles")))
    )
    return snapshot(totals.join(person_ranks, "number").drop("number")).frame


def _build_forward_adjacency(
    collaborations: Collaborations, person_ranks: DataFrame
) -> DataFrame:
    """Build the sorted list (`above`) of higher-ranked sparse neighbours for each vertex `number`.

    `clique` holds the neighbours from the single title that contributes the most, excluding anyone in a dense title.
    """
    links = collaborations.ordinary.join(
        collaborations.saved_members.for_join(), "person_id", "left"
    ).join(person_ranks, "person_id")
    casts = links.groupBy("title_id").agg(
        expr("sort_array(collect_list(number)) AS numbers"),
        expr("collect_list(if(troupe IS NULL, NULL, number)) AS crowded"),
    )
    adjacency = (
        casts.selectExpr(
            "numbers",
            "crowded",
            "posexplode(slice(numbers, 1, size(numbers) - 1)) AS (place, number)",
        )
        .selectExpr(
            "number", "slice(numbers, place + 2, size(numbers)) AS others", "crowded"
        )
        .groupBy("number")
        .agg(
            expr("sort_array(array_distinct(flatten(collect_set(others)))) AS above"),
            expr("max_by(array_except(others, crowded), size(others)) AS clique"),
        )
    )
    if not collaborations.has_crowds:
        return adjacency
    dense_edges = collaborations.direct.filter("in_crowd").join(
        person_ranks, "person_id"
    )
    dense_edges = dense_edges.join(
        person_ranks.toDF("other_id", "other"), "other_id"
    ).groupBy("number")
    return adjacency.join(
        dense_edges.agg(collect_list("other").alias("covered")), "number", "left"
    ).selectExpr(
        "number",
        *(
            f"coalesce(array_except({name}, covered), {name}) AS {name}"
            for name in ("above", "clique")
        ),
    )


def _count_triangles_with_one_dense_edge(collaborations: Collaborations) -> DataFrame:
    """Count, per person, the triangles with two sparse edges and one dense edge."""
    key = ["person_id", "other_troupe"]
    sparse_edges = collaborations.apart.dropna(subset="other_troupe")
    neighbours_per_group = snapshot(sparse_edges.groupBy(key).count()).frame
    # For a neighbour in a given group, count the person's other neighbours who share a dense title with them.
    common_neighbour_counts = (
        grid_join(
            neighbours_per_group.toDF("person_id", "troupe", "count"),
            collaborations.troupe_pairs,
            "troupe",
        )
        .groupBy(key)
        .agg(expr("sum(count) - 1 AS companions"))
    )
    edge_counts = sparse_edges.join(prepare_lookup_table(common_neighbour_counts), key)
    apex_counts = edge_counts.groupBy("person_id").agg(
        expr("sum(companions) div 2 AS triangles")
    )
    return apex_counts.unionByName(
        edge_counts.selectExpr("other_id AS person_id", "companions AS triangles")
    )


def _count_triangles_with_multiple_dense_edges(
    collaborations: Collaborations,
) -> DataFrame:
    """Count, per person, the triangles with two or three dense edges."""
    dense_pairs = collaborations.troupe_pairs
    sparse_edges = collaborations.apart.dropna(subset=TROUPE_PAIR)
    group_pairs = sparse_edges.groupBy(TROUPE_PAIR).agg(count("*").alias("pairs_apart"))
    group_pairs = group_pairs.unionByName(
        dense_pairs.select(*TROUPE_PAIR, "other_size"), allowMissingColumns=True
    )
    common_groups = _find_common_neighbour_groups(group_pairs, collaborations)
    common_counts = snapshot(
        common_groups.groupBy(*TROUPE_PAIR, "other_size").agg(
            F.sum("third_size").alias("common")
        )
    )
    endpoint_counts = sparse_edges.join(
        common_counts.for_join(), TROUPE_PAIR
    ).selectExpr("person_id", "common AS triangles")
    apex_counts = common_groups.filter("pairs_apart > 0").groupBy(
        col("third").alias("troupe")
    )
    apex_counts = apex_counts.agg(expr("sum(pairs_apart) div 2 AS triangles"))
    # From a person's ordered neighbour pairs, subtract those that repeat a vertex or include the person.
    all_dense_counts = common_counts.frame.groupBy("troupe").agg(
        expr("(sum(other_size * common) - 3 * sum(other_size) + 2) div 2 AS triangles")
    )
    member_counts = collaborations.members.join(
        prepare_lookup_table(apex_counts.unionByName(all_dense_counts)), "troupe"
    ).drop("troupe")
    return endpoint_counts.unionByName(member_counts)


def _find_common_neighbour_groups(
    group_pairs: DataFrame, collaborations: Collaborations
) -> DataFrame:
    """Join each pair of groups to every `third` group that shares a dense title with both, along with its size.

    A group's cluster (`home`) is its dense title with the most groups. All groups in a cluster are adjacent, so
    for a pair within one cluster they collapse to one row with a null `third`; enumerating them would be cubic.
    Only neighbours in other clusters (`outsiders`) are enumerated, starting from the endpoint that has fewer.
    """
    groups_per_title = prepare_lookup_table(
        collaborations.crowds.groupBy("title_id").agg(count("*").alias("troupes"))
    )
    cluster_expr = expr("max(struct(troupes, title_id)).title_id AS home")
    clusters = snapshot(
        collaborations.crowds.join(groups_per_title, "title_id")
        .groupBy("troupe", "count")
        .agg(cluster_expr)
    )
    cross_edges = snapshot(
        collaborations.troupe_pairs.select(TROUPE_PAIR)
        .join(clusters.for_join().drop("count"), "troupe")
        .join(
            clusters.for_join().toDF("other_troupe", "third_size", "third_home"),
            "other_troupe",
        )
        .filter("home != third_home")
        .selectExpr(
            "troupe AS end", "other_troupe AS third", "third_size", "third_home"
        )
    ).frame
    cross_edge_counts = cross_edges.groupBy(col("end").alias("troupe")).agg(
        count("*").alias("outsiders")
    )
    group_stats = clusters.frame.join(cross_edge_counts, "troupe", "left")
    endpoints = prepare_lookup_table(
        group_stats.selectExpr("troupe", "struct(outsiders, troupe, home)")
    )
    oriented_pairs = snapshot(
        group_pairs.join(endpoints.toDF("troupe", "one"), "troupe")
        .join(endpoints.toDF("other_troupe", "two"), "other_troupe")
        .selectExpr(
            *group_pairs.columns, "least(one, two) AS near", "greatest(one, two) AS far"
        )
    ).frame

    def join_cross_edges(pair_key: str, edge_key: str) -> DataFrame:
        keyed_edges = cross_edges.withColumn("key", expr(edge_key))
        return grid_join(
            oriented_pairs.withColumn("key", expr(pair_key)), keyed_edges, "key"
        )

    far_neighbours = collaborations.troupe_pairs.selectExpr(
        "troupe AS far_troupe", "other_troupe AS third"
    )
    outside_near_cluster = join_cross_edges("near.troupe", "end").withColumn(
        "far_troupe", col("far.troupe")
    )
    outside_near_cluster = outside_near_cluster.join(
        far_neighbours, ["far_troupe", "third"], "semi"
    )
    in_near_cluster = join_cross_edges(
        "struct(far.troupe AS end, near.home AS third_home)", "struct(end, third_home)"
    )
    cluster_sizes = prepare_lookup_table(
        clusters.frame.groupBy("home").agg(F.sum("count").alias("third_size"))
    )
    same_cluster_pairs = oriented_pairs.filter("near.home = far.home").selectExpr(
        "*", "near.home", "NULL AS third"
    )
    parts = (
        outside_near_cluster,
        in_near_cluster,
        same_cluster_pairs.join(cluster_sizes, "home"),
    )
    return union_all(
        [part.select(*group_pairs.columns, "third", "third_size") for part in parts]
    )
