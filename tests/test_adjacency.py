from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from castweave.jobs.build import repair_graph
from castweave.operators.audits import find_graph_defects
from castweave.operators.vertices import (
    get_bipartite_edges,
    merge_vertices,
    reverse_title_lists,
)
from castweave.sources.adjacency import (
    get_malformed_lines,
    read_graph,
    read_lines,
    scan_adjacency,
    write_graph,
)
from tests.builders import adjacency_lines, multiset, frame, rows

# Synthetic test data, intentionally invalid.
MALFORMED_LINES = {
    "": "short",
    "n1\tAda": "short",
    "\\N\tAda\t[]": "no_id",
    "n1\tAda\t[t1": "bad_list",
    "n1\t\t": "bad_list",
}
INCONSISTENT_LINES = [
    "n1\tAda\t[t1, t1, t2, t9, n2]",
    "n1\tAda\t[t1]",
    "n2\t\\N\t[]",
    "t1\tOne\t[n1, n2]",
    "t2\tTwo\t[n7]",
]


def test_adjacency_lists_preserve_order_duplicates_and_whitespace(spark):
    lines_df = adjacency_lines(
        spark, "n1\t Ada \t[t2, , t1,t3,  t2, t2]\textra", "t1\t\t[]", "x1\t\\N\t[[a]]"
    )
    assert rows(
        scan_adjacency(lines_df).select("id", "name", "kind", "associations")
    ) == multiset(
        ("n1", " Ada ", "person", ("t2", "t1,t3", " t2", "t2")),
        ("t1", None, "title", ()),
        ("x1", None, None, ("[a]",)),
    )


def test_vertex_kind_prefixes_are_configurable(spark):
    scanned_df = scan_adjacency(
        adjacency_lines(spark, "p1\tAda\t[]"), prefixes={"person": "p", "title": "m"}
    )
    assert scanned_df.first().kind == "person"


def test_malformed_lines_are_quarantined_with_a_reason(spark):
    lines_df = adjacency_lines(spark, *MALFORMED_LINES, "n2\tBo\t[t1]")
    assert (
        dict(get_malformed_lines(lines_df).select("line_text", "reason").collect())
        == MALFORMED_LINES
    )
    assert rows(merge_vertices(lines_df).select("id")) == multiset(("n2",))


@pytest.mark.parametrize(("line", "reason"), MALFORMED_LINES.items())
def test_strict_mode_raises_on_malformed_line(spark, line, reason):
    with pytest.raises(SparkRuntimeException, match=reason):
        merge_vertices(
            adjacency_lines(spark, "n2\tBo\t[t1]", line), strict=True
        ).count()


def test_merge_selects_longest_name_and_longest_list_independently(spark):
    lines_df = adjacency_lines(
        spark, "n1\téé\t[t1, t1]", "n1\tabc\t[t9]", "n1\tabd\t[]", "n1\t\\N\t[t1, t10]"
    )
    assert rows(merge_vertices(lines_df)) == multiset(
        ("n1", "person", "abd", ("t1", "t10"), 4)
    )


def test_bipartite_edges_only_connect_person_and_title_vertices(spark):
    edges_df = get_bipartite_edges(
        merge_vertices(adjacency_lines(spark, *INCONSISTENT_LINES))
    ).select("id", "neighbour")
    assert rows(edges_df) == multiset(
        ("n1", "t1"), ("n1", "t2"), ("t1", "n1"), ("t1", "n2")
    )


def test_reversed_title_lists_are_compared_with_person_lists(spark):
    lines_df = adjacency_lines(
        spark, "n1\tAda\t[t1]", "n2\tBo\t[]", "t1\tOne\t[n1, n3, n2, n1]"
    )
    assert rows(reverse_title_lists(merge_vertices(lines_df))) == multiset(
        ("n1", "Ada", ("t1", "t1"), True),
        ("n2", "Bo", ("t1",), False),
        ("n3", None, ("t1",), None),
    )


def test_audit_finds_every_defect_and_repair_leaves_only_missing_names(spark, folder):
    lines_df = adjacency_lines(spark, *INCONSISTENT_LINES)
    assert rows(find_graph_defects(merge_vertices(lines_df))) == multiset(
        ("n1", "dead_end", 1),
        ("n1", "one_way", 2),
        ("n1", "repeated_entry", 1),
        ("n1", "repeated_line", 1),
        ("n2", "empty_list", 1),
        ("n2", "no_name", 1),
        ("t1", "one_way", 1),
        ("t2", "dead_end", 1),
    )
    repair_graph(lines_df, f"{folder}/sound")
    assert rows(
        find_graph_defects(merge_vertices(read_lines(spark, f"{folder}/sound")))
    ) == multiset(("n2", "no_name", 1))


def test_graph_write_read_round_trip(spark, folder):
    vertices = [
        ("person", "n1", 'Zoë "Z [😀], /', ("t1", "t1")),
        ("title", "odd id", None, ("n1",)),
    ]
    vertices_df = frame(
        spark,
        vertices,
        "kind string, id string, name string, associations array<string>",
    )
    write_graph(vertices_df, f"{folder}/graph", single_file=True)
    assert rows(read_graph(spark, f"{folder}/graph")) == multiset(*vertices)
    (titles_file,) = Path(folder).glob("graph/joinedTitles/part-*")
    assert titles_file.read_text(encoding="utf-8") == "odd id\t\\N\t[n1]\n"
