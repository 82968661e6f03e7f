"""Tests for batch job outputs and for job behaviour on interruption and rerun."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from castweave.cli import main
from castweave.jobs import build, degree_table, search
from castweave.operators.history import build_credit_periods
from castweave.sources import adjacency
from castweave.sources.adjacency import read_graph, read_lines
from tests.builders import (
    timestamp_at,
    multiset,
    cast_links,
    catalog,
    make_changes_df,
    dump_lines,
    requests,
    rows,
    table,
    chain_links,
    write_tables,
)

RAW_FILES = {
    "titles": [
        "id\tt\tname\to\ta\ts\te\tr\tg",
        't1\tmovie\t"Dusk\t\t\t\t\t\t',
        "t2\tshort\t\\N\t\t\t\t\t\t",
    ],
    "credits": [
        "title\tb\tperson\tc\tj\tn",
        *(f"{t}\t\t{p}\t\t\t" for t, p in cast_links(t1="n9 n10 n9 nX \\N", tX="n9")),
    ],
    "people": [
        "id\tname\tb\td\tp\tk",
        "n9\tAda Vale\t\t\t\t",
        "n10\tZoë Ash\t\t\t\t",
        "n11\tIdle\t\t\t\t",
    ],
}


def inject_write_failure(monkeypatch, module, function_name, path_part):
    """Patch a write function to raise InterruptedError when its path contains `path_part`."""
    original = getattr(module, function_name)

    def failing_write(df, path, *args):
        if path_part in path:
            raise InterruptedError
        return original(df, path, *args)

    monkeypatch.setattr(module, function_name, failing_write)


def get_part_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


@pytest.fixture
def raw_files(folder):
    for kind, lines in RAW_FILES.items():
        Path(folder, kind).write_text("\n".join(lines), encoding="utf-8")
    return [f"{folder}/{kind}" for kind in RAW_FILES]


def test_title_and_person_lists_build_separately_and_reject_overwrite(
    spark, folder, raw_files
):
    (titles_path, credits_path, people_path), graph_dir = raw_files, f"{folder}/graph"
    title_lists_df = build.build_title_lists(
        spark, titles_path, credits_path, graph_dir, single_file=True
    )
    assert rows(title_lists_df) == multiset(('t1\t"Dusk\t[n10, n9, n9, nX]',))
    assert (
        build.build_person_lists(spark, people_path, credits_path, graph_dir).count()
        == 2
    )
    assert sorted(path.parent.name for path in get_part_file_mtimes(graph_dir)) == [
        "joinedCrew",
        "joinedTitles",
    ]
    with pytest.raises(FileExistsError):
        build.build_title_lists(spark, titles_path, credits_path, graph_dir)


def test_truncated_row_fails_build_even_if_title_has_no_credits(
    spark, folder, raw_files
):
    titles_path, credits_path, _ = raw_files
    Path(titles_path).write_text("\n".join([*RAW_FILES["titles"], "\tcut off"]))
    with pytest.raises(SparkRuntimeException, match="fewer than 9 fields"):
        build.build_title_lists(spark, titles_path, credits_path, f"{folder}/graph")
    assert not Path(folder, "graph/joinedTitles").exists()


def test_cli_end_to_end_from_raw_files_to_reports(spark, folder, raw_files, capsys):
    graph_dir = f"{folder}/graph"
    search_request = ("Ada Vale", '"Dusk', "Zoë Ash", '"Dusk')
    build_args = ["build", graph_dir, *raw_files, "--single-file"]
    assert main(build_args, spark) == 0
    assert len(get_part_file_mtimes(graph_dir)) == 2
    assert rows(read_lines(spark, graph_dir)) == multiset(
        ('t1\t"Dusk\t[n10, n9, n9, nX]',),
        ("n9\tAda Vale\t[t1, t1, tX]",),
        ("n10\tZoë Ash\t[t1]",),
    )
    assert main(build_args, spark) == 2

    expected_report = (
        'Ada Vale was in "Dusk with Zoë Ash\nZoë Ash was found in 1 steps\n'
    )
    report_path = Path(folder, "AdaVale_ZoëAsh.txt")
    report_path.write_text("an earlier and much longer report " * 9)
    assert (
        main(
            [
                "connect",
                graph_dir,
                *search_request,
                "--report-folder",
                folder,
                "--strict",
            ],
            spark,
        )
        == 0
    )
    assert (
        capsys.readouterr().out
        == report_path.read_text(encoding="utf-8")
        == expected_report
    )

    requests(spark, search_request).write.parquet(f"{folder}/requests")
    assert (
        main(["export", graph_dir, f"{folder}/requests", f"{folder}/reports"], spark)
        == 0
    )
    assert main(["fetch", f"{folder}/reports", report_path.name], spark) == 0
    assert capsys.readouterr().out == expected_report

    assert (
        main(
            [
                "answer",
                graph_dir,
                f"{folder}/requests",
                f"{folder}/answers",
                "--max-degrees",
                "0",
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{folder}/answers").first().status == "no_path"

    assert main(["hand-out", f"{folder}/reports", f"{folder}/files"], spark) == 0
    assert (
        Path(folder, "files", report_path.name).read_text(encoding="utf-8")
        == expected_report
    )
    assert (
        main(
            [
                "project",
                raw_files[2],
                f"{folder}/names",
                "--drop",
                "0",
                "2",
                "3",
                "4",
                "5",
            ],
            spark,
        )
        == 0
    )
    assert ("n9", ("Ada Vale",)) in rows(spark.read.parquet(f"{folder}/names"))


def test_search_can_rerun_with_same_quarantine_folder(spark, folder):
    # Synthetic, intentionally malformed test data.
    lines_df = table(
        spark, "adjacency_lines", [{"line_id": 1, "line_text": "n1\tcut off"}]
    )
    for _ in range(2):
        search.load_search_engine(lines_df, quarantine_folder=folder)
    assert rows(
        spark.read.parquet(folder).groupBy("run", "reason").count().drop("run")
    ) == multiset(*[("short", 1)] * 2)


def test_rebuilds_point_in_time_graph_from_history(spark, folder):
    input_catalog = catalog(spark, cast_links(t1="n1 n2"))
    changes = [
        (1, 1, "add"),
        (2, 2, "remove"),
        (3, 2.1, "add"),
        (4, 2.2, "add"),
        (5, 2.2, "remove"),
        (6, 9, "add"),
    ]
    changes_df = make_changes_df(
        spark,
        *((*change, "t1", "n2") for change in changes * 2),
        (7, 3, "remove", "t9", "n1"),
    )
    build_credit_periods(
        input_catalog.credits.filter("title_id = 't1'"), changes_df
    ).write.parquet(f"{folder}/history")
    periods_df = spark.read.parquet(f"{folder}/history").select(
        "person_id", "period", "opened_by", "closed_by"
    )
    assert rows(periods_df) == multiset(
        ("n1", 1, None, None), ("n2", 1, None, 2), ("n2", 2, 3, 5), ("n2", 3, 6, None)
    )
    tables_dir = write_tables(f"{folder}/tables", input_catalog)
    for hour, expected_cast in [(2, ["n1"]), (2.1, ["n1", "n2"])]:
        assert (
            main(
                [
                    "rebuild",
                    f"{folder}/{hour}",
                    tables_dir,
                    f"{folder}/history",
                    timestamp_at(hour).isoformat(),
                ],
                spark,
            )
            == 0
        )
        assert (
            read_graph(spark, f"{folder}/{hour}")
            .filter("id = 't1'")
            .first()
            .associations
            == expected_cast
        )


def test_cli_runs_query_and_degrees_on_tables_folder(spark, folder):
    tables_dir = write_tables(f"{folder}/tables", catalog(spark, chain_links(2)))
    assert (
        main(
            ["query", tables_dir, "project_people", "--output", f"{folder}/names"],
            spark,
        )
        == 0
    )
    assert rows(spark.read.parquet(f"{folder}/names")) == multiset(
        ("n0", "N0"), ("n1", "N1")
    )
    assert main(["degrees", tables_dir, "n1", f"{folder}/run"], spark) == 0
    assert rows(spark.read.parquet(f"{folder}/run/degrees")) == multiset(
        ("n0", 1, "t0", "n1"), ("n1", 0, None, None)
    )


def test_build_from_dump_quarantines_malformed_lines(spark, folder):
    # Synthetic test data; the last two lines are intentionally malformed.
    lines_df = dump_lines(
        spark,
        ("people", 1, 0, RAW_FILES["people"][0]),
        ("people", 2, 0, "n1\tAl\t\t\t\t"),
        ("people", 3, 0, "n1\tAlma\t\t\t\t"),
        ("credits", 2, 0, "t1\t\tn1\t\t\t"),
        ("credits", 3, 0, "t2\t\tn1"),
        ("credits", 4, 0, "\\N\t\tn1\t\t\t"),
    )
    vertices_df = build.build_graph_from_dump(
        lines_df, f"{folder}/graph", f"{folder}/quarantine"
    )
    assert rows(vertices_df) == multiset(("person", "n1", "Alma", ("t1",)))
    quarantined_df = spark.read.parquet(f"{folder}/quarantine").select(
        "line_id", "reason"
    )
    assert rows(quarantined_df) == multiset((5, "short"), (6, "no_id"))


def test_edge_table_keeps_unknown_destinations_and_excludes_unknown_sources(
    spark, folder
):
    build.publish_graph_tables(catalog(spark, cast_links(t0="n0")), f"{folder}/tables")
    assert rows(
        spark.read.parquet(f"{folder}/tables/edges").select(
            "src", "dst", "times", "dead_end"
        )
    ) == multiset(
        ("t0", "n0", 2, False),
        ("n0", "t0", 2, False),
        ("t0", "nUnknown", 1, True),
        ("n0", "tUnknown", 1, True),
    )


def test_exported_neighbourhood_is_self_contained(spark, folder):
    build.export_neighbourhood(
        catalog(spark, chain_links(4)), "n0", f"{folder}/extract", degrees=1
    )
    exported_lines = sorted(
        row.line_text for row in read_lines(spark, f"{folder}/extract").collect()
    )
    assert exported_lines == ["n0\tN0\t[t0]", "n1\tN1\t[t0]", "t0\tT0\t[n0, n1]"]


def test_partial_graph_is_not_published_and_complete_graph_is_reused(
    spark, folder, monkeypatch
):
    input_catalog = catalog(spark, chain_links(3))
    search_request = ("N0", "T0", "N2", "T1")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, adjacency, "_write_lines", "joinedCrew")
        search.build_and_answer(input_catalog, requests(spark, search_request), folder)
    assert not Path(folder, "graph").exists()

    search.build_and_answer(input_catalog, requests(spark, search_request), folder)
    mtimes_before = get_part_file_mtimes(f"{folder}/graph")
    answers_df = search.build_and_answer(
        input_catalog, requests(spark, search_request, first_id=2), folder
    )
    assert get_part_file_mtimes(f"{folder}/graph") == mtimes_before
    assert rows(answers_df.select("request_id", "path")) == multiset(
        (1, "n0>t0>n1>t1>n2"), (2, "n0>t0>n1>t1>n2")
    )


def test_degree_table_resumes_after_interruption(spark, folder, monkeypatch):
    input_catalog = catalog(spark, chain_links(4), names={"nIdle": "Idle"})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_write_failure(patch, degree_table, "publish_once", "level-03")
        degree_table.publish_degree_table(input_catalog, "n0", folder, max_degrees=2)
    assert not Path(folder, "degrees").exists()
    spark.range(5).write.parquet(f"{folder}/progress/_draft-of-a-killed-run")
    mtimes_before = get_part_file_mtimes(folder)

    expected = multiset(
        ("n0", 0, None, None),
        ("n1", 1, "t0", "n0"),
        ("n2", 2, "t1", "n1"),
        ("n3", *[None] * 3),
        ("nIdle", *[None] * 3),
    )
    for _ in range(2):
        assert (
            rows(
                degree_table.publish_degree_table(
                    input_catalog, "n0", folder, max_degrees=2
                )
            )
            == expected
        )
    assert mtimes_before.items() <= get_part_file_mtimes(folder).items()
    with pytest.raises(ValueError, match="from n0"):
        degree_table.publish_degree_table(input_catalog, "n1", folder, max_degrees=2)
