from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from castweave.sources.tables import SCHEMAS
from castweave.sources.tsv import (
    get_accepted_records,
    drop_positions,
    project_tsv,
    read_tsv,
    get_rejected_lines,
    scan_lines,
    write_tsv,
)
from tests.builders import multiset, dump_lines, frame, rows

FIELDS = st.none() | st.text(
    st.characters(exclude_categories=["Cs"], exclude_characters="\t\r\n"), max_size=6
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(records=st.lists(st.tuples(*[FIELDS] * 6), min_size=15, max_size=30))
@example(
    records=[
        ("#n1", '"unclosed', " padded ", "", "\\N", 'back\\slash "q"'),
        ("n2", "é😀", None, "'", ",", ""),
    ]
)
def test_round_trip_preserves_rows_and_reads_missing_values_as_null(
    spark, tmp_path_factory, records
):
    path = f"{tmp_path_factory.mktemp('export')}/people"
    write_tsv(frame(spark, records, SCHEMAS["people"]), path)
    expected = [
        tuple(None if value in ("", "\\N") else value for value in record)
        for record in records
    ]
    assert rows(read_tsv(spark, path, "people")) == multiset(*expected)


def test_header_is_optional_and_extra_fields_are_ignored(spark, folder):
    Path(folder, "ratings.tsv").write_text("id\trating\tvotes\nt1\t7.5\t12\textra\n")
    assert rows(read_tsv(spark, folder, "ratings")) == multiset(
        ("t1", Decimal("7.5"), 12, None)
    )
    assert read_tsv(spark, folder, "ratings", header=False).count() == 2


def test_skips_only_first_line_of_each_file(spark, folder):
    Path(folder, "a.tsv").write_text("id\trating\tvotes\nt1\t7.5\t12\n")
    Path(folder, "b.tsv").write_text("Short Header\nt2\t1.0\t5\n")
    Path(folder, "c.tsv").write_text("t1\t7.5\t12\n" * 400)
    Path(folder, "empty.tsv").write_text("")
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    assert rows(
        read_tsv(small_partition_session, folder, "ratings").select("title_id")
    ) == multiset(*[("t1",)] * 400, ("t2",))


def test_preserves_raw_text_of_unparseable_numbers(spark, folder):
    Path(folder, "ratings.tsv").write_text("t1\t7,5\t3000000000\nt2\t\\N\t9\n")
    assert rows(read_tsv(spark, folder, "ratings", header=False)) == multiset(
        ("t1", None, None, '{"average_rating":"7,5","num_votes":"3000000000"}'),
        ("t2", None, 9, None),
    )


def test_project_tsv_drops_fields_by_position_without_schema(spark, folder):
    Path(folder, "any.tsv").write_text('k1\t\\N\tx\nk2\t" \tx\tmore\t\n')
    assert rows(project_tsv(spark, folder, [2, 0], header=False)) == multiset(
        ("k1", ("\\N",)), ("k2", ('" ', "more", ""))
    )
    assert rows(project_tsv(spark, f"{folder}/any.tsv", [])) == multiset(
        ("k2", ("k2", '" ', "x", "more", ""))
    )
    with pytest.raises(SparkRuntimeException, match="fewer than 4 fields"):
        project_tsv(spark, folder, [3], header=False).count()


@pytest.mark.parametrize("short_row", ["t2\t6.0", ""])
def test_short_row_fails_even_if_its_missing_field_is_not_used(
    spark, folder, short_row
):
    Path(folder, "ratings.tsv").write_text(
        f"id\trating\tvotes\n{short_row}\nt1\t7.5\t12\n"
    )
    with pytest.raises(SparkRuntimeException, match="fewer than 3 fields"):
        read_tsv(spark, folder, "ratings").select("title_id").collect()


@pytest.fixture(scope="module")
def lines(spark):
    # Synthetic lines, most of them deliberately malformed.
    return dump_lines(
        spark,
        ("ratings", 1, 0, "id\trating\tvotes"),
        ("ratings", 2, 0, 't1\t\\N\t\t"extra'),
        ("ratings", 3, 0, ""),
        ("ratings", 4, 0, "\\N\t5.0\t7"),
        ("credits", 2, 0, "t1\t1\t\tactor\t\t"),
        ("posters", 1, 0, "a\tb\tc"),
    )


def test_each_line_gets_the_first_status_that_applies(lines):
    assert rows(
        scan_lines(lines).select(
            "line_id", "status", "field_count", "record_id", "field_values"
        )
    ) == multiset(
        (1, "header", 3, None, None),
        (2, "ok", 4, "t1", ("t1", None, None)),
        (3, "short", 1, None, None),
        (4, "no_id", 3, None, None),
        (5, "no_id", 6, None, None),
        (6, "unknown_kind", 3, None, None),
    )


def test_lines_are_accepted_or_rejected_with_a_reason(lines):
    assert rows(
        get_accepted_records(scan_lines(lines), "ratings", "line_id")
    ) == multiset((2, "t1", None, None, None))
    rejected_df = get_rejected_lines(scan_lines(lines)).select("line_id", "reason")
    assert rows(rejected_df) == multiset(
        (3, "short"), (4, "no_id"), (5, "no_id"), (6, "unknown_kind")
    )


def test_strict_scan_fails_only_on_a_short_line(lines):
    assert scan_lines(lines.filter("line_id != 3"), strict=True).count() == 5
    with pytest.raises(SparkRuntimeException, match="too few fields"):
        scan_lines(lines, strict=True).count()


@pytest.mark.parametrize("positions", [[0, 2], [2, 0, 2]])
def test_drop_positions_preserves_raw_key_and_remaining_fields(lines, positions):
    projected_df = drop_positions(lines, {"ratings": positions}).select(
        "line_id", "record_id", "kept"
    )
    assert rows(projected_df) == multiset(
        (2, "t1", ("\\N", '"extra')), (4, "\\N", ("5.0",))
    )
