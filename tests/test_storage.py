from pathlib import Path

import pytest

from castweave.sources.files import (
    publish_once,
    publish_table,
    publishing,
    list_visible_children,
)
from castweave.sources.reports import ReportStore, write_report_file
from tests.builders import frame, rows

# Synthetic names that attempt path traversal or violate file system limits.
UNSAFE_NAMES = [
    "../../Up_Out.txt",
    "/Root_A:B.txt",
    "A%2FB_\\.txt",
    "A/B_\\.txt",
    "😀" * 200 + "_X.txt",
    "_\x00.txt",
]
REPORTS_SCHEMA = "report_name string, request_id long, report string"


def test_failed_write_leaves_no_partial_output(spark, folder):
    with pytest.raises(InterruptedError), publishing(
        spark, f"{folder}/table"
    ) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        assert list_visible_children(spark, folder) == []
        raise InterruptedError
    assert list(Path(folder).iterdir()) == []


def test_published_table_is_never_overwritten(spark, folder):
    publish_table(spark.range(3), f"{folder}/table")
    with pytest.raises(FileExistsError):
        publish_table(spark.range(5), f"{folder}/table")
    assert publish_once(spark.range(5), f"{folder}/table").count() == 3


def test_report_files_stay_in_output_dir_and_overwrite_only_same_name(spark, folder):
    safe_names = ["ZoëO'Hara_BoJr..txt", "zoëo'hara_[*]?.gz.txt"]
    output_dir = Path(folder, "a b/é")
    store = ReportStore(spark, f"{folder}/store")
    store.save(
        frame(
            spark,
            [(name, 1, "née\n😀") for name in UNSAFE_NAMES + safe_names],
            REPORTS_SCHEMA,
        )
    )
    exported_files = {
        row.report_name: row for row in store.hand_out(str(output_dir)).collect()
    }
    contents_by_path = {path: path.read_bytes() for path in Path(folder).rglob("*.txt")}
    assert contents_by_path == {
        output_dir / row.file_name: "née\n😀\n".encode()
        for row in exported_files.values()
    }
    assert (
        len(contents_by_path) == len(UNSAFE_NAMES + safe_names)
        and [exported_files[name].file_name for name in safe_names] == safe_names
    )
    assert {(row.content, row.byte_count) for row in exported_files.values()} == {
        ("née\n😀\n", 10)
    }

    write_report_file(
        frame(spark, [(safe_names[0], 2, "No Connections Found")], REPORTS_SCHEMA),
        str(output_dir),
    )
    assert (output_dir / safe_names[0]).read_bytes() == b"No Connections Found"
    assert store.hand_out(str(output_dir), safe_names[:1]).count() == 1
    assert {
        path: path.read_bytes() for path in output_dir.iterdir()
    } == contents_by_path


def test_report_store_upserts_by_report_name(spark, folder):
    schema = REPORTS_SCHEMA
    store = ReportStore(spark, folder)
    store.save(frame(spark, [(name, 1, "old") for name in UNSAFE_NAMES], schema))
    store.save(frame(spark, [(UNSAFE_NAMES[0], 2, "née\n😀")], schema))
    assert [store.fetch(name) for name in (*UNSAFE_NAMES[:2], "absent")] == [
        "née\n😀",
        "old",
        None,
    ]
    assert store.read().count() == len(UNSAFE_NAMES)
