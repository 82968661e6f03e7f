import os

import pytest

from castweave.plans import snapshots
from castweave.session import open_session
from tests.plans import PlanLog


@pytest.fixture(scope="session")
def spark():
    session = open_session(
        cores=8,
        settings={"spark.driver.memory": "4g", "spark.sql.shuffle.partitions": "4"},
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(sample_folder):
    return f"{sample_folder}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(sample_folder):
    return f"{sample_folder}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(sample_folder):
    """Return the path to the edge-case tables with nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(f"{sample_folder}/odd"):
        pytest.skip("the sample tables have no folder `odd`")
    return f"{sample_folder}/odd"


@pytest.fixture
def plans(monkeypatch):
    return PlanLog(monkeypatch)


@pytest.fixture
def saved_rows(monkeypatch):
    """Record the row count of every snapshot materialized after this fixture is set up."""
    row_counts, original_fn = [], snapshots._described

    def record_row_count(saved, metrics):
        snapshot = original_fn(saved, metrics)
        row_counts.append(snapshot.rows)
        return snapshot

    monkeypatch.setattr(snapshots, "_described", record_row_count)
    return row_counts


@pytest.fixture
def saved_steps(monkeypatch):
    """Record every snapshot materialized after this fixture is set up."""
    recorded, original_fn = [], snapshots._described
    monkeypatch.setattr(
        snapshots,
        "_described",
        lambda *args: recorded.append(snapshot := original_fn(*args)) or snapshot,
    )
    return recorded


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that joins are planned as if both sides were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
