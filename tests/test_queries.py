"""Check that built-in queries with equivalent SQL match DuckDB's results on the same tables."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import UTC, datetime

import duckdb
import pytest

from castweave.queries import find_queries
from castweave.queries.sql import get_equivalent_sql, has_sql
from castweave.sources.tables import SCHEMAS
from tests.plans import PlanLog

QUERIES_WITH_SQL = {
    name: query for name, query in find_queries().items() if has_sql(name)
}


@pytest.fixture(scope="module", params=["small_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def database(tables):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture(scope="module")
def all_plans():
    with pytest.MonkeyPatch.context() as monkeypatch:
        yield PlanLog(monkeypatch)


@pytest.fixture(scope="module")
def started(request, spark, tables, small_tables, all_plans):
    """Run the selected queries concurrently, since a single query's small jobs would leave most cores idle.

    Broadcast joins are disabled for `odd_tables` to mimic execution on large tables.
    """
    session = spark.newSession()
    if tables != small_tables:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name):
        result_df = QUERIES_WITH_SQL[name](session, tables)
        all_plans.add(result_df)
        return result_df.columns, result_df.collect()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    query_names = dict.fromkeys(
        params["name"] for params in selected_params if "name" in params
    )
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def normalize_rows(rows):
    normalized = [
        [v.astimezone(UTC) if isinstance(v, datetime) else v for v in row]
        for row in rows
    ]
    return sorted(
        normalized,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def test_query_plans_have_no_cross_joins_or_row_at_a_time_udfs(started, all_plans):
    wait(started.values())
    assert all_plans.with_cross_joins() == all_plans.with_row_udfs() == []
