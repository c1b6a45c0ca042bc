"""Compare each named query with its reference SQL on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from latchwork.named_queries import named_queries
from latchwork.operators.ordered import CHUNK_ROWS_SETTING
from latchwork.statements import has_statement, load_statement
from tests.support import collect_multiset, executed_plans, run_duckdb_sql

QUERIES = named_queries()

# Force large-table code paths on the edge-case dataset: chunk skewed groups, use shuffle joins and disable coalescing.
LARGE_SCALE_SETTINGS = {
    CHUNK_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kolkata",
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def folders(data_dir, odd_folder, empty_folder):
    return {
        "ordinary": str(data_dir / "sf0.001"),
        "hostile": odd_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def plans(spark):
    with executed_plans(spark) as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module")
def results(request, spark, folders, plans):
    """Yield futures for the selected cases, run concurrently because one small query leaves most cores idle."""

    def run_query(tables, name):
        session = spark.newSession()
        for key, value in (LARGE_SCALE_SETTINGS if tables == "hostile" else {}).items():
            session.conf.set(key, value)
        return QUERIES[name](session, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["ordinary", "hostile", "empty"])
def test_query_matches_reference_sql(results, plans, folders, tables, name):
    actual = results[tables, name].result()
    # The captured plans cover all table writes and result fetches since the previous test case.
    while plans:
        plan = plans.pop()
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan
        ], plan
    if has_statement(name):
        expected = run_duckdb_sql(folders[tables], load_statement(name))
        assert actual.column_names == expected.column_names
        assert collect_multiset(actual) == collect_multiset(expected)
    assert actual.num_rows or tables != "hostile"
