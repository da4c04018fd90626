"""Compare each query with its DuckDB reference SQL on sample, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from probewatch.operators.series import SLICE_ROWS_SETTING
from probewatch.queries import catalog, sql
from tests.support.compare import assert_same_rows, run_reference_sql

# These settings also simulate cluster conditions: windows exceed the in-memory buffer, series
# are sliced, automatic broadcast joins are disabled, and the session time zone is not UTC.
SETTINGS = {
    "sample": {"spark.sql.windowExec.buffer.in.memory.threshold": "500"},
    "odd": {
        SLICE_ROWS_SETTING: "9",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def checks(
    request, new_session, data_root, odd_dir, empty_dir
) -> Iterator[dict[tuple, Future]]:
    """Run the selected test cases concurrently, since each mostly waits on small Spark jobs."""
    data_dirs = {
        "sample": str(data_root / "sf0.001"),
        "odd": odd_dir,
        "empty": empty_dir,
    }

    def check_query(query_name: str, dataset: str) -> None:
        result_df = catalog()[query_name](
            new_session(SETTINGS[dataset]), data_dirs[dataset]
        )
        if query_name in sql.list_sql_queries():
            expected = run_reference_sql(query_name, data_dirs[dataset])
            assert (
                expected.num_rows or dataset != "odd"
            ), "the odd data must exercise every query"
            assert_same_rows(result_df, expected)
        else:
            assert result_df.toArrow().num_rows == 0 or dataset != "empty"

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(check_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", catalog())
@pytest.mark.parametrize("data", SETTINGS)
def test_query(checks, name, data):
    """Queries without reference SQL are only smoke-tested here; other tests check their results."""
    checks[name, data].result()
