"""Check that each Spark query with a SQL equivalent matches that SQL's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stallwise.operators import lookups
from tests.awkward_tables import generate_edge_case_tables
from tests.sql_pairs import SQL_PAIRS
from tests.support import (
    add_file,
    as_if_large,
    assert_same_records,
    collect_as_dicts,
    run_sql,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark, sample_data, tmp_path_factory):
    """Provide the sample tables, then edge-case tables with large-input join strategies forced."""
    if request.param == "sample":
        yield sample_data
        return
    edge_case_dir = str(tmp_path_factory.mktemp("awkward"))
    for table, records in generate_edge_case_tables().items():
        for part in range(3):
            add_file(edge_case_dir, table, records[part::3])
    with as_if_large(spark), pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(lookups, "ROWS_PER_SALT", 10)
        yield edge_case_dir


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Yield a future per selected query, run concurrently as each mostly waits on small jobs."""
    tests = [item for item in request.session.items if item.module is request.module]
    queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            q: pool.submit(lambda q=q: collect_as_dicts(q(spark, data_dir)))
            for q in queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_PAIRS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(data_dir, running, query):
    result = running[query].result()
    assert result
    assert_same_records(result, run_sql(data_dir, SQL_PAIRS[query]))
