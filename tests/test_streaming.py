"""Test that streaming results match batch results regardless of arrival order or restarts."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stallwise.integration.products import integrate_listings
from stallwise.labeling.frozen import FrozenRules
from stallwise.sources import tables
from stallwise.sources.keyed_table import KeyedTable
from stallwise.sources.scratch import materialize
from stallwise.streaming import jobs, queries
from stallwise.streaming.sinks import Sinks
from tests.awkward_tables import generate_edge_case_tables
from tests.sql_pairs import SQL_PAIRS
from tests.support import (
    add_file,
    assert_same_records,
    make_input_df,
    make_raw_record,
    collect_as_dicts,
    run_sql,
)

SOURCES = {
    queries.stream_merge_files: tables.CRAWL_FILES,
    queries.stream_collect_pages: tables.API_PAGES,
    queries.stream_best_record: tables.RAW_LISTINGS,
    queries.stream_daily_raw_quality: tables.RAW_LISTINGS,
    queries.stream_label_listings: tables.STAGED_LISTINGS,
    queries.stream_prediction_accuracy: tables.PREDICTION_LOG,
}


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.mark.parametrize("query", SOURCES, ids=lambda query: query.__name__)
def test_stream_handles_late_data_after_restart(spark, data_dir, workspace, query):
    table = SOURCES[query]
    records = generate_edge_case_tables()[table]
    if query is queries.stream_label_listings:
        with workspace.writing("frozen") as output:
            FrozenRules.measure(
                materialize(integrate_listings(make_input_df(spark, table, records)))
            ).save(output)

    batch_size = len(records) // 3
    for batch in (records[2 * batch_size :], records[batch_size : 2 * batch_size]):
        add_file(data_dir, table, batch)
        query(spark, data_dir, workspace.root.path)
    add_file(data_dir, table, records[:batch_size])
    one_year_ago = time.time() - 365 * 86_400
    os.utime(Path(table.path(data_dir), "part-2.parquet"), (one_year_ago, one_year_ago))

    actual = collect_as_dicts(query(spark, data_dir, workspace.root.path))
    assert_same_records(actual, run_sql(data_dir, SQL_PAIRS[query]))


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_best_record,
        queries.stream_daily_raw_quality,
        queries.stream_prediction_accuracy,
    ],
    ids=lambda query: query.__name__,
)
def test_replaying_a_written_but_uncommitted_batch_is_idempotent(
    spark, data_dir, workspace, monkeypatch, query
):
    add_file(data_dir, SOURCES[query], generate_edge_case_tables()[SOURCES[query]])
    original_upsert = KeyedTable.upsert

    def upsert_and_crash(table, df):
        original_upsert(table, df)
        raise ConnectionError("lost")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patched.setattr(KeyedTable, "upsert", upsert_and_crash)
        query(spark, data_dir, workspace.root.path)

    actual = collect_as_dicts(query(spark, data_dir, workspace.root.path))
    assert_same_records(actual, run_sql(data_dir, SQL_PAIRS[query]))


def test_running_job_picks_up_new_files(spark, data_dir, workspace):
    add_file(data_dir, tables.RAW_LISTINGS, [make_raw_record(1, id="a")])
    raw_stream = tables.RAW_LISTINGS.read_stream(spark, data_dir, files_per_batch=1)
    job = jobs.start_best_records(
        raw_stream, Sinks(workspace, every="100 milliseconds")
    )
    try:
        job.queries[0].processAllAvailable()
        add_file(
            data_dir,
            tables.RAW_LISTINGS,
            [make_raw_record(2, id="a", quantity_sold_value=99)],
        )
        job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert [row.record_no for row in job.read().collect()] == [2]


@pytest.mark.parametrize("query", SOURCES, ids=lambda query: query.__name__)
def test_stream_without_input_files_returns_empty_dataframe(spark, tmp_path, query):
    Path(SOURCES[query].path(tmp_path)).mkdir()
    result_df = query(spark, str(tmp_path))
    assert result_df.columns and result_df.isEmpty()
