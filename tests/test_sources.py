"""Test folders, workspaces and keyed tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc
from stallwise.session import run_concurrently
from stallwise.sources.keyed_table import KeyedTable
from stallwise.sources.scratch import materialize, shared_folder, stores_result
from stallwise.sources.small_tables import collect_small, small_table
from stallwise.sources.workspace import MissingStageError
from tests.support import collect_column_by_key, count_shuffled_rows


def make_offers(spark, *rows):
    return small_table(spark, rows, "product string, sold int, note string")


@pytest.fixture
def best_offers(workspace):
    return KeyedTable(workspace, "offers", ["product"], [desc("sold")])


def test_csv_has_byte_order_mark_and_round_trips(spark, folder):
    report_df = make_offers(spark, ('Ốp "lưng", loại\n1', 3, None))
    folder.write_csv("report.csv", report_df)
    csv_bytes = Path(folder.path_of("report.csv")).read_bytes()
    assert csv_bytes.startswith(b"\xef\xbb\xbfproduct,sold,note\n")
    assert (
        folder.read_csv("report.csv", dict(report_df.dtypes)).collect()
        == report_df.collect()
    )


def test_missing_csv_reads_as_empty_dataframe(folder):
    df = folder.read_csv("absent.csv", {"model": "string", "accuracy": "double"})
    assert df.isEmpty() and df.columns == ["model", "accuracy"]


def test_writes_do_not_overwrite_existing_paths(spark, folder):
    folder.write_text("note.txt", "first")
    folder.write_table("rows", spark.range(2))
    with pytest.raises(FileExistsError):
        folder.write_text("note.txt", "second")
    with pytest.raises(AnalysisException, match="already exists"):
        folder.write_table("rows", spark.range(5))
    assert (folder.read_text("note.txt"), folder.read_table("rows").count()) == (
        "first",
        2,
    )


def test_temporary_folder_cleanup_preserves_sibling_files(folder):
    folder.write_text("kept.txt", "mine")
    with folder.short_lived("batch") as temp_folder:
        temp_folder.write_text("note.txt", "passing")
    assert folder.names() == ["kept.txt"]


def test_collect_small_rejects_tables_over_the_row_limit(spark):
    with pytest.raises(ValueError, match="at most 10 rows"):
        collect_small(spark.range(11), max_rows=10)


def test_intermediate_tables_are_written_to_the_shared_folder(spark):
    shared_path = shared_folder(spark).path.removeprefix("file:")
    assert all(shared_path in path for path in materialize(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_latest_ignores_partially_written_output(workspace):
    with pytest.raises(MissingStageError):
        workspace.latest("clean")
    with workspace.writing("clean") as first:
        first.write_text("note.txt", "whole")
    with pytest.raises(KeyboardInterrupt), workspace.writing("clean") as second:
        second.write_text("note.txt", "half")
        raise KeyboardInterrupt
    assert workspace.latest("clean") == first
    with workspace.writing("clean") as third:
        third.write_text("note.txt", "whole again")
    assert workspace.latest("clean") == third


def test_workspace_tracks_output_lineage(workspace):
    def commit_stage(stage, source=None):
        with workspace.writing(stage, source) as output:
            return output

    clean_output = commit_stage("clean")
    features_output = commit_stage("features", commit_stage("integrate", clean_output))
    assert (
        commit_stage("clean")
        != workspace.ancestor(features_output, "clean")
        == clean_output
    )
    with pytest.raises(MissingStageError, match="raw"):
        workspace.ancestor(features_output, "raw")


def test_upsert_replaces_only_with_higher_ranked_rows(spark, best_offers):
    best_offers.upsert(
        make_offers(spark, ("a", 5, "stored"), ("b", 5, "stored"), (None, 5, "stored"))
    )
    snapshot_df = best_offers.read()
    best_offers.upsert(
        make_offers(spark, ("a", 6, "better"), ("b", 5, "tie"), (None, 4, "worse"))
    )
    best_offers.upsert(make_offers(spark, ("c", 1, "new"), ("c", 0, "worse")))
    expected_notes = {"a": "better", "b": "stored", None: "stored", "c": "new"}
    assert (
        collect_column_by_key(best_offers.read(), "product", "note") == expected_notes
    )
    assert set(collect_column_by_key(snapshot_df, "product", "note").values()) == {
        "stored"
    }


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, best_offers):
    best_offers.upsert(make_offers(spark, *[(str(i), 0, "base") for i in range(100)]))
    base_files = set(best_offers.read().inputFiles())
    for i in range(8):
        best_offers.upsert(make_offers(spark, (str(i), 1, "update")))
    files = set(best_offers.read().inputFiles())
    assert base_files < files and len({Path(file).parent for file in files}) <= 4
    assert best_offers.read().agg(count("*"), F.sum("sold")).first() == (100, 8)


def test_failed_upsert_leaves_table_unchanged(spark, best_offers):
    best_offers.upsert(make_offers(spark, ("a", 5, "stored")))
    failing_df = spark.range(9).selectExpr(
        "string(id) AS product",
        "9 AS sold",
        "IF(id < 8, 'new', raise_error('lost')) AS note",
    )
    with pytest.raises(Exception, match="lost"):
        best_offers.upsert(failing_df)
    assert best_offers.read().collect() == [("a", 5, "stored")]


def test_upserts_clean_up_only_the_writers_own_stale_folders(
    spark, workspace, best_offers
):
    best_offers.upsert(make_offers(spark, ("first", 0, "by another writer")))
    table = KeyedTable(
        workspace, "offers", ["product"], [desc("sold")], grace_seconds=0
    )
    for i in range(12):
        table.upsert(make_offers(spark, (str(i), 1, "new")))
    folders = (workspace.root / "offers").names()
    assert (
        folders[0] == "run-000001" and len(folders) <= 5 and table.read().count() == 13
    )


def test_small_changes_do_not_shuffle_a_large_table(
    spark, many_partitions, best_offers
):
    best_offers.upsert(make_offers(spark, *[(str(i), 0, "base") for i in range(1000)]))
    best_offers.upsert(make_offers(spark, ("1", 1, "better"), (None, 1, "new")))
    assert count_shuffled_rows(best_offers.read()) == 3
    matched_df = best_offers.read_matching(
        make_offers(spark, ("1", 0, ""), ("2", 0, ""), ("x", 0, ""))
    )
    assert count_shuffled_rows(matched_df) == 3
    assert collect_column_by_key(matched_df, "product", "note") == {
        "1": "better",
        "2": "base",
    }


def test_only_owned_folders_can_be_removed(folder):
    folder.write_text("note.txt", "kept")
    folder.new("own").remove()
    with pytest.raises(PermissionError):
        folder.remove()
    assert folder.names() == ["note.txt"]


def test_job_deletes_scratch_tables_but_keeps_its_result(spark):
    scratch_paths = []

    @stores_result
    def run_job(df):
        (materialized_df,) = run_concurrently(spark, lambda: materialize(df))
        scratch_paths.extend(
            Path(uri.removeprefix("file:")) for uri in materialized_df.inputFiles()
        )
        assert all(path.exists() for path in scratch_paths)
        return materialized_df

    assert run_job(spark.range(5)).count() == 5
    assert scratch_paths and not any(path.exists() for path in scratch_paths)
