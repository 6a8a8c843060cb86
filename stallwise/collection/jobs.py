"""Jobs that build the raw table from stored responses or crawler files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from stallwise.collection.archive import (
    CRAWL_KEY,
    add_to_archive,
    list_crawls,
    read_archive,
)
from stallwise.collection.files import file_outcomes, is_category_file, merge_files
from stallwise.collection.pages import (
    MARKETPLACES,
    RECORD_ORDER,
    Marketplace,
    collect_records,
    page_problems,
    record_identity,
)
from stallwise.operators.firsts import first_per_key
from stallwise.operators.ranking import with_row_number
from stallwise.session import run_concurrently
from stallwise.sources.folders import Folder
from stallwise.sources.scratch import materialize, scratch_scope
from stallwise.sources.workspace import Workspace

log = logging.getLogger(__name__)

ARCHIVE = "archive"


def run_collection(
    pages_df: DataFrame,
    output: Folder,
    marketplaces: Sequence[Marketplace] = MARKETPLACES,
) -> DataFrame:
    """Parse the given marketplaces' pages and write the ``raw`` and ``page_problems`` tables."""
    pages_df = pages_df.filter(
        col("platform").isin([marketplace.platform for marketplace in marketplaces])
    )
    with scratch_scope(output.spark):
        records_df, (_, problem_counts) = run_concurrently(
            output.spark,
            lambda: output.write_table("raw", collect_records(pages_df, marketplaces)),
            lambda: output.write_measured(
                "page_problems", page_problems(pages_df).distinct(), pages=count("*")
            ),
        )
    if problem_counts["pages"]:
        log.warning("Skipped %d failed or unreadable pages", problem_counts["pages"])
    return records_df


def run_archiving(
    pages_df: DataFrame, records_df: DataFrame, archive: Folder, output: Folder
) -> DataFrame:
    """Append collected records to ``archive`` and write the ``crawls`` summary table."""
    _, (crawls_df, counts) = run_concurrently(
        output.spark,
        lambda: add_to_archive(records_df, archive),
        lambda: output.write_measured(
            "crawls", list_crawls(pages_df, records_df), empty=count_if(~col("written"))
        ),
    )
    if counts["empty"]:
        log.warning("Wrote nothing for %d crawls without records", counts["empty"])
    return crawls_df


def archive_pages(pages_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Ingest the pages into the workspace's archive and return a summary of their crawls."""
    with workspace.writing("collect") as output:
        return run_archiving(
            pages_df, run_collection(pages_df, output), workspace.root / ARCHIVE, output
        )


def merge_archive(workspace: Workspace) -> DataFrame:
    """Write all archived records to ``raw``, with a zero-based ``position`` within each crawl.

    Products are deduplicated again because a crawl's pages may have arrived over multiple runs.
    """
    with workspace.writing("raw") as output, scratch_scope(workspace.spark):
        archived_df = read_archive(workspace.root / ARCHIVE)
        deduplicated_df = materialize(
            first_per_key(archived_df, record_identity(), RECORD_ORDER)
        )
        numbered_df = with_row_number(deduplicated_df, CRAWL_KEY, RECORD_ORDER)
        zero_indexed_df = numbered_df.withColumn("position", expr("int(position - 1)"))
        return output.write_table("raw", zero_indexed_df)


def run_merge(files_df: DataFrame, output: Folder) -> DataFrame:
    """Merge all category files into the ``raw`` table and write the ``file_report`` table."""
    if files_df.filter(is_category_file()).isEmpty():
        raise FileNotFoundError(
            "No file matches categories/*.json; run the crawlers first"
        )
    merged_df, (_, counts) = run_concurrently(
        output.spark,
        lambda: output.write_table("raw", merge_files(files_df)),
        lambda: output.write_measured(
            "file_report",
            file_outcomes(files_df),
            empty=expr("count_if(status = 'empty')"),
            unreadable=expr("count_if(status = 'unreadable')"),
        ),
    )
    if any(counts.values()):
        log.warning(
            "Skipped %(empty)d empty and %(unreadable)d unreadable files", counts
        )
    return merged_df
