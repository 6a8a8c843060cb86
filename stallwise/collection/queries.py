"""Collection queries over a data directory.

Queries that write output take a ``workspace`` path and default to a temporary workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from stallwise.collection.jobs import (
    archive_pages,
    merge_archive,
    run_collection,
    run_merge,
)
from stallwise.columns import RAW_FIELDS
from stallwise.operators.lookups import LookupTable
from stallwise.sources.tables import API_PAGES, CRAWL_FILES
from stallwise.sources.workspace import Workspace


def write_category_files(
    spark: SparkSession, data_dir: str, workspace: str = ""
) -> DataFrame:
    """Archive records from all marketplaces as JSON per crawl and return the crawl summary."""
    return archive_pages(
        API_PAGES.read(spark, data_dir), Workspace.at(spark, workspace)
    )


def merge_collected_crawls(
    spark: SparkSession,
    data_dir: str,
    workspace: str = "",
    cutoff: str = "2026-04-01 00:00",
) -> DataFrame:
    """Archive crawls that started before ``cutoff``, then the later ones, and merge the archive."""
    ws = Workspace.at(spark, workspace)
    pages_df = API_PAGES.read(spark, data_dir)
    is_early = F.min("fetched_at") < lit(cutoff).cast("timestamp_ntz")
    crawl_lookup = LookupTable.of(
        pages_df.groupBy("crawl_id").agg(is_early.alias("is_early")), ["crawl_id"]
    )
    flagged_df = crawl_lookup.attach_to(pages_df, spread_by="page_id")
    for predicate in ("is_early", "NOT is_early"):
        archive_pages(flagged_df.filter(predicate).drop("is_early"), ws)
    return merge_archive(ws).select("crawl_id", "position", *RAW_FIELDS)
