"""Streaming queries over a data directory.

Each query processes the available files and returns its output table. Rerunning it with the same
``workspace`` processes only new files. If ``every`` is set to a trigger interval such as
'1 minute', the query runs until interrupted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallwise.labeling.frozen import get_or_create_frozen_rules
from stallwise.sources import tables
from stallwise.sources.workspace import Workspace
from stallwise.streaming import jobs
from stallwise.streaming.sinks import Sinks


def stream_merge_files(
    spark: SparkSession, data_dir: str, workspace: str = "", every: str = ""
) -> DataFrame:
    """Append incoming crawl files to the merged raw table and return it."""
    files = tables.CRAWL_FILES.read_stream(spark, data_dir)
    return jobs.start_file_merge(files, _create_sinks(spark, workspace, every)).finish()


def stream_collect_pages(
    spark: SparkSession, data_dir: str, workspace: str = "", every: str = ""
) -> DataFrame:
    """Flatten incoming API pages from all marketplaces into raw records."""
    pages = tables.API_PAGES.read_stream(spark, data_dir)
    return jobs.start_page_collection(
        pages, _create_sinks(spark, workspace, every)
    ).finish()


def stream_best_record(
    spark: SparkSession, data_dir: str, workspace: str = "", every: str = ""
) -> DataFrame:
    """Deduplicate incoming raw records, keeping the top-ranked record per product."""
    raw_records = tables.RAW_LISTINGS.read_stream(spark, data_dir)
    return jobs.start_best_records(
        raw_records, _create_sinks(spark, workspace, every)
    ).finish()


def stream_daily_raw_quality(
    spark: SparkSession, data_dir: str, workspace: str = "", every: str = ""
) -> DataFrame:
    """Count total, usable and missing-price records per crawl date and marketplace."""
    raw_records = tables.RAW_LISTINGS.read_stream(spark, data_dir)
    return jobs.start_daily_quality(
        raw_records, _create_sinks(spark, workspace, every)
    ).finish()


def stream_label_listings(
    spark: SparkSession, data_dir: str, workspace: str = "", every: str = ""
) -> DataFrame:
    """Score and label incoming listings using market statistics frozen on the first run."""
    sinks = _create_sinks(spark, workspace, every)
    rules = get_or_create_frozen_rules(
        sinks.workspace, tables.STAGED_LISTINGS.read(spark, data_dir)
    )
    listings = tables.STAGED_LISTINGS.read_stream(spark, data_dir)
    return jobs.start_labeling(listings, rules, sinks).finish()


def stream_prediction_accuracy(
    spark: SparkSession, data_dir: str, workspace: str = "", every: str = ""
) -> DataFrame:
    """Compute each model's daily accuracy incrementally from the prediction log."""
    prediction_log = tables.PREDICTION_LOG.read_stream(spark, data_dir)
    return jobs.start_daily_accuracy(
        prediction_log, _create_sinks(spark, workspace, every)
    ).finish()


def _create_sinks(spark: SparkSession, workspace: str, every: str) -> Sinks:
    return Sinks(Workspace.at(spark, workspace), every)
