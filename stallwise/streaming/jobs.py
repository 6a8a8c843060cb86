"""Streaming jobs that share their transformations with the batch jobs.

No job uses a watermark, because crawls can arrive weeks late and must still be included. Upserts
resolve conflicts by ordering on column values rather than arrival time, so results do not depend
on batch size, arrival order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stallwise.cleaning.records import (
    dedup_order,
    summarize_daily_quality,
    parse_numeric_fields,
    repair_raw_records,
    standardize,
)
from stallwise.collection.files import file_outcomes, merge_files
from stallwise.collection.pages import (
    RECORD_ORDER,
    flatten_pages,
    page_problems,
    record_identity,
)
from stallwise.columns import PRODUCT_ID, PRODUCT_KEY, RECORD_NO, RULE_SCORES
from stallwise.evaluation.metrics import MODEL_KEY
from stallwise.evaluation.predictions import decode
from stallwise.integration.products import normalize_listings
from stallwise.integration.validation import find_invalid_listings
from stallwise.labeling.frozen import FrozenRules
from stallwise.operators.firsts import with_hash_prefix
from stallwise.sources.keyed_table import KeyedTable
from stallwise.sources.scratch import scratch_scope
from stallwise.streaming.sinks import Sinks, StreamJob, state_on_disk


def start_file_merge(files: DataFrame, sinks: Sinks) -> StreamJob:
    """Append crawl file records to ``merged_raw`` and per-file outcomes to ``file_report``."""
    records = merge_files(files)
    outcomes = file_outcomes(files)
    queries = [
        sinks.append(records, "merged_raw"),
        sinks.append(outcomes, "file_report"),
    ]
    root = sinks.workspace.root
    return StreamJob(queries, lambda: root.read_table("merged_raw", records.schema))


def start_page_collection(pages: DataFrame, sinks: Sinks) -> StreamJob:
    """Upsert into ``collected_records`` and ``page_problems`` as API pages arrive."""
    records_table = KeyedTable(
        sinks.workspace, "collected_records", record_identity(), RECORD_ORDER
    )
    problems_table = KeyedTable(sinks.workspace, "page_problems", ["page_id"], [])
    problems_query = sinks.upsert(page_problems(pages), problems_table)
    return _start_upsert_job(records_table, flatten_pages(pages), sinks, problems_query)


def start_best_records(raw_records: DataFrame, sinks: Sinks) -> StreamJob:
    """Repair raw records and upsert the top-ranked record per product into ``best_records``."""
    table = KeyedTable(
        sinks.workspace, "best_records", with_hash_prefix(*PRODUCT_KEY), dedup_order()
    )
    return _start_upsert_job(table, repair_raw_records(raw_records), sinks)


def start_daily_quality(raw_records: DataFrame, sinks: Sinks) -> StreamJob:
    """Upsert counts per crawl date and platform into ``daily_quality``. Counts never decrease."""
    key_columns = ["crawl_date", "platform"]
    table = KeyedTable(
        sinks.workspace, "daily_quality", key_columns, [desc("n_records")]
    )
    counts = summarize_daily_quality(parse_numeric_fields(standardize(raw_records)))
    return _start_upsert_job(table, counts, sinks)


def start_labeling(listings: DataFrame, rules: FrozenRules, sinks: Sinks) -> StreamJob:
    """Upsert scores and labels into ``live_labels`` and quarantine invalid listings."""
    table = KeyedTable(
        sinks.workspace, "live_labels", with_hash_prefix(PRODUCT_ID), RECORD_NO
    )
    scores_ddl = ", ".join(f"{score} double" for score in RULE_SCORES)
    schema = StructType.fromDDL(
        f"{PRODUCT_ID} string, record_no bigint, {scores_ddl}, label string"
    )

    def label_and_upsert(batch_df: DataFrame) -> None:
        with scratch_scope(listings.sparkSession):
            table.upsert(rules.label(batch_df).select(*schema.names))

    queries = [
        sinks.each_batch(normalize_listings(listings), table.name, label_and_upsert),
        sinks.append(find_invalid_listings(listings), "rejected_listings"),
    ]
    return StreamJob(queries, lambda: table.read(schema))


def start_daily_accuracy(prediction_log: DataFrame, sinks: Sinks) -> StreamJob:
    """Upsert each model's daily accuracy into ``daily_accuracy``.

    Predictions can be redelivered at any time, so the deduplication state retains every ID on disk.
    """
    key_columns = ["score_date", *MODEL_KEY]
    table = KeyedTable(sinks.workspace, "daily_accuracy", key_columns, [desc("n_rows")])
    accuracy = (
        decode(prediction_log)
        .withColumn("score_date", col("scored_at").cast("date"))
        .groupBy(*key_columns)
        .agg(count("*").alias("n_rows"), count_if("correct").alias("n_correct"))
        .withColumn("accuracy", expr("n_correct / n_rows"))
    )
    with state_on_disk(prediction_log.sparkSession):
        return _start_upsert_job(table, accuracy, sinks)


def _start_upsert_job(
    table: KeyedTable, stream: DataFrame, sinks: Sinks, *extra_queries: StreamingQuery
) -> StreamJob:
    """Start a job that upserts ``stream`` into ``table``, which is empty until rows arrive."""
    return StreamJob(
        [sinks.upsert(stream, table), *extra_queries], lambda: table.read(stream.schema)
    )
