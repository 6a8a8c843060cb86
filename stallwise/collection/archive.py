"""Crawl archive: raw records stored as JSON arrays, with one platform, category and crawl per file.

Each collection run appends a batch directory, e.g. ``ARCHIVE/batch-000001``, without modifying
existing batches. Its ``categories`` subdirectory uses the crawlers' file format, so the merge job
can read the archive directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from stallwise.collection.files import merge_files, read_file_tree
from stallwise.collection.pages import RECORD_COLUMNS, RECORD_ORDER
from stallwise.columns import RAW_FIELDS, RAW_MIXED_FIELDS
from stallwise.functions.json_values import mixed_as_json
from stallwise.operators.lookups import LookupTable
from stallwise.session import run_concurrently
from stallwise.sources.folders import Folder
from stallwise.sources.scratch import materialize, scratch_scope

CRAWL_KEY = ("crawl_id", "platform", "category_name")
RECORDS_PER_FILE = 10_000

# The leading underscore hides this table from the merge job.
_PAGE_INDEX_PATH = "_index/pages"

# Record lineage fields as (column name, JSON key, data type).
_LINEAGE_FIELDS = (
    ("page_id", "page_id", "bigint"),
    ("pos", "page_pos", "int"),
    ("crawl_id", "crawl_id", "bigint"),
)


def add_to_archive(records_df: DataFrame, archive: Folder) -> None:
    """Append materialized collected records to the archive, skipping already archived pages.

    Numbers and strings keep their JSON types. New files are published atomically, so rerunning
    is safe whether or not the previous run completed.
    """
    spark = archive.spark
    batches = [archive / name for name in archive.names() if name.startswith("batch-")]
    with scratch_scope(spark):
        if batches:
            archived_pages_df = spark.read.parquet(
                *(batch.path_of(_PAGE_INDEX_PATH) for batch in batches)
            )
            records_df = materialize(
                records_df.join(archived_pages_df, "page_id", "anti")
            )
            if records_df.isEmpty():
                return
        batch_no = (
            max((int(batch.name.partition("-")[2]) for batch in batches), default=0) + 1
        )
        with archive.publishing(f"batch-{batch_no:06d}") as batch:
            run_concurrently(
                spark,
                lambda: _write_files(
                    _to_json_arrays(records_df), batch.path_of("categories")
                ),
                lambda: batch.write_table(
                    _PAGE_INDEX_PATH, records_df.select("page_id").distinct()
                ),
            )


def read_archive(archive: Folder) -> DataFrame:
    """Read the collected records from the archive's files."""
    files_df = read_file_tree(archive.spark, archive.path)
    records_df = merge_files(
        files_df, [*(key for _, key, _ in _LINEAGE_FIELDS), *RAW_FIELDS]
    )
    lineage_cols = {
        column: col(key).cast(dtype) for column, key, dtype in _LINEAGE_FIELDS
    }
    return records_df.withColumns(lineage_cols).select(*RECORD_COLUMNS)


def list_crawls(pages_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each crawl's start time, distinct page count, record count and ``written`` flag."""
    page_stats_df = pages_df.groupBy(*CRAWL_KEY).agg(
        expr("translate(left(string(min(fetched_at)), 16), ' :', '_-') AS crawl_stamp"),
        count_distinct("page_id").alias("n_pages"),
    )
    record_counts_df = records_df.groupBy(*CRAWL_KEY).agg(count("*").alias("n_records"))
    crawls_df = page_stats_df.join(record_counts_df, list(CRAWL_KEY), "left").fillna(
        0, "n_records"
    )
    return crawls_df.withColumn("written", col("n_records") > 0)


def _to_json_arrays(records_df: DataFrame) -> DataFrame:
    """Serialize each crawl as a JSON array, splitting large crawls by ``page_id`` hash bucket."""
    file_counts_df = records_df.groupBy(*CRAWL_KEY).agg(
        ceil(count("*") / RECORDS_PER_FILE).alias("files")
    )
    joined_df = LookupTable.of(file_counts_df.filter("files > 1"), CRAWL_KEY).attach_to(
        records_df, spread_by="page_id"
    )
    fields = (
        mixed_as_json(col(name)).alias(name) if name in RAW_MIXED_FIELDS else name
        for name in RAW_FIELDS
    )
    lineage_cols = (col(column).alias(key) for column, key, _ in _LINEAGE_FIELDS)
    entry = struct(*RECORD_ORDER, to_json(struct(*lineage_cols, *fields)).alias("json"))
    return (
        joined_df.groupBy(*CRAWL_KEY, pmod(xxhash64("page_id"), "files"))
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(concat(lit("["), array_join("entries.json", ","), lit("]")))
    )


def _write_files(json_df: DataFrame, path: str) -> None:
    """Write each JSON string verbatim to its own file.

    CSV is the only Spark writer that supports a custom file extension. With quoting disabled
    and a single column, it only adds a trailing newline.
    """
    json_df.write.options(extension="json", maxRecordsPerFile=1).csv(
        path, sep="\x01", quote=""
    )
