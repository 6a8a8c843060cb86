"""Helpers for building test data and comparing query results."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwise.columns import RAW_MIXED_FIELDS
from stallwise.sources import tables
from stallwise.sources.small_tables import small_table

NOON = datetime(2026, 3, 8, 12, 30)
INPUT_TABLES = (
    tables.RAW_LISTINGS,
    tables.API_PAGES,
    tables.CRAWL_FILES,
    tables.STAGED_LISTINGS,
    tables.LATER_LISTINGS,
    tables.LISTING_LABELS,
    tables.PREDICTION_LOG,
)


def to_mixed_value(value):
    """Convert a Python number or string to a mixed-type (num, txt) struct."""
    if value is None:
        return None
    if isinstance(value, str):
        return {"num": None, "txt": value}
    return {"num": float(value), "txt": None}


def make_raw_record(record_no, **changes):
    """Build a valid raw record with optional field overrides."""
    record = {
        "record_no": record_no,
        "crawl_date": "2026-03-08",
        "platform": "Alvio",
        "category_name": "Mũ vải",
        "id": str(record_no),
        "name": "Mũ vải gọn nhẹ",
        "price": 50_000,
        "discount_rate": 10,
        "rating_average": 4.5,
        "review_count": 5,
        "quantity_sold_value": 20,
        "brand": "Kespoq",
        "location": "Lam Vệ",
        **changes,
    }
    return {
        key: to_mixed_value(v) if key in RAW_MIXED_FIELDS else v
        for key, v in record.items()
    }


def listing(record_no, **changes):
    """Build a valid staged listing with optional field overrides."""
    return {
        "record_no": record_no,
        "id": str(record_no),
        "crawl_date": "2026-03-08",
        "platform": "Alvio",
        "category": "Mũ vải",
        "product_name": "Mũ vải gọn nhẹ",
        "current_price": 50_000.0,
        "discount_rate": 20.0,
        "rating_average": 4.5,
        "num_reviews": 5,
        "quantity_sold": 20,
        "brand": "Kespoq",
        "seller_location": "Lam Vệ",
        **changes,
    }


def make_api_page(page_id, platform, body, **changes):
    """Build a successful API response record with optional field overrides."""
    return {
        "page_id": page_id,
        "crawl_id": 1,
        "platform": platform,
        "category_name": "Mũ vải",
        "page_no": 1,
        "fetched_at": NOON,
        "http_status": 200,
        "body": body,
        **changes,
    }


def make_crawl_file(file_path, file_text):
    """Build a record for the crawl files table."""
    return {"file_path": file_path, "modified_at": NOON, "file_text": file_text}


def make_prediction(prediction_id, label, probabilities, **changes):
    """Build a prediction log record for the decision tree on the realistic feature set."""
    return {
        "prediction_id": prediction_id,
        "feature_set": "realistic",
        "model": "Decision Tree",
        "platform": "Alvio",
        "id": str(prediction_id),
        "label": label,
        "label_by_rule": False,
        "probabilities": probabilities,
        "scored_at": NOON,
        **changes,
    }


def make_input_df(spark, table, records):
    """Create a DataFrame with an input table's schema; missing fields are null."""
    rows = [[record.get(name) for name in table.types] for record in records]
    return small_table(spark, rows, table.schema)


def add_file(data_dir, table, records):
    """Append records to an input table in data_dir as a new Parquet file."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(list(records), schema), table_dir / file_name)


def collect_as_dicts(df):
    """Collect the rows of a DataFrame as dictionaries."""
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_column_by_key(df, key, column):
    """Collect a column into a dictionary by key, asserting that the keys are unique."""
    pairs = [(row[key], row[column]) for row in collect_as_dicts(df)]
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def run_sql(data_dir, sql):
    """Run SQL in DuckDB against the tables in data_dir and return rows as dictionaries."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(table.path(data_dir))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table.name} AS FROM '{files}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_records(actual, expected):
    """Assert that the records match in any order, within a floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        differences = {
            k: (actual_row[k], expected_row[k])
            for k in actual_row
            if not _values_match(actual_row[k], expected_row[k])
        }
        assert not differences, actual_row


@contextmanager
def as_if_large(spark):
    """Simulate large inputs by disabling partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_in_subtree(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return count_in_subtree(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-10)
            or math.isnan(a)
            and math.isnan(b)
        )
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_values_match(a[key], b[key]) for key in a)
    return type(a) is type(b) and a == b


def _sort_key(record):
    values = [value for _, value in sorted(record.items())]
    exact_values = [
        repr(value) for value in values if not isinstance(value, float | dict)
    ]
    return exact_values, [
        f"{value:.6g}" for value in values if isinstance(value, float)
    ]


@contextmanager
def spark_jobs(spark):
    """Yield a function that counts the Spark jobs started within the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
