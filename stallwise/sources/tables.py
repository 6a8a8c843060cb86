"""Input tables and their schemas. Each is stored as ``NAME.parquet`` in a data directory."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallwise.columns import RAW_FIELDS, RAW_MIXED_FIELDS, require_columns
from stallwise.functions.json_values import MIXED_SCHEMA


@dataclass(frozen=True, eq=False)
class InputTable:
    """A Parquet input table, stored as a single file or a directory of files."""

    name: str
    types: dict[str, str]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read with the declared schema. Columns missing from the files are read as null."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like :meth:`read`, but raise if a declared column is missing from the files."""
        stored_df = spark.read.parquet(self.path(data_dir))
        require_columns(stored_df, self.types, f"Reading {self.name}")
        return self.read(spark, data_dir)

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Read the table as a streaming file source."""
        # The file source only accepts a single file via a glob, which also works for a directory.
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir).rstrip("/"))
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # Include late-arriving files: by default, files a week older than the newest are skipped.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{escaped_dir}/{{{self.name}}}.parquet"
        )


RAW_FIELD_TYPES = {
    name: MIXED_SCHEMA if name in RAW_MIXED_FIELDS else "string" for name in RAW_FIELDS
}

RAW_LISTINGS = InputTable("raw_listings", {"record_no": "bigint", **RAW_FIELD_TYPES})

API_PAGES = InputTable(
    "api_pages",
    {
        "page_id": "bigint",
        "crawl_id": "bigint",
        "platform": "string",
        "category_name": "string",
        "page_no": "int",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
)

CRAWL_FILES = InputTable(
    "crawl_files",
    {"file_path": "string", "modified_at": "timestamp_ntz", "file_text": "string"},
)

STAGED_LISTINGS = InputTable(
    "staged_listings",
    {
        "record_no": "bigint",
        "id": "string",
        "crawl_date": "string",
        "platform": "string",
        "category": "string",
        "product_name": "string",
        "current_price": "double",
        "discount_rate": "double",
        "rating_average": "double",
        "num_reviews": "bigint",
        "quantity_sold": "bigint",
        "brand": "string",
        "seller_location": "string",
        "product_url": "string",
    },
)

LATER_LISTINGS = InputTable("later_listings", STAGED_LISTINGS.types)

LISTING_LABELS = InputTable(
    "listing_labels",
    {
        "label_no": "bigint",
        "platform": "string",
        "id": "string",
        "label": "string",
        "fold": "string",
        "labeled_at": "timestamp_ntz",
    },
)

PREDICTION_LOG = InputTable(
    "prediction_log",
    {
        "prediction_id": "bigint",
        "feature_set": "string",
        "model": "string",
        "platform": "string",
        "id": "string",
        "label": "string",
        "label_by_rule": "boolean",
        "probabilities": "array<double>",
        "scored_at": "timestamp_ntz",
    },
)
