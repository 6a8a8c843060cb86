"""Multi-stage queries over a data directory.

Queries that write output take a ``workspace`` path and default to a temporary workspace.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from stallwise.collection.jobs import run_merge
from stallwise.columns import LISTING_METRICS, PRODUCT_ID, RULE_SCORES, TEST, TRAIN
from stallwise.evaluation.metrics import METRIC_COLUMNS, MODEL_KEY
from stallwise.features.jobs import build_feature_table
from stallwise.functions.text import or_unknown
from stallwise.integration.products import integrate_listings
from stallwise.plans.recrawl import merge_and_relabel, merge_crawl, product_table
from stallwise.session import run_concurrently
from stallwise.sources.scratch import materialize, scratch_scope, stores_result
from stallwise.sources.tables import (
    CRAWL_FILES,
    LATER_LISTINGS,
    RAW_LISTINGS,
    STAGED_LISTINGS,
)
from stallwise.sources.workspace import Workspace

# Tables written by the preparation stages, as (result name, stage, output table name).
_STAGE_TABLES = (
    ("cleaned", "clean", "cleaned"),
    ("integrated", "integrate", "integrated"),
    ("features", "features", "features"),
    ("labeled", "label", "labeled"),
    ("scaled_train", "scale", TRAIN),
    ("scaled_test", "scale", TEST),
    ("encoded_train", "encode", TRAIN),
    ("encoded_test", "encode", TEST),
)
