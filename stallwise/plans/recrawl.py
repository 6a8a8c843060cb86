"""Incremental updates to the product table from new crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from stallwise.cleaning.records import dedup_order
from stallwise.columns import LISTING_COLUMNS, PRODUCT_ID
from stallwise.features.jobs import run_features
from stallwise.functions.numbers import first_match
from stallwise.labeling.hybrid import RULES_ONLY, LabelSettings
from stallwise.labeling.jobs import run_labeling
from stallwise.operators.lookups import LookupTable
from stallwise.sources.keyed_table import KeyedTable
from stallwise.sources.scratch import materialize, stores_result
from stallwise.sources.workspace import Workspace


def product_table(workspace: Workspace) -> KeyedTable:
    """Return the table that keeps each product's record with the most sales, then reviews."""
    return KeyedTable(workspace, "products", [PRODUCT_ID], dedup_order(arrival=()))


def merge_crawl(table: KeyedTable, products: DataFrame) -> DataFrame:
    """Upsert integrated ``products``, and return the table with the ``action`` taken on each row.

    Change detection reads only three columns of the target table, and a small crawl shuffles only
    its own products. Rows marked 'inserted' or 'updated' are written; the rest are marked 'kept'.
    """
    crawl = products.select(PRODUCT_ID, *LISTING_COLUMNS)
    if not table.exists():
        table.upsert(crawl)
        return table.read().withColumn("action", lit("inserted"))

    changes = _detect_changes(crawl, table)
    table.upsert(changes.drop("action"))
    actions = LookupTable.of(changes.select(PRODUCT_ID, "action"), [PRODUCT_ID])
    return (
        table.read().join(actions.joinable, PRODUCT_ID, "left").fillna("kept", "action")
    )


def rebuild_labels(workspace: Workspace, products: DataFrame) -> DataFrame:
    """Recompute and write features and rule labels for materialized ``products``; return labels."""
    with workspace.writing("product_features") as features_output:
        features = run_features(products, features_output)
    with workspace.writing("product_labels", source=features_output) as labels_output:
        return run_labeling(features, labels_output, LabelSettings(RULES_ONLY))


def merge_and_relabel(workspace: Workspace, products: DataFrame) -> DataFrame:
    """Merge integrated ``products`` into the product table, and relabel the entire table.

    Labels are relative to the whole market, so they can change even for unchanged products. Each
    row includes its ``action``, its ``previous_label`` and whether the label has ``changed``.
    """
    table = product_table(workspace)
    if workspace.find("product_labels") is None:
        rebuild_labels(workspace, table.read(products.schema))
    previous_labels = workspace.latest("product_labels").read_table("labeled")
    merged = materialize(merge_crawl(table, products))
    return (
        rebuild_labels(workspace, merged)
        .join(merged.select(PRODUCT_ID, "action"), PRODUCT_ID)
        .join(
            previous_labels.select(PRODUCT_ID, col("label").alias("previous_label")),
            PRODUCT_ID,
            "left",
        )
        .withColumn("changed", expr("coalesce(previous_label != label, false)"))
    )


@stores_result
def _detect_changes(crawl: DataFrame, table: KeyedTable) -> DataFrame:
    crawl = materialize(crawl)
    priority = struct("quantity_sold", "num_reviews")
    stored_priority = col("stored")
    action = first_match(
        [
            (stored_priority.isNull(), "inserted"),
            (priority > stored_priority, "updated"),
        ]
    )
    existing = table.read_matching(crawl).select(PRODUCT_ID, priority.alias("stored"))
    classified = crawl.join(existing, PRODUCT_ID, "left").select(
        *crawl.columns, action.alias("action")
    )
    return classified.filter("action IS NOT NULL")
