"""DuckDB reference queries for multi-stage results, used for comparison in tests."""

from __future__ import annotations

from stallwise.cleaning.sql import CLEANED_LISTINGS
from stallwise.collection.sql import MERGED_RECORDS
from stallwise.features.sql import build_features_query
from stallwise.integration.sql import INTEGRATED_PRODUCTS, build_products_query
from stallwise.labeling.sql import build_labels_query

CLEANED_FILE_RECORDS = f"""
WITH raw_listings AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY file_path, pos) AS record_no FROM ({MERGED_RECORDS})
)
SELECT file_path, pos, survivors.* EXCLUDE (record_no)
FROM ({CLEANED_LISTINGS}) survivors JOIN raw_listings USING (record_no)
"""

LABEL_DISTRIBUTION = f"""
SELECT *, 100 * n_products / sum(n_products) OVER (PARTITION BY platform, category) AS share_pct
FROM (
    SELECT platform, coalesce(category, 'unknown') AS category, label, count(*) AS n_products,
        sum(quantity_sold)::BIGINT AS total_sold
    FROM ({build_labels_query(build_features_query(build_products_query(CLEANED_LISTINGS)))}) GROUP BY 1, 2, 3
)
"""


def _upsert_sql(listings_query: str) -> str:
    return f"""
SELECT * EXCLUDE (record_no, is_new),
    CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER product = 2 THEN 'updated'
        ELSE 'inserted' END AS action
FROM (
    SELECT *, false AS is_new FROM ({INTEGRATED_PRODUCTS})
    UNION ALL SELECT *, true FROM ({build_products_query(listings_query)})
)
WINDOW product AS (PARTITION BY global_product_id)
QUALIFY row_number() OVER (product ORDER BY quantity_sold DESC, num_reviews DESC, is_new) = 1
"""


RECRAWLED_PRODUCTS = _upsert_sql(CLEANED_LISTINGS)

RELABELLED_PRODUCTS = f"""
WITH earlier AS MATERIALIZED ({build_labels_query(build_features_query(INTEGRATED_PRODUCTS))}),
    merged AS MATERIALIZED ({_upsert_sql("FROM later_listings")})
SELECT global_product_id, now.platform, now.category, merged.action, now.product_age,
    now.popularity_score, now.engagement_score, now.trend_momentum, now.value_score,
    now.deal_quality_score, earlier.label AS previous_label, now.label,
    coalesce(earlier.label != now.label, false) AS changed
FROM ({build_labels_query(build_features_query("FROM merged"))}) now JOIN merged USING (global_product_id)
LEFT JOIN earlier USING (global_product_id)
"""
