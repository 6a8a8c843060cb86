"""DuckDB reference queries used to verify the integration results in tests."""

from __future__ import annotations

from stallwise.columns import LISTING_METRICS
from stallwise.functions.sql import rounded

_CHECKS = {
    **{metric: f"isfinite({metric}::DOUBLE)" for metric in LISTING_METRICS},
    "crawl_date": "regexp_full_match(crawl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND TRY_CAST(crawl_date AS DATE) IS NOT NULL",
    "platform": "platform IN ('Alvio', 'Bazuno', 'Chovia')",
}
_VALID = " AND ".join(_CHECKS.values())


def build_products_query(listings_query: str) -> str:
    """Build the integrated products SQL from a typed listings query."""
    return f"""
SELECT lower(platform) || '_' || coalesce(id, 'None') AS global_product_id,
    * REPLACE (
        {rounded("current_price", 0)} AS current_price,
        {rounded("discount_rate", 1)} AS discount_rate,
        {rounded("rating_average", 2)} AS rating_average
    )
FROM ({listings_query}) WHERE {_VALID}
QUALIFY row_number() OVER (PARTITION BY global_product_id ORDER BY record_no) = 1
"""


INTEGRATED_PRODUCTS = build_products_query("FROM staged_listings")

VALIDATION = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS n_bad,
        coalesce(list(DISTINCT platform ORDER BY platform)
            FILTER ('{column}' = 'platform' AND platform IS NOT NULL), []) AS bad_values,
        count(*) = 0 AS passed
    FROM staged_listings WHERE ({check}) IS NOT TRUE"""
    for column, check in _CHECKS.items()
)

_FAILURES = ", ".join(
    f"IF({check}, NULL, '{column}')" for column, check in _CHECKS.items()
)

REJECTED_LISTINGS = f"""
SELECT record_no, platform, id,
    list_filter([{_FAILURES}], lambda name: name IS NOT NULL) AS failed_columns
FROM staged_listings WHERE ({_VALID}) IS NOT TRUE
"""

INTEGRATION_SUMMARY = f"""
SELECT coalesce(platform, 'ALL') AS platform, count(*) AS n_products,
    count(DISTINCT category) AS n_categories, count(DISTINCT crawl_date) AS n_crawl_days,
    coalesce(sum(n - 1), 0)::BIGINT AS n_repeats_dropped
FROM ({INTEGRATED_PRODUCTS}) JOIN (
    SELECT lower(platform) || '_' || coalesce(id, 'None') AS global_product_id, count(*) AS n
    FROM staged_listings WHERE {_VALID} GROUP BY 1
) USING (global_product_id)
GROUP BY ROLLUP (platform)
"""
