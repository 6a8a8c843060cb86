"""DuckDB reference queries for the final output of each streaming job, used in tests."""

from __future__ import annotations

from stallwise.cleaning.sql import DEDUPLICATED_RECORDS, RECORD_OUTCOMES
from stallwise.collection.sql import COLLECTED_RECORDS, MERGED_RECORDS
from stallwise.evaluation.sql import USABLE_PREDICTIONS
from stallwise.features.sql import build_features_query
from stallwise.integration.sql import INTEGRATED_PRODUCTS
from stallwise.labeling.sql import build_labels_query

# These streaming jobs must produce exactly the same tables as their batch counterparts.
STREAM_MERGED_RECORDS = MERGED_RECORDS
STREAM_COLLECTED_RECORDS = COLLECTED_RECORDS
STREAM_BEST_RECORDS = DEDUPLICATED_RECORDS

DAILY_QUALITY = f"""
SELECT coalesce(p.crawl_date, 'unknown') AS crawl_date, coalesce(p.platform, 'unknown') AS platform,
    count(*) AS n_records, count(r.record_no) AS n_usable,
    count(*) - count(p.current_price) AS no_price
FROM {RECORD_OUTCOMES} GROUP BY 1, 2
"""

SCORES_AND_LABELS = f"""
SELECT global_product_id, record_no, popularity_score, engagement_score, trend_momentum,
    value_score, deal_quality_score, label
FROM ({build_labels_query(build_features_query(INTEGRATED_PRODUCTS, "record_no"))})
"""

DAILY_ACCURACY = f"""
SELECT scored_at::DATE AS score_date, feature_set, model, count(*) AS n_rows,
    count(*) FILTER (correct) AS n_correct, n_correct / n_rows AS accuracy
FROM ({USABLE_PREDICTIONS}) GROUP BY 1, 2, 3
"""
