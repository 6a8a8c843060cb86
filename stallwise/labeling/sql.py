"""DuckDB reference queries used to verify the labelling results in tests."""

from __future__ import annotations

from stallwise.evaluation.sql import USABLE_PREDICTIONS
from stallwise.features.sql import PRODUCT_FEATURES
from stallwise.functions.sql import percentile_subquery
from stallwise.labeling.rules import THRESHOLD_PERCENTILES


def _meets_threshold(score: str, percentile: int) -> str:
    return f"{score} >= {percentile_subquery('features', score, percentile)}"


def build_labels_query(features_sql: str) -> str:
    """Build a query that adds the seed label and rule label to ``features_sql``."""
    return f"""
WITH features AS MATERIALIZED ({features_sql})
SELECT *,
    CASE WHEN {_meets_threshold("trend_momentum", 80)}
            OR {_meets_threshold("trend_momentum", 75)} AND product_age IN ('Brand New', 'New')
            THEN 'Hot Trend'
        WHEN {_meets_threshold("popularity_score", 65)} THEN 'Best Seller'
        WHEN {_meets_threshold("deal_quality_score", 85)}
            OR {_meets_threshold("deal_quality_score", 80)}
                AND discount_intensity IN ('Moderate', 'Aggressive', 'Heavy')
            OR {_meets_threshold("deal_quality_score", 75)} AND {_meets_threshold("value_score", 70)}
            THEN 'Best Deal'
    END AS seed_label,
    CASE WHEN {_meets_threshold("trend_momentum", 80)}
            OR {_meets_threshold("trend_momentum", 75)} AND product_age IN ('Brand New', 'New', 'Recent')
            OR {_meets_threshold("engagement_score", 70)} AND product_age IN ('Brand New', 'New')
            OR {_meets_threshold("engagement_score", 70)} + 4
            THEN 'Hot Trend'
        WHEN {_meets_threshold("popularity_score", 65)} THEN 'Best Seller'
        WHEN discount_intensity IN ('No Discount', 'Mild') THEN 'Normal'
        WHEN {_meets_threshold("deal_quality_score", 85)}
            OR {_meets_threshold("deal_quality_score", 70)} AND {_meets_threshold("value_score", 65)}
            THEN 'Best Deal'
        ELSE 'Normal'
    END AS label
FROM features
"""


LABELLED_FEATURES = build_labels_query(PRODUCT_FEATURES)

THRESHOLDS = (
    f"WITH features AS MATERIALIZED ({PRODUCT_FEATURES}) "
    + " UNION ALL ".join(
        f"SELECT '{score}' AS feature, {percentile} AS percentile, "
        f"{percentile_subquery('features', score, percentile)} AS threshold"
        for score, percentiles in THRESHOLD_PERCENTILES.items()
        for percentile in percentiles
    )
)

SEED_LABELS = f"""
SELECT global_product_id, seed_label,
    IF(seed_label IS NULL, 'unlabeled', 'rule_seed') AS label_source
FROM ({LABELLED_FEATURES})
"""

RULE_LABELS = f"""
SELECT global_product_id, platform, id, seed_label, 'rule_full' AS label_source, label
FROM ({LABELLED_FEATURES})
"""

LABEL_SHARES = f"""
WITH labelled AS MATERIALIZED ({LABELLED_FEATURES})
SELECT dimension, value, count(*) AS n_products,
    100 * count(*) / (SELECT count(*) FROM labelled) AS share_pct
FROM (
    SELECT unnest(['seed_label', 'label']) AS dimension, unnest([seed_label, label]) AS value
    FROM labelled
) WHERE value IS NOT NULL GROUP BY dimension, value
"""

ACCEPTED_LABELS = f"""
SELECT prediction_id, feature_set, model,
    CASE reason WHEN 'seed' THEN label WHEN 'model' THEN predicted_label ELSE 'Normal' END
        AS final_label,
    reason
FROM (
    SELECT *,
        CASE WHEN label_by_rule THEN 'seed' WHEN confidence < 0.7 THEN 'low_confidence'
            WHEN predicted_label = 'Best Deal' AND row_number() OVER queue
                > 3 * count(*) OVER run // 10
                    - count(*) FILTER (label_by_rule AND label = 'Best Deal') OVER run
                THEN 'capped'
            ELSE 'model' END AS reason
    FROM ({USABLE_PREDICTIONS})
    WINDOW run AS (PARTITION BY feature_set, model),
        queue AS (
            PARTITION BY feature_set, model, label_by_rule IS TRUE, predicted_label
            ORDER BY confidence DESC, prediction_id
        )
)
"""
