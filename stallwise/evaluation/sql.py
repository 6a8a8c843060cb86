"""DuckDB SQL reference queries used to verify the evaluation results in tests."""

from __future__ import annotations

from stallwise.features.sql import PRODUCT_FEATURES
from stallwise.functions.sql import finite_or_null, rounded_decimal

_CLASSES = "['Best Deal', 'Best Seller', 'Hot Trend', 'Normal']"
_MODELS = (
    "['Decision Tree', 'Random Forest', 'Logistic Regression', 'KNN', 'Naive Bayes']"
)

USABLE_PREDICTIONS = f"""
SELECT *, list_max(probabilities) AS confidence,
    {_CLASSES}[list_position(probabilities, confidence)] AS predicted_label,
    predicted_label = label AS correct
FROM (SELECT DISTINCT * FROM prediction_log)
WHERE label IN {_CLASSES} AND len(probabilities) = 4
    AND len(list_filter(probabilities, lambda p: isfinite(p))) = 4
"""

DECODED_PREDICTIONS = f"""
SELECT prediction_id, feature_set, model, platform, id, label, predicted_label, confidence,
    map({_CLASSES}, probabilities) AS probability_map, correct
FROM ({USABLE_PREDICTIONS})
"""

ENRICHED_PREDICTIONS = f"""
SELECT prediction_id, feature_set, model, platform, id, label, predicted_label, correct,
    record_no IS NOT NULL AS matched, category, brand, product_name,
    {finite_or_null("current_price")} AS current_price, {finite_or_null("discount_rate")} AS discount_rate,
    {finite_or_null("rating_average")} AS rating_average, num_reviews, quantity_sold
FROM ({USABLE_PREDICTIONS}) LEFT JOIN (
    FROM staged_listings QUALIFY record_no = max(record_no) OVER (PARTITION BY platform, id)
) USING (platform, id)
"""

CONFUSION_MATRIX = f"""
WITH usable AS ({USABLE_PREDICTIONS}),
classes AS (
    SELECT DISTINCT feature_set, model, unnest([label, predicted_label]) AS name FROM usable
)
SELECT feature_set, model, label, predicted_label, count(prediction_id) AS n_rows
FROM (
    SELECT feature_set, model, a.name AS label, b.name AS predicted_label
    FROM classes a JOIN classes b USING (feature_set, model)
) LEFT JOIN usable USING (feature_set, model, label, predicted_label)
GROUP BY ALL
"""

_CLASS_SCORES = f"""
SELECT feature_set, model, label AS class_name, n_rows AS hits, support,
    n_rows / greatest(predicted, 1) AS p, n_rows / greatest(support, 1) AS r,
    IF(p + r = 0, 0, 2 * p * r / (p + r)) AS f
FROM (
    SELECT *, sum(n_rows) OVER (PARTITION BY feature_set, model, label)::BIGINT AS support,
        sum(n_rows) OVER (PARTITION BY feature_set, model, predicted_label) AS predicted
    FROM ({CONFUSION_MATRIX})
) WHERE label = predicted_label
"""

CLASS_REPORT = f"""
WITH scores AS ({_CLASS_SCORES})
SELECT feature_set, model, class_name, p AS precision_score, r AS recall_score, f AS f1_score,
    support
FROM scores
UNION ALL
SELECT feature_set, model, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM scores GROUP BY feature_set, model
UNION ALL
SELECT feature_set, model, 'weighted avg', sum(p * support) / sum(support),
    sum(r * support) / sum(support), sum(f * support) / sum(support), sum(support)::BIGINT
FROM scores GROUP BY feature_set, model
"""

MODEL_COMPARISON = f"""
SELECT *, rank_in_set = 1 AND feature_set = 'realistic' AS is_best FROM (
    SELECT feature_set, model, sum(support)::BIGINT AS n_rows,
        {rounded_decimal("sum(hits) / sum(support)", 4)} AS accuracy,
        {rounded_decimal("avg(p)", 4)} AS precision_macro,
        {rounded_decimal("avg(r)", 4)} AS recall_macro, {rounded_decimal("avg(f)", 4)} AS f1_macro,
        row_number() OVER (
            PARTITION BY feature_set
            ORDER BY f1_macro DESC, list_position({_MODELS}, model) NULLS LAST, model
        )::INT AS rank_in_set
    FROM ({_CLASS_SCORES}) GROUP BY feature_set, model
)
"""

ACCURACY_BY_FEATURE_SET = f"""
SELECT model, max(accuracy) FILTER (feature_set = 'full') AS accuracy_full,
    max(accuracy) FILTER (feature_set = 'realistic') AS accuracy_realistic,
    max(accuracy) FILTER (feature_set = 'realistic_strict') AS accuracy_realistic_strict
FROM ({MODEL_COMPARISON}) GROUP BY model
"""

_ACCURACY_GAP = (
    "100 * (accuracy - max(accuracy) FILTER (feature_set = 'realistic') OVER ())"
)

LEAKAGE_GAP = f"""
SELECT feature_set, model, accuracy, round({_ACCURACY_GAP}, 2) AS gap_points
FROM ({MODEL_COMPARISON})
QUALIFY row_number() OVER (PARTITION BY feature_set ORDER BY accuracy DESC, rank_in_set) = 1
"""

BEST_MODEL_PREDICTIONS = f"""
SELECT * FROM ({ENRICHED_PREDICTIONS})
SEMI JOIN (FROM ({MODEL_COMPARISON}) WHERE is_best) USING (feature_set, model)
"""

_DISPLAY_COLUMNS = "prediction_id, platform, id, product_name, label, predicted_label"

WATERPROOF_PRODUCTS = f"""
SELECT {_DISPLAY_COLUMNS}, correct FROM ({BEST_MODEL_PREDICTIONS})
WHERE contains(lower(product_name), 'chống nước') ORDER BY prediction_id LIMIT 60
"""

CATEGORY_PAGES = f"""
SELECT category, count(*) OVER (PARTITION BY category) AS category_rows,
    row_number() OVER (PARTITION BY category ORDER BY prediction_id)::INT AS position,
    {_DISPLAY_COLUMNS}, correct
FROM ({BEST_MODEL_PREDICTIONS}) WHERE category IS NOT NULL QUALIFY position <= 30
"""

WRONG_PREDICTIONS = f"""
SELECT {_DISPLAY_COLUMNS}, category, n_scored, n_wrong,
    {rounded_decimal("100 * (n_scored - n_wrong) / n_scored", 2)} AS accuracy_pct
FROM (
    SELECT *, count(*) OVER () AS n_scored, count(*) FILTER (NOT correct) OVER () AS n_wrong
    FROM ({BEST_MODEL_PREDICTIONS})
) WHERE NOT correct
"""

FIRST_KNOWN_PRODUCT = f"""
WITH detailed AS MATERIALIZED (
    SELECT prediction_id, model, platform, id, category, brand, product_name, current_price,
        original_price, discount_rate, rating_average, num_reviews, quantity_sold, price_segment,
        quality_tier, popularity_category, discount_intensity, label, predicted_label,
        probability_map, correct
    FROM ({DECODED_PREDICTIONS})
    SEMI JOIN (FROM ({MODEL_COMPARISON}) WHERE is_best) USING (feature_set, model)
    JOIN ({PRODUCT_FEATURES}) USING (platform, id)
)
FROM detailed SEMI JOIN (FROM detailed ORDER BY prediction_id LIMIT 1) USING (platform, id)
"""
