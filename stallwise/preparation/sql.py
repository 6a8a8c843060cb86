"""DuckDB reference queries used to verify scaling and encoding in tests."""

from __future__ import annotations

from stallwise.columns import BANDS, NUMERIC_FEATURES, RULE_SCORES
from stallwise.features.sql import PRODUCT_FEATURES

_NUMERIC_COLUMNS = ", ".join(NUMERIC_FEATURES)
_BAND_COLUMNS = ", ".join(BANDS)

TRAINING_ROWS = f"""
SELECT global_product_id, label, fold, {_NUMERIC_COLUMNS}, {_BAND_COLUMNS}
FROM ({PRODUCT_FEATURES}) JOIN (
    FROM listing_labels
    WHERE label IN ('Best Deal', 'Best Seller', 'Hot Trend', 'Normal') AND fold IN ('train', 'test')
    QUALIFY label_no = max(label_no) OVER (PARTITION BY platform, id)
) USING (platform, id)
"""

# CTEs for the training rows (`examples`) and the `scaler` and `mapping` fitted on the train fold.
PREPROCESSING_CTES = f"""
WITH examples AS MATERIALIZED ({TRAINING_ROWS}),
numbers AS (
    SELECT fold, unnest(range({len(NUMERIC_FEATURES)}))::INT AS position,
        unnest({list(NUMERIC_FEATURES)}) AS feature, unnest([{_NUMERIC_COLUMNS}]) AS v
    FROM examples
),
scaler AS MATERIALIZED (
    SELECT position, feature, count(v) AS n_values, avg(v) AS mean,
        IF(count(DISTINCT v) = 1, 1, stddev_pop(v)) AS scale
    FROM numbers WHERE fold = 'train' GROUP BY position, feature
),
mapping AS MATERIALIZED (
    SELECT source_column, level,
        (row_number() OVER (PARTITION BY source_column = 'label' ORDER BY band, level) - 1)::INT
            AS position,
        IF(source_column = 'label', 'label_encoded', source_column || '_' || level) AS output_column
    FROM (
        SELECT DISTINCT unnest(range({len(BANDS) + 1})) AS band,
            unnest({[*BANDS, "label"]}) AS source_column, unnest([{_BAND_COLUMNS}, label]) AS level
        FROM examples WHERE fold = 'train'
    )
)
"""

SCALER = f"{PREPROCESSING_CTES} SELECT * FROM scaler"

FEATURE_MAPPING = f"{PREPROCESSING_CTES} SELECT * FROM mapping"

_SCALED_COLUMNS = ", ".join(
    f"(SELECT ({name} - mean) / scale FROM scaler WHERE feature = '{name}') AS {name}_scaled"
    for name in NUMERIC_FEATURES
)
_ACTIVE_ONE_HOT_NAMES = ", ".join(f"'{band}_' || {band}" for band in BANDS)

ENCODED_ROWS = f"""{PREPROCESSING_CTES}
SELECT global_product_id, fold, label,
    (SELECT position FROM mapping WHERE source_column = 'label' AND level = label) AS label_encoded,
    {_SCALED_COLUMNS}, list_transform(indicators, lambda name: (name IN ({_ACTIVE_ONE_HOT_NAMES}))::INT) AS one_hot
FROM (
    SELECT *,
        (SELECT list(output_column ORDER BY position) FROM mapping WHERE source_column <> 'label')
            AS indicators
    FROM examples
)
"""

UNSCALED_ROWS = f"""
SELECT global_product_id, fold, {", ".join(f"{n}::DOUBLE AS {n}" for n in NUMERIC_FEATURES)}
FROM ({TRAINING_ROWS})
"""

FEATURE_SETS = f"""{PREPROCESSING_CTES}
SELECT feature_set, column_name,
    (row_number() OVER (PARTITION BY feature_set ORDER BY kind DESC, place) - 1)::INT AS position,
    kind
FROM (
    SELECT *, unnest(['full', 'realistic', 'realistic_strict']) AS feature_set FROM (
        SELECT feature AS source, feature || '_scaled' AS column_name, position AS place,
            'scaled' AS kind
        FROM scaler
        UNION ALL
        SELECT source_column, output_column, position, 'one_hot'
        FROM mapping WHERE source_column <> 'label'
    )
)
WHERE NOT (feature_set <> 'full' AND source IN {RULE_SCORES})
    AND NOT (feature_set = 'realistic_strict'
        AND source IN ('quality_tier', 'discount_intensity', 'popularity_category'))
"""
