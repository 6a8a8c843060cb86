"""DuckDB reference queries used to verify the profiling reports in tests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from stallwise.cleaning.sql import DEDUPLICATED_RECORDS, CLEANED_LISTINGS
from stallwise.columns import (
    BAND_LEVELS,
    LISTING_METRICS,
    NUMERIC_FEATURES,
    RAW_FIELDS,
    RAW_MIXED_FIELDS,
    RULE_SCORES,
)
from stallwise.features.sql import PRODUCT_FEATURES
from stallwise.functions.sql import (
    parse_decimal,
    finite_or_null,
    histogram,
    percentile,
    percentile_subquery,
)
from stallwise.labeling.sql import LABELLED_FEATURES
from stallwise.preparation.sql import TRAINING_ROWS, PREPROCESSING_CTES


def _unpivot_measures(table: str, bin_counts: Mapping[str, int]) -> str:
    return f"""
SELECT *, unnest({list(bin_counts)}) AS measure, unnest({list(bin_counts.values())}) AS bins,
    unnest([{", ".join(bin_counts)}])::DOUBLE AS v
FROM {table}
"""


def _top_values(table: str, dimensions: Mapping[str, str], top_n: int) -> str:
    return f"""
SELECT dimension, value,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, value)::INT AS position,
    count(*) AS n_rows, 100 * count(*) / (SELECT count(*) FROM {table}) AS share_pct
FROM (
    SELECT unnest({["platform", *dimensions]}) AS dimension,
        unnest([platform, {", ".join(dimensions.values())}]) AS value
    FROM {table}
) WHERE value IS NOT NULL
GROUP BY dimension, value QUALIFY dimension = 'platform' OR position <= {top_n}
"""


def _price_box_stats(table: str, group: str) -> str:
    return f"""
WITH prices AS (SELECT {group}, current_price AS v FROM {table} WHERE isfinite(current_price)),
boxes AS (
    SELECT {group}, {percentile("v", 25)} AS q1, {percentile("v", 50)} AS median,
        {percentile("v", 75)} AS q3
    FROM prices GROUP BY {group}
),
whiskers AS (
    SELECT {group}, least(q1, min(v) FILTER (v >= q1 - 1.5 * (q3 - q1))) AS whisker_low, q1, median,
        q3, greatest(q3, max(v) FILTER (v <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM prices JOIN boxes USING ({group}) GROUP BY {group}, q1, median, q3
)
SELECT {group}, count(*) AS n_rows, whisker_low, q1, median, q3, whisker_high,
    count(*) FILTER (v NOT BETWEEN whisker_low AND whisker_high) AS n_outliers
FROM prices JOIN whiskers USING ({group}) GROUP BY ALL
"""


def _correlations(table: str, columns: Sequence[str]) -> str:
    names = list(columns)
    values = f"[{', '.join(columns)}]::DOUBLE[]"
    return f"""
SELECT column_a, column_b, count(x) AS n_pairs,
    IF(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM (
    SELECT *, IF(isfinite(a) AND isfinite(b), a, NULL) AS x, IF(x IS NULL, NULL, b) AS y FROM (
        SELECT column_a, a, unnest({names}) AS column_b, unnest(numbers) AS b FROM (
            SELECT {values} AS numbers, unnest({names}) AS column_a, unnest({values}) AS a
            FROM {table}
        )
    )
) GROUP BY column_a, column_b
"""


_NULL_CHECKS = ", ".join(
    (
        f"{name}.txt IS NULL AND coalesce(isnan({name}.num), true)"
        if name in RAW_MIXED_FIELDS
        else f"{name} IS NULL"
    )
    for name in RAW_FIELDS
)

RAW_NULLS = f"""
SELECT field, count(*) FILTER (missing) AS n_null, 100 * n_null / count(*) AS null_pct,
    row_number() OVER (ORDER BY n_null DESC, field)::INT AS position
FROM (SELECT unnest({list(RAW_FIELDS)}) AS field, unnest([{_NULL_CHECKS}]) AS missing FROM raw_listings)
GROUP BY field
"""

RAW_QUALITY = f"""
SELECT count(*) AS n_records, 16 AS n_fields,
    list(DISTINCT platform ORDER BY platform) FILTER (platform IS NOT NULL) AS platforms,
    (SELECT list(field ORDER BY position)[:10] FROM ({RAW_NULLS})) AS top_null_fields,
    count(*) FILTER (sightings > 1) AS duplicate_records
FROM (SELECT platform, count(*) OVER (PARTITION BY platform, id) AS sightings FROM raw_listings)
"""

RAW_TOP_VALUES = _top_values("raw_listings", {"category_name": "category_name"}, 15)

_PARSED_RAW_PRICE = parse_decimal("regexp_replace(price.txt, '[₫.,]', '', 'g')")

RAW_PRICE_HISTOGRAMS = histogram(
    f"""FROM (
        SELECT unnest(['all', 'under_20m']) AS scope, 100 AS bins,
            coalesce({finite_or_null("price.num")}, {_PARSED_RAW_PRICE}) AS v
        FROM raw_listings
    ) WHERE scope = 'all' OR v < 20000000""",
    "scope",
)

LISTING_SUMMARY = f"""
SELECT count(*) AS n_records, min({finite_or_null("current_price")}) AS min_price,
    max({finite_or_null("current_price")}) AS max_price, avg({finite_or_null("current_price")}) AS mean_price,
    avg({finite_or_null("rating_average")}) AS mean_rating, avg(num_reviews) AS mean_reviews,
    100 * count(*) FILTER (seller_location = 'Unknown Location') / count(*) AS unknown_location_pct,
    (
        SELECT list(category ORDER BY n DESC, category)[:5]
        FROM (SELECT category, count(*) AS n FROM staged_listings GROUP BY category)
        WHERE category IS NOT NULL
    ) AS top_categories
FROM staged_listings
"""

_CLIPPED_LISTINGS = f"""(
    SELECT * REPLACE (IF(num_reviews > most, most, num_reviews) AS num_reviews)
    FROM (SELECT *, {percentile_subquery("staged_listings", "num_reviews", 95)} AS most
        FROM staged_listings)
)"""

LISTING_HISTOGRAMS = histogram(
    _unpivot_measures(
        _CLIPPED_LISTINGS,
        {
            "current_price": 100,
            "rating_average": 30,
            "num_reviews": 50,
            "discount_rate": 40,
        },
    ),
    "measure",
)

PLATFORM_PRICE_BOX_STATS = _price_box_stats("staged_listings", "platform")

LISTING_TOP_VALUES = _top_values(
    "staged_listings",
    {
        "category": "category",
        "brand": "nullif(brand, 'No Brand')",
        "seller_location": "seller_location",
    },
    10,
)

LISTING_CORRELATIONS = _correlations("staged_listings", LISTING_METRICS)

_OUTLIER_STAGES = f"""(
    SELECT 'before' AS stage, * FROM ({DEDUPLICATED_RECORDS})
    UNION ALL SELECT 'after', * FROM ({CLEANED_LISTINGS})
)"""

OUTLIER_HISTOGRAMS = histogram(
    _unpivot_measures(_OUTLIER_STAGES, {"current_price": 100, "discount_rate": 50}),
    "stage, measure",
)

OUTLIER_PRICE_BOX_STATS = _price_box_stats(_OUTLIER_STAGES, "stage")

OUTLIER_CATEGORIES = f"""
SELECT category, row_number() OVER (ORDER BY n_before DESC, category)::INT AS position, n_before,
    n_after
FROM (
    SELECT category, count(*) FILTER (stage = 'before') AS n_before,
        count(*) FILTER (stage = 'after') AS n_after
    FROM {_OUTLIER_STAGES} WHERE category IS NOT NULL GROUP BY category
) QUALIFY position <= 10
"""

_LEVEL_COUNTS_UNION = " UNION ALL ".join(
    f"SELECT '{band}' AS band, '{level}' AS level, {position} AS position, count(*) AS n_products "
    f"FROM features WHERE {band} = '{level}'"
    for band, levels in BAND_LEVELS.items()
    for position, level in enumerate(levels, 1)
)

LEVEL_COUNTS = f"""
WITH features AS MATERIALIZED ({PRODUCT_FEATURES})
SELECT *, count(*) FILTER (n_products > 0) OVER (PARTITION BY band) = 1 AS single_level
FROM ({_LEVEL_COUNTS_UNION})
"""

_FEATURE_BIN_COUNTS = dict.fromkeys(
    (*RULE_SCORES, "sales_velocity", "review_velocity"), 50
)

FEATURE_HISTOGRAMS = f"""
WITH charted AS MATERIALIZED (
    SELECT measure, bins, v FROM ({_unpivot_measures(f"({PRODUCT_FEATURES})", _FEATURE_BIN_COUNTS)})
)
SELECT * FROM ({histogram("FROM charted", "measure")}) JOIN (
    SELECT measure, avg(v) AS mean, median(v) AS median FROM charted GROUP BY measure
) USING (measure)
"""

_LABEL_MEANS = ", ".join(
    f"IF(count(global_product_id) = 0, 0, avg({name}_score)) AS mean_{name}"
    for name in ("popularity", "engagement", "value", "deal_quality")
)

LABEL_SUMMARY = f"""
SELECT position, label, count(global_product_id) AS n_products,
    100 * n_products / greatest(sum(n_products) OVER (), 1) AS share_pct, {_LABEL_MEANS}
FROM (
    VALUES (1, 'Hot Trend'), (2, 'Best Seller'), (3, 'Best Deal'), (4, 'Normal')
) AS priorities (position, label) LEFT JOIN ({LABELLED_FEATURES}) USING (label)
GROUP BY position, label
"""

_TRAIN_SCORES = _unpivot_measures(
    "examples WHERE fold = 'train'", dict.fromkeys(RULE_SCORES, 40)
)

SCALED_HISTOGRAMS = f"""{PREPROCESSING_CTES}
SELECT measure, bin, (bin_low - mean) / scale AS bin_low, (bin_high - mean) / scale AS bin_high,
    n_rows
FROM ({histogram(_TRAIN_SCORES, "measure")}) JOIN scaler ON feature = measure
"""

TRAIN_CORRELATIONS = _correlations(
    f"({TRAINING_ROWS}) WHERE fold = 'train'", NUMERIC_FEATURES
)

SCALED_MOMENTS = f"""{PREPROCESSING_CTES}
SELECT fold, feature || '_scaled' AS feature, count(z) AS n_values, avg(z) AS mean,
    stddev_pop(z) AS std
FROM (SELECT fold, feature, (v - mean) / scale AS z FROM numbers JOIN scaler USING (feature))
GROUP BY 1, 2
"""

FOLD_BALANCE = f"""{PREPROCESSING_CTES}
SELECT fold, label, n_rows, fold_rows, 100 * n_rows / fold_rows AS share_pct, 20 AS n_scaled,
    n_one_hot, 20 + n_one_hot AS n_features
FROM (
    SELECT fold, label, count(*) AS n_rows,
        sum(count(*)) OVER (PARTITION BY fold)::BIGINT AS fold_rows,
        (SELECT count(*) FROM mapping WHERE source_column <> 'label')::INT AS n_one_hot
    FROM examples GROUP BY fold, label
)
"""
