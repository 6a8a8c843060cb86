"""DuckDB reference queries used to verify the cleaning results in tests."""

from __future__ import annotations

from stallwise.functions.sql import (
    WHITE_SPACE_CLASS,
    parse_decimal,
    finite_or_null,
    percentile_subquery,
    rounded_decimal,
    stripped,
)

STANDARD_RECORDS = """
SELECT record_no, crawl_date, platform, category_name AS category, id, name AS product_name,
    IF(known, price, NULL) AS current_price, IF(known, original_price, NULL) AS original_price,
    IF(known, discount_rate, NULL) AS discount_rate,
    IF(known, rating_average, NULL) AS rating_average, IF(known, review_count, NULL) AS num_reviews,
    IF(known, quantity_sold_value, NULL) AS quantity_sold,
    IF(known, quantity_sold_text, NULL) AS quantity_sold_text, IF(known, brand, NULL) AS brand,
    IF(known, location, NULL) AS seller_location, url AS product_url
FROM (SELECT *, lower(platform) IN ('alvio', 'bazuno', 'chovia') AS known FROM raw_listings)
"""


def _parse_digits(column: str, extract_expr: str) -> str:
    from_text = finite_or_null(f"TRY_CAST({extract_expr} AS DOUBLE)")
    return f"coalesce({finite_or_null(f'{column}.num')}, {from_text})"


def _parse_price(column: str) -> str:
    return _parse_digits(column, f"regexp_replace({column}.txt, '[^0-9]', '', 'g')")


def _parse_number(column: str) -> str:
    return (
        f"coalesce({finite_or_null(f'{column}.num')}, {parse_decimal(f'{column}.txt')})"
    )


PARSED_NUMBERS = f"""
SELECT record_no, {_parse_price("current_price")} AS current_price,
    {_parse_price("original_price")} AS original_price,
    {_parse_digits("discount_rate", "regexp_extract(discount_rate.txt, '[0-9]+')")} AS discount_rate,
    nullif({_parse_number("rating_average")}, 0) AS rating_average,
    {_parse_number("num_reviews")} AS num_reviews
FROM ({STANDARD_RECORDS})
"""

_SOLD_PATTERN = f"([0-9.]+){WHITE_SPACE_CLASS}*([KMB]?)"

SOLD_COUNTS = f"""
SELECT record_no, from_value, {finite_or_null("units")} AS from_text,
    coalesce(from_value, {finite_or_null("units")}) AS quantity_sold
FROM (
    SELECT record_no, {_parse_number("quantity_sold")} AS from_value,
        regexp_extract(upper(quantity_sold_text), '{_SOLD_PATTERN}', 1) AS run,
        regexp_extract(upper(quantity_sold_text), '{_SOLD_PATTERN}', 2) AS unit,
        trunc(TRY_CAST(IF(unit = '' AND run LIKE '%.%.%', replace(run, '.', ''), run) AS DOUBLE)
            * CASE unit WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END) AS units
    FROM ({STANDARD_RECORDS})
)
"""

_PARSED_RECORDS = f"""
SELECT * FROM (
    SELECT record_no, id, crawl_date, platform, category, product_name, brand, seller_location,
        product_url
    FROM ({STANDARD_RECORDS})
) JOIN ({PARSED_NUMBERS}) USING (record_no) JOIN ({SOLD_COUNTS}) USING (record_no)
"""

REPAIRED_RECORDS = f"""
SELECT record_no, id, crawl_date, platform, category, product_name, current_price,
    least(greatest(discount_rate, 0), 100) AS discount_rate,
    least(greatest(rating_average, 1), 5) AS rating_average,
    IF(sold = 0, 0, reviews) AS num_reviews, sold AS quantity_sold,
    IF(lower(maker) NOT IN ('', 'n/a', 'no brand', 'no.brand', 'nobrand', 'none'), maker,
        'No Brand') AS brand,
    coalesce({stripped("seller_location")}, 'Unknown Location') AS seller_location, product_url
FROM (
    SELECT *, TRY_CAST(trunc(greatest(quantity_sold, 0)) AS BIGINT) AS sold,
        TRY_CAST(trunc(greatest(num_reviews, 0)) AS BIGINT) AS reviews, {stripped("brand")} AS maker
    FROM ({_PARSED_RECORDS}) WHERE quantity_sold IS NOT NULL AND num_reviews IS NOT NULL
)
WHERE sold IS NOT NULL AND reviews IS NOT NULL AND rating_average IS NOT NULL
    AND discount_rate IS NOT NULL
"""

# Each parsed record (p), left-joined to its repaired version (r).
RECORD_OUTCOMES = (
    f"({_PARSED_RECORDS}) p LEFT JOIN ({REPAIRED_RECORDS}) r USING (record_no)"
)

MISSING_VALUES = f"""
SELECT coalesce(p.platform, 'unknown') AS platform, count(*) AS n_records,
    count(*) - count(p.quantity_sold) AS no_sold, count(*) - count(p.num_reviews) AS no_reviews,
    count(*) - count(p.rating_average) AS no_rating,
    count(*) - count(p.discount_rate) AS no_discount, count(*) - count(r.record_no) AS n_dropped,
    count(*) FILTER (r.quantity_sold = 0 AND p.num_reviews > 0) AS reviews_zeroed,
    count(*) FILTER (r.num_reviews = 0) AS rated_without_reviews
FROM {RECORD_OUTCOMES} GROUP BY 1
"""

DEDUPLICATED_RECORDS = f"""
SELECT * FROM ({REPAIRED_RECORDS})
QUALIFY row_number() OVER (
    PARTITION BY platform, id ORDER BY quantity_sold DESC, num_reviews DESC, record_no
) = 1
"""

_FILTER_CTES = f"""
WITH best AS MATERIALIZED ({DEDUPLICATED_RECORDS}),
price_bound AS (SELECT {percentile_subquery("best", "current_price", 99.5)}),
priced AS MATERIALIZED (FROM best WHERE current_price BETWEEN 1000 AND (FROM price_bound)),
sold_bound AS (SELECT {percentile_subquery("priced", "quantity_sold", 99)}),
selling AS MATERIALIZED (FROM priced WHERE quantity_sold <= (FROM sold_bound)),
discounted AS (FROM selling WHERE discount_rate <= 80),
rated AS (FROM discounted WHERE rating_average <> 0),
reviews_bound AS (SELECT {percentile_subquery("rated WHERE quantity_sold > 0", "num_reviews", 99.7)}),
checked AS (
    SELECT *, quantity_sold > 0 AND num_reviews > most AS implausible
    FROM (SELECT *, least((FROM reviews_bound), quantity_sold) AS most FROM rated)
),
cleaned AS (SELECT * EXCLUDE (most, implausible) FROM checked WHERE NOT implausible)
"""

CLEANED_LISTINGS = f"{_FILTER_CTES} SELECT * FROM cleaned"

CAPPED_REVIEWS = f"""{_FILTER_CTES}
SELECT record_no, platform, id, quantity_sold, num_reviews AS reviews_before,
    IF(implausible, trunc(most)::BIGINT, num_reviews) AS num_reviews, implausible AS capped
FROM checked
"""

_STEP_COUNTS = " UNION ALL ".join(
    f"""SELECT {step_no} AS step_no, '{step}' AS step,
        (SELECT count(*) FROM {input_cte}) AS records_before,
        (SELECT count(*) FROM {output_cte}) AS records_after, ({upper_bound})::DOUBLE AS upper_bound"""
    for step_no, step, input_cte, output_cte, upper_bound in (
        (1, "price", "best", "priced", "FROM price_bound"),
        (2, "sold", "priced", "selling", "FROM sold_bound"),
        (3, "discount", "selling", "discounted", "80"),
        (4, "rating", "discounted", "rated", "NULL"),
        (5, "reviews", "rated", "cleaned", "FROM reviews_bound"),
    )
)

OUTLIER_LOG = f"""{_FILTER_CTES}
SELECT step_no, step, records_before, records_after,
    records_before - records_after AS records_removed,
    {rounded_decimal("100 * records_removed / greatest(records_before, 1)", 2)} AS removal_rate_pct,
    upper_bound
FROM ({_STEP_COUNTS})
WHERE step_no = 1 OR records_before > IF(step_no = 5, records_after, 0)
"""
