"""DuckDB SQL reference queries used to verify the collection results in tests."""

from __future__ import annotations

from stallwise.columns import RAW_FIELDS, RAW_MIXED_FIELDS
from stallwise.functions.sql import MIXED_TYPE, parse_decimal, stripped

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _json_type(path: str) -> str:
    return f"json_type(item, '$.{path}')"


def _extract_string(path: str) -> str:
    return f"json_extract_string(item, '$.{path}')"


def _number_to_mixed(expr: str) -> str:
    return f"CASE WHEN ({expr}) IS NOT NULL THEN {{num: {expr}, txt: NULL}}::{MIXED_TYPE} END"


def _extract_mixed(path: str, if_missing: str = "NULL") -> str:
    return f"""CASE WHEN {_json_type(path)} IS NULL THEN {if_missing}::{MIXED_TYPE}
        WHEN {_json_type(path)} = 'VARCHAR' THEN {{num: NULL, txt: {_extract_string(path)}}}::{MIXED_TYPE}
        WHEN {_json_type(path)} IN {_NUMBER_TYPES} THEN {_number_to_mixed(f"TRY_CAST({_extract_string(path)} AS DOUBLE)")}
        END"""


def _extract_text(path: str, if_missing: str = "NULL", if_null: str = "NULL") -> str:
    return f"""CASE WHEN {_json_type(path)} IS NULL THEN {if_missing} WHEN {_json_type(path)} = 'NULL' THEN {if_null}
        WHEN {_json_type(path)} IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN {_extract_string(path)} END"""


def _extract_text_or_placeholder(path: str) -> str:
    return _extract_text(path, "'None'", "'None'")


def _extract_display_or_raw(path: str) -> str:
    display_path = f"{path}Show"
    return f"""CASE WHEN coalesce({_extract_string(display_path)}, '') = '' OR ({_extract_mixed(display_path)}).num = 0
        THEN {_extract_mixed(path)} ELSE {_extract_mixed(display_path)} END"""


def _page_items(platform: str, items_expr: str) -> str:
    return f"""
SELECT * FROM (
    SELECT page_id, (generate_subscripts(items, 1) - 1)::INT AS pos, crawl_id,
        strftime(fetched_at, '%Y-%m-%d') AS crawl_date, platform, category_name,
        unnest(items) AS item
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN {items_expr} END AS items
        FROM (SELECT DISTINCT * FROM api_pages WHERE platform = '{platform}' AND http_status = 200)
    )
) WHERE json_type(item) = 'OBJECT'
"""


_NOT_AVAILABLE, _EMPTY = "'N/A'", "''"
_ALVIO_ITEMS = _page_items("Alvio", "json_extract(body, '$.items[*]')")
_BAZUNO_ITEMS = _page_items("Bazuno", "json_extract(body, '$.mods.listItems[*]')")
_CHOVIA_ITEMS = _page_items(
    "Chovia",
    "IF(len(json_extract(body, '$.listings[*]')) > 0, "
    "json_extract(body, '$.listings[*]'), json_extract(body, '$.data[*]'))",
)

ALVIO_RECORDS = f"""
SELECT * EXCLUDE (item), {_extract_text_or_placeholder("itemid")} AS id, {_extract_text("name", _NOT_AVAILABLE)} AS name,
    {_number_to_mixed(f"coalesce(({_extract_mixed('price')}).num, 0) / 100000")} AS price,
    {_number_to_mixed(f"coalesce(({_extract_mixed('price_before_discount')}).num, 0) / 100000")} AS original_price,
    {_extract_mixed("discount", "{num: NULL, txt: ''}")} AS discount_rate,
    {_number_to_mixed(f"floor(coalesce({parse_decimal(_extract_string('item_rating.rating_star'))}, 0) * 10) / 10")}
        AS rating_average,
    {_extract_mixed("cmt_count")} AS review_count,
    {_extract_mixed("historical_sold", "{num: 0, txt: NULL}")} AS quantity_sold_value,
    {_extract_text("item_card_display_sold_count.display_sold_count_text", _EMPTY)} AS quantity_sold_text,
    {_extract_text_or_placeholder("brand")} AS brand, {_extract_text("shop_location", _NOT_AVAILABLE)} AS location,
    {_extract_text("shop_name")} AS seller_name,
    'https://alvio.example/product/' || {_extract_text_or_placeholder("shopid")} || '/' || {_extract_text_or_placeholder("itemid")} AS url
FROM (
    SELECT * REPLACE (IF({_json_type("item_basic")} = 'OBJECT', item.item_basic, item) AS item)
    FROM ({_ALVIO_ITEMS})
)
QUALIFY row_number() OVER (PARTITION BY crawl_id, id ORDER BY page_id, pos) = 1
"""

BAZUNO_RECORDS = f"""
SELECT * EXCLUDE (item, sold, digits), {_extract_text("itemId")} AS id, {_extract_text("name")} AS name,
    {_extract_display_or_raw("price")} AS price, {_extract_display_or_raw("originalPrice")} AS original_price,
    {_extract_mixed("discount")} AS discount_rate, {_extract_mixed("ratingScore")} AS rating_average,
    {_extract_mixed("review")} AS review_count,
    {_number_to_mixed("digits * IF(regexp_matches(sold, '[kK]'), 1000, 1)")} AS quantity_sold_value,
    sold AS quantity_sold_text, {_extract_text("brandName")} AS brand, {_extract_text("location")} AS location,
    {_extract_text("sellerName")} AS seller_name, 'https:' || nullif({_extract_text("itemUrl")}, '') AS url
FROM (
    SELECT *, coalesce({stripped(_extract_text("itemSoldCntShow"))}, '') AS sold,
        TRY_CAST(regexp_extract(replace(sold, ',', ''), '[0-9]+') AS DOUBLE) AS digits
    FROM ({_BAZUNO_ITEMS})
)
"""

CHOVIA_RECORDS = f"""
SELECT * EXCLUDE (item), {_extract_text("id")} AS id, {_extract_text("name")} AS name, {_extract_mixed("price")} AS price,
    {_extract_mixed("original_price")} AS original_price, {_extract_mixed("discount_rate")} AS discount_rate,
    {_extract_mixed("rating_average")} AS rating_average, {_extract_mixed("review_count")} AS review_count,
    {_extract_mixed("quantity_sold.value")} AS quantity_sold_value,
    {_extract_text("quantity_sold.text")} AS quantity_sold_text, {_extract_text("brand_name")} AS brand,
    {_extract_text("visible_impression_info.amplitude.origin")} AS location,
    {_extract_text("seller.name")} AS seller_name,
    'https://chovia.example/' || regexp_replace(nullif({_extract_text("url_path")}, ''), '^/', '') AS url
FROM ({_CHOVIA_ITEMS})
"""

COLLECTED_RECORDS = (
    f"({ALVIO_RECORDS}) UNION ALL ({BAZUNO_RECORDS}) UNION ALL ({CHOVIA_RECORDS})"
)

ARCHIVED_RECORDS = f"""
SELECT * EXCLUDE (page_id, pos),
    (row_number() OVER (PARTITION BY crawl_id, platform, category_name ORDER BY page_id, pos) - 1)
        ::INT AS position
FROM ({COLLECTED_RECORDS})
"""

FAILED_PAGES = """
SELECT DISTINCT * EXCLUDE (body), IF(http_status = 200, 'unreadable', 'failed') AS problem
FROM api_pages WHERE NOT coalesce(http_status = 200 AND json_valid(body), false)
"""

CRAWLS = f"""
SELECT crawl_id, platform, category_name,
    strftime(min(fetched_at), '%Y-%m-%d_%H-%M') AS crawl_stamp, count(DISTINCT page_id) AS n_pages,
    coalesce(max(n), 0) AS n_records, max(n) IS NOT NULL AS written
FROM api_pages LEFT JOIN (
    SELECT crawl_id, platform, category_name, count(*) AS n FROM ({COLLECTED_RECORDS}) GROUP BY ALL
) USING (crawl_id, platform, category_name)
GROUP BY crawl_id, platform, category_name
"""

_FILE_ITEMS = """
SELECT file_path, coalesce(json_valid(file_text), false) AS readable,
    coalesce(split(file_path, '/')[-2] = 'categories' AND file_path LIKE '%.json', false) AS wanted,
    CASE WHEN wanted AND readable THEN json_extract(file_text, '$[*]') ELSE [] END AS items
FROM crawl_files
"""

_FILE_FIELDS = ", ".join(
    f"{_extract_mixed(name) if name in RAW_MIXED_FIELDS else _extract_text(name)} AS {name}"
    for name in RAW_FIELDS
)

MERGED_RECORDS = f"""
SELECT file_path, pos, {_FILE_FIELDS}
FROM (
    SELECT file_path, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item
    FROM ({_FILE_ITEMS})
) WHERE json_type(item) = 'OBJECT'
"""

FILE_OUTCOMES = f"""
SELECT file_path,
    CASE WHEN NOT wanted THEN 'ignored' WHEN NOT readable THEN 'unreadable'
        WHEN len(items) = 0 THEN 'empty' ELSE 'merged' END AS status,
    n_records, len(items) - n_records AS n_skipped
FROM (
    SELECT *, len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) AS n_records
    FROM ({_FILE_ITEMS})
)
"""

SOURCE_COUNTS = f"""
SELECT source AS platform, count(DISTINCT file_path) AS n_files, count(*) AS n_records
FROM (
    SELECT file_path,
        coalesce(first(platform) OVER (PARTITION BY file_path ORDER BY pos), 'unknown') AS source
    FROM ({MERGED_RECORDS})
) GROUP BY source
"""
