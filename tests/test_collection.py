"""Tests for flattening API responses, merging crawler files and archiving crawls.

All responses and files, including the malformed ones, are synthetic.
"""

import json
from pathlib import Path

import pytest

from stallwise.collection import archive, queries
from stallwise.collection.jobs import (
    archive_pages,
    merge_archive,
    run_archiving,
    run_collection,
    run_merge,
)
from stallwise.sources.tables import API_PAGES, CRAWL_FILES
from tests.support import (
    assert_same_records,
    collect_column_by_key,
    make_crawl_file,
    make_input_df,
    make_api_page,
    collect_as_dicts,
)


def test_archive_round_trip_preserves_crawl_records(spark, folder):
    body = json.dumps(
        {"data": [{"id": 1, "price": 0.1 + 0.2, "name": "a\nb"}, {"price": "7.5"}]}
    )
    categories = ["Ốp lưng / bán sỉ", "Ốp lưng : bán sỉ", "", "../" + "dài" * 200]
    rows = [
        make_api_page(i, "Chovia", body, category_name=name)
        for i, name in enumerate(categories)
    ]
    rows += [make_api_page(8, "Chovia", body, crawl_id=2, http_status=503)] * 2
    rows += [make_api_page(9, "Chovia", body[:20], crawl_id=2)]
    pages_df = make_input_df(spark, API_PAGES, rows)

    records_df = run_collection(pages_df, folder)
    crawls_df = run_archiving(pages_df, records_df, folder / "archive", folder)

    assert_same_records(
        collect_as_dicts(archive.read_archive(folder / "archive")),
        collect_as_dicts(records_df),
    )
    outputs = [
        json.loads(path.read_bytes()) for path in Path(folder.path).rglob("*.json")
    ]
    categories_per_file = sorted(
        [record["category_name"] for record in output] for output in outputs
    )
    assert categories_per_file == sorted([name] * 2 for name in categories)
    (unwritten_crawl,) = crawls_df.filter("NOT written").collect()
    assert unwritten_crawl == (2, "Chovia", "Mũ vải", "2026-03-08_12-30", 2, 0, False)
    problems_df = folder.read_table("page_problems")
    assert collect_column_by_key(problems_df, "page_id", "problem") == {
        8: "failed",
        9: "unreadable",
    }


def test_merge_raises_without_category_files(spark, folder):
    with pytest.raises(FileNotFoundError, match="No file matches"):
        run_merge(
            make_input_df(
                spark, CRAWL_FILES, [make_crawl_file("raw/notes/a.json", "[{}]")]
            ),
            folder,
        )


def test_merging_empty_archive_returns_no_rows(spark, workspace):
    archive_pages(make_input_df(spark, API_PAGES, []), workspace)
    assert merge_archive(workspace).isEmpty()


def make_large_json_array(n_entries, padding_bytes):
    padding = "x" * padding_bytes
    entries_json = ", ".join(
        f'{{"id": {i}, "price": "1.5", "pad": "{padding}"}}' for i in range(n_entries)
    )
    return f'["{{}}", null, {entries_json}]'
