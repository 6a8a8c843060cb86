"""Extract main text by diffing each page against its nearest neighbour on the same host.

Pages with similar URL paths share a template. Aligning their lines by longest common subsequence
identifies that template regardless of markup, and the shared lines are removed.

Diffing alone would keep adverts that vary between pages and remove a paragraph quoted by both
articles. Explicit markup therefore takes precedence: elements marked as boilerplate are always
removed, and paragraphs inside a marked article are always kept.
"""

from __future__ import annotations

import bisect
import itertools
import os.path
import pickle
import tempfile
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    spark_partition_id,
    struct,
    xxhash64,
)

from stallwise.llm.common.tasks import (
    Columns,
    map_batches,
    map_groups,
    text_chunks,
    sanitize_text,
)
from stallwise.llm.extraction.alignment import longest_common_subsequence
from stallwise.llm.extraction.copies import (
    Page,
    Run,
    find_boundary_neighbours,
    shares_template,
    with_runs,
)
from stallwise.llm.extraction.lines import extract_lines

PAGES_PER_BATCH = 256
# Near-duplicates are buffered until their run ends. Above this size, the buffer spills to disk.
MAX_BUFFER_BYTES = 16 * 2**20

# Captures the host and the path.
URL_PATTERN = (
    r"^\s*(?:[A-Za-z0-9+.-]+:)?//(?:[^/?#]*@)?([^/?#]*?)(?::\d*)?(/[^?#]*)?(?:[?#]|$)"
)
SORT_COLUMNS = ("host", "path", "page_key")

type Key = tuple[str, str, int]

PAGE_SCHEMA = (
    "stretch int, host string, path string, page_key bigint, page_id bigint, url string, "
    "text string, is_prose array<boolean>, has_article boolean"
)
NEIGHBOUR_SCHEMA = f"before struct<{PAGE_SCHEMA}>, after struct<{PAGE_SCHEMA}>"
BOUNDARY_RUN_SCHEMA = (
    f"host string, stretch int, place int, run array<struct<{PAGE_SCHEMA}>>"
)
BOUNDARY_NEIGHBOUR_SCHEMA = (
    f"stretch int, host string, path string, page_key bigint, {NEIGHBOUR_SCHEMA}"
)


class ExtractionResult(NamedTuple):
    """A page's main text and diff statistics."""

    page_id: int | None
    url: str | None
    text: str
    neighbour_id: int | None
    n_shared_lines: int
    n_deleted_lines: int


EXTRACTION_SCHEMA = (
    "page_id bigint, url string, text string, neighbour_id bigint, n_shared_lines bigint, "
    "n_deleted_lines bigint"
)


def extract_main_text(pages: DataFrame, separator: str = " ") -> DataFrame:
    """Return one :class:`ExtractionResult` per page, joining retained lines with ``separator``.

    Pages are sorted by host and path into evenly sized range partitions, so a very large host is
    spread across many tasks. Consecutive near-duplicates form a run, which can have any length and
    span any number of partitions. A page's candidate neighbours are the non-empty, same-host pages
    just before and after its run. The one with the longest common path prefix is used, with ties
    going to the earlier page. The other is the fallback if the diff would leave almost no text.
    Pages with no such neighbour, or no host in their URL, are cleaned using markup only.

    Null or empty ``html`` produces empty text. Pages are never truncated, duplicate rows are
    treated as near-duplicates, and other input columns are ignored.
    """
    url = coalesce(make_valid_utf8("url"), lit(""))
    keyed_df = pages.select(
        lower(regexp_extract(url, URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, URL_PATTERN, 2).alias("path"),
        xxhash64("page_id").alias("page_key"),
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        sanitize_text("html"),
    )
    bounds = _compute_partition_bounds(keyed_df)
    bounds_bc = pages.sparkSession.sparkContext.broadcast(bounds)
    parsed_df = map_batches(
        keyed_df,
        lambda batches: _to_column_batches(_parse_pages(batches, bounds_bc.value)),
        PAGE_SCHEMA,
    )
    # Both sides of the join reuse this shuffle, so pages are parsed only once.
    partitioned_df = parsed_df.repartitionById(max(len(bounds), 1), "stretch")
    key_columns = ["stretch", *SORT_COLUMNS]
    neighbours_df = _find_cross_partition_neighbours(
        partitioned_df.sortWithinPartitions(*key_columns)
    )
    sorted_df = partitioned_df.join(
        broadcast(neighbours_df), key_columns, "left"
    ).sortWithinPartitions(*key_columns)
    return map_batches(
        sorted_df,
        lambda batches: _to_column_batches(_diff_pages(batches, separator)),
        EXTRACTION_SCHEMA,
    )


def _compute_partition_bounds(keyed_df: DataFrame) -> list[Key]:
    """Return the minimum key of each range partition, without reading the HTML."""
    n_partitions = int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds_df = (
        keyed_df.select(*SORT_COLUMNS)
        .repartitionByRange(n_partitions, *SORT_COLUMNS)
        .groupBy(spark_partition_id())
        .agg(F.min(struct(*SORT_COLUMNS)))
    )
    return sorted(tuple(min_key) for _, min_key in bounds_df.collect())


def _parse_pages(
    batches: Iterator[pa.RecordBatch], bounds: list[Key]
) -> Iterator[Page]:
    """Parse pages and assign partition IDs. Empty pages reveal no template, so they get no host."""
    for host, path, page_key, page_id, url, html in _iter_rows(batches):
        lines = extract_lines(html)
        partition_id = max(bisect.bisect_right(bounds, (host, path, page_key)) - 1, 0)
        text = "\n".join(line.text for line in lines)
        is_prose = [line.is_prose for line in lines]
        sort_key = partition_id, host if lines else "", path, page_key
        yield Page(
            *sort_key, page_id, url, text, is_prose, any(line.claim for line in lines)
        )


def _find_cross_partition_neighbours(sorted_df: DataFrame) -> DataFrame:
    """Find ``before`` and ``after`` neighbours in other partitions for hosts at a boundary.

    Each row is keyed by the first page that may need these neighbours. Only the first and last
    runs of each partition are shuffled, with at most four pages per run.
    """
    boundary_runs_df = map_batches(sorted_df, _iter_boundary_runs, BOUNDARY_RUN_SCHEMA)
    return map_groups(
        boundary_runs_df, ["host"], _link_partitions, BOUNDARY_NEIGHBOUR_SCHEMA
    )


def _iter_boundary_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    pages = itertools.starmap(Page, _iter_rows(batches))
    runs = (run for page, run in with_runs(pages) if run and page.host)
    for partition_id, partition_runs in itertools.groupby(
        runs, lambda run: run.first.stretch
    ):
        for index, run in enumerate(
            [next(partition_runs), *deque(partition_runs, maxlen=1)]
        ):
            yield {
                "host": [run.first.host],
                "stretch": [partition_id],
                "place": [index],
                "run": [run],
            }


def _link_partitions(end_runs: pa.Table) -> Columns:
    sorted_runs = end_runs.sort_by([("stretch", "ascending"), ("place", "ascending")])
    runs = [
        Run(*(page and Page(**page) for page in run))
        for run in sorted_runs["run"].to_pylist()
    ]
    before, after = find_boundary_neighbours(runs)
    first_pages = {run.first.stretch: run.first for run in reversed(runs)}
    return {
        "stretch": list(first_pages),
        **{
            name: [getattr(page, name) for page in first_pages.values()]
            for name in SORT_COLUMNS
        },
        "before": [before.get(partition_id) for partition_id in first_pages],
        "after": [after.get(partition_id) for partition_id in first_pages],
    }


def _diff_pages(
    batches: Iterator[pa.RecordBatch], separator: str
) -> Iterator[ExtractionResult]:
    boundary_neighbours = {}

    def iter_pages() -> Iterator[Page]:
        for *fields, before, after in _iter_rows(batches):
            page = Page(*fields)
            if before or after:
                boundary_neighbours[page.stretch, page.host] = [
                    row and Page(**row) for row in (before, after)
                ]
            yield page

    with tempfile.SpooledTemporaryFile(MAX_BUFFER_BYTES) as buffer:
        n_buffered = 0
        for page, run in with_runs(iter_pages()):
            if not run:
                pickle.dump(page, buffer)
                n_buffered += 1
                continue
            before, after = boundary_neighbours.get(
                (page.stretch, page.host), (None, None)
            )
            neighbours = [
                other for other in (run.before or before, run.after or after) if other
            ]
            buffer.seek(0)
            for _ in range(n_buffered):
                yield _remove_template_lines(pickle.load(buffer), neighbours, separator)
            yield _remove_template_lines(page, neighbours, separator)
            buffer.seek(0)
            n_buffered = 0


def _remove_template_lines(
    page: Page, neighbours: list[Page], separator: str
) -> ExtractionResult:
    lines = page.text.splitlines()
    candidates = sorted(
        neighbours,
        key=lambda other: -len(os.path.commonprefix([page.path, other.path])),
    )
    for neighbour in candidates:
        if shares_template(page, neighbour):
            shared = longest_common_subsequence(lines, neighbour.text.splitlines())
            deleted = {
                index
                for index in shared
                if not (page.has_article and page.is_prose[index])
            }
            text = separator.join(
                line for index, line in enumerate(lines) if index not in deleted
            )
            counts = len(shared), len(deleted)
            return ExtractionResult(
                page.page_id, page.url, text, neighbour.page_id, *counts
            )
    return ExtractionResult(page.page_id, page.url, separator.join(lines), None, 0, 0)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for chunk in text_chunks(batches):
        yield from zip(*chunk.to_pydict().values())


def _to_column_batches(rows: Iterable[NamedTuple]) -> Iterator[Columns]:
    for batch in itertools.batched(rows, PAGES_PER_BATCH):
        yield dict(zip(batch[0]._fields, zip(*batch)))
