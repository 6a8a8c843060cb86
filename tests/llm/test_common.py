"""Tests for tokenization, running totals, block traversal and connected components."""

import itertools
import os
import platform
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stallwise.llm.common.blocks import SortedBlocks, running_total
from stallwise.llm.common.components import connected_components
from stallwise.llm.common.tasks import annotate, bounded_slices, map_batches, map_groups
from stallwise.llm.common.words import ALPHANUMERIC_TABLE, TokenizedBatch
from stallwise.sources.small_tables import small_table
from tests.llm.support import alphanumeric_words, smallest_reachable


@given(st.lists(st.text(max_size=30), max_size=5))
def test_tokenizer_matches_regex_reference(texts):
    batch = TokenizedBatch.by_bytes(pa.array(texts, pa.string()), ALPHANUMERIC_TABLE)
    decoded_words = [
        word.decode() for word in batch.vocabulary.take(batch.codes).to_pylist()
    ]
    actual = [
        decoded_words[start:stop] for start, stop in itertools.pairwise(batch.bounds)
    ]
    assert actual == [alphanumeric_words(text) for text in texts]


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_slices_cover_input_and_are_bounded(sizes, limit):
    slices = bounded_slices(np.array(sizes, np.int64), limit)
    assert [size for part in slices for size in sizes[part]] == sizes
    assert all(sum(sizes[part][:-1]) < limit for part in slices)


def test_invalid_utf8_is_replaced_before_kernel_runs(spark):
    # The bytes are deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    result = annotate(malformed_df, lambda texts: {"seen": texts}, "seen string")
    assert result.select("seen").first().seen == "a�b"


def test_running_total_accumulates_across_partitions(spark, many_partitions):
    positions_df, total = running_total(spark.range(200), ["id"], col("id") % 7)
    expected = list(itertools.accumulate((i % 7 for i in range(200)), initial=0))
    assert [row.position for row in sorted(positions_df.collect())] + [
        total
    ] == expected


def test_traversal_returns_exactly_the_candidate_block_pairs(spark):
    df = spark.range(160).withColumn("family", expr("id DIV 101"))
    blocks = SortedBlocks.of(df, ["id"], lit(1), 2)
    merge_aggs = {"low": F.min("low"), "high": F.max("high")}
    leaves = blocks.rows.groupBy("block").agg(
        F.min("family").alias("first_family"),
        F.max("family").alias("last_family"),
        F.min("id").alias("low"),
        F.max("id").alias("high"),
    )
    pairs = blocks.traverse(leaves, merge_aggs, "b.low - a.high <= 3").select(
        "one", "other"
    )
    nearby_pairs = {(a, b) for a in range(80) for b in range(a, min(a + 3, 80))}
    assert sorted(map(tuple, pairs.collect())) == sorted(nearby_pairs - {(49, 51)})


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-100, 200), 300)
    edges = [*itertools.pairwise(chain), *((900, leaf) for leaf in range(500, 800))]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    edges_df = small_table(spark, [*edges, (7, 7), (None, 5000)], "a bigint, b bigint")
    actual = connected_components(edges_df.repartition(6), edges_per_task=200).collect()
    expected = smallest_reachable(set(itertools.chain(*edges)), edges)
    assert sorted(map(tuple, actual)) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="needs /proc and malloc_trim"
)
@pytest.mark.parametrize(
    "run",
    [
        annotate,
        lambda df, kernel, schema: map_batches(
            df, lambda batches: map(kernel, batches), schema
        ),
        lambda df, kernel, schema: map_groups(df, ["id"], kernel, schema),
    ],
    ids=["texts", "batches", "groups"],
)
def test_worker_releases_memory_freed_by_kernel(spark, run):
    def read_anon_rss_mb(pid):
        status = Path(f"/proc/{pid}/status").read_text()
        return int(re.search(r"RssAnon:\s+(\d+)", status)[1]) // 1024

    def fragment_heap(_):
        buffers = [np.ones(4096, np.int64) for _ in range(4096)]
        # Retain the highest-address buffer so freeing the 128 MB below it cannot shrink the heap.
        top_buffer = max(buffers, key=lambda buffer: buffer.ctypes.data)
        top_buffer[0] = read_anon_rss_mb(os.getpid())
        retained.append(top_buffer)
        return {"process": [os.getpid()], "peak": top_buffer[:1]}

    retained = []
    df = spark.range(0, 1, 1, 1).selectExpr("id", "repeat('a ', 100000) AS text")
    (worker,) = run(df, fragment_heap, "process bigint, peak bigint").collect()
    assert read_anon_rss_mb(worker.process) < worker.peak - 100
