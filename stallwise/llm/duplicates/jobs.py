"""Near-duplicate document clustering using an exact Jaccard join with signature trees.

Bitmaps of unrelated documents saturate after a few ORs, so pruning depends on the leaf order.
Documents are therefore sorted by *family*: a connected component of documents that share one of
their rarest shingles (prefix filtering). A similar pair never spans two families.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    substring,
    xxhash64,
)

from stallwise.llm.common.blocks import SortedBlocks
from stallwise.llm.common.components import connected_components, with_component
from stallwise.llm.common.selection import exclude_documents
from stallwise.llm.duplicates.shingles import CHUNK_BYTES, build_shingle_sets
from stallwise.llm.duplicates.signature_tree import (
    find_candidate_blocks,
    find_verified_edges,
)
from stallwise.operators.lookups import salted_join
from stallwise.sources.scratch import materialize, stores_result

# Minimum weight of a set when sizing blocks, in shingles, to account for its fixed-size bitmap.
MIN_SET_WEIGHT = 256


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and work unit sizes. Chunk and block sizes never affect the result."""

    shingle_words: int = 5
    min_percent: int = 75
    chunk_bytes: int = CHUNK_BYTES
    block_shingles: int = 2**19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and min_percent must be from 1 to 100"
            )


@stores_result
def duplicate_groups(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's smallest id).

    Text is tokenized on ASCII whitespace, ignoring ASCII case. Two documents match if their
    shingle sets have a Jaccard similarity greater than or equal to ``min_percent``. Shingles are
    compared by their 64-bit hashes.

    A text shorter than the shingle size yields a single shingle. Null and blank texts have no
    shingles and never match; rows with a null id never match either. Long texts are not truncated.
    Rows with the same id belong to the same group. Other input columns are ignored.
    """
    sets = _materialize_shingle_sets(documents, settings)
    components = _find_components(sets, settings)
    return with_component(
        sets.select("doc_id", "n_shingles"), "doc_id", components, "component_id"
    )


@stores_result
def similar_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the edges of :func:`duplicate_groups`: ``doc_id`` < ``other_id``, with ``jaccard``.

    Documents with identical shingle sets are represented by the one with the smallest id. It is
    paired with each of its exact duplicates and with the representative of every similar set.
    """
    sets = _materialize_shingle_sets(documents, settings)
    exact_duplicates = _find_exact_duplicates(sets)
    blocks = _build_sorted_blocks(
        _select_representatives(sets, exact_duplicates), settings
    )
    block_pairs = find_candidate_blocks(blocks, settings.min_percent)
    edges = find_verified_edges(
        blocks, block_pairs, settings.min_percent, spanning=False
    )
    return edges.selectExpr(
        "doc_id", "other_id", "n_common / n_either AS jaccard"
    ).union(exact_duplicates.select("first_id", "doc_id", lit(1.0)))


def drop_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate documents, keeping every row with its group's smallest id and all columns."""
    return exclude_documents(documents, _find_duplicate_ids(documents, settings))


@stores_result
def _find_duplicate_ids(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    return _find_components(
        _materialize_shingle_sets(documents, settings), settings
    ).selectExpr("node AS doc_id")


def _find_components(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest id in its group."""
    exact_duplicates = _find_exact_duplicates(sets)
    blocks = _build_sorted_blocks(
        _select_representatives(sets, exact_duplicates), settings
    )

    # Joining each block with itself and its predecessor resolves all small families and connects
    # most of each large one. Only families that remain disconnected need the upper tree levels.
    edges = find_verified_edges(
        blocks, blocks.near_pairs(), settings.min_percent, spanning=True
    )
    components = connected_components(
        edges.select("doc_id", "other_id").union(exact_duplicates)
    )
    unresolved = _get_unresolved_families(blocks, components)
    if not unresolved.isEmpty():
        blocks = _build_sorted_blocks(unresolved, settings)
        block_pairs = find_candidate_blocks(blocks, settings.min_percent)
        edges = find_verified_edges(
            blocks, block_pairs, settings.min_percent, spanning=True
        )
        components = connected_components(
            edges.select("doc_id", "other_id").union(components)
        )
    return components


def _materialize_shingle_sets(
    documents: DataFrame, settings: JoinSettings
) -> DataFrame:
    size = settings.shingle_words
    min_percent = settings.min_percent
    return materialize(
        build_shingle_sets(documents, size, min_percent, settings.chunk_bytes)
    )


def _find_exact_duplicates(sets: DataFrame) -> DataFrame:
    """Map each duplicate ``doc_id`` to ``first_id``, the smallest id with the same shingle set."""
    digests = sets.filter("digest IS NOT NULL").select("doc_id", "digest")
    return materialize(_build_star_edges(digests, "digest"))


def _build_star_edges(doc_keys: DataFrame, key: str) -> DataFrame:
    """Connect each ``doc_id`` to the smallest id with the same key, avoiding all-pairs edges."""
    id_ranges = doc_keys.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    joined = salted_join(
        doc_keys, id_ranges.filter("first_id < last_id"), [key], spread_by="doc_id"
    )
    return joined.filter("first_id < doc_id").select("doc_id", "first_id").distinct()


def _select_representatives(sets: DataFrame, exact_duplicates: DataFrame) -> DataFrame:
    """Return each distinct candidate set with its ``family`` and a singleton ``component``."""
    distinct_sets = sets.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
    distinct_sets = exclude_documents(distinct_sets, exact_duplicates)
    prefix_shingles = distinct_sets.select("doc_id", explode("rarest").alias("shingle"))
    families = connected_components(_build_star_edges(prefix_shingles, "shingle"))
    members = families.union(families.select("component", "component").distinct())
    # Similar sets are likely to have the same minimum hash (MinHash).
    minhash_key = xxhash64(substring("shared", 1, 8))
    return (
        distinct_sets.select("doc_id", "n_shingles", "shared")
        .join(members.toDF("doc_id", "family"), "doc_id")
        .withColumns({"component": col("doc_id"), "likeness": minhash_key})
    )


def _build_sorted_blocks(sets: DataFrame, settings: JoinSettings) -> SortedBlocks:
    """Split the sets into blocks, sorted within each family by ``likeness`` and then by size."""
    weight = greatest(expr("octet_length(shared) DIV 8"), lit(MIN_SET_WEIGHT))
    sort_keys = ["likeness", "n_shingles", "doc_id"]
    return SortedBlocks.of(sets, sort_keys, weight, settings.block_shingles)


def _get_unresolved_families(blocks: SortedBlocks, components: DataFrame) -> DataFrame:
    """Return the sets in families that span more than two blocks and have multiple components."""
    sets = with_component(
        blocks.rows.drop("component"), "doc_id", components, "component"
    )
    family_spans = sets.groupBy("family").agg(
        F.min("block").alias("first"),
        F.max("block").alias("last"),
        (F.min("component") < F.max("component")).alias("is_split"),
    )
    unresolved_blocks = family_spans.filter("is_split AND last - first > 1").select(
        "family", explode(sequence("first", "last")).alias("block")
    )
    rows = blocks.rows.drop("component").join(
        materialize(unresolved_blocks), ["family", "block"]
    )
    rows = with_component(rows, "doc_id", components, "component")
    return materialize(
        rows.drop("block", "position").withColumn("likeness", col("component"))
    )
