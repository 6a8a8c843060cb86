"""Per-document shingle sets, filtered to the shingles shared with other documents.

Most shingles occur only once in a corpus and cannot contribute to an intersection. To find the
rest, the corpus is hash-partitioned into *chunks*. Each chunk pre-aggregates its shingle counts and
shuffles them to each shingle's *bucket*, which returns the global counts greater than one. A
shingle therefore costs one entry per chunk regardless of how many documents contain it, and no
document ids are shuffled with it.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod

from stallwise.llm.common.ragged import (
    lengths_to_offsets,
    from_binary,
    parent_indices,
    concat_ranges,
    run_start_mask,
    to_binary,
    to_list_array,
)
from stallwise.llm.common.selection import fingerprint
from stallwise.llm.common.tasks import Columns, map_cogroups, map_groups, sanitize_text
from stallwise.llm.common.words import WHITE_SPACE_TABLE, MULTIPLIER, TokenizedBatch

CHUNK_BYTES = 4 * 2**20
# Counts are only used to rank shingles by rarity, so they can safely be capped.
MAX_COUNT = np.iinfo(np.uint16).max

COUNT_SCHEMA = "chunk int, bucket int, keys binary, counts binary"
SHINGLE_SET_SCHEMA = "doc_id bigint, n_shingles bigint, digest string, shared binary, rarest array<bigint>"


def build_shingle_sets(
    documents: DataFrame, size: int, min_percent: int, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_shingles``, plus shingle data for match candidates.

    A row with enough shared shingles to match also gets a ``digest`` of its full set, the sorted
    64-bit hashes of its ``shared`` shingles, and the ``rarest`` of those for prefix filtering. The
    prefix is long enough that two sets with a similarity of at least ``min_percent`` are
    guaranteed to share a prefix shingle.
    """
    texts = documents.select(col("doc_id").cast("bigint"), sanitize_text())
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    spark = documents.sparkSession
    n_chunks = max(
        math.ceil(total_bytes / chunk_bytes), spark.sparkContext.defaultParallelism
    )
    n_partitions = min(n_chunks, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def repartition_evenly(df: DataFrame, id_column: str) -> DataFrame:
        """Partition directly by id, since hashing so few keys would cause partition skew."""
        return df.repartitionById(n_partitions, id_column)

    chunk_id = pmod(fingerprint(), n_chunks).cast("int")
    texts = repartition_evenly(texts.withColumn("chunk", chunk_id), "chunk")
    count_shingles = functools.partial(_count_in_chunk, size, n_chunks)
    partial_counts = repartition_evenly(
        map_groups(texts, ["chunk"], count_shingles, COUNT_SCHEMA), "bucket"
    )
    global_counts = repartition_evenly(
        map_groups(partial_counts, ["bucket"], _count_in_bucket, COUNT_SCHEMA), "chunk"
    )
    summarize = functools.partial(_summarize_sets, size, min_percent, n_chunks)
    return map_cogroups(texts, global_counts, "chunk", summarize, SHINGLE_SET_SCHEMA)


def hash_shingles(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, flattened, and each hash's text index."""
    tokens = TokenizedBatch.by_bytes(texts, WHITE_SPACE_TABLE)
    vocabulary = tokens.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that one shorter than the shingle size still yields a shingle.
    starts = tokens.bounds[:-1] + np.arange(len(texts)) * size
    padded = np.zeros(len(tokens.codes) + (len(texts) + 1) * size, np.uint64)
    padded[concat_ranges(starts, tokens.counts)] = word_hashes[tokens.codes]
    hashes = np.zeros(len(padded) - size, np.uint64)
    for offset in range(size):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= MULTIPLIER
        hashes ^= hashes >> np.uint64(29)

    n_shingles = np.maximum(tokens.counts - size + 1, tokens.counts > 0)
    hashes = hashes[concat_ranges(starts, n_shingles)].view(np.int64)
    text_idx = parent_indices(n_shingles)
    for text_hashes in np.split(hashes, lengths_to_offsets(n_shingles)[1:-1]):
        text_hashes.sort()
    is_first = run_start_mask(hashes) | run_start_mask(text_idx)
    return hashes[is_first], text_idx[is_first]


def _build_count_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Pack the bucket id and the low 32 hash bits into a key. Collisions only inflate counts."""
    return (hashes >> 32) % buckets << 32 | hashes & 0xFFFFFFFF


def _count_in_chunk(size: int, buckets: int, chunk: pa.Table) -> Columns:
    keys = np.sort(_build_count_keys(hash_shingles(chunk["text"], size)[0], buckets))
    run_starts = np.flatnonzero(run_start_mask(keys))
    keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))
    offsets = np.append(np.flatnonzero(run_start_mask(keys >> 32)), len(keys))
    return {
        "chunk": pa.repeat(chunk["chunk"][0], len(offsets) - 1),
        "bucket": keys[offsets[:-1]] >> 32,
        "keys": to_binary(keys.astype("<u4"), offsets),
        "counts": to_binary(np.minimum(counts, MAX_COUNT).astype("<u2"), offsets),
    }


def _count_in_bucket(sent: pa.Table) -> Columns:
    keys, offsets = from_binary(sent["keys"], "<u4")
    packed = np.sort(keys.astype(np.int64) << 31 | np.arange(len(keys)))
    entry_idx = packed & 0x7FFFFFFF
    shingle_idx = np.cumsum(run_start_mask(packed >> 31)) - 1
    sums = np.bincount(shingle_idx, from_binary(sent["counts"], "<u2")[0][entry_idx])
    totals = np.empty(len(keys), "<u2")
    totals[entry_idx] = np.minimum(sums, MAX_COUNT)[shingle_idx]
    shared_idx = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_idx, offsets)
    return {
        "chunk": sent["chunk"],
        "bucket": sent["bucket"],
        "keys": to_binary(keys[shared_idx], offsets),
        "counts": to_binary(totals[shared_idx], offsets),
    }


def _get_document_frequencies(
    hashes: np.ndarray, buckets: int, answers: pa.Table
) -> np.ndarray:
    """Look up the document frequency of each shingle in a chunk."""
    keys, offsets = from_binary(answers["keys"], "<u4")
    bucket_ids = np.repeat(
        answers["bucket"].to_numpy().astype(np.int64), np.diff(offsets)
    )
    shared_keys = pa.array(bucket_ids << 32 | keys)
    indices = pc.index_in(_build_count_keys(hashes, buckets), shared_keys).fill_null(
        len(shared_keys)
    )
    return np.append(from_binary(answers["counts"], "<u2")[0], 1)[indices.to_numpy()]


def _summarize_sets(
    size: int, min_percent: int, buckets: int, chunk: pa.Table, answers: pa.Table
) -> Columns:
    hashes, text_idx = hash_shingles(chunk["text"], size)
    doc_freqs = _get_document_frequencies(hashes, buckets, answers)
    set_sizes = np.bincount(text_idx, minlength=len(chunk))
    n_shared = np.bincount(text_idx[doc_freqs > 1], minlength=len(chunk))
    # A match needs at least this overlap, so it must include one of the prefix_len rarest shingles.
    min_overlap = np.maximum(-(-set_sizes * min_percent // 100), 1)
    prefix_len = np.maximum(n_shared - min_overlap + 1, 0)
    is_candidate = prefix_len > 0

    sets = zip(np.split(hashes, lengths_to_offsets(set_sizes)[1:-1]), is_candidate)
    digests = [
        xxhash.xxh3_128_hexdigest(text_hashes) if eligible else None
        for text_hashes, eligible in sets
    ]
    keep_mask = (doc_freqs > 1) & is_candidate[text_idx]
    hashes = hashes[keep_mask]
    offsets = lengths_to_offsets(n_shared * is_candidate)
    rarity_order = np.argsort(
        text_idx[keep_mask] << 16 | doc_freqs[keep_mask], kind="stable"
    )
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": set_sizes,
        "digest": digests,
        "shared": to_binary(hashes, offsets),
        "rarest": to_list_array(
            hashes[rarity_order[concat_ranges(offsets[:-1], prefix_len)]],
            lengths_to_offsets(prefix_len),
        ),
    }
