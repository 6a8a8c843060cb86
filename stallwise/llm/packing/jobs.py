"""Pack tokenized documents into fixed-length sequences that each match the target source mixture."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stallwise.llm.common.blocks import running_total
from stallwise.llm.common.ragged import lengths_to_offsets, from_binary, to_binary
from stallwise.llm.common.tasks import CHUNK_BYTES, Columns, bounded_slices, map_batches
from stallwise.llm.packing.round_robin import DeficitRoundRobin
from stallwise.llm.packing.tokens import Vocabulary, tokenize
from stallwise.sources.scratch import materialize
from stallwise.sources.small_tables import small_table

SEQUENCE_LENGTH = 4096
MAX_QUEUES = 256


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    proportions: Mapping[str, float] | None = None,
    window: int = SEQUENCE_LENGTH,
    seed: int = 0,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Pack each ``text``, without truncation, into sequences of ``window`` tokens.

    Only the last sequence may be shorter. Documents are queued by ``source``, in a pseudorandom
    order determined by ``seed``. ``proportions`` maps sources to their target fraction of each
    sequence. Unlisted sources split the remainder by token count, so by default each sequence
    matches the corpus distribution. Listed sources and the ``max_queues`` largest unlisted ones get
    dedicated queues; the rest share a queue with the null source. When a queue is exhausted, its
    share is redistributed among the others.

    Return one row per document segment: ``doc_id``, ``source``, ``doc_tokens``, the segment's
    ``start`` in the document, its ``length``, its ``ids`` as little-endian 32-bit integers, its
    ``sequence_id`` and its ``offset`` in that sequence. Null and empty texts produce only the
    end-of-document token. Long texts continue in later sequences, duplicate rows are not
    deduplicated, and other input columns are ignored.
    """
    proportions = dict(proportions or {})
    if window < 1 or min(proportions.values(), default=1) <= 0:
        raise ValueError("The window and all proportions must be positive")
    df = documents.select("doc_id", col("source").cast("string"), "text")
    df = tokenize(df, vocabulary).drop("text")
    tokenized_df = materialize(df.withColumn("row_key", monotonically_increasing_id()))

    queues_df, scheduler = _assign_queues(tokenized_df, proportions, max_queues)
    queued_df = tokenized_df.join(broadcast(queues_df), "source", "left").select(
        coalesce("queue", lit(len(scheduler.totals) - 1)).alias("queue"),
        xxhash64(lit(seed), "doc_id").alias("turn"),
        "row_key",
        "doc_tokens",
    )
    positions_df, _ = running_total(
        queued_df, ["queue", "turn", "row_key"], col("doc_tokens")
    )
    slices_df = _compute_slices(
        positions_df, scheduler.slots(documents.sparkSession, window), window
    )
    return _slice_tokens(
        tokenized_df.join(slices_df.hint("merge"), "row_key"), vocabulary.id_type
    )


def assemble_sequences(
    segments_df: DataFrame, window: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into rows of ``sequence_id``, ``n_tokens``, ``ids``, ``piece_offsets``.

    ``ids`` is padded to ``window`` tokens with ``pad_id``, unless ``n_tokens`` is a power of two.
    """
    sorted_segments = sort_array(collect_list(struct("offset", "ids")))
    sequences_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padded_ids = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    offsets = col("pieces.offset").alias("piece_offsets")
    return sequences_df.select(
        "sequence_id", "n_tokens", padded_ids.alias("ids"), offsets
    )


def _assign_queues(
    tokenized_df: DataFrame, proportions: dict[str, float], max_queues: int
) -> tuple[DataFrame, DeficitRoundRobin]:
    """Return the lookup table of dedicated queues and the scheduler. Any shared queue is last."""
    source_counts_df = materialize(
        tokenized_df.groupBy("source").agg(F.sum("doc_tokens").alias("n"))
    )
    is_listed = col("source").isin(list(proportions))
    unlisted_df = source_counts_df.filter(col("source").isNotNull() & ~is_listed)
    top_unlisted_df = unlisted_df.orderBy(desc("n"), "source").limit(max_queues)
    queue_sizes = dict(
        sorted(source_counts_df.filter(is_listed).union(top_unlisted_df).collect())
    )
    queues_df = small_table(
        tokenized_df.sparkSession, enumerate(queue_sizes), "queue int, source string"
    )
    if shared_tokens := (source_counts_df.agg(F.sum("n")).first()[0] or 0) - sum(
        queue_sizes.values()
    ):
        queue_sizes[None] = shared_tokens

    unlisted_share = 1 - math.fsum(proportions.values())
    unlisted_tokens = sum(
        n for source, n in queue_sizes.items() if source not in proportions
    )
    if unlisted_tokens and unlisted_share < 1e-9:
        raise ValueError(
            "The proportions leave no share for the sources that they do not name"
        )
    weights = [
        proportions.get(source) or unlisted_share * n / unlisted_tokens
        for source, n in queue_sizes.items()
    ]
    totals = np.array(list(queue_sizes.values()), np.int64)
    return queues_df, DeficitRoundRobin.of(totals, np.array(weights))


def _compute_slices(
    positions_df: DataFrame, slots_df: DataFrame, bin_size: int
) -> DataFrame:
    """Collect each ``row_key``'s overlaps with the slots, using a range join on fixed-size bins."""

    def explode_bins(start_col: str, length_col: str) -> Column:
        last_position = f"({start_col} + {length_col} - 1)"
        return expr(
            f"explode(sequence({start_col} DIV {bin_size}, {last_position} DIV {bin_size}))"
        )

    overlap_start = greatest("position", "slot_start")
    overlap_end = least(expr("position + doc_tokens"), expr("slot_start + slot_length"))
    slice_struct = struct(
        (overlap_start - col("position")).alias("start"),
        (overlap_end - overlap_start).alias("length"),
        "sequence_id",
        (col("offset") + overlap_start - col("slot_start")).alias("offset"),
    )
    # Force a sort-merge join: the slots are generated from a small range, so the planner would
    # underestimate their size and broadcast them.
    return (
        positions_df.withColumn("stripe", explode_bins("position", "doc_tokens"))
        .hint("merge")
        .join(
            slots_df.withColumn("stripe", explode_bins("slot_start", "slot_length")),
            "stripe",
        )
        .filter(
            (overlap_start < overlap_end) & (overlap_start >= col("stripe") * bin_size)
        )
        .groupBy("row_key")
        .agg(sort_array(collect_list(slice_struct)).alias("cuts"))
    )


def _slice_tokens(documents: DataFrame, id_type: str) -> DataFrame:
    """Return one row per slice with its token ids.

    Avoids Spark's explode, which would copy the whole document for each slice.
    """
    passthrough_cols = ["doc_id", "source", "doc_tokens"]

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in bounded_slices(
                pc.binary_length(batch["ids"]).to_numpy(), CHUNK_BYTES
            ):
                chunk = batch[row_slice]
                slices, parent_rows = chunk["cuts"].flatten(), pc.list_parent_indices(
                    chunk["cuts"]
                )
                ids = from_binary(chunk["ids"], id_type)[0].astype("<u4")
                yield {
                    **{
                        name: chunk[name].take(parent_rows) for name in passthrough_cols
                    },
                    **{field.name: slices.field(field.name) for field in slices.type},
                    "ids": to_binary(
                        ids, lengths_to_offsets(slices.field("length").to_numpy())
                    ),
                }

    schema = documents.select(*passthrough_cols, inline("cuts"), "ids").schema
    return map_batches(
        documents.select(*passthrough_cols, "cuts", "ids"), split_documents, schema
    )
