"""Prefilter a large table to the few rows that need expensive processing, without shuffling it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from stallwise.sources.scratch import materialize

# Maximum number of 64-bit words in the bitmap, regardless of the number of keys.
SIEVE_WORDS = 2**21


def split_by_key_bitmap(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``rows`` into possible matches for ``keys`` and definite non-matches.

    The keys are hashed into a bounded bitmap (a single-hash Bloom filter), which is broadcast.
    There are no false negatives, even for null keys. False positives increase as the bitmap fills.
    """
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6), SIEVE_WORDS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, 64).cast("int")
    )
    bitmap = materialize(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == bitmap["_word"]) & (
        bitmap["_bits"].bitwiseAND(bit_mask) != 0
    )
    return tuple(
        rows.join(broadcast(bitmap), is_set, join_type)
        for join_type in ("semi", "anti")
    )
