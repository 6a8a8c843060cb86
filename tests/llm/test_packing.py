"""Tests for tokenization, deficit round-robin scheduling and sequence packing."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stallwise.llm.packing.jobs import assemble_sequences, pack_documents
from stallwise.llm.packing.round_robin import DeficitRoundRobin
from stallwise.llm.packing.tokens import Vocabulary, tokenize
from stallwise.llm.queries import packed_pieces, load_word_vocabulary
from stallwise.llm.tables import DOCUMENTS
from stallwise.sources.small_tables import small_table
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_text


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(load_word_vocabulary().definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def documents(spark, rows):
    return small_table(spark, rows, "doc_id bigint, source string, text string")


def assert_full_and_gapless(pieces, window_size):
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    *full_lengths, last_length = (
        sequence_lengths[i] for i in range(len(sequence_lengths))
    )
    assert set(full_lengths) <= {window_size} and 0 < last_length <= window_size


@given(st.lists(st.tuples(st.integers(1, 40), st.integers(1, 16)), max_size=4))
def test_deficit_round_robin_matches_stepwise_simulation(queues):
    totals, weights = np.array([(25, 16), *queues]).T
    deficits = np.zeros(len(totals))
    served = np.zeros(len(totals), int)
    history = [served.tolist()]
    while (served < totals).any():
        for queue in np.flatnonzero(served < totals):
            deficits[queue] += weights[queue] / 16
            if deficits[queue] >= 1:
                deficits[queue] -= 1
                served[queue] += 1
                history.append(served.tolist())
    assert (
        DeficitRoundRobin.of(totals, weights).served(np.arange(len(history))).tolist()
        == history
    )


def test_per_word_tokenization_matches_full_text_tokenization(spark, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>x 'S ́a \xa0 \x1c\x85 ΟΔΟΣ Σ 1234",
        "\xa0",
    ]
    for row in tokenize(
        make_corpus(spark, texts, len(texts)), load_word_vocabulary()
    ).collect():
        assert np.frombuffer(row.ids, "<u2").tolist() == encode(row.text)


def test_whitespace_sensitive_tokenizer_encodes_full_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="spacing"):
        Vocabulary.from_file(path, 50256, ignores_spacing=True)
    (row,) = tokenize(
        make_corpus(spark, ["two  words"]), Vocabulary.from_file(path, 70_000)
    ).collect()
    expected = [*Tokenizer.from_file(path).encode("two  words").ids, 70_000]
    assert np.frombuffer(row.ids, "<u4").tolist() == expected


def test_edge_case_documents_round_trip_through_packing(spark, many_partitions, encode):
    rows = [
        (n, (None, "a", "b", "c")[n % 4], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, "a", "no id"), *[(50, "a", None)] * 2]
    docs_df = documents(spark, rows).withColumns({"ids": lit(1), "queue": lit("x")})
    packed_df = pack_documents(
        docs_df, load_word_vocabulary(), window=100, max_queues=2
    )
    pieces = packed_df.collect()
    sequences = sorted(assemble_sequences(packed_df, 100, 7).collect())
    assert_full_and_gapless(pieces, 100)
    restored = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
        assert (
            ids == piece.ids
            and piece.offset in sequences[piece.sequence_id].piece_offsets
        )
        restored[piece.doc_id] += np.frombuffer(ids, "<u4").tolist()
    for doc_id, _, text in rows:
        expected[doc_id] += encode(text)
    assert restored == expected


@pytest.mark.parametrize(
    "count, expected", [(3, [2, 2, 2, 7, 7, 7, 7, 7]), (4, [2, 2, 2, 2])]
)
def test_pads_short_sequence_unless_length_is_power_of_two(spark, count, expected):
    rows = [(0, offset, 1, (2).to_bytes(4, "little")) for offset in range(count)]
    pieces_df = small_table(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert (
        np.frombuffer(assemble_sequences(pieces_df, 8, 7).first().ids, "<u4").tolist()
        == expected
    )


def test_source_mixture_tracks_target_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [(n, "abc"[n % 3], random_text(40, n)) for n in range(90)]
    )
    pieces, repartitioned_pieces = (
        pack_documents(
            docs_df.repartition(n), load_word_vocabulary(), {"a": 0.55, "b": 0.3}, 8
        ).collect()
        for n in (1, 5)
    )
    assert sorted(pieces) == sorted(repartitioned_pieces)
    assert_full_and_gapless(pieces, 8)
    token_counts = np.zeros((max(piece.sequence_id for piece in pieces) + 1, 3))
    for piece in pieces:
        token_counts[piece.sequence_id, "abc".index(piece.source)] += piece.length
    totals_until_a_exhausted = np.cumsum(token_counts, axis=0)[
        : np.flatnonzero(token_counts[:, 0])[-1]
    ]
    expected = totals_until_a_exhausted.sum(axis=1, keepdims=True) * [0.55, 0.3, 0.15]
    assert len(expected) > 600 and np.abs(totals_until_a_exhausted - expected).max() < 2


def test_handles_empty_input_and_rejects_invalid_proportions(spark):
    assert pack_documents(documents(spark, []), load_word_vocabulary()).count() == 0
    with pytest.raises(ValueError, match="no share"):
        pack_documents(
            documents(spark, [(1, "b", "x")]), load_word_vocabulary(), {"a": 1.0}
        )


def test_packs_sample_data_without_token_loss(spark, sample_data, encode):
    ids_by_doc = {
        row.doc_id: encode(row.text)
        for row in DOCUMENTS.read(spark, sample_data).collect()
    }
    pieces = sorted(packed_pieces(spark, sample_data).collect())
    packed_counts = Counter()
    assert_full_and_gapless(pieces, 4096)
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids_by_doc[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
