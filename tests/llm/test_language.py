"""Tests for language identification."""

import itertools
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import keep_known_languages
from stallwise.llm.common.words import WHITE_SPACE_TABLE, TokenizedBatch
from stallwise.llm.language.jobs import (
    drop_unidentified,
    identify_languages,
    learn_languages,
)
from stallwise.llm.language.viterbi import viterbi_decode
from stallwise.llm.queries import document_languages
from stallwise.llm.tables import DOCUMENTS
from stallwise.sources.small_tables import small_table
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_corpus, random_text

# Three synthetic languages, each defined by its alphabet.
ALPHABETS = {"aa": "aeiklmn", "bb": "aouprst", "cy": "абвгде"}


def random_language_text(lang, n_words, seed=1):
    return random_text(n_words, seed, letters=ALPHABETS[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, random_language_text(lang, 3000, seed=0)) for lang in ALPHABETS] + [
        (None, "zzz"),
        ("aa", None),
    ]
    return learn_languages(small_table(spark, rows, "lang string, text string"))


@pytest.mark.parametrize("stretch_words", [1, 2, 512])
def test_viterbi_path_score_matches_brute_force(stretch_words):
    words = TokenizedBatch.by_bytes(
        pa.array(["a b c d e f", "", "g", "h i a j k l m"]), WHITE_SPACE_TABLE
    )
    for seed in range(10):
        scores = np.random.default_rng(seed).normal(size=(3, len(words.vocabulary)))
        path = viterbi_decode(scores, words, 0.8, stretch_words)

        def score_path(languages, codes):
            return scores[list(languages), codes].sum() - 0.8 * np.count_nonzero(
                np.diff(languages)
            )

        for start, stop in itertools.pairwise(np.unique(words.bounds)):
            codes = words.codes[start:stop]
            best_score = max(
                score_path(candidate, codes)
                for candidate in itertools.product(range(3), repeat=len(codes))
            )
            assert score_path(path[start:stop], codes) == pytest.approx(best_score)


def test_spans_split_on_language_changes_but_ignore_isolated_same_script_word(
    spark, model
):
    segments = [
        random_language_text("aa", 30),
        random_language_text("bb", 12).upper(),
        random_language_text("cy", 1),
        random_language_text("bb", 5),
    ]
    text_with_foreign_word = f"{random_language_text('aa', 10)} {random_language_text('bb', 1)} {random_language_text('aa', 10)}"
    text = "😀 " + ". ".join(segments)
    actual = collect_by_id(
        identify_languages(make_corpus(spark, [text, text_with_foreign_word]), model)
    )
    spans = [(span.lang, text[span.start : span.end]) for span in actual[0].spans]
    assert spans == list(zip(["aa", "bb", "cy", "bb"], segments))
    assert actual[0].lang_pred == "aa" and 0.5 < actual[0].score < 0.75
    assert [span.lang for span in actual[1].spans] == ["aa"]


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    docs_df = make_corpus(
        spark, [*EDGE_CASE_TEXTS, "שלום עולם", "kilm абвг"]
    ).withColumn("SCORE", lit("x"))
    result_df = identify_languages(docs_df.union(docs_df), model)
    assert result_df.columns == ["doc_id", "text", "score", "lang_pred", "spans"]
    assert result_df.count() == 2 * docs_df.count()
    actual = collect_by_id(result_df)
    assert [
        doc_id for doc_id in sorted(actual) if actual[doc_id].lang_pred == "und"
    ] == [0, 1, 2, 4]
    assert all(0 <= row.score <= 1 for row in actual.values())
    unknown_script = actual[len(EDGE_CASE_TEXTS)]
    tie = actual[len(EDGE_CASE_TEXTS) + 1]
    assert unknown_script.lang_pred in ALPHABETS and unknown_script.score == 0
    assert tie.lang_pred == "aa"


def test_combining_marks_are_word_characters_but_not_letters(spark):
    rows = [("ka", "का का"), ("ki", "कि कि")]
    model = learn_languages(small_table(spark, rows, "lang string, text string"))
    actual = collect_by_id(
        identify_languages(make_corpus(spark, ["कि", "का", "\u093f"]), model)
    )
    assert [actual[doc_id].lang_pred for doc_id in range(3)] == ["ki", "ka", "und"]


def test_drop_unidentified_keeps_known_languages_and_all_columns(spark, model):
    docs_df = make_corpus(
        spark, [random_language_text("bb", 9), None, "42", "שלום"]
    ).withColumn("score", lit(7))
    assert [tuple(row) for row in drop_unidentified(docs_df, model).collect()] == [
        (0, random_language_text("bb", 9), 7)
    ]


@pytest.mark.parametrize("languages", [["aa"], list(ALPHABETS)], ids=len)
def test_drops_unlabelled_texts_in_unknown_languages(spark, languages):
    # The unknown-language texts are synthetic gibberish in a known script.
    unknown_texts = [
        random_text(40, letters=alphabet)
        for alphabet in (string.ascii_lowercase, "aeocdgvz")
    ]
    known_texts = [
        random_language_text(lang, n_words)
        for lang in languages
        for n_words in (1, 5, 300)
    ]
    known_texts += [
        " ".join(random_language_text(lang, 20) for lang in languages),
        random_language_text("aa", 9) + " שלום" * 9,
    ]
    expected = [(lang, random_language_text(lang, 3000, seed=0)) for lang in languages]
    expected += [
        ("aa", random_text(20, letters="fhjqwxy")),
        *((None, text) for text in known_texts),
    ]
    rows = [*expected, *((None, text) for text in unknown_texts)]
    filtered_df = keep_known_languages(
        spark, small_table(spark, rows, "lang string, text string"), ""
    )
    assert {tuple(row) for row in filtered_df.collect()} == set(expected)


def test_handles_empty_input_and_training_data(spark, model):
    empty_df = make_corpus(spark, []).withColumn("lang", lit("aa"))
    assert identify_languages(empty_df, model).count() == 0
    docs_df = make_corpus(spark, ["some words", "42"])
    empty_model = learn_languages(empty_df)
    assert tuple(collect_by_id(identify_languages(docs_df, empty_model))[0])[2:] == (
        "und",
        0.0,
        [],
    )
    assert set(collect_by_id(drop_unidentified(docs_df, empty_model))) == {0}


def test_held_out_accuracy(spark, sample_data):
    predictions_df = document_languages(spark, sample_data).filter("held_out")
    joined_df = predictions_df.join(DOCUMENTS.read(spark, sample_data), "doc_id")
    count, accuracy = joined_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 200 and accuracy > 0.98


def test_model_is_identical_when_collected_in_batches(spark, monkeypatch):
    rows = [(lang, random_language_text(lang, 200)) for lang in ALPHABETS]
    docs_df = small_table(spark, rows, "lang string, text string")
    unbatched_model = learn_languages(docs_df)
    monkeypatch.setattr("stallwise.llm.language.jobs.LANGUAGES_AT_ONCE", 2)
    batched_model = learn_languages(docs_df)
    assert np.array_equal(
        batched_model.log_probabilities, unbatched_model.log_probabilities
    )
    assert np.array_equal(batched_model.written_in, unbatched_model.written_in)
