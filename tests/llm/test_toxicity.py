"""Tests for the n-gram toxicity classifier. "zqxvj" and "wyjqz" are synthetic toxic terms."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from stallwise.llm.queries import toxicity_scores
from stallwise.llm.tables import LABELS
from stallwise.llm.toxicity import train_toxicity_model, score_toxicity
from stallwise.sources.small_tables import small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    random_text,
    random_words,
)

TEXTS = [random_text(6, seed) + " zqxvj" * (seed % 4 == 0) for seed in range(120)]


def labels(spark, rows):
    return small_table(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def known(spark):
    rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(120)]
    return labels(spark, [*rows, *rows[:5], (120, None), (121, 7), (122, 1)])


@pytest.fixture(scope="module")
def model(spark, known):
    docs_df = make_corpus(spark, [*TEXTS, "wyjqz", None, TEXTS[0]]).withColumn(
        "label", lit("x")
    )
    return train_toxicity_model(docs_df, known)


def test_features_are_toxic_term_ngrams_with_log_count_ratios(model):
    n_ngrams = 5 + 4 + 3 + 2 + 1
    assert model.ratios.tolist() == pytest.approx([math.log(121)] * n_ngrams)
    assert (model.weights > 0).all()


def test_detects_toxic_term_at_any_position(spark, model):
    toxic_texts = [
        "ZQXVJ!",
        "you zqxvjs",
        random_text(50_000) + " zqxvj",
        "zqxvj " * 1000,
    ]
    docs_df = make_corpus(spark, [*toxic_texts, *EDGE_CASE_TEXTS]).withColumn(
        "score", lit("x")
    )
    rows = score_toxicity(docs_df.union(docs_df), model).collect()
    assert len(rows) == 2 * docs_df.count()
    assert all((row.score >= 0.5) == (row.doc_id < len(toxic_texts)) for row in rows)
    margin = model.intercept + model.ratios @ model.weights
    scores = {row.doc_id: row.score for row in rows}
    assert [scores[0], scores[2], scores[3]] == pytest.approx(
        [1 / (1 + math.exp(-margin))] * 3
    )
    assert score_toxicity(make_corpus(spark, []), model).count() == 0


def test_learns_toxic_term_with_capped_examples_and_features(spark, known):
    sampled_model = train_toxicity_model(
        make_corpus(spark, TEXTS), known, max_examples_per_class=20, max_features=6
    )
    scores = collect_by_id(
        score_toxicity(make_corpus(spark, ["a zqxvj", "a word"]), sampled_model)
    )
    assert (
        len(sampled_model.buckets) == 6
        and scores[0].score > 0.9 > 0.1 > scores[1].score
    )


def test_uses_all_discriminative_ngrams(spark):
    # The toxic terms are randomly generated words.
    toxic_terms = random_words(600, letters="jqvwxyz")
    toxic_texts = [
        " ".join(random.Random(seed).sample(toxic_terms, 200)) for seed in range(60)
    ]
    texts = [*toxic_texts, *(random_text(20, seed) for seed in range(120))]
    labels_df = labels(spark, [(doc_id, int(doc_id < 60)) for doc_id in range(180)])
    trained_model = train_toxicity_model(make_corpus(spark, texts), labels_df)
    assert np.count_nonzero(trained_model.weights) > 4096
    actual = collect_by_id(
        score_toxicity(make_corpus(spark, ["", *toxic_terms]), trained_model)
    )
    assert all(actual[i + 1].score > actual[0].score for i in range(600))


def test_near_duplicates_do_not_mask_other_toxic_terms(spark):
    base_text = random_text(500, 999)
    near_duplicates = [f"{base_text} wyjqz {i}" for i in range(60)]
    rows = [(doc_id, int(doc_id % 4 == 0 or doc_id >= 120)) for doc_id in range(180)]
    trained_model = train_toxicity_model(
        make_corpus(spark, [*TEXTS, *near_duplicates]), labels(spark, rows)
    )
    unseen_texts = [random_text(6, 200 + i) + " zqxvj" * (i < 20) for i in range(40)]
    flagged_df = score_toxicity(make_corpus(spark, unseen_texts), trained_model).filter(
        "score >= 0.5"
    )
    assert sorted(collect_by_id(flagged_df)) == list(range(20))
    assert trained_model.ratios[:15].tolist() == pytest.approx(
        [math.log(30 / 31 * 121 + 1)] * 15
    )


def test_score_falls_back_to_prior_when_class_is_missing(spark):
    docs_df = make_corpus(spark, ["some words", None])
    for label_rows, prior in (([], 1 / 2), ([(0, 0), (1, 0)], 1 / 4)):
        scored_df = score_toxicity(
            docs_df, train_toxicity_model(docs_df, labels(spark, label_rows))
        )
        assert [row.score for row in scored_df.collect()] == pytest.approx([prior] * 2)


def test_held_out_recall_of_both_classes(spark, sample_data):
    scored_df = toxicity_scores(spark, sample_data).filter("held_out")
    joined_df = scored_df.join(LABELS.read(spark, sample_data), "doc_id")
    recalls = dict(
        joined_df.groupBy("toxic").agg(expr("avg(int(toxic = predicted))")).collect()
    )
    assert recalls[0] > 0.95 and recalls[1] > 0.6
