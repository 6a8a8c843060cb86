"""Tests for model save/load round trips. The texts, insult and personal name are synthetic."""

import pytest

from stallwise.llm.language.jobs import (
    LanguageModel,
    identify_languages,
    learn_languages,
)
from stallwise.llm.model_files import load_model, save_model
from stallwise.llm.personal_data.jobs import default_field, find_personal_data
from stallwise.llm.quality import add_text_statistics, train_quality_model
from stallwise.llm.toxicity import train_toxicity_model, score_toxicity
from stallwise.sources.small_tables import small_table
from tests.llm.support import collect_by_id, random_text

# Maps each model name to the (train, predict) functions to run on labelled documents.
MODELS = {
    "language": (learn_languages, identify_languages),
    "no_language": (lambda df: learn_languages(df.limit(0)), identify_languages),
    "quality": (
        lambda df: train_quality_model(add_text_statistics(df), df),
        lambda df, model: model.score(add_text_statistics(df)),
    ),
    "toxicity": (lambda df: train_toxicity_model(df, df), score_toxicity),
    "field": (lambda df: default_field(), find_personal_data),
}


@pytest.mark.parametrize("name", MODELS)
def test_save_and_load_preserves_predictions(spark, folder, name):
    rows = [
        (
            n,
            random_text(8, n) + " zqxvj, Dr. Qorvan" * (n % 2),
            "ab"[n % 2],
            n % 2,
            1 - n % 2,
        )
        for n in range(40)
    ]
    docs_df = small_table(
        spark, rows, "doc_id long, text string, lang string, toxic int, quality int"
    )
    train, predict = MODELS[name]
    model = train(docs_df)
    save_model(model, folder, name)
    assert collect_by_id(
        predict(docs_df, load_model(type(model), folder, name))
    ) == collect_by_id(predict(docs_df, model))


def test_load_rejects_mismatched_model_type(folder):
    save_model(default_field(), folder, "field")
    with pytest.raises(ValueError, match="is a SkipChainField, not a LanguageModel"):
        load_model(LanguageModel, folder, "field")
