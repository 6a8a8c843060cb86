"""End-to-end tests for the corpus pipeline. The texts and email address are synthetic."""

import itertools

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from stallwise.llm.queries import load_word_vocabulary
from stallwise.llm.tables import BENCHMARK, DOCUMENTS
from stallwise.sources.scratch import materialize, shared_folder
from stallwise.sources.small_tables import small_table
from stallwise.sources.workspace import Workspace
from tests.llm.support import collect_by_id, random_text

STORY = random_text(80, seed=1)
QUESTION = random_text(12, seed=2)
TEXTS = [
    STORY,
    None,
    "12345 ???",
    STORY,
    f"{STORY} and more",
    f"{random_text(50, seed=3)} {QUESTION}",
    f"{random_text(50, seed=4)} someone@mail.example.org",
    random_text(20_000, seed=5),
]


def write_tables(spark, data_dir, texts):
    rows = [
        (n, text, "xx" if n else None, None, text and len(text))
        for n, text in enumerate(texts)
    ]
    small_table(spark, rows, DOCUMENTS.schema).write.parquet(DOCUMENTS.path(data_dir))
    small_table(spark, [(0, QUESTION)], BENCHMARK.schema).write.parquet(
        BENCHMARK.path(data_dir)
    )


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, tmp_path):
    write_tables(spark, tmp_path, TEXTS)
    colliding_columns = dict.fromkeys(
        ["score", "spans", "component_id", "n_hit", "whole"], lit("own")
    )
    docs_df = DOCUMENTS.read(spark, tmp_path).withColumns(colliding_columns)
    docs_df, dtypes = docs_df.union(docs_df.filter("doc_id = 6")), docs_df.dtypes
    expected_ids_by_stage = (
        [0, 3, 4, 5, 6, 6, 7],
        [0, 5, 6, 6, 7],
        [0, 6, 6, 7],
        [0, 6, 6, 7],
    )
    for (_, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert (
            docs_df.dtypes == dtypes
            and sorted(row.doc_id for row in docs_df.collect()) == expected
        )
    actual = collect_by_id(docs_df)
    assert actual[0].text == STORY and actual[6].text.endswith(" [EMAIL]")
    assert all(
        row.n_chars == len(row.text) and row.score == "own" for row in actual.values()
    )


def test_run_packs_filtered_documents(spark, tmp_path):
    write_tables(spark, tmp_path, TEXTS)
    pieces = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    tokenizer = Tokenizer.from_str(load_word_vocabulary().definition)
    expected_texts = [STORY, f"{random_text(50, seed=4)} [EMAIL]", TEXTS[7]]
    expected = [
        token for text in expected_texts for token in (*tokenizer.encode(text).ids, 2)
    ]
    assert (
        np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        == expected
    )
    earlier_stages = tuple(name for name, _ in corpus_pipeline.STAGES[:-1])
    assert not any(
        name.startswith(earlier_stages) for name in shared_folder(spark).names()
    )


def test_interrupted_run_resumes_unless_input_changed(spark, tmp_path, workspace):
    write_tables(spark, tmp_path, TEXTS)
    partial_outputs = dict(
        itertools.islice(corpus_pipeline.run_stages(workspace, str(tmp_path)), 2)
    )
    outputs = dict(corpus_pipeline.run_stages(workspace, str(tmp_path)))
    assert partial_outputs.items() < outputs.items()
    counts = [
        output.read_json(corpus_pipeline.SUMMARY)["n_rows"]
        for output in outputs.values()
    ]
    pieces_df = outputs["packing"].read_table(corpus_pipeline.ROWS)
    assert counts == [6, 4, 3, 3, pieces_df.count()] and set(
        collect_by_id(pieces_df)
    ) == {0, 6, 7}

    new_docs_df = small_table(
        spark, [(9, STORY, "xx", None, len(STORY))], DOCUMENTS.schema
    )
    new_docs_df.write.mode("append").parquet(DOCUMENTS.path(tmp_path))
    _, recomputed_output = next(corpus_pipeline.run_stages(workspace, str(tmp_path)))
    assert recomputed_output.read_json(corpus_pipeline.SUMMARY)["n_rows"] == 7


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
