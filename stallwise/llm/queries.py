"""Queries that run each corpus operator with its production settings on a data folder's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    char_length,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    sort_array,
    transform,
)

from stallwise.llm.common.selection import fold
from stallwise.llm.decontamination.jobs import contamination
from stallwise.llm.duplicates.jobs import duplicate_groups
from stallwise.llm.embedding_join import embedding_duplicates
from stallwise.llm.extraction.differencing import extract_main_text
from stallwise.llm.language.jobs import identify_languages, learn_languages
from stallwise.llm.licenses import BASE_NOTICES, scan_licenses
from stallwise.llm.packing.jobs import pack_documents
from stallwise.llm.packing.tokens import Vocabulary
from stallwise.llm.personal_data.jobs import find_personal_data
from stallwise.llm.personal_data.patterns import PATTERNS
from stallwise.llm.quality import add_text_statistics, train_quality_model
from stallwise.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from stallwise.llm.toxicity import train_toxicity_model, score_toxicity
from stallwise.sources.scratch import materialize

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the packing vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary.from_file(path, end_id=2, ignores_spacing=True)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's language and spans, holding one of four folds out of training."""
    documents = DOCUMENTS.read(spark, sf_dir).withColumn("held_out", fold(4) == 2)
    model = learn_languages(documents.filter("NOT held_out"))
    return identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    ).drop("text")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's licenses. *Base* matches are exact matches of a common license."""
    scanned = scan_licenses(DOCUMENTS.read(spark, sf_dir).select("doc_id", "text"))
    phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "notices", lambda x: (x["edits"] == 0) & x["phrase"].isin(phrases)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _count(base_matches).alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        _concat_distinct(base_matches["label"]).alias("base_labels"),
        _concat_distinct(col("notices.label")).alias("labels"),
        coalesce(array_max("notices.similarity"), lit(0.0)).alias("score"),
        "notices",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    overlap = contamination(
        DOCUMENTS.read(spark, sf_dir), BENCHMARK.read(spark, sf_dir)
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count(col("item_ids")).alias("n_items"),
        sha2(_concat_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count and group within its label, at cosine similarity >= 0.93."""
    return embedding_duplicates(EMBEDDINGS.read(spark, sf_dir))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding one of five label folds out of training."""
    texts = DOCUMENTS.read(spark, sf_dir).select("doc_id", "text")
    text_stats = materialize(add_text_statistics(texts).drop("text"))
    model = train_quality_model(
        text_stats, LABELS.read(spark, sf_dir).filter(fold(5) != 0)
    )
    return _select_predictions(model.score(text_stats), MIN_QUALITY)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text, its length, and the reference page it was compared with."""
    texts = extract_main_text(PAGES.read(spark, sf_dir))
    n_chars = char_length("text").cast("bigint").alias("n_chars")
    return texts.select(*texts.columns[:3], n_chars, *texts.columns[3:])


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII spans in each document. The counts and digest cover only pattern matches."""
    detections = find_personal_data(
        DOCUMENTS.read(spark, sf_dir).select("doc_id", "text")
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return _count(F.filter(pattern_spans, lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding one of five label folds out of training."""
    texts = DOCUMENTS.read(spark, sf_dir).select("doc_id", "text")
    model = train_toxicity_model(texts, LABELS.read(spark, sf_dir).filter(fold(5) != 0))
    return _select_predictions(score_toxicity(texts, model), MIN_TOXICITY)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.75 over five-word shingles."""
    return duplicate_groups(DOCUMENTS.read(spark, sf_dir))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into sequences that preserve the source mix and return the piece manifest."""
    return build_piece_manifest(
        pack_documents(DOCUMENTS.read(spark, sf_dir), load_word_vocabulary())
    )


def build_piece_manifest(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed piece's position, checksum and source, plus ``extra_columns``."""
    checksum = crc32("ids").alias("ids_crc32")
    columns = [
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces.select(*columns, "source", *extra_columns)


def _count(values: Column) -> Column:
    return array_size(values).cast("bigint")


def _concat_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", predicted)
