"""Language identification for texts that may mix languages.

A word is a sequence of letters in one script. The script determines the candidate languages, which
are scored using the word's character n-grams. Viterbi decoding then assigns a language to each
word, with a penalty for each language switch, to produce the text's spans.
"""

from __future__ import annotations

import functools
import itertools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from stallwise.llm.common.ragged import parent_indices, run_start_mask, to_list_array
from stallwise.llm.common.tasks import (
    Columns,
    annotate,
    map_batches,
    text_chunks,
    sanitize_text,
)
from stallwise.llm.common.words import TokenizedBatch, character_classes
from stallwise.llm.language.viterbi import viterbi_decode
from stallwise.sources.scratch import materialize, scratch_scope
from stallwise.sources.small_tables import collect_small

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LANGUAGES_AT_ONCE = 16
NGRAM_SIZES = (1, 2, 3, 4)
NGRAM_BITS = 18
NGRAM_BUCKETS = 2**NGRAM_BITS
UNSEEN_PROBABILITY = 1e-7
# Minimum fraction of a language's letters needed to associate a script with that language.
MIN_SCRIPT_SHARE = 0.02
# In nats. One word, such as a foreign name, cannot outweigh the cost of switching away and back.
MAX_WORD_LOG_RATIO = 8.0
SWITCH_PENALTY = 10.0
# Low enough to accept a text that mixes three or four known languages.
MIN_SCORE = 0.2
# Fit is a text's mean n-gram log probability, normalized so that 0 corresponds to n-grams unseen
# in its language and 1 to that language's training data.
MIN_FIT = 0.8
# Tolerance below MIN_FIT for a one-word text. It is divided by the square root of the word count.
FIT_TOLERANCE = 0.5

# Recognized Unicode scripts. All other letters are grouped into one fallback script.
SCRIPTS = """
    Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Tamil Telugu
    Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Hiragana
    Katakana Han
""".split()
# Treat combining marks as letters; otherwise vowel signs would split words in many scripts.
SCRIPT_PATTERNS = (
    *(rf"[[\p{{L}}\p{{M}}]&&\p{{scx={name}}}]" for name in SCRIPTS),
    r"\p{L}",
)
N_SCRIPTS = len(SCRIPT_PATTERNS) + 1

PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start:bigint,end:bigint,lang:string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities and scripts for each language.

    ``typical`` is the expected mean n-gram log probability of held-out text in each language.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    written_in: np.ndarray
    typical: np.ndarray


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Train a model from the n-gram and script counts of each ``text`` with a non-null ``lang``.

    Each task emits at most one count per language and n-gram bucket. The model uses 1 MiB per
    language, and exceeding ``MAX_LANGUAGES`` raises an error. Null texts contribute no counts, and
    rows are not deduplicated.
    """
    labeled_df = documents.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), sanitize_text()
    )
    language_rows = collect_small(labeled_df.select("lang").distinct(), MAX_LANGUAGES)
    languages = sorted(row.lang for row in language_rows)
    counts = np.zeros((len(languages), NGRAM_BUCKETS + N_SCRIPTS), np.float32)
    partial_counts_df = map_batches(
        labeled_df, _count_features, "lang string, feature int, n double"
    )
    with scratch_scope(documents.sparkSession):
        totals_df = partial_counts_df.groupBy("lang", "feature").agg(
            F.sum("n").alias("n")
        )
        if len(languages) > LANGUAGES_AT_ONCE:
            totals_df = materialize(totals_df)
        for language_batch in itertools.batched(languages, LANGUAGES_AT_ONCE):
            batch_totals = totals_df.filter(col("lang").isin(*language_batch)).toArrow()
            language_ids = pc.index_in(
                batch_totals["lang"], pa.array(languages)
            ).to_numpy()
            counts[language_ids, batch_totals["feature"].to_numpy()] = batch_totals[
                "n"
            ].to_numpy()

    ngram_probs, script_shares = (
        block / np.maximum(block.sum(axis=1, keepdims=True), 1)
        for block in np.hsplit(counts, [NGRAM_BUCKETS])
    )
    log_probs = np.log(ngram_probs + UNSEEN_PROBABILITY)
    expected_log_probs = np.array(
        [_leave_one_out_log_probability(row) for row in counts[:, :NGRAM_BUCKETS]]
    )
    return LanguageModel(
        tuple(languages),
        log_probs,
        script_shares >= MIN_SCRIPT_SHARE,
        expected_log_probs,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, replacing any that already exist.

    ``spans`` are single-language ranges, given as code point offsets with an exclusive end.
    ``lang_pred`` is the language whose spans contain the most letters, with ties broken by name.
    ``score`` is its fraction of all letters, weighted by each word's confidence in that language.
    Letters in a script that no known language uses have zero weight.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the
    model has no languages. Texts are never truncated, and rows are processed independently.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return annotate(
        documents,
        lambda texts: _predict_languages(texts, model_bc.value, switch_penalty),
        PREDICTION_SCHEMA,
    )


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    is_labeled: Column | bool = False,
) -> DataFrame:
    """Keep rows whose ``text`` has a language scoring at least ``min_score``, with all columns.

    The score is only relative to the known languages, so a text must also meet ``MIN_FIT`` for the
    languages of its spans. Rows where ``is_labeled`` is true skip the fit check.

    A model with no languages cannot score texts, so it drops only those without letters.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    row_struct = struct(*(documents[f"`{name}`"] for name in documents.columns)).alias(
        "whole"
    )
    input_df = documents.select(row_struct, "text", lit(is_labeled).alias("is_labeled"))
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, fits boolean"
    predictions_df = annotate(
        input_df,
        lambda texts: _predict_languages(texts, model_bc.value, SWITCH_PENALTY),
        schema,
    )
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return predictions_df.filter(
        is_identified & (col("fits") | col("is_labeled"))
    ).select("whole.*")


def _tokenize_with_scripts(
    texts: pa.Array,
) -> tuple[TokenizedBatch, np.ndarray, np.ndarray]:
    """Return the tokenized texts, plus the script and length of each distinct word."""
    script_table = character_classes(*SCRIPT_PATTERNS)
    words = TokenizedBatch.by_class(texts, script_table, _build_lowercase_table())
    code_points, offsets = words.spellings()
    return words, script_table[code_points[offsets[:-1]]], np.diff(offsets)


@functools.cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its lowercase code point."""
    is_uppercase = character_classes(r"\p{Lu}")
    table = np.arange(len(is_uppercase), dtype="<u4")
    uppercase = np.flatnonzero(is_uppercase)
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(NGRAM_BUCKETS + N_SCRIPTS))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            ngram_counts, script_counts = np.split(counts[lang], [NGRAM_BUCKETS])
            for chunk in text_chunks([batch.filter(pc.equal(batch["lang"], lang))]):
                words, scripts, lengths = _tokenize_with_scripts(chunk["text"])
                word_counts = np.bincount(words.codes).astype(float)
                script_counts += np.bincount(scripts, word_counts * lengths, N_SCRIPTS)
                for word_ids, buckets in words.character_ngrams(
                    NGRAM_SIZES, NGRAM_BITS
                ):
                    ngram_counts += np.bincount(
                        buckets, word_counts[word_ids], NGRAM_BUCKETS
                    )
    for lang, feature_counts in counts.items():
        features = np.flatnonzero(feature_counts)
        yield {
            "lang": pa.repeat(lang, len(features)),
            "feature": features,
            "n": feature_counts[features],
        }


def _leave_one_out_log_probability(counts: np.ndarray) -> float:
    """Return the mean n-gram log probability, excluding each occurrence from its own count."""
    total = max(counts.sum(dtype=float), 1)
    return float(
        counts @ np.log(np.maximum(counts - 1, 0) / total + UNSEEN_PROBABILITY) / total
    )


def _compute_log_likelihoods(
    words: TokenizedBatch, candidates: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Sum the n-gram log probabilities for each language and distinct word."""
    scores = np.zeros(candidates.shape, np.float32)
    for word_ids, buckets in words.character_ngrams(NGRAM_SIZES, NGRAM_BITS):
        word_starts = np.flatnonzero(run_start_mask(word_ids))
        for language_id in np.flatnonzero(candidates.any(axis=1)):
            log_probs = model.log_probabilities[language_id].take(buckets)
            scores[language_id, word_ids[word_starts]] += np.add.reduceat(
                log_probs, word_starts
            )
    return scores


def _score_words(log_likelihoods: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each distinct word's per-language log likelihoods, relative to its best language."""
    scores = log_likelihoods - log_likelihoods.max(
        axis=0, where=candidates, initial=np.finfo(np.float32).min
    )
    # Average over n-gram sizes to avoid counting the same evidence multiple times.
    scores = np.clip(scores / len(NGRAM_SIZES), -MAX_WORD_LOG_RATIO, 0)
    return np.where(candidates | ~candidates.any(axis=0), scores, -np.inf)


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> Columns:
    n_texts = len(texts)
    if not model.languages:
        return {
            "lang_pred": [UNDETERMINED] * n_texts,
            "score": [0.0] * n_texts,
            "spans": [[]] * n_texts,
        }
    words, scripts, lengths = _tokenize_with_scripts(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
    )
    candidates = model.written_in[:, scripts]
    log_likelihoods = _compute_log_likelihoods(words, candidates, model)
    scores = _score_words(log_likelihoods, candidates)
    path = viterbi_decode(scores, words, penalty)

    likelihoods = np.exp(scores)
    confidence = candidates * likelihoods / likelihoods.sum(axis=0)
    text_lang_keys = parent_indices(words.counts) * len(scores) + path
    word_lengths = lengths[words.codes]
    letter_counts, weighted_counts = (
        np.bincount(text_lang_keys, weights, n_texts * len(scores)).reshape(n_texts, -1)
        for weights in (word_lengths, word_lengths * confidence[path, words.codes])
    )
    best_languages = letter_counts.argmax(axis=1)

    # Exclude words in unknown scripts from the fit, since they already lower the score.
    has_known_script = candidates[path, words.codes]
    text_ids = parent_indices(words.counts)[has_known_script]
    language_ids = path[has_known_script]
    word_ids = words.codes[has_known_script]
    fits = _meets_min_fit(
        text_ids,
        log_likelihoods[language_ids, word_ids],
        model.typical[language_ids],
        lengths[word_ids],
        n_texts,
    )

    first_words = np.flatnonzero(run_start_mask(text_lang_keys))
    last_words = np.append(first_words, len(text_lang_keys))[1:] - 1
    labels = pa.array([*model.languages, UNDETERMINED])
    fields = [
        words.starts[first_words],
        words.starts[last_words] + word_lengths[last_words],
        labels.take(path[first_words]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return {
        "lang_pred": labels.take(
            np.where(words.counts > 0, best_languages, len(model.languages))
        ),
        "score": weighted_counts[np.arange(n_texts), best_languages]
        / np.maximum(letter_counts.sum(axis=1), 1),
        "spans": to_list_array(spans, np.searchsorted(first_words, words.bounds)),
        "fits": fits,
    }


def _meets_min_fit(
    text_ids: np.ndarray,
    log_likelihoods: np.ndarray,
    expected_log_probs: np.ndarray,
    lengths: np.ndarray,
    n_texts: int,
) -> np.ndarray:
    """Return a mask of the texts that meet ``MIN_FIT``. Input arrays have one entry per word."""
    # Words are padded with a space on each side when extracting n-grams.
    ngram_counts = sum(np.maximum(lengths + 3 - size, 0) for size in NGRAM_SIZES)
    baseline = ngram_counts * np.log(UNSEEN_PROBABILITY)
    observed, expected = (
        np.bincount(text_ids, scores - baseline, n_texts)
        for scores in (log_likelihoods, ngram_counts * expected_log_probs)
    )
    tolerance = FIT_TOLERANCE / np.sqrt(
        np.maximum(np.bincount(text_ids, minlength=n_texts), 1)
    )
    return observed >= (MIN_FIT - tolerance) * expected
