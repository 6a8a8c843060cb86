"""Measure benchmark contamination per document and remove contaminated documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from stallwise.llm.common.selection import exclude_rows
from stallwise.llm.decontamination.index import PositionalIndex
from stallwise.llm.decontamination.search import SLOP, WINDOW_WORDS, find_passages
from stallwise.sources.scratch import scratch_folder, stores_result


@stores_result
def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Index the ``documents`` and search them for the word windows of every ``benchmark`` text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact
    matches), the sorted ``item_ids`` that match exactly, ``n_near`` (words covered by any match,
    see :func:`find_passages`) and the matched ``passages``. Other input columns are ignored.

    Null and empty texts have zero words in both inputs. Items with a null id are searched for but
    omitted from ``item_ids``. Duplicate items count once. Each row is evaluated on its own text,
    even if its ``doc_id`` is null or duplicated. Texts are never truncated. An empty benchmark
    produces no matches.
    """
    index = PositionalIndex.build(documents, scratch_folder(documents.sparkSession))
    passage = struct("first_word", "last_word", "item_id", "exact")
    join_keys = ["segment", "fingerprint"]
    matches = (
        find_passages(index, benchmark, window_words, slop)
        .groupBy(*join_keys)
        .agg(sort_array(collect_set(passage)).alias("passages"))
    )
    passages = coalesce("passages", array())
    exact = F.filter(passages, lambda x: x["exact"])
    return index.documents.join(matches, join_keys, "left").select(
        "doc_id",
        "n_words",
        _count_covered_words(exact).alias("n_hit"),
        sort_array(array_compact(array_distinct(exact["item_id"]))).alias("item_ids"),
        _count_covered_words(passages).alias("n_near"),
        passages.alias("passages"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows that contain an exact match of any benchmark window, preserving all columns."""
    return exclude_rows(documents, _find_contaminated_rows(documents, benchmark))


@stores_result
def _find_contaminated_rows(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the document's ``doc_id`` and ``fingerprint`` for every exact match."""
    index = PositionalIndex.build(documents, scratch_folder(documents.sparkSession))
    return find_passages(index, benchmark, slop=0).select("doc_id", "fingerprint")


def _count_covered_words(passages: Column) -> Column:
    """Count the words in the union of ``passages``, which must be sorted by ``first_word``."""

    def make_state(n_words: Column, end: Column) -> Column:
        return struct(
            n_words.cast("bigint").alias("words"), end.cast("bigint").alias("end")
        )

    def merge(acc: Column, passage: Column) -> Column:
        end = greatest(acc["end"], passage["last_word"] + 1)
        return make_state(
            acc["words"] + end - greatest(acc["end"], passage["first_word"]), end
        )

    return aggregate(passages, make_state(lit(0), lit(0)), merge)["words"]
