"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER WORKSPACE

Rerunning the command on the same workspace resumes after the last completed stage.

Every stage processes texts of any length without truncation, handles duplicate rows identically,
and returns an empty table for empty input. All but the last preserve their input columns,
including extra columns with arbitrary names.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, count

from stallwise.llm.decontamination.jobs import drop_contaminated
from stallwise.llm.duplicates.jobs import drop_duplicates
from stallwise.llm.language.jobs import drop_unidentified, learn_languages
from stallwise.llm.packing.jobs import pack_documents
from stallwise.llm.personal_data.jobs import mask_personal_data
from stallwise.llm.queries import build_piece_manifest, load_word_vocabulary
from stallwise.llm.tables import BENCHMARK, DOCUMENTS
from stallwise.session import start_session
from stallwise.sources.file_lists import digest_of_files
from stallwise.sources.folders import Folder
from stallwise.sources.scratch import scratch_scope, shared_folder
from stallwise.sources.workspace import Workspace

ROWS = "rows"
SUMMARY = "summary.json"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any of the corpus's labeled languages.

    Texts that are null or contain no letters are dropped. A text with a null ``lang`` is excluded
    from training and kept only if it matches a language nearly as well as the labeled texts do.
    Very short texts, or texts in a language closely related to a known one, may still pass.
    """
    return drop_unidentified(
        docs, learn_languages(docs), is_labeled=docs["lang"].isNotNull()
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null and blank texts are never treated as duplicates and are kept.
    """
    return drop_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Null and empty benchmark items never match.
    """
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and secrets with placeholders for their type. No documents are dropped.

    Null texts stay null. ``n_chars`` is recomputed.
    """
    return mask_personal_data(docs).withColumn(
        "n_chars", char_length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into full sequences and return each piece with its position and token ids.

    A null or empty text yields only the EOS token. A null source is treated as a separate source.
    """
    return build_piece_manifest(pack_documents(docs, load_word_vocabulary()), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each stage writes Parquet for the next one to read.

    A stage's table is deleted once the next is written, so at most two of them exist at a time.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_output = None
    for name, stage in STAGES:
        output = shared_folder(spark).new_temporary(name)
        with scratch_scope(spark):
            docs = output.write_table(ROWS, stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.remove()
        previous_output = output
    return docs


def run_stages(workspace: Workspace, data_dir: str) -> Iterator[tuple[str, Folder]]:
    """Like :func:`run`, but retain all outputs and yield each completed stage's name and output.

    An output contains the ``ROWS`` table and a ``SUMMARY`` with its row count. It is reused if it
    was built from the same input files and the current upstream output. Use a new workspace after
    changing the stages or the tokenizer.
    """
    spark = workspace.spark
    tables = (DOCUMENTS, BENCHMARK)
    input_digests = {
        table.name: digest_of_files(spark, table.path(data_dir)) for table in tables
    }
    docs = DOCUMENTS.read(spark, data_dir)
    upstream = None
    for name, stage in STAGES:
        output = workspace.find(name)
        lineage = output and (
            workspace.source_of(output),
            output.read_json(SUMMARY)["inputs"],
        )
        if lineage != (upstream, input_digests):
            with workspace.writing(name, upstream) as output, scratch_scope(spark):
                result_df = stage(spark, docs, data_dir)
                _, metrics = output.write_measured(ROWS, result_df, n_rows=count("*"))
                output.write_json(SUMMARY, {**metrics, "inputs": input_digests})
        yield name, output
        docs, upstream = output.read_table(ROWS), output


def main() -> None:
    """Run the pipeline from the command line and print each stage's row count and table path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("workspace", help="the folder for the tables of all stages")
    args = parser.parse_args()
    for name, output in run_stages(
        Workspace.at(start_session(), args.workspace), args.data
    ):
        print(
            name,
            output.read_json(SUMMARY)["n_rows"],
            output.path_of(ROWS),
            sep="\t",
            flush=True,
        )


if __name__ == "__main__":
    main()
