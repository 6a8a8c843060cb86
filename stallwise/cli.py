"""The command line: every job, run against a workspace."""

from __future__ import annotations

import logging
import random
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stallwise.cleaning.outliers import OutlierRules
from stallwise.collection.files import read_file_tree
from stallwise.collection.jobs import archive_pages, merge_archive, run_merge
from stallwise.columns import PRODUCT_ID
from stallwise.evaluation import browsing, metrics
from stallwise.labeling.hybrid import RULES_ONLY, SEED_MODELS, LabelSettings
from stallwise.labeling.jobs import run_labeling
from stallwise.plans import stages
from stallwise.plans.recrawl import merge_and_relabel, merge_crawl, product_table
from stallwise.plans.stages import STAGES, Settings
from stallwise.session import start_session
from stallwise.sources.tables import API_PAGES
from stallwise.sources.workspace import Workspace
from stallwise.streaming import queries as streams

Command = Callable[[Workspace, Namespace], DataFrame | None]

STREAMS = {
    "files": streams.stream_merge_files,
    "pages": streams.stream_collect_pages,
    "best-records": streams.stream_best_record,
    "quality": streams.stream_daily_raw_quality,
    "labels": streams.stream_label_listings,
    "accuracy": streams.stream_prediction_accuracy,
}

_DISPLAY_COLUMNS = (
    PRODUCT_ID,
    "category",
    "product_name",
    "label",
    "predicted_label",
    "correct",
)


def collect(workspace: Workspace, args: Namespace) -> None:
    """Add stored marketplace responses to the archive, and merge all of it into raw records."""
    archive_pages(
        workspace.spark.read.schema(API_PAGES.schema).parquet(args.pages), workspace
    )
    merge_archive(workspace)


def merge(workspace: Workspace, args: Namespace) -> None:
    """Merge a folder tree of the crawlers' JSON files into raw records."""
    with workspace.writing("raw") as output:
        run_merge(read_file_tree(workspace.spark, args.folder), output)


def run(workspace: Workspace, args: Namespace) -> None:
    """Take raw records through the stages, from cleaning to compared models."""
    stages.run_stages(workspace, _build_settings(args), args.until, args.resume)


def stage(workspace: Workspace, args: Namespace) -> None:
    """Run one stage from the stored output of the stage before it."""
    stages.run_stage(workspace, args.name, _build_settings(args))


def label(workspace: Workspace, args: Namespace) -> None:
    """Label a feature table that is stored outside the workspace."""
    features = workspace.spark.read.parquet(args.features)
    with workspace.writing("label") as output:
        run_labeling(features, output, _build_label_settings(args))


def recrawl(workspace: Workspace, args: Namespace) -> DataFrame:
    """Merge the latest integrated products into the workspace's product table."""
    products = workspace.latest("integrate").read_table("integrated")
    if args.relabel:
        return (
            merge_and_relabel(workspace, products).groupBy("action", "changed").count()
        )
    return merge_crawl(product_table(workspace), products).groupBy("action").count()


def models(workspace: Workspace, args: Namespace) -> DataFrame:
    """Show how the trained models compare."""
    comparison = metrics.read_comparison(workspace.latest("train"))
    return metrics.measure_leakage(comparison) if args.leakage else comparison


def score(workspace: Workspace, args: Namespace) -> DataFrame:
    """Score the test products with the best model, for the commands that look through them."""
    return stages.score_run(workspace).select("model", "accuracy_pct").limit(1)


def classify(workspace: Workspace, args: Namespace) -> DataFrame:
    """Classify the rows of a feature table with the best model."""
    classified = stages.classify_with_run(
        workspace, workspace.spark.read.parquet(args.features)
    )
    return classified.groupBy("predicted_label").count()


def search(workspace: Workspace, args: Namespace) -> DataFrame:
    """Find scored products by a keyword in their name."""
    return browsing.search(
        _read_latest_scores(workspace), PRODUCT_ID, args.keyword, args.rows
    ).select(*_DISPLAY_COLUMNS)


def browse(workspace: Workspace, args: Namespace) -> DataFrame:
    """List the categories of the scored products, or the products of one category."""
    scored = _read_latest_scores(workspace)
    if args.category is None:
        return scored.groupBy("category").count().orderBy("category")
    return (
        scored.filter(col("category") == args.category)
        .select(*_DISPLAY_COLUMNS)
        .orderBy(PRODUCT_ID)
    )


def mistakes(workspace: Workspace, args: Namespace) -> DataFrame:
    """List the scored products that the model got wrong."""
    wrong = browsing.mistakes(_read_latest_scores(workspace))
    return wrong.select(*_DISPLAY_COLUMNS, "accuracy_pct").orderBy(PRODUCT_ID)


def show(workspace: Workspace, args: Namespace) -> None:
    """Show everything about one chosen scored product."""
    browsing.look_up(_read_latest_scores(workspace), args.platform, args.id).show(
        truncate=False, vertical=True
    )


def draw(workspace: Workspace, args: Namespace) -> None:
    """Show everything about one scored product, drawn at random."""
    seed = random.getrandbits(31) if args.seed is None else args.seed
    browsing.draw(_read_latest_scores(workspace), PRODUCT_ID, seed).show(
        truncate=False, vertical=True
    )


def stream(workspace: Workspace, args: Namespace) -> DataFrame:
    """Keep a table up to date as files land in a data folder."""
    return STREAMS[args.name](
        workspace.spark, args.data, workspace.root.path, args.every
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="stallwise", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, **positionals: str) -> ArgumentParser:
        purpose = command.__doc__
        sub = commands.add_parser(command.__name__, help=purpose, description=purpose)
        sub.set_defaults(command=command)
        sub.add_argument(
            "workspace", help="the folder that holds the outputs of all jobs"
        )
        for name, meaning in positionals.items():
            sub.add_argument(name, help=meaning)
        sub.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        sub.add_argument(
            "--rows", type=int, default=60, help="how many result rows to show"
        )
        return sub

    add(collect, pages="a Parquet table of stored responses")
    add(merge, folder="a folder with categories/*.json files somewhere below it")

    whole_run = add(run)
    whole_run.add_argument(
        "--until", choices=STAGES, default="train", help="the last stage to run"
    )
    whole_run.add_argument(
        "--resume", action="store_true", help="reuse stages that are complete"
    )
    _add_stage_options(whole_run)
    one_stage = add(stage)
    one_stage.add_argument("name", choices=STAGES)
    _add_stage_options(one_stage)
    _add_label_options(add(label, features="a Parquet feature table"))
    add(recrawl).add_argument(
        "--relabel", action="store_true", help="renew all rule labels too"
    )

    add(models).add_argument(
        "--leakage", action="store_true", help="show the gap between sets"
    )
    add(score)
    add(classify, features="a Parquet feature table")
    add(search, keyword="the text to look for")
    add(browse).add_argument("--category", help="list the products of this category")
    add(mistakes)
    add(show, platform="the product's marketplace", id="its id there")
    add(draw).add_argument("--seed", type=int, help="make the draw repeatable")

    streaming = add(stream, data="the folder of input tables")
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--every", default="", help="keep running, e.g. every '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show its result, if it has one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stallwise").setLevel(logging.INFO)
    result = args.command(
        Workspace.at(start_session(args.master), args.workspace), args
    )
    if result is not None:
        result.show(args.rows, truncate=60)


def _add_stage_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--raw",
        default="",
        help="a Parquet table of raw records; by default the workspace's own",
    )
    add("--no-reports", action="store_true", help="skip the report tables")
    add(
        "--cap-reviews",
        action="store_true",
        help="lower implausible review counts, do not drop",
    )
    add(
        "--approximate",
        action="store_true",
        help="take the outlier bounds from sketches",
    )
    add(
        "--strict",
        action="store_true",
        help="stop on invalid listings instead of parking them",
    )
    add(
        "--test-share",
        type=float,
        default=Settings.test_share,
        help="the share of test rows",
    )
    add("--seed", type=int, default=Settings.seed, help="the seed of the split")
    _add_label_options(parser)


def _add_label_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    defaults = LabelSettings()
    add("--labels", choices=[*SEED_MODELS, RULES_ONLY], default=defaults.method)
    add(
        "--min-confidence",
        type=float,
        default=defaults.min_confidence,
        help="else label Normal",
    )
    add(
        "--min-seeds",
        type=int,
        default=defaults.min_seeds,
        help="seeds needed to learn a class",
    )


def _build_label_settings(args: Namespace) -> LabelSettings:
    return LabelSettings(args.labels, args.min_confidence, args.min_seeds)


def _build_settings(args: Namespace) -> Settings:
    return Settings(
        raw_path=args.raw,
        reports=not args.no_reports,
        outliers=OutlierRules(
            cap_reviews=args.cap_reviews, approximate=args.approximate
        ),
        strict=args.strict,
        labeling=_build_label_settings(args),
        test_share=args.test_share,
        seed=args.seed,
    )


def _read_latest_scores(workspace: Workspace) -> DataFrame:
    return workspace.latest("score").read_table("scored")
