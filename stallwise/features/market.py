"""Market-wide statistics used to compute product features."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stallwise.features import formulas
from stallwise.features.competition import CompetitionStats
from stallwise.features.formulas import (
    CUTOFF_PERCENTILES,
    CRAWL_DAYS_WARNING_THRESHOLD,
    CrawlCalendar,
)
from stallwise.operators.percentiles import (
    Percentiles,
    exact_percentiles,
    percentiles_from_json,
)
from stallwise.session import run_concurrently
from stallwise.sources.folders import Folder

log = logging.getLogger(__name__)


def compute_crawl_calendar(products: DataFrame) -> CrawlCalendar:
    """Compute the crawl calendar, warning if there are too few dates to infer product age."""
    crawl_dates = products.select(col("crawl_date").cast("string")).distinct()
    calendar = CrawlCalendar(
        *crawl_dates.agg(F.max("crawl_date"), count("crawl_date")).collect()[0]
    )
    if calendar.n_days <= CRAWL_DAYS_WARNING_THRESHOLD:
        log.warning(
            "Only %d crawl days: every product counts as Brand New", calendar.n_days
        )
    return calendar


def compute_cutoffs(products: DataFrame, *columns: str) -> Percentiles:
    """Compute the formulas' percentile cutoffs for ``columns``, sharing scans across columns."""
    return exact_percentiles(
        products, {column: CUTOFF_PERCENTILES[column] for column in columns}
    )


@dataclass(frozen=True)
class MarketStats:
    """All dataset-level statistics required to compute a product's features."""

    calendar: CrawlCalendar
    cuts: Percentiles
    competition: CompetitionStats

    @classmethod
    def measure(cls, products: DataFrame) -> MarketStats:
        """Compute statistics for materialized, integrated products.

        Scans the numeric columns a few times.
        """
        (calendar, cutoffs), competition = run_concurrently(
            products.sparkSession,
            lambda: _compute_scaling_stats(products),
            lambda: CompetitionStats.measure(products),
        )
        return cls(calendar, cutoffs, competition)

    @classmethod
    def load(cls, folder: Folder) -> MarketStats:
        """Load the statistics written by :meth:`save`."""
        saved = folder.read_json("market.json")
        cutoffs = percentiles_from_json(saved["cuts"])
        return cls(
            CrawlCalendar(**saved["calendar"]), cutoffs, CompetitionStats.load(folder)
        )

    def save(self, folder: Folder) -> None:
        """Save a snapshot of the statistics so later listings can be scored against it."""
        folder.write_json(
            "market.json", {"calendar": asdict(self.calendar), "cuts": self.cuts}
        )
        self.competition.save(folder)

    def score(self, products: DataFrame) -> DataFrame:
        """Add all features to products from the dataset these statistics were computed on."""
        ranked = self.competition.place(products)
        scored = formulas.with_savings(
            formulas.with_age_and_velocity(ranked, self.calendar)
        )
        for add_features in (
            formulas.with_price_standing,
            formulas.with_popularity,
            formulas.with_popularity_band,
            formulas.with_trend,
            formulas.with_deal_scores,
        ):
            scored = add_features(scored, self.cuts)
        return scored

    def score_newcomers(self, products: DataFrame) -> DataFrame:
        """Add all features to arbitrary products, including those with unseen prices."""
        competition = self.competition.covering(products)
        return replace(self, competition=competition).score(products)


def _compute_scaling_stats(products: DataFrame) -> tuple[CrawlCalendar, Percentiles]:
    """Compute the crawl calendar and percentile cutoffs.

    Runs in two steps because velocities depend on the calendar and popularity on the base cutoffs.
    """
    derived_columns = ("sales_velocity", "review_velocity", "popularity_score")
    base_columns = [
        column for column in CUTOFF_PERCENTILES if column not in derived_columns
    ]
    calendar, cutoffs = run_concurrently(
        products.sparkSession,
        lambda: compute_crawl_calendar(products),
        lambda: compute_cutoffs(formulas.with_savings(products), *base_columns),
    )
    scored = formulas.with_popularity(
        formulas.with_age_and_velocity(products, calendar), cutoffs
    )
    return calendar, cutoffs | compute_cutoffs(scored, *derived_columns)
