"""Label new listings against a frozen snapshot of market statistics and thresholds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from stallwise.columns import LISTING_METRICS, PRODUCT_ID
from stallwise.features.market import MarketStats
from stallwise.integration.products import integrate_listings
from stallwise.labeling.rules import (
    THRESHOLD_PERCENTILES,
    compute_thresholds,
    with_rule_labels,
)
from stallwise.operators.percentiles import Percentiles, percentiles_from_json
from stallwise.sources.folders import Folder
from stallwise.sources.scratch import materialize, scratch_scope
from stallwise.sources.workspace import Workspace

_FILE_NAME = "thresholds.json"


@dataclass(frozen=True)
class FrozenRules:
    """A snapshot of market statistics and label thresholds that labelling never updates."""

    market: MarketStats
    thresholds: Percentiles

    @classmethod
    def measure(cls, products: DataFrame) -> FrozenRules:
        """Compute the statistics and thresholds from materialized, integrated products."""
        market = MarketStats.measure(products)
        scores = materialize(market.score(products).select(*THRESHOLD_PERCENTILES))
        return cls(market, compute_thresholds(scores))

    @classmethod
    def load(cls, folder: Folder) -> FrozenRules:
        """Load the rules written by :meth:`save`."""
        return cls(
            MarketStats.load(folder),
            percentiles_from_json(folder.read_json(_FILE_NAME)),
        )

    def save(self, folder: Folder) -> None:
        """Write the market statistics and ``thresholds.json`` to ``folder``."""
        self.market.save(folder)
        folder.write_json(_FILE_NAME, self.thresholds)

    def label(self, products: DataFrame) -> DataFrame:
        """Add the features and the rule label to any valid listings with a global id."""
        return with_rule_labels(self.market.score_newcomers(products), self.thresholds)


def get_or_create_frozen_rules(
    workspace: Workspace, listings: DataFrame
) -> FrozenRules:
    """Load the workspace's frozen rules, creating them from the staged ``listings`` if missing."""
    if workspace.find("frozen") is None:
        columns = (PRODUCT_ID, "crawl_date", "category", *LISTING_METRICS)
        with workspace.writing("frozen") as output, scratch_scope(workspace.spark):
            FrozenRules.measure(
                materialize(integrate_listings(listings).select(*columns))
            ).save(output)
    return FrozenRules.load(workspace.latest("frozen"))
