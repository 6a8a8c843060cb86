"""Split sorted rows into bounded blocks and find candidate block pairs by dual-tree traversal."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    spark_partition_id,
    struct,
)

from stallwise.llm.common.tasks import Columns, map_batches
from stallwise.operators.lookups import LookupTable
from stallwise.sources.scratch import materialize
from stallwise.sources.small_tables import small_table

FAN_OUT = 8


def running_total(
    df: DataFrame, order_by: Sequence[str], weight: Column
) -> tuple[DataFrame, int]:
    """Return ``df`` with ``position``, the exclusive prefix sum of ``weight``, and the total.

    Sums are computed within range partitions, and only one total per partition is collected.
    Sampling the range bounds reruns the last stage of ``df``, so materialize it first if that
    stage is expensive.
    """

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for batch in batches:
            weights = batch["_weight"].to_numpy()
            columns = dict(zip(batch.schema.names, batch.columns))
            yield columns | {"position": offset + np.cumsum(weights) - weights}
            offset += int(weights.sum())

    sorted_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_weight": weight.cast("bigint"), "_part": spark_partition_id()})
    )
    schema = sorted_df.withColumn("position", col("_weight")).schema
    local_sums = materialize(map_batches(sorted_df, add_prefix_sums, schema))
    totals = dict(sorted(local_sums.groupBy("_part").sum("_weight").collect()))
    partition_offsets = zip(totals, itertools.accumulate(totals.values(), initial=0))
    offsets_df = small_table(
        df.sparkSession, partition_offsets, "_part int, _before bigint"
    )
    result = local_sums.join(broadcast(offsets_df), "_part")
    result = result.withColumn("position", expr("_before + position"))
    return result.drop("_part", "_weight", "_before"), sum(totals.values())


@dataclass(frozen=True)
class SortedBlocks:
    """Materialized rows with a ``position`` and ``block``. Rows only match within a ``family``.

    A block may hold many small families, and a large family may span many blocks.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], weight: Column, block_weight: int
    ) -> SortedBlocks:
        """Sort ``df`` by family and ``order_by``, and split it into blocks of ``block_weight``."""
        capped_weight = least(weight, lit(block_weight))
        with_positions, total = running_total(df, ["family", *order_by], capped_weight)
        with_blocks = with_positions.withColumn(
            "block", expr(f"position DIV {block_weight}")
        )
        return cls(with_blocks, math.ceil(total / block_weight))

    def traverse(
        self, leaves: DataFrame, aggs: Mapping[str, Column], predicate: str
    ) -> DataFrame:
        """Return the block pairs ``one`` <= ``other`` that a dual-tree traversal cannot prune.

        ``leaves`` summarizes each ``block``, including its ``first_family`` and ``last_family``.
        ``aggs`` rolls up the other columns over a range of blocks. Starting at the root, a pair
        of nodes ``a`` and ``b`` is expanded into its child pairs only if the nodes share a
        family and the SQL ``predicate`` holds.
        """
        aggs = dict(
            aggs, first_family=F.min("first_family"), last_family=F.max("last_family")
        )
        levels = [materialize(leaves)]
        while FAN_OUT ** len(levels) < self.count:
            parents = levels[-1].groupBy(expr(f"block DIV {FAN_OUT}").alias("block"))
            levels.append(
                materialize(parents.agg(*(aggs[name].alias(name) for name in aggs)))
            )

        def explode_children(side: str) -> Column:
            return expr(
                f"explode(sequence({side} * {FAN_OUT}, ({side} + 1) * {FAN_OUT} - 1))"
            )

        pairs = small_table(leaves.sparkSession, [(0, 0)], "one bigint, other bigint")
        for level in reversed(levels):
            # Use a sort-merge join: compressed file sizes make Spark underestimate both sides.
            nodes = level.select("block", struct(*aggs)).hint("merge")
            pairs = materialize(
                pairs.withColumn("one", explode_children("one"))
                .withColumn("other", explode_children("other"))
                .filter("one <= other")
                .join(nodes.toDF("one", "a"), "one")
                .join(nodes.toDF("other", "b"), "other")
                .filter(f"a.last_family >= b.first_family AND ({predicate})")
                .select("one", "other", col("b.first_family").alias("common_family"))
            )
        return pairs

    def near_pairs(self) -> DataFrame:
        """Like :meth:`traverse`, but pair each block only with itself and the previous block."""
        first_families = self.rows.groupBy("block").agg(
            F.min("family").alias("common_family")
        )
        left = expr("explode(sequence(greatest(block - 1, 0), block))")
        return first_families.select(
            left.alias("one"), col("block").alias("other"), "common_family"
        )

    def meetings(self, pairs: DataFrame) -> DataFrame:
        """Replicate rows to each block pair that needs them, keyed by ``one`` and ``other``.

        Two different blocks share at most one family, and only its rows are replicated.
        """
        sides = pairs.withColumn(
            "block", explode(array_distinct(array("one", "other")))
        )
        joined = self.rows.join(
            LookupTable.of(sides, ["one", "other", "block"]).joinable, "block"
        )
        return joined.filter("one = other OR family = common_family").drop(
            "common_family"
        )


def aggregate_elementwise(column: str, operation: str) -> Column:
    """Reduce a group's arrays element-wise with ``operation``, a SQL expression over x and y."""
    arrays = f"collect_list({column})"
    combine = f"(so_far, part) -> zip_with(so_far, part, (x, y) -> {operation})"
    return expr(f"aggregate({arrays}, {arrays}[0], {combine})")
