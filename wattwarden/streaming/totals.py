"""Incremental aggregation: merge each batch's sums and maxima into the stored totals."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwarden.sources.outputs import Commit, Table


def merge_totals(
    commit: Commit,
    table: Table,
    batch_totals: DataFrame,
    *,
    maxima: Collection[str] = (),
    derive: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> DataFrame:
    """Merge a batch's totals (one row per key) into a table and return the updated rows.

    Columns in ``maxima`` take the maximum; the rest are summed. ``derive`` may add derived columns. The read of
    the stored totals is pruned by the batch's keys. A table without a key has a single row.
    """
    output, totals = commit.output, batch_totals
    if output.has(table):
        stored_totals = (
            output.read_near(table, batch_totals) if table.key else output.read(table)
        ).select(*batch_totals.columns)
        combined = batch_totals.withColumn("_touched", F.lit(True)).union(
            stored_totals.withColumn("_touched", F.lit(False))
        )
        agg_exprs = (
            (
                F.max(field.name)
                if field.name in maxima
                else F.sum(field.name).cast(field.dataType)
            ).alias(field.name)
            for field in batch_totals.drop(*table.key).schema
        )
        totals = (
            combined.groupBy(*table.key)
            .agg(*agg_exprs, F.max("_touched").alias("_touched"))
            .where("_touched")
        )
    totals = derive(totals.select(*batch_totals.columns))
    return commit.upsert(table, totals) if table.key else commit.replace(table, totals)
