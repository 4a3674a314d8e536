"""Approximate quantiles of consumption and consumer features, computed in a single pass without sorting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.plans.consumption.features import (
    QUARTILES,
    unpivot_features,
    with_features,
)
from wattwarden.sources.exports import load_export

PERCENTILES = (25, 50, 75, 95, 99)

# Maximum rank error of an approximate quantile, as a fraction of the value count.
RANK_ERROR = 0.0002


def estimate_cell_quantiles(
    series: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate quantiles of non-null daily consumption for ``all``, ``normal`` and ``theft`` consumers."""
    cells = series.select("label", F.explode_outer("kwh").alias("kwh")).where(
        F.col("kwh").isNotNull()
    )
    estimates = cells.rollup("label").agg(
        F.count("*").alias("cell_count"),
        _approx_quantiles("kwh", [percentile / 100 for percentile in percentiles]),
    )
    population = (
        F.when(F.col("label") == 0, "normal")
        .when(F.col("label") == 1, "theft")
        .otherwise("all")
    )
    per_percentile = F.inline(
        F.arrays_zip(F.lit(list(percentiles)), "estimates")
    ).alias("percent_point", "kwh")
    return estimates.select(
        population.alias("population"), "cell_count", per_percentile
    ).select("population", "percent_point", "cell_count", "kwh")


def estimate_feature_quartiles(features: DataFrame) -> DataFrame:
    """Estimate the quartiles of each feature by label."""
    estimates = (
        unpivot_features(features)
        .where(F.col("value").isNotNull())
        .groupBy("label", "feature")
        .agg(
            F.count("*").alias("value_count"),
            _approx_quantiles("value", list(QUARTILES.values())),
        )
    )
    quartiles = {
        name: F.col("estimates")[index] for index, name in enumerate(QUARTILES)
    }
    return estimates.withColumns(quartiles).drop("estimates")


def _approx_quantiles(column: str, probabilities: list[float]) -> Column:
    return F.percentile_approx(column, probabilities, round(1 / RANK_ERROR)).alias(
        "estimates"
    )


@query
def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of daily consumption, overall and by label."""
    return estimate_cell_quantiles(load_export(spark, data_dir).series())


@query
def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of the seven consumer features by label."""
    return estimate_feature_quartiles(
        with_features(load_export(spark, data_dir).series())
    )
