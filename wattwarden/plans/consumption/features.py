"""Seven features derived from each consumer's time series, and their summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.series import array_stddev_pop, array_mean, drop_missing
from wattwarden.operators.quantiles import compute_exact_quantiles
from wattwarden.reporting import report
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.exports import (
    FEATURES,
    get_export_path,
    label_column,
    load_export,
    parse_cells,
    read_export,
)
from wattwarden.sources.outputs import Output, Table

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}

ENRICHED_EXPORT = Table("enriched_export")
CONSUMER_FEATURES = Table("consumer_features")


def with_features(series: DataFrame) -> DataFrame:
    """Replace ``kwh`` with the seven features. The five statistics are null for an all-null series."""
    values = F.col("values")
    return (
        series.withColumn("values", drop_missing("kwh"))
        .withColumns(
            {
                "mean_consumption": array_mean(values),
                "peak_usage": F.array_max(values),
                "min_usage": F.array_min(values),
            }
        )
        .withColumns(
            {
                "std_consumption": array_stddev_pop(values, F.col("mean_consumption")),
                "usage_range": F.col("peak_usage") - F.col("min_usage"),
                "zero_day_count": (
                    F.size(values) - F.size(F.array_remove(values, 0.0))
                ).cast("bigint"),
                "missing_day_count": (F.size("kwh") - F.size(values)).cast("bigint"),
            }
        )
        .drop("kwh", "values")
    )


def unpivot_features(features: DataFrame) -> DataFrame:
    """Unpivot to one row of ``label``, ``feature`` and ``value`` per consumer and feature."""
    pairs = (
        F.struct(
            F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")
        )
        for name in FEATURES
    )
    return features.select("label", F.inline(F.array(*pairs)))


def describe_features(features: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each feature.

    ``features`` should already be materialized.
    """
    per_feature = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            F.avg(name).alias("mean_value"),
            F.stddev_samp(name).alias("std_value"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in FEATURES
    )
    stats = features.agg(F.array(*per_feature).alias("moments")).select(
        F.inline("moments")
    )
    quartiles = compute_exact_quantiles(
        unpivot_features(features), ["feature"], "value", QUARTILES
    )
    return stats.join(quartiles, "feature", "left").select(
        "feature",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def compute_means_by_label(features: DataFrame) -> DataFrame:
    """Compute the consumer count and the mean of each feature by label."""
    means = (F.avg(name).alias(name) for name in FEATURES)
    return features.groupBy("label").agg(F.count("*").alias("consumers"), *means)


def run_features(spark: SparkSession, input_path: str, output_path: str) -> Output:
    """Compute the consumer features, report summary statistics, and write the enriched export as CSV."""
    export = read_export(spark, input_path)
    enriched = materialize(
        with_features(export.packed(with_ignored=True).select("*", parse_cells()))
    )
    output = Output(spark, output_path)
    with output.commit() as commit:
        commit.replace_csv(
            ENRICHED_EXPORT, enriched.selectExpr(*export.unpacked_columns(), *FEATURES)
        )
        features = commit.replace(
            CONSUMER_FEATURES,
            enriched.select(export.identity(), label_column(), *FEATURES),
        )
    report("Feature summary", describe_features(features), places=2)
    report("Feature means by label", compute_means_by_label(features), places=2)
    return output


@query
def consumer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven consumption features for each consumer."""
    return run_features(
        spark, get_export_path(data_dir), create_scratch_folder(spark, "features")
    ).read(CONSUMER_FEATURES)


@query
def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each consumer feature, including exact quartiles."""
    features = materialize(
        with_features(load_export(spark, data_dir).series()).drop("cons_no")
    )
    summary = materialize(describe_features(features))
    report("Feature summary", summary, places=2)
    return summary


@query
def feature_means_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean of each feature between normal and theft consumers."""
    means = materialize(
        compute_means_by_label(with_features(load_export(spark, data_dir).series()))
    )
    report("Feature means by label", means, places=2)
    return means
