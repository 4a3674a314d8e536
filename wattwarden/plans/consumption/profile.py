"""Data profiling for an export: size, class balance, missing values, statistics and daily load curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.numbers import fill_null, percent
from wattwarden.operators.quantiles import compute_quantiles_from_counts
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.exports import Export, get_export_path, load_export, read_export
from wattwarden.sources.outputs import Output, Table

IMBALANCE_PCT = 20
HEAT_MAP_CONSUMERS = 100

LABEL_COUNTS = Table("label_counts")
DAILY_PROFILE = Table("daily_profile")
MISSING_CELLS = Table("missing_cells")


def compute_class_distribution(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``row_count`` and ``row_pct`` per class, for low-cardinality columns such as the label."""
    counts = df.groupBy(*group_cols).agg(F.count("*").alias("row_count"))
    return counts.withColumn(
        "row_pct", percent(F.col("row_count"), counts.agg(F.sum("row_count")).scalar())
    )


def summarize_export(export: Export) -> DataFrame:
    """Return a one-row summary: size, class balance, missing values, and statistics over non-null cells.

    The export is parsed once into value counts, and every metric is derived from those counts.
    Each consumer is counted once, under the value of its first day.
    """
    cells = (
        export.series()
        .withColumn("has_gap", F.exists("kwh", F.isnull))
        .select("label", "has_gap", F.posexplode_outer("kwh").alias("day_index", "kwh"))
    )
    is_theft = F.col("label") == 1
    is_first_day = F.col("day_index") == 0
    value_counts = materialize(
        cells.groupBy("kwh").agg(
            F.count("*").alias("cells"),
            F.count_if(is_theft).alias("theft_cells"),
            F.count_if(is_first_day).alias("consumers"),
            F.count_if(is_first_day & is_theft).alias("theft_consumers"),
            F.count_if(is_first_day & F.col("has_gap")).alias("gap_consumers"),
        )
    )
    kwh, weight = F.col("kwh"), F.col("cells")

    def sum_or_zero(count_col: Column | str) -> Column:
        return fill_null(F.sum(count_col), 0)

    def weighted_mean(value: Column, cell_count: Column) -> Column:
        return F.try_divide(
            F.sum(value * cell_count), F.sum(F.when(kwh.isNotNull(), cell_count))
        )

    median = compute_quantiles_from_counts(
        value_counts.where(kwh.isNotNull()), [], "kwh", "cells", {"median": 0.5}
    )
    centred = value_counts.withColumn(
        "offset", kwh - value_counts.agg(weighted_mean(kwh, weight)).scalar()
    )
    theft_pct = percent(sum_or_zero("theft_consumers"), sum_or_zero("consumers"))
    missing_count = sum_or_zero(F.when(kwh.isNull(), weight))
    return centred.agg(
        sum_or_zero("consumers").alias("consumers"),
        F.lit(len(export.days)).alias("day_count"),
        F.lit(export.days[0]).alias("first_day"),
        F.lit(export.days[-1]).alias("last_day"),
        (sum_or_zero("consumers") - sum_or_zero("theft_consumers")).alias(
            "normal_count"
        ),
        sum_or_zero("theft_consumers").alias("theft_count"),
        theft_pct.alias("theft_pct"),
        (theft_pct < IMBALANCE_PCT).alias("imbalanced"),
        missing_count.alias("missing_cells"),
        percent(missing_count, sum_or_zero(weight)).alias("missing_pct"),
        sum_or_zero("gap_consumers").alias("consumers_with_missing"),
        weighted_mean(kwh, weight).alias("mean_kwh"),
        median.scalar().alias("median_kwh"),
        F.sqrt(weighted_mean(F.col("offset") ** 2, weight)).alias("std_kwh"),
        F.min(kwh).alias("min_kwh"),
        F.max(kwh).alias("max_kwh"),
        weighted_mean(kwh, weight - F.col("theft_cells")).alias("normal_mean_kwh"),
        weighted_mean(kwh, F.col("theft_cells")).alias("theft_mean_kwh"),
    )


def daily_profile(export: Export) -> DataFrame:
    """Compute each day's mean consumption, overall and by label, and its missing cell count."""
    cells = export.series().select(
        "label", F.posexplode_outer("kwh").alias("day_index", "kwh")
    )
    # Add a null-label row per day so every day appears even when the export has no consumers.
    date_spine = export.wide.sparkSession.range(
        len(export.days), numPartitions=1
    ).selectExpr("int(id) AS day_index")
    return (
        cells.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day_index")
        .agg(
            F.avg("kwh").alias("mean_kwh"),
            F.avg(F.when(F.col("label") == 0, F.col("kwh"))).alias("normal_mean_kwh"),
            F.avg(F.when(F.col("label") == 1, F.col("kwh"))).alias("theft_mean_kwh"),
            (F.count("label") - F.count("kwh")).alias("missing_cells"),
        )
        .select(export.day_at("day_index").alias("reading_date"), "*")
    )


def build_missing_heat_map(
    export: Export, profile: DataFrame, max_consumers: int = HEAT_MAP_CONSUMERS
) -> DataFrame:
    """Return daily missing-value flags for the first ``max_consumers`` consumers, with the export-wide missing rate."""
    total_cells = export.wide.count() * len(export.days)
    missing_pct = profile.agg(
        percent(F.sum("missing_cells"), F.lit(total_cells))
    ).scalar()
    consumer_ids = [
        row.cons_no
        for row in export.labels().orderBy("cons_no").limit(max_consumers).collect()
    ]
    cells = (
        export.only(consumer_ids)
        .series()
        .select("cons_no", F.posexplode_outer("kwh").alias("day_index", "kwh"))
    )
    position = F.array_position(
        F.lit(consumer_ids).cast("array<string>"), F.col("cons_no")
    )
    return cells.select(
        "cons_no",
        (position - 1).cast("int").alias("consumer_index"),
        export.day_at("day_index").alias("reading_date"),
        F.isnull("kwh").cast("int").alias("is_missing"),
        missing_pct.alias("total_missing_pct"),
    )


def run_profile(spark: SparkSession, input_path: str) -> DataFrame:
    """Profile an export: size, class balance, missing values and consumption statistics."""
    return summarize_export(read_export(spark, input_path))


def run_chart_data(spark: SparkSession, input_path: str, output_path: str) -> Output:
    """Write the data for the exploratory charts: label counts, daily profile and missing cells."""
    export = read_export(spark, input_path)
    output = Output(spark, output_path)
    with output.commit() as commit:
        commit.replace(
            LABEL_COUNTS, compute_class_distribution(export.labels(), ["label"])
        )
        profile = commit.replace(DAILY_PROFILE, daily_profile(export))
        commit.replace(MISSING_CELLS, build_missing_heat_map(export, profile))
    return output


@query
def dataset_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's size, class balance, missing values and consumption statistics in one row."""
    return run_profile(spark, get_export_path(data_dir))


@query
def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of consumers with each label."""
    return compute_class_distribution(load_export(spark, data_dir).labels(), ["label"])


@query
def load_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean consumption per day, overall and for normal and theft consumers."""
    return run_chart_data(
        spark, get_export_path(data_dir), create_scratch_folder(spark, "charts")
    ).read(DAILY_PROFILE)


@query
def missing_cell_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily missing-value flags for the first 100 consumers, with the export-wide missing rate."""
    export = load_export(spark, data_dir)
    return build_missing_heat_map(export, daily_profile(export))
