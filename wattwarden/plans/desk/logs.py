"""Per-meter statistics and timelines of diagnostic logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.display import short_time_text
from wattwarden.functions.numbers import finite_or_null, fill_null
from wattwarden.functions.rules import NORMAL, THEFT
from wattwarden.operators.ordered import with_list_position
from wattwarden.sources.tables import LOGS, METERS

HEADLINE_STATISTICS = ("total_events", "theft_events", "avg_load")


def finite_load_or_zero() -> Column:
    """Return a log's load, replacing null and non-finite values with 0 so they still count towards averages."""
    return fill_null(finite_or_null("load_value"), 0.0)


def log_statistics(logs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate logs per meter into event counts, average load, latest timestamp and any ``extra_aggs``."""
    return (
        logs.where(F.col("meter_id").isNotNull())
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("total_events"),
            F.count_if(F.col("status") == THEFT).alias("theft_events"),
            F.count_if("is_critical").alias("critical_events"),
            F.avg(finite_load_or_zero()).alias("avg_load"),
            F.max("ts").alias("last_ts"),
            *extra_aggs,
        )
    )


def compute_history_statistics(meters: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute log statistics for every meter in the registry or the logs. Meters without logs are ``Offline``."""
    return (
        log_statistics(logs)
        .join(meters.select("meter_id"), "meter_id", "full")
        .select("meter_id", *HEADLINE_STATISTICS)
        .fillna(0)
        .withColumn(
            "meter_state",
            F.when(F.col("total_events") > 0, "Active").otherwise("Offline"),
        )
    )


def timeline(logs: DataFrame, length: int | None = None) -> DataFrame:
    """Return each meter's logs, numbered newest first, with display defaults and formatted timestamps.

    If ``length`` is set, only that many logs are returned per meter, and Spark prunes rows before the shuffle.
    """
    meter_logs = logs.where(F.col("meter_id").isNotNull()).drop("load_value")
    if length is None:
        ranked = with_list_position(meter_logs, ["meter_id"], "ts", "log_id")
    else:
        row_num = F.row_number().over(
            Window.partitionBy("meter_id").orderBy(
                F.desc_nulls_last("ts"), F.desc("log_id")
            )
        )
        latest_logs = meter_logs.withColumn("place", row_num).where(
            F.col("place") <= length
        )
        ranked = latest_logs.withColumn("list_position", F.col("place").cast("bigint"))
    return ranked.select(
        "log_id",
        "meter_id",
        "list_position",
        fill_null("title", "Incident").alias("title"),
        fill_null("description", "").alias("description"),
        fill_null("status", NORMAL).alias("status"),
        fill_null("is_critical", False).alias("is_critical"),
        fill_null("ml_confidence", 0).alias("confidence"),
        short_time_text("ts", missing="N/A").alias("time_text"),
    )


@query
def meter_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's total and theft log counts, average load and activity status."""
    return compute_history_statistics(
        METERS.load(spark, data_dir), LOGS.load(spark, data_dir)
    )


@query
def meter_log_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every meter's incident timeline, numbered newest first."""
    return timeline(LOGS.load(spark, data_dir))
