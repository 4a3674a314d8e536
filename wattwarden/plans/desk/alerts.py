"""Alert queries: archive, unread inbox, meter log drill-down and operator response times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.display import UNKNOWN, map_status_ignore_case
from wattwarden.functions.numbers import fill_null
from wattwarden.functions.rules import CRITICAL, READ_ALERT, THEFT, WARNING
from wattwarden.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from wattwarden.operators.ordered import with_list_position
from wattwarden.operators.quantiles import compute_quantiles_from_counts
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.plans.desk.logs import HEADLINE_STATISTICS, log_statistics
from wattwarden.session import materialize
from wattwarden.sources.tables import ACTIONS, ALERTS, LOGS

_LIST_DEFAULTS = {"meter_id": UNKNOWN, "description": "No details provided"}


def read_marks(actions: DataFrame) -> DataFrame:
    """Return ``action_id``, ``alert_id`` and ``read_at`` for every action that opened an alert."""
    read_actions = actions.where(F.col("kind") == READ_ALERT)
    return read_actions.select("action_id", "alert_id", F.col("ts").alias("read_at"))


def archive(alerts: DataFrame) -> DataFrame:
    """Return all alerts, numbered newest first, with their display address and status label."""
    label = map_status_ignore_case(
        F.col("status"), theft="Theft Detected", fault="Fault Detected", other="Normal"
    )
    display_rows = alerts.select(
        "alert_id", "ts", *_LIST_DEFAULTS, "location_text", "address", "status"
    )
    return with_list_position(
        display_rows.fillna(_LIST_DEFAULTS), [], "ts", "alert_id"
    ).select(
        "alert_id",
        "list_position",
        "ts",
        *_LIST_DEFAULTS,
        F.coalesce("location_text", "address", F.lit("Address not found")).alias(
            "address"
        ),
        label.alias("status_label"),
    )


def inbox(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Return alerts that are stored as unread and have no read action, numbered newest first."""
    unread = alerts.where(~F.col("is_read")).select(
        "alert_id", "ts", *_LIST_DEFAULTS, "alert_type"
    )
    read_alert_ids = read_marks(actions).select("alert_id").distinct()
    return format_unread_alerts(
        materialize(unread.join(read_alert_ids, "alert_id", "left_anti"))
    )


def format_unread_alerts(unread: DataFrame) -> DataFrame:
    """Format a materialized DataFrame of unread alerts for the inbox."""
    display_rows = unread.select("alert_id", "ts", *_LIST_DEFAULTS, "alert_type")
    return with_list_position(
        display_rows.fillna(_LIST_DEFAULTS), [], "ts", "alert_id"
    ).select(
        "alert_id",
        "list_position",
        "ts",
        *_LIST_DEFAULTS,
        fill_null("alert_type", WARNING).alias("alert_type"),
        F.when(F.col("alert_type") == CRITICAL, "red")
        .otherwise("orange")
        .alias("colour"),
    )


def build_alert_drilldown(alerts: DataFrame, logs: DataFrame) -> DataFrame:
    """Join each alert to its meter's log statistics and latest log. Logs are aggregated before the join."""
    log_stats = log_statistics(
        logs, F.max(F.struct("ts", "log_id", "title")).alias("newest")
    )
    return salted_lookup_join(
        alerts.select("alert_id", "meter_id"),
        log_stats,
        "meter_id",
        spread_by="alert_id",
    ).select(
        "alert_id",
        "meter_id",
        *(fill_null(name, 0).alias(name) for name in HEADLINE_STATISTICS),
        F.col("newest.log_id").alias("newest_log_id"),
        F.col("newest.title").alias("newest_title"),
    )


def compute_response_times(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Summarize theft alerts stored as unread per day: total, number opened, and median and max seconds to open."""
    theft_alerts = alerts.where(
        (F.col("status") == THEFT) & ~F.col("is_read") & F.col("ts").isNotNull()
    )
    theft_alerts = theft_alerts.select("alert_id", "ts")
    response_times = (
        salted_lookup_join(
            read_marks(actions),
            theft_alerts,
            "alert_id",
            spread_by="action_id",
            how="inner",
        )
        .where(F.col("read_at") >= F.col("ts"))
        .groupBy("alert_id")
        .agg(
            (F.min(micros_between("ts", "read_at")) / MICROS_PER_SECOND).alias(
                "seconds"
            )
        )
    )
    histogram = materialize(
        theft_alerts.join(response_times, "alert_id", "left")
        .groupBy(utc_date("ts").alias("alert_date"), "seconds")
        .count()
    )
    is_opened = F.col("seconds").isNotNull()
    daily_stats = histogram.groupBy("alert_date").agg(
        F.sum("count").alias("alert_count"),
        F.sum(F.when(is_opened, F.col("count")).otherwise(0)).alias("opened_count"),
        F.max("seconds").alias("max_seconds"),
    )
    medians = compute_quantiles_from_counts(
        histogram.where(is_opened),
        ["alert_date"],
        "seconds",
        "count",
        {"median_seconds": 0.5},
    )
    return daily_stats.join(medians, "alert_date", "left").select(
        "alert_date", "alert_count", "opened_count", "median_seconds", "max_seconds"
    )


@query
def alert_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all alerts, numbered newest first and formatted for operators."""
    return archive(ALERTS.load(spark, data_dir))


@query
def unread_alert_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unread alerts with their severity, numbered newest first."""
    return inbox(ALERTS.load(spark, data_dir), ACTIONS.load(spark, data_dir))


@query
def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every alert with its meter's log counts, average load and latest log entry."""
    return build_alert_drilldown(
        ALERTS.load(spark, data_dir), LOGS.load(spark, data_dir)
    )


@query
def alert_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of opened theft alerts and operator response times."""
    return compute_response_times(
        ALERTS.load(spark, data_dir), ACTIONS.load(spark, data_dir)
    )
