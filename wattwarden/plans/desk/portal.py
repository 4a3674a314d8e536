"""Queries for a signed-in user's consumer portal and profile pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.display import (
    map_status_ignore_case,
    counter_text,
    format_decimal,
    long_time_text,
    or_dash,
)
from wattwarden.functions.numbers import finite_or_null, fill_null
from wattwarden.functions.rules import HIGH_LOAD_KW, PENDING, awaits_acknowledgement
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.plans.desk.logs import log_statistics
from wattwarden.sources.tables import FAULTS, LOGS, METERS, USERS

DEFAULT_ADMIN_ID = "ADMIN-001"
CURRENCY = "Rs."


def portal_pages(meters: DataFrame, faults: DataFrame) -> DataFrame:
    """Return each meter's portal metrics and the action tile determined by its faults and load."""
    return build_pages_from_counts(
        meters, faults.groupBy("meter_id").agg(*open_fault_counts())
    )


def open_fault_counts() -> list[Column]:
    """Return aggregate expressions that count ``pending`` faults and resolved but ``unacknowledged`` faults."""
    conditions = {
        "pending": F.col("status") == PENDING,
        "unacknowledged": awaits_acknowledgement(),
    }
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def build_pages_from_counts(
    meters: DataFrame, fault_counts: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build `portal_pages` rows from per-meter `open_fault_counts`, appending ``extra_cols`` from either input."""
    tile = (
        F.when(F.col("pending") > 0, "STATUS: PROCESSING")
        .when(F.col("unacknowledged") > 0, "STATUS: RESOLVED")
        .when(F.col("current_load") == 0, "CRITICAL: NO LOAD")
        .when(F.col("current_load") > HIGH_LOAD_KW, "SYSTEM: HIGH LOAD")
        .otherwise("REPORT POWER FAULT")
    )
    metric_cols = ["current_load", "units", "bill_est"]
    return (
        meters.join(fault_counts, "meter_id", "left")
        .fillna(0, [*metric_cols, "pending", "unacknowledged"])
        .select(
            "meter_id",
            *metric_cols,
            map_status_ignore_case(
                F.col("status"), theft="red", fault="orange", other="green"
            ).alias("colour"),
            F.concat_ws(", ", or_dash("area"), or_dash("city")).alias("place"),
            long_time_text("ts").alias("updated_text"),
            tile.alias("tile"),
            *extra_cols,
        )
    )


def format_card_texts(meters: DataFrame, logs: DataFrame) -> DataFrame:
    """Format each registered meter's metrics for the portal and log history cards."""

    def format_metric(name: str, decimals: int) -> Column:
        return format_decimal(fill_null(finite_or_null(name), 0.0), decimals)

    return meters.join(log_statistics(logs), "meter_id", "left").select(
        "meter_id",
        F.concat(format_metric("current_load", 2), F.lit(" kW")).alias("load_text"),
        format_metric("units", 1).alias("units_text"),
        F.format_string(f"{CURRENCY} %d", fill_null("bill_est", 0)).alias("bill_text"),
        counter_text(fill_null("total_events", 0)).alias("events_text"),
        F.concat(format_metric("avg_load", 1), F.lit("kW")).alias("avg_load_text"),
    )


def build_user_profiles(users: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each user's role, admin ID, meter and meter location, with display defaults for missing values."""
    admin_id = F.coalesce(
        "admin_id", F.when(F.col("user_role") == "admin", DEFAULT_ADMIN_ID)
    )
    return salted_lookup_join(
        users, meters.select("meter_id", "area", "city"), "meter_id", spread_by="uid"
    ).select(
        "uid",
        fill_null("user_role", "consumer").alias("user_role"),
        admin_id.alias("admin_id"),
        *(or_dash(name).alias(name) for name in ("meter_id", "area", "city")),
    )


@query
def consumer_portal_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meter metrics and action tile for every consumer's portal page."""
    return portal_pages(METERS.load(spark, data_dir), FAULTS.load(spark, data_dir))


@query
def meter_card_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every meter's load, units, bill, log count and average load as display text."""
    return format_card_texts(METERS.load(spark, data_dir), LOGS.load(spark, data_dir))


@query
def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user's role, meter, area and city."""
    return build_user_profiles(
        USERS.load(spark, data_dir), METERS.load(spark, data_dir)
    )
