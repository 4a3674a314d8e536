"""Streaming tables with one row per meter: cumulative units, latest reading and log statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.display import pin_colour
from wattwarden.functions.energy import (
    OPENING_UNITS,
    UNITS_TYPE,
    flat_estimate,
    reading_units,
    units_error_reason,
)
from wattwarden.functions.numbers import fill_null, nan_to_null
from wattwarden.plans.desk.logs import log_statistics, finite_load_or_zero
from wattwarden.plans.feed.readings import attributable, attributable_loads, load_kw
from wattwarden.reporting import warn_and_drop_problem_column
from wattwarden.session import create_scratch_folder
from wattwarden.sources.outputs import Commit, Output, Table
from wattwarden.sources.tables import LOGS, READINGS
from wattwarden.streaming.jobs import Source, deduplicated_readings_source, start_job
from wattwarden.streaming.runner import AVAILABLE_NOW, TriggerConfig, RunningJob
from wattwarden.streaming.totals import merge_totals

METER_UNITS = Table("meter_units", key=("meter_id",))
LATEST_READINGS = Table("latest_readings", key=("meter_id",))
LOG_STATISTICS = Table("log_statistics", key=("meter_id",))


def start_units(
    spark: SparkSession,
    readings_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain each meter's cumulative units and bill estimate, starting from the opening balance.

    A load that overflows the units type is excluded from the sum and counted in ``oversized_loads``; a total that
    overflows becomes null. Both cases are reported in the meter's ``problem`` column.
    """

    def merge_unit_totals(commit: Commit, loads: DataFrame) -> None:
        added_units = reading_units(F.col("load_kw"))
        totals = (
            loads.withColumn("added", added_units)
            .groupBy("meter_id")
            .agg(
                F.count("*").alias("readings"),
                F.max("ts").alias("last_ts"),
                F.sum("added").alias("added_units"),
                F.count_if(F.isnull("added")).alias("oversized_loads"),
            )
        )
        merge_totals(
            commit, METER_UNITS, totals, maxima=["last_ts"], derive=_with_units
        )

    sources = [deduplicated_readings_source(readings_path, attributable_loads)]
    return start_job(
        METER_UNITS.name, sources, Output(spark, output_path), pace, merge_unit_totals
    )


def start_latest(
    spark: SparkSession,
    readings_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain each meter's latest reading by event time. Duplicates don't affect ``max``, so no ids are tracked."""

    def merge_latest_readings(commit: Commit, readings: DataFrame) -> None:
        reading = F.struct("ts", "reading_id", "status", "current_load", "lat", "lng")
        latest = readings.groupBy("meter_id").agg(F.max(reading).alias("reading"))
        merge_totals(
            commit,
            LATEST_READINGS,
            latest,
            maxima=["reading"],
            derive=_select_display_columns,
        )

    sources = [Source(READINGS, readings_path, attributable)]
    return start_job(
        LATEST_READINGS.name,
        sources,
        Output(spark, output_path),
        pace,
        merge_latest_readings,
    )


def start_log_statistics(
    spark: SparkSession,
    logs_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain each meter's log statistics."""

    def merge_log_statistics(commit: Commit, logs: DataFrame) -> None:
        totals = log_statistics(logs, F.sum(finite_load_or_zero()).alias("summed_load"))
        merge_totals(
            commit,
            LOG_STATISTICS,
            totals,
            maxima=["last_ts"],
            derive=_with_average_load,
        )

    return start_job(
        LOG_STATISTICS.name,
        [Source(LOGS, logs_path)],
        Output(spark, output_path),
        pace,
        merge_log_statistics,
    )


def _with_units(totals: DataFrame) -> DataFrame:
    return (
        totals.withColumn(
            "units", (fill_null("added_units", 0) + OPENING_UNITS).try_cast(UNITS_TYPE)
        )
        .withColumn("bill_est", flat_estimate(F.col("units")))
        .withColumn(
            "problem", units_error_reason(F.col("units"), F.col("oversized_loads") > 0)
        )
    )


def _select_display_columns(latest: DataFrame) -> DataFrame:
    return latest.select("*", "reading.*").select(
        "meter_id",
        "reading_id",
        "ts",
        "status",
        load_kw(default=0.0),
        nan_to_null("lat").alias("lat"),
        nan_to_null("lng").alias("lng"),
        pin_colour(F.col("status")).alias("colour"),
        "reading",
    )


def _with_average_load(totals: DataFrame) -> DataFrame:
    return totals.withColumn("avg_load", F.col("summed_load") / F.col("total_events"))


@query
def stream_meter_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's cumulative units and bill estimate after streaming the whole feed."""
    job = start_units(
        spark, READINGS.path_in(data_dir), create_scratch_folder(spark, "units")
    )
    return warn_and_drop_problem_column(job.wait().read(METER_UNITS)).drop(
        "added_units", "oversized_loads"
    )


@query
def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's latest reading, for the live map and the portal."""
    job = start_latest(
        spark, READINGS.path_in(data_dir), create_scratch_folder(spark, "latest")
    )
    return job.wait().read(LATEST_READINGS).drop("reading")


@query
def stream_meter_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's log statistics after streaming all logs."""
    job = start_log_statistics(
        spark, LOGS.path_in(data_dir), create_scratch_folder(spark, "logs")
    )
    return job.wait().read(LOG_STATISTICS).drop("summed_load")
