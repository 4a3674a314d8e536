"""Streaming grid metrics: the scorecard, and status counts per city and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.plans.feed.scorecards import (
    aggregate_grid_totals,
    grid_input_columns,
    status_counts,
    with_city,
    with_grid_figures,
)
from wattwarden.reporting import warn_and_drop_problem_column
from wattwarden.session import create_scratch_folder
from wattwarden.sources.outputs import Commit, Output, Table
from wattwarden.sources.tables import READINGS, ZONES
from wattwarden.streaming.jobs import deduplicated_readings_source, start_job
from wattwarden.streaming.runner import AVAILABLE_NOW, TriggerConfig, RunningJob
from wattwarden.streaming.totals import merge_totals

SCORECARD = Table("scorecard")
CITY_HOURS = Table("city_hours", key=("city", "hour_start"))


def start_scorecard(
    spark: SparkSession,
    readings_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Publish the grid's status breakdown, efficiency and estimated loss after every batch."""

    def update_scorecard(commit: Commit, readings: DataFrame) -> None:
        merge_totals(
            commit, SCORECARD, aggregate_grid_totals(readings), derive=with_grid_figures
        )

    sources = [
        deduplicated_readings_source(
            readings_path,
            lambda readings: readings.select("reading_id", *grid_input_columns()),
        )
    ]
    return start_job(
        SCORECARD.name, sources, Output(spark, output_path), pace, update_scorecard
    )


def start_city_hours(
    spark: SparkSession,
    readings_path: str,
    zones_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain status counts per city and UTC hour. A late reading updates its event-time window."""
    zones = ZONES.read(spark, zones_path)

    def enrich_with_city(readings: DataFrame) -> DataFrame:
        return with_city(readings.where(F.col("ts").isNotNull()), zones).select(
            "reading_id", "city", "ts", "status"
        )

    def merge_hourly_counts(commit: Commit, readings: DataFrame) -> None:
        hourly_counts = readings.groupBy(
            "city", F.window("ts", "1 hour").alias("hour_start")
        ).agg(*status_counts())
        merge_totals(
            commit,
            CITY_HOURS,
            hourly_counts.withColumn("hour_start", F.col("hour_start.start")),
        )

    sources = [deduplicated_readings_source(readings_path, enrich_with_city)]
    return start_job(
        CITY_HOURS.name, sources, Output(spark, output_path), pace, merge_hourly_counts
    )


@query
def stream_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard after streaming the whole feed."""
    job = start_scorecard(
        spark, READINGS.path_in(data_dir), create_scratch_folder(spark, "grid")
    )
    return warn_and_drop_problem_column(job.wait().read(SCORECARD)).drop("unmetered_kw")


@query
def stream_city_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal, theft and fault reading counts per city and hour after streaming the whole feed."""
    job = start_city_hours(
        spark,
        READINGS.path_in(data_dir),
        ZONES.path_in(data_dir),
        create_scratch_folder(spark, "grid"),
    )
    return job.wait().read(CITY_HOURS)
