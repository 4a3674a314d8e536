"""Streaming daily energy per meter, either updated by late data or finalized after a one-day grace period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.times import utc_date
from wattwarden.plans.feed.loads import aggregate_loads_by_day
from wattwarden.plans.feed.readings import attributable, attributable_loads
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.outputs import Commit, Output, Table
from wattwarden.sources.tables import READINGS
from wattwarden.streaming.jobs import Source, deduplicated_readings_source, start_job
from wattwarden.streaming.runner import AVAILABLE_NOW, TriggerConfig, RunningJob
from wattwarden.streaming.seen_ids import (
    period_block_id,
    expire_periods,
    seen_ids_table,
    deduplicate_and_store,
)
from wattwarden.streaming.stragglers import BEHIND_WATERMARK
from wattwarden.streaming.totals import merge_totals

GRACE_DAYS = 1
RECEIVED_LATE = "received_late"

DAILY_LOAD = Table("daily_load", key=("reading_date", "meter_id"))
CLOSED_DAYS = Table("closed_days")
LATE_READINGS = Table("late_readings")
OPEN_DAYS = Table("open_days", key=("reading_date", "meter_id"))
OPEN_DAY_IDS = seen_ids_table("open_day_reading_ids")

_FIRST_OPEN_DAY_KEY = "first open day"
_MIN_EPOCH_DAY = -(1 << 30)


def start_daily_load(
    spark: SparkSession,
    readings_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain each meter's energy per UTC day, updating a day whenever a late reading arrives."""

    def merge_daily_totals(commit: Commit, loads: DataFrame) -> None:
        merge_totals(
            commit, DAILY_LOAD, aggregate_loads_by_day(loads), maxima=["max_load"]
        )

    sources = [deduplicated_readings_source(readings_path, attributable_loads)]
    return start_job(
        DAILY_LOAD.name, sources, Output(spark, output_path), pace, merge_daily_totals
    )


def start_closed_days(
    spark: SparkSession,
    readings_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Publish each meter's final daily totals after a one-day grace period, and quarantine later readings.

    Days are closed by ingestion time, ``received_at``, so a meter whose clock runs years ahead cannot close a
    day early. State covers only the open days: one row per meter and day, and one bit per reading. A reading is
    quarantined, unmodified and with a ``reason``, if it was received after its day closed, or if it was received
    on time but its file arrived after the day was published.
    """
    return start_job(
        CLOSED_DAYS.name,
        [Source(READINGS, readings_path)],
        Output(spark, output_path),
        pace,
        _close_days,
    )


def _close_days(commit: Commit, readings: DataFrame) -> None:
    """Merge a batch into the open days and publish the days it closes. Any row can advance the watermark."""
    previous_first_open_day = commit.notes.get(_FIRST_OPEN_DAY_KEY, _MIN_EPOCH_DAY)
    event_day = _epoch_day("ts")
    first_open_day_at_receipt = _epoch_day("received_at") - GRACE_DAYS
    late_reason = F.when(event_day < first_open_day_at_receipt, RECEIVED_LATE).when(
        event_day < previous_first_open_day, BEHIND_WATERMARK
    )
    classified = attributable(readings).withColumn("reason", late_reason)
    commit.set_aside(LATE_READINGS, classified.where("reason IS NOT NULL"))

    on_time_loads = attributable_loads(classified.where("reason IS NULL"))
    new_loads = deduplicate_and_store(
        commit,
        OPEN_DAY_IDS,
        on_time_loads,
        "reading_id",
        materialize,
        period_block_id(event_day, "reading_id"),
    )
    merge_totals(commit, OPEN_DAYS, aggregate_loads_by_day(new_loads).drop("max_load"))

    first_open_day = readings.agg(
        F.greatest(F.max(first_open_day_at_receipt), F.lit(previous_first_open_day))
    ).first()[0]
    if first_open_day > previous_first_open_day or not commit.output.has(CLOSED_DAYS):
        commit.notes[_FIRST_OPEN_DAY_KEY] = first_open_day
        totals = commit.read(OPEN_DAYS)
        is_open = F.unix_date("reading_date") >= first_open_day
        commit.append(CLOSED_DAYS, totals.where(~is_open))
        commit.replace(OPEN_DAYS, totals.where(is_open))
        expire_periods(commit, OPEN_DAY_IDS, before=first_open_day)


def _epoch_day(timestamp_col: str) -> Column:
    return F.unix_date(utc_date(timestamp_col))


@query
def stream_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's daily energy and peak load after streaming the whole feed."""
    return (
        start_daily_load(
            spark, READINGS.path_in(data_dir), create_scratch_folder(spark, "days")
        )
        .wait()
        .read(DAILY_LOAD)
    )


@query
def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's final energy for every closed day."""
    # A stored table's files are not ordered by ingestion time, so they must be processed as a single batch.
    single_batch_trigger = TriggerConfig(bytes_per_batch=None)
    job = start_closed_days(
        spark,
        READINGS.path_in(data_dir),
        create_scratch_folder(spark, "days"),
        single_batch_trigger,
    )
    return job.wait().read(CLOSED_DAYS)
