"""Live feed ingestion: deduplicate and store readings, and fan them out to logs, alerts and meters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.energy import UNITS_TYPE
from wattwarden.functions.rules import THEFT
from wattwarden.operators.duplicates import (
    deduplicate_stream,
    deduplicate_stream_with_watermark,
)
from wattwarden.plans.desk.alert_updates import (
    filter_alertable_readings,
    with_alert_fields,
)
from wattwarden.plans.feed.meter_state import (
    METER_STATE,
    build_initial_state,
    prepare_readings_for_merge,
    upsert_meters,
)
from wattwarden.plans.feed.readings import attributable, load_kw
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.outputs import Commit, Output, Table
from wattwarden.sources.tables import ALERTS, LOGS, METERS, READINGS
from wattwarden.streaming.jobs import deduplicated_readings_source, start_job
from wattwarden.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    RunningJob,
    start_batch_commits,
    stream_table,
)
from wattwarden.streaming.stragglers import (
    BEHIND_WATERMARK,
    LATE_ROWS,
    advance_watermark,
    get_late_event_watermark,
)

STORED_READINGS = Table("readings")
READING_LOGS = Table("logs")
READING_ALERTS = Table("alerts")

# A retried write gets a new id, so it can only be deduplicated by content.
READING_CONTENT_COLUMNS = ["meter_id", "ts", "status", "current_load"]


def start_dedup_ingest(
    spark: SparkSession,
    readings_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Store the feed, deduplicating redeliveries and retried writes however far apart they arrive.

    If ``pace.forget_after`` is set, a reading whose ``ts`` lags that far behind ingestion time is quarantined,
    since it may duplicate a reading already evicted from state. Even a very late retry is never stored twice.
    """
    readings = attributable(stream_table(spark, READINGS, readings_path, pace))
    output = Output(spark, output_path)

    def append_readings(batch: DataFrame, commit: Commit) -> None:
        commit.append(STORED_READINGS, batch)

    def append_or_quarantine(batch: DataFrame, commit: Commit) -> None:
        is_late = F.col("ts") <= get_late_event_watermark(commit, pace.forget_after)
        late_row = F.when(
            is_late,
            F.struct(*readings.columns, F.lit(BEHIND_WATERMARK).alias("reason")),
        )
        batch = materialize(
            batch.select("kept", late_row.alias("dropped"), "received_at")
        )
        advance_watermark(commit, batch)
        append_readings(batch.where("kept IS NOT NULL").select("kept.*"), commit)
        commit.set_aside(
            LATE_ROWS, batch.where("dropped IS NOT NULL").select("dropped.*")
        )

    name = STORED_READINGS.name
    if not pace.forget_after:
        return start_batch_commits(
            name,
            deduplicate_stream(readings, READING_CONTENT_COLUMNS),
            output,
            pace,
            append_readings,
            "update",
        )
    deduplicated = deduplicate_stream_with_watermark(
        readings,
        READING_CONTENT_COLUMNS,
        time="ts",
        clock="received_at",
        delay=pace.forget_after,
    )
    # The union puts deduplicated and raw rows in the same micro-batch, so late rows that Spark drops can be identified.
    combined = deduplicated.select(F.struct("*").alias("kept")).unionByName(
        readings, allowMissingColumns=True
    )
    return start_batch_commits(
        name, combined, output, pace, append_or_quarantine, "update"
    )


def build_logs(readings: DataFrame) -> DataFrame:
    """Build one log row per reading. The log id is the reading id, so it is stable across runs."""
    return readings.select(
        F.col("reading_id").alias("log_id"),
        *("meter_id", "status", "ts", *_title_and_description_columns()),
        load_kw(default=0.0).alias("load_value"),
        F.col("status").eqNullSafe(THEFT).alias("is_critical"),
    ).to(LOGS.struct)


def build_alerts(readings: DataFrame) -> DataFrame:
    """Build one alert row per theft or fault reading, using the reading id as the alert id."""
    alerts = with_alert_fields(filter_alertable_readings(readings)).select(
        "*", F.col("reading_id").alias("alert_id"), *_title_and_description_columns()
    )
    return alerts.to(ALERTS.struct)


def start_recording(
    spark: SparkSession,
    readings_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Append each reading, its log and any alert to tables that every dashboard and stream can read."""
    sources = [
        deduplicated_readings_source(
            readings_path, attributable, kept_in=STORED_READINGS
        )
    ]
    return start_job(
        "recording", sources, Output(spark, output_path), pace, _append_logs_and_alerts
    )


def start_fanout(
    spark: SparkSession,
    readings_path: str,
    meters_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Append each reading, its log and any alert, and upsert its meter, all in one commit per batch."""
    output = Output(spark, output_path)
    output.start_with(METER_STATE, build_initial_state(METERS.read(spark, meters_path)))

    def fan_out(commit: Commit, readings: DataFrame) -> None:
        _append_logs_and_alerts(commit, readings)
        upsert_meters(commit, prepare_readings_for_merge(readings))

    sources = [
        deduplicated_readings_source(
            readings_path, attributable, kept_in=STORED_READINGS
        )
    ]
    return start_job("fanout", sources, output, pace, fan_out)


def fanout_totals(output: Output) -> DataFrame:
    """Summarize the four fan-out tables for each meter that has readings."""
    readings, logs, alerts = (
        output.read(table).groupBy("meter_id")
        for table in (STORED_READINGS, READING_LOGS, READING_ALERTS)
    )
    return (
        readings.agg(F.count("*").alias("reading_rows"), F.max("ts").alias("last_ts"))
        .join(
            logs.agg(
                F.count("*").alias("log_rows"),
                F.count_if("is_critical").alias("critical_logs"),
            ),
            "meter_id",
        )
        .join(alerts.agg(F.count("*").alias("alert_rows")), "meter_id", "left")
        .join(output.read(METER_STATE), "meter_id")
        .fillna(0, ["alert_rows"])
        .withColumn("units", F.col("units").try_cast(UNITS_TYPE))
        .select(
            "meter_id",
            "reading_rows",
            "log_rows",
            "critical_logs",
            "alert_rows",
            "last_ts",
            "units",
            "bill_est",
        )
    )


def _append_logs_and_alerts(commit: Commit, readings: DataFrame) -> None:
    commit.append(READING_LOGS, build_logs(readings))
    commit.append(READING_ALERTS, build_alerts(readings))


def _title_and_description_columns() -> list[Column]:
    """Return the title and description columns shared by a reading's log and alert."""
    description = F.concat(F.lit("Load reported: "), "current_load", F.lit(" kW"))
    return [
        F.concat("status", F.lit(" reading")).alias("title"),
        description.alias("description"),
    ]


@query
def stream_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings stored by the ingest job."""
    job = start_dedup_ingest(
        spark, READINGS.path_in(data_dir), create_scratch_folder(spark, "feed")
    )
    return (
        job.wait().read(STORED_READINGS).select(*READING_CONTENT_COLUMNS, "reading_id")
    )


@query
def live_feed_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's reading, log and alert counts and its units after fanning out the whole feed."""
    job = start_fanout(
        spark,
        READINGS.path_in(data_dir),
        METERS.path_in(data_dir),
        create_scratch_folder(spark, "feed"),
    )
    return fanout_totals(job.wait())
