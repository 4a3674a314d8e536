"""Streaming jobs that raise alerts from readings and merge them with the operators' read marks.

Alerts and read marks are two change streams for one table and can arrive in either order. They join on
``subject``, which is an alert id or an incident key. Marks are keyed by subject and alerts are bucketed by it,
so each side can look up the other's earlier rows by reading only a few buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.rules import FAULT, THEFT
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.plans.desk.alert_updates import (
    filter_alertable_readings,
    with_alert_fields,
    with_address,
)
from wattwarden.plans.desk.alerts import read_marks
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.outputs import IS_DELETED, Commit, Output, Table
from wattwarden.sources.tables import ACTIONS, ALERTS, READINGS, ZONES
from wattwarden.streaming.jobs import Source, deduplicated_readings_source, start_job
from wattwarden.streaming.runner import AVAILABLE_NOW, TriggerConfig, RunningJob
from wattwarden.streaming.totals import merge_totals

RAISED_ALERTS = Table("alerts")
LIVE_ALERTS = Table("live_alerts", key=("alert_id",), found_by=("subject",))
UNREAD_ALERTS = Table("unread_alerts", key=("alert_id",))
READ_MARKS = Table("read_marks", key=("subject",))
ALERT_COUNTERS = Table("alert_counters", key=("status_group",))


def alert_id_subject() -> Column:
    """Return the ``subject`` join key for alerts and marks that are matched by alert id."""
    return F.col("alert_id").cast("string").alias("subject")


def incident_subject() -> Column:
    """Return the ``subject`` join key built from timestamp, status and meter id; null if any of them is null."""
    return F.concat(
        F.unix_micros("ts"), F.lit(" "), F.hex("status"), F.lit(" "), "meter_id"
    ).alias("subject")


def merge_alerts(commit: Commit, alerts: DataFrame, marks: DataFrame) -> None:
    """Merge new ``alerts`` and ``marks``, both with a ``subject``, into the live, unread and counter tables.

    A mark sets ``is_read``, and ``first_read_at`` to the earliest ``read_at``, on every alert with its subject,
    including alerts that arrive later. Applying a mark is idempotent and changes no other alert columns.
    """
    output = commit.output
    marks = marks.where(F.col("subject").isNotNull()).select("subject", "read_at")
    candidates = alerts.withColumns(
        {"first_read_at": F.lit(None).cast("timestamp"), "is_new": F.lit(True)}
    )
    if output.has(READ_MARKS):
        marks = materialize(_get_earliest_marks(marks))
        subjects = alerts.select("subject").union(marks.select("subject"))
        candidates = candidates.unionByName(
            output.read_near(LIVE_ALERTS, marks).withColumn("is_new", F.lit(False))
        )
        marks = marks.union(
            output.read_near(READ_MARKS, subjects).join(
                subjects.distinct(), "subject", "left_semi"
            )
        )
    marks = commit.upsert(READ_MARKS, _get_earliest_marks(marks))

    is_marked = F.col("read_at").isNotNull()
    was_unread = F.col("is_read").eqNullSafe(False)
    joined = salted_lookup_join(candidates, marks, "subject", spread_by="alert_id")
    read_at_changed = is_marked & ~F.col("read_at").eqNullSafe(F.col("first_read_at"))
    changed = materialize(joined.where(F.col("is_new") | read_at_changed))
    read_state = {
        "is_read": F.when(is_marked, True).otherwise(F.col("is_read")),
        "first_read_at": F.col("read_at"),
    }
    updated_alerts = changed.withColumns(read_state).select(
        *alerts.columns, "first_read_at"
    )
    commit.upsert(LIVE_ALERTS, updated_alerts, from_files=True)
    commit.upsert(
        UNREAD_ALERTS,
        changed.where(was_unread).select(*alerts.columns, is_marked.alias(IS_DELETED)),
    )

    status_group = F.when(
        F.col("status").isin(THEFT, FAULT), F.col("status")
    ).otherwise("Other")
    counter_deltas = changed.groupBy(status_group.alias("status_group")).agg(
        F.count_if("is_new").alias("alert_count"),
        F.count_if(is_marked & F.isnull("first_read_at")).alias("opened_count"),
        (
            F.count_if(was_unread & F.col("is_new"))
            - F.count_if(was_unread & is_marked)
        ).alias("unread_count"),
    )
    merge_totals(commit, ALERT_COUNTERS, counter_deltas)


def start_alerts(
    spark: SparkSession,
    readings_path: str,
    zones_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Raise one alert, with its address, for every theft or fault reading."""
    zones = ZONES.read(spark, zones_path)

    def select_alertable_readings(readings: DataFrame) -> DataFrame:
        return filter_alertable_readings(readings).select(
            "reading_id", "meter_id", "status", "ts", "lat", "lng"
        )

    def append_alerts(commit: Commit, readings: DataFrame) -> None:
        commit.append(RAISED_ALERTS, with_address(with_alert_fields(readings), zones))

    sources = [deduplicated_readings_source(readings_path, select_alertable_readings)]
    return start_job(
        RAISED_ALERTS.name, sources, Output(spark, output_path), pace, append_alerts
    )


def start_counters(
    spark: SparkSession,
    alerts_path: str,
    actions_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Merge incoming alerts with their read marks, and maintain the unread alerts and per-status counts."""

    def merge_batch(commit: Commit, alerts: DataFrame, marks: DataFrame) -> None:
        merge_alerts(
            commit,
            alerts.select("*", alert_id_subject()),
            marks.select("*", alert_id_subject()),
        )

    sources = [Source(ALERTS, alerts_path), Source(ACTIONS, actions_path, read_marks)]
    return start_job(
        ALERT_COUNTERS.name, sources, Output(spark, output_path), pace, merge_batch
    )


def _get_earliest_marks(marks: DataFrame) -> DataFrame:
    return marks.groupBy("subject").agg(F.min("read_at").alias("read_at"))


@query
def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised by streaming the whole feed."""
    job = start_alerts(
        spark,
        READINGS.path_in(data_dir),
        ZONES.path_in(data_dir),
        create_scratch_folder(spark, "alerts"),
    )
    return job.wait().read(RAISED_ALERTS).drop("lat", "lng")


@query
def stream_alert_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, opened and unread counts per status group after streaming all alerts and read marks."""
    job = start_counters(
        spark,
        ALERTS.path_in(data_dir),
        ACTIONS.path_in(data_dir),
        create_scratch_folder(spark, "alerts"),
    )
    return job.wait().read(ALERT_COUNTERS)
