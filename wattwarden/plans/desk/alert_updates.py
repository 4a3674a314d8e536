"""Alert table maintenance: backfilling alerts from readings and merging read marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.numbers import fill_null
from wattwarden.functions.rules import FAULT, THEFT, WARNING
from wattwarden.operators.ordered import with_window_measures, position
from wattwarden.operators.zones import with_zone, zone_address
from wattwarden.plans.desk.alerts import read_marks
from wattwarden.plans.feed.readings import attributable
from wattwarden.reporting import report
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.outputs import Output, Table
from wattwarden.sources.tables import ACTIONS, ALERTS, READINGS, ZONES

ALERT_TABLE = Table("alerts", key=("alert_id",))
UNMATCHED_MARKS = Table("unmatched_marks")

# Join key that matches a reading to an alert for the same incident.
_INCIDENT_KEY = ["meter_id", "ts", "status"]


def filter_alertable_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that require an alert: those with a theft or fault status."""
    return readings.where(F.col("status").isin(THEFT, FAULT))


def with_alert_fields(readings: DataFrame) -> DataFrame:
    """Add ``alert_type`` and ``is_read``. Faults are logged silently, so only theft alerts start unread."""
    return readings.withColumns(
        {"alert_type": F.lit(WARNING), "is_read": F.col("status") == FAULT}
    )


def with_address(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``address``, the area and city at the reading's coordinates, or null if outside every city."""
    return with_zone(readings, zones).withColumn("address", zone_address()).drop("zone")


def build_missing_alerts(
    readings: DataFrame, alerts: DataFrame, zones: DataFrame
) -> DataFrame:
    """Build one alert for each feed incident that has none, deduplicating repeated and retried readings."""
    first_reading_aggs = (
        F.min_by(name, "reading_id").alias(name)
        for name in ("reading_id", "lat", "lng")
    )
    incidents = (
        filter_alertable_readings(attributable(readings))
        .groupBy(*_INCIDENT_KEY)
        .agg(*first_reading_aggs)
    )
    unmatched_incidents = incidents.join(
        alerts.select(*_INCIDENT_KEY).distinct(), _INCIDENT_KEY, "left_anti"
    )
    return with_alert_fields(with_address(unmatched_incidents, zones))


def aggregate_marks_by_alert(actions: DataFrame) -> DataFrame:
    """Return the earliest read time and the number of read marks received per ``alert_id``."""
    return (
        read_marks(actions)
        .groupBy("alert_id")
        .agg(F.min("read_at").alias("read_at"), F.count("*").alias("marks"))
    )


def apply_marks(alerts: DataFrame, marks: DataFrame) -> DataFrame:
    """Return updated rows for alerts whose mark gives a first or earlier read time; only read state changes."""
    needs_update = F.isnull("first_read_at") | (
        F.col("read_at") < F.col("first_read_at")
    )
    read_state = {
        "is_read": F.lit(True),
        "first_read_at": F.col("read_at"),
        "changed": F.col("changed") | ~fill_null("is_read", False),
    }
    return (
        alerts.join(marks, "alert_id")
        .where(needs_update)
        .withColumns(read_state)
        .select(*alerts.columns)
    )


def run_backfill(
    spark: SparkSession,
    readings_path: str,
    alerts_path: str,
    zones_path: str,
    output_path: str,
) -> DataFrame:
    """Backfill the alert table with alerts the feed failed to raise, and return the appended rows."""
    readings = READINGS.read(spark, readings_path)
    zones = ZONES.read(spark, zones_path)
    output = _init_alert_output(spark, alerts_path, output_path)
    alerts = output.read(ALERT_TABLE)
    missing_alerts = materialize(build_missing_alerts(readings, alerts, zones))
    max_alert_id = fill_null(alerts.agg(F.max("alert_id")).scalar(), 0)
    new_alerts = with_window_measures(
        missing_alerts, [], [F.col("reading_id")], {"alert_id": position()}
    ).withColumns(
        {"alert_id": F.col("alert_id") + max_alert_id, "changed": F.lit(False)}
    )
    with output.commit() as commit:
        appended = commit.append(
            ALERT_TABLE,
            alerts.limit(0).unionByName(new_alerts, allowMissingColumns=True),
        )
    return appended.select(
        *_INCIDENT_KEY, "reading_id", "address", "alert_type", "is_read"
    )


def run_read_merge(
    spark: SparkSession, alerts_path: str, actions_path: str, output_path: str
) -> Output:
    """Merge operators' read marks into the alert table and write unmatched marks to a separate table."""
    marks = aggregate_marks_by_alert(ACTIONS.read(spark, actions_path))
    output = _init_alert_output(spark, alerts_path, output_path)
    alerts = output.read_near(ALERT_TABLE, marks)
    with output.commit() as commit:
        commit.upsert(ALERT_TABLE, apply_marks(alerts, marks))
        unmatched = commit.replace(
            UNMATCHED_MARKS, marks.join(alerts, "alert_id", "left_anti")
        )
    report(
        "Read marks that match no alert",
        unmatched.agg(fill_null(F.sum("marks"), 0).alias("marks")),
    )
    return output


def _init_alert_output(
    spark: SparkSession, alerts_path: str, output_path: str
) -> Output:
    """Initialize the alert table from the source alerts, adding the columns the backfill and merge jobs write."""
    tracking_cols = {
        "reading_id": F.lit(None).cast("bigint"),
        "first_read_at": F.lit(None).cast("timestamp"),
        "changed": F.lit(False),
    }
    output = Output(spark, output_path)
    output.start_with(
        ALERT_TABLE, ALERTS.read(spark, alerts_path).withColumns(tracking_cols)
    )
    return output


@query
def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that were missed because the feed stopped after writing a reading but before its alert."""
    input_paths = (table.path_in(data_dir) for table in (READINGS, ALERTS, ZONES))
    return run_backfill(spark, *input_paths, create_scratch_folder(spark, "alerts"))


@query
def alert_read_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's read state after merging the operators' read marks."""
    input_paths = (ALERTS.path_in(data_dir), ACTIONS.path_in(data_dir))
    alerts = run_read_merge(
        spark, *input_paths, create_scratch_folder(spark, "alerts")
    ).read(ALERT_TABLE)
    return alerts.select(
        "alert_id", "meter_id", "status", "ts", "is_read", "first_read_at", "changed"
    )
