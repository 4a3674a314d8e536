"""Incrementally maintained tables for the operator screens.

Each refresh processes only new rows: it adds pins and log entries, updates the scorecard totals, and merges alerts
with their read marks. One new row shifts the position of every other, so list positions are computed at read time.
All screens are updated in a single commit and match what the batch analyses would build from the full history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.numbers import fill_null
from wattwarden.operators.ordered import (
    greatest_first,
    newest_first,
    with_window_measures,
    position,
    running_count,
)
from wattwarden.plans.desk.alert_updates import aggregate_marks_by_alert
from wattwarden.plans.desk.alerts import archive, format_unread_alerts
from wattwarden.plans.desk.logs import log_statistics, timeline
from wattwarden.plans.feed.maps import pins
from wattwarden.plans.feed.readings import attributable
from wattwarden.plans.feed.scorecards import (
    aggregate_grid_totals,
    count_theft_alerts,
    with_manual_metrics,
    with_grid_figures,
)
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources import files
from wattwarden.sources.buckets import BucketSelection
from wattwarden.sources.outputs import Commit, Output, Table
from wattwarden.sources.tables import ACTIONS, ALERTS, GRID_METRICS, LOGS, READINGS
from wattwarden.streaming.alerts import (
    ALERT_COUNTERS,
    LIVE_ALERTS,
    UNREAD_ALERTS,
    incident_subject,
    merge_alerts,
    alert_id_subject,
)
from wattwarden.streaming.feed import (
    READING_ALERTS,
    READING_LOGS,
    STORED_READINGS,
    build_alerts,
    build_logs,
    start_recording,
)
from wattwarden.streaming.jobs import Source, deduplicated_readings_source, start_job
from wattwarden.streaming.meters import METER_UNITS, start_units
from wattwarden.streaming.runner import AVAILABLE_NOW, TriggerConfig, RunningJob
from wattwarden.streaming.totals import merge_totals

MAP_PINS = Table("map_pins")
SCORECARD = Table("scorecard")
LOG_ENTRIES = Table("log_entries", key=("log_id",), found_by=("meter_id",))

SCREEN_NAMES = ("pins", "scorecard", "timeline", "archive", "inbox", "badge")


@dataclass(frozen=True)
class Screens:
    """Read access to the operator screens as of the latest batch committed to ``output``."""

    output: Output

    def pins(self) -> DataFrame:
        """Return a map pin for every reading with coordinates."""
        return self.output.read(MAP_PINS)

    def scorecard(self) -> DataFrame:
        """Return the analytics page metrics as a single row."""
        return self.output.read(SCORECARD).drop("unmetered_kw")

    def timeline(
        self, meter_id: str | None = None, *, length: int | None = None
    ) -> DataFrame:
        """Return up to ``length`` logs per meter, newest first. Filtering by ``meter_id`` reads only its bucket."""
        if meter_id is None:
            return timeline(self.output.read(LOG_ENTRIES), length)
        lookup_keys = self.output.spark.range(1).select(
            F.lit(meter_id).alias("meter_id")
        )
        return timeline(
            self.output.read_near(LOG_ENTRIES, lookup_keys).where(
                F.col("meter_id") == meter_id
            ),
            length,
        )

    def archive(self) -> DataFrame:
        """Return all alerts, newest first."""
        return archive(self.output.read(LIVE_ALERTS))

    def inbox(self) -> DataFrame:
        """Return the unread alerts, newest first."""
        return format_unread_alerts(self.output.read(UNREAD_ALERTS))

    def badge(self) -> DataFrame:
        """Return the number of unread alerts and whether there are any."""
        unread_count = fill_null(F.sum("unread_count"), 0)
        return self.output.read(ALERT_COUNTERS).agg(
            unread_count.alias("unread_alerts"), (unread_count > 0).alias("has_unread")
        )


def start_screens(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    *,
    actions_path: str = "",
    metrics_path: str = "",
) -> RunningJob:
    """Start a job that refreshes the screens from the readings, logs and alerts stored by a live feed.

    Read marks arriving at ``actions_path`` reference the feed's own alert ids. Without ``metrics_path``, the
    scorecard's manually entered metrics use their defaults.
    """

    def refresh(
        commit: Commit,
        readings: DataFrame,
        logs: DataFrame,
        alerts: DataFrame,
        *actions: DataFrame,
    ) -> None:
        read_marks = aggregate_marks_by_alert(
            *actions or [ACTIONS.empty(spark)]
        ).select(alert_id_subject(), "read_at")
        _refresh_screens(
            commit,
            readings,
            logs,
            alerts.select("*", alert_id_subject()),
            read_marks,
            metrics_path,
        )

    feed_tables = {
        READINGS: STORED_READINGS,
        LOGS: READING_LOGS,
        ALERTS: READING_ALERTS,
    }
    sources = [
        Source(stored_table, f"{feed_path}/{feed_table.name}")
        for stored_table, feed_table in feed_tables.items()
    ]
    if actions_path:
        sources.append(Source(ACTIONS, actions_path))
    return start_job("screens", sources, Output(spark, output_path), pace, refresh)


def start_console(
    spark: SparkSession,
    readings_path: str,
    actions_path: str,
    alerts_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    *,
    metrics_path: str = "",
) -> RunningJob:
    """Start a job that refreshes the screens from the raw feed and from read marks on the app's stored alerts.

    The table at ``alerts_path`` is only used to look up an alert id's incident when a read mark arrives. The mark
    then applies to every past and future alert that the feed raises for that incident.
    """
    files.require(spark, alerts_path, f"{ALERTS.name} table")

    def refresh(commit: Commit, readings: DataFrame, actions: DataFrame) -> None:
        read_marks = materialize(aggregate_marks_by_alert(actions))
        alert_lookup = ALERTS.read(spark, alerts_path).where(
            BucketSelection.of(read_marks.select("alert_id")).condition
        )
        read_marks = read_marks.join(alert_lookup, "alert_id").select(
            incident_subject(), "read_at"
        )
        _refresh_screens(
            commit,
            readings,
            build_logs(readings),
            build_alerts(readings).select("*", incident_subject()),
            read_marks,
            metrics_path,
        )

    sources = [
        deduplicated_readings_source(readings_path, attributable),
        Source(ACTIONS, actions_path),
    ]
    return start_job("console", sources, Output(spark, output_path), pace, refresh)


def show_screen(
    spark: SparkSession, path: str, name: str, *, meter_id: str = ""
) -> DataFrame:
    """Return the pins, scorecard, timeline, archive, inbox or badge screen from a job's output."""
    if name not in SCREEN_NAMES:
        raise ValueError(
            f"There is no screen named {name!r}, only {', '.join(SCREEN_NAMES)}"
        )
    if meter_id and name != "timeline":
        raise ValueError("Only the timeline can be shown for one meter")
    screens = Screens(Output(spark, path))
    screen_df = screens.timeline(meter_id) if meter_id else getattr(screens, name)()
    return (
        screen_df.orderBy("list_position")
        if "list_position" in screen_df.columns
        else screen_df
    )


def alert_places(output: Output) -> DataFrame:
    """Return each live alert's read state, archive position and, if unread, inbox position."""
    alerts = output.read(LIVE_ALERTS).withColumnRenamed("alert_id", "reading_id")
    ranked_alerts = with_window_measures(
        alerts.select(
            "reading_id", "meter_id", "status", "ts", "is_read", "first_read_at"
        ),
        [],
        [newest_first("ts"), greatest_first("reading_id")],
        {
            "archive_position": position(),
            "inbox_position": running_count(~F.col("is_read")),
        },
    )
    return ranked_alerts.withColumn(
        "inbox_position", F.when(~F.col("is_read"), F.col("inbox_position"))
    )


def meter_overview(feed: Output, screens: Screens) -> DataFrame:
    """Return a per-meter summary of the feed's tables and the screens derived from them."""
    readings, logs, alerts = feed.read_together(
        STORED_READINGS, READING_LOGS, READING_ALERTS
    )
    latest_load = F.max(
        F.struct("ts", "reading_id", "current_load")
    ).current_load.alias("load_text")
    latest_logs = screens.timeline(length=1)
    ranked_alerts = alerts.join(
        screens.archive().select("alert_id", "list_position"), "alert_id"
    )
    alert_stats = ranked_alerts.groupBy("meter_id").agg(
        F.count_if(~F.col("is_read")).alias("unread_alerts"),
        F.min("list_position").alias("archive_position"),
    )
    return (
        readings.groupBy("meter_id")
        .agg(latest_load)
        .withColumn(
            "efficiency_pct", screens.scorecard().select("efficiency_pct").scalar()
        )
        .join(
            log_statistics(logs).select("meter_id", "total_events", "avg_load"),
            "meter_id",
        )
        .join(
            latest_logs.select("meter_id", F.col("status").alias("newest_status")),
            "meter_id",
        )
        .join(alert_stats, "meter_id", "left")
        .fillna(0, ["unread_alerts"])
    )


def _refresh_screens(
    commit: Commit,
    readings: DataFrame,
    logs: DataFrame,
    alerts: DataFrame,
    read_marks: DataFrame,
    metrics_path: str,
) -> None:
    spark = commit.output.spark
    manual_metrics = (
        GRID_METRICS.read(spark, metrics_path)
        if metrics_path
        else GRID_METRICS.empty(spark)
    )
    commit.append(MAP_PINS, pins(readings, are_distinct=True))
    commit.upsert(LOG_ENTRIES, logs, from_files=True)
    batch_totals = aggregate_grid_totals(readings).withColumn(
        "active_cases", count_theft_alerts(alerts)
    )
    merge_totals(
        commit,
        SCORECARD,
        batch_totals,
        derive=lambda totals: with_manual_metrics(
            with_grid_figures(totals), manual_metrics
        ),
    )
    merge_alerts(commit, alerts, read_marks)


@query
def live_feed_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's screen overview, with its reading count from a second stream over the stored readings."""
    scratch_dir = create_scratch_folder(spark, "screens")
    feed = start_recording(
        spark, READINGS.path_in(data_dir), f"{scratch_dir}/feed"
    ).wait()
    with start_units(
        spark, f"{feed.path}/{STORED_READINGS.name}", f"{scratch_dir}/units"
    ) as units_job:
        overview = meter_overview(
            feed,
            Screens(start_screens(spark, feed.path, f"{scratch_dir}/screens").wait()),
        )
        streamed_counts = (
            units_job.wait()
            .read(METER_UNITS)
            .select("meter_id", F.col("readings").alias("streamed_readings"))
        )
    return overview.join(streamed_counts, "meter_id").select(
        *overview.columns[:3], "streamed_readings", *overview.columns[3:]
    )


@query
def live_operator_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every alert raised by the feed, with its read state and its archive and inbox positions."""
    input_paths = (table.path_in(data_dir) for table in (READINGS, ACTIONS, ALERTS))
    return alert_places(
        start_console(
            spark, *input_paths, create_scratch_folder(spark, "console")
        ).wait()
    )
