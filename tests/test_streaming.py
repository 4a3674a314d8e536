"""Tests that streaming jobs match their batch definitions across micro-batches, restarts and crashes."""

import json
import random
import time
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.tables import at, make_df, collect_sorted_rows, write_table
from tests.work import measured
from wattwarden.catalog import equivalent_sql
from wattwarden.plans.feed.meter_state import (
    METER_STATE,
    OVERSIZED_AMOUNTS,
    meter_state_upsert,
)
from wattwarden.sources import files, outputs
from wattwarden.sources.outputs import Output
from wattwarden.sources.tables import (
    ACTIONS,
    ALERTS,
    FAULTS,
    LOGS,
    METERS,
    READINGS,
    ZONES,
)
from wattwarden.streaming import (
    alerts,
    days,
    feed,
    grid,
    meters,
    portal,
    reports,
    screens,
)
from wattwarden.streaming.runner import TriggerConfig
from wattwarden.streaming.seen_ids import seen_ids_table
from wattwarden.streaming.stragglers import LATE_ROWS

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Named query -> (job start function, streaming inputs, static inputs, result table or reader function).
JOBS = {
    feed.live_feed_fanout: (
        feed.start_fanout,
        [READINGS],
        [METERS],
        feed.fanout_totals,
    ),
    grid.stream_scorecard: (grid.start_scorecard, [READINGS], [], grid.SCORECARD),
    grid.stream_city_hourly_status: (
        grid.start_city_hours,
        [READINGS],
        [ZONES],
        grid.CITY_HOURS,
    ),
    meters.stream_meter_units: (meters.start_units, [READINGS], [], meters.METER_UNITS),
    meters.stream_latest_state: (
        meters.start_latest,
        [READINGS],
        [],
        meters.LATEST_READINGS,
    ),
    meters.stream_meter_log_stats: (
        meters.start_log_statistics,
        [LOGS],
        [],
        meters.LOG_STATISTICS,
    ),
    days.stream_daily_load: (days.start_daily_load, [READINGS], [], days.DAILY_LOAD),
    alerts.stream_alerts: (
        alerts.start_alerts,
        [READINGS],
        [ZONES],
        alerts.RAISED_ALERTS,
    ),
    alerts.stream_alert_counters: (
        alerts.start_counters,
        [ALERTS, ACTIONS],
        [],
        alerts.ALERT_COUNTERS,
    ),
    reports.stream_fault_lifecycle: (
        reports.start_lifecycle,
        [ACTIONS],
        [],
        reports.accepted_reports,
    ),
    portal.live_consumer_portal: (
        portal.start_portal,
        [READINGS, ACTIONS],
        [METERS, FAULTS],
        portal.portal_tiles,
    ),
    screens.live_operator_console: (
        screens.start_console,
        [READINGS, ACTIONS],
        [ALERTS],
        screens.alert_places,
    ),
}


def assert_result(query, result_df, data_dir):
    statement = equivalent_sql(query)
    assert_matches_sql(
        result_df.select(*connect_duckdb(data_dir).sql(statement).columns),
        statement,
        data_dir,
    )


def reading(reading_id, **fields):
    return {
        "reading_id": reading_id,
        "meter_id": "m",
        "current_load": "3600",
        "ts": at(),
        "received_at": at(),
        **fields,
    }


def get_state_row_counts(job):
    return [
        operator.numRowsTotal
        for query in job.queries
        for operator in query.lastProgress.stateOperators
    ]


@pytest.mark.parametrize(
    "marker_written", [False, True], ids=["before_commit", "after_commit"]
)
@pytest.mark.parametrize("query", [feed.live_feed_fanout, alerts.stream_alert_counters])
def test_processes_exactly_once_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch, query, marker_written
):
    start, streaming_tables, static_tables, result = JOBS[query]
    for batch_index in range(3):
        streaming_paths = [
            write_table(tmp_path, table, awkward.tables()[table][batch_index::3])
            for table in streaming_tables
        ]
    static_paths = [table.path_in(awkward_dir) for table in static_tables]
    job_args = (
        spark,
        *streaming_paths,
        *static_paths,
        str(tmp_path / "out"),
        ONE_FILE_PER_BATCH,
    )
    create_text = files.create_text

    def crash_in_second_batch(session, path, manifest):
        is_second_batch = 1 in json.loads(manifest)["notes"].values()
        if marker_written or not is_second_batch:
            create_text(session, path, manifest)
        if is_second_batch:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(files, "create_text", crash_in_second_batch)
        start(*job_args).wait()
    output = start(*job_args).wait()
    assert_result(
        query, result(output) if callable(result) else output.read(result), awkward_dir
    )


def test_sequential_jobs_can_share_output(spark, tmp_path):
    job_args = (
        spark,
        write_table(tmp_path, READINGS, [reading(1)]),
        str(tmp_path / "out"),
    )
    meters.start_latest(*job_args).wait()
    output = meters.start_units(*job_args).wait()
    assert (
        output.read(meters.LATEST_READINGS).count()
        == output.read(meters.METER_UNITS).count()
        == 1
    )


def test_deduplicates_retried_writes_across_restarts(spark, tmp_path):
    rows = awkward.tables()[READINGS]
    for batch_index in range(3):
        path = write_table(tmp_path, READINGS, rows[batch_index::3])
        output = feed.start_dedup_ingest(spark, path, str(tmp_path / "out")).wait()
    stored_df = output.read(feed.STORED_READINGS)
    valid_rows = {
        (*(row.get(name) for name in feed.READING_CONTENT_COLUMNS), row["reading_id"])
        for row in rows
        if row["meter_id"] is not None and row["ts"]
    }
    stored_rows = collect_sorted_rows(
        stored_df, *feed.READING_CONTENT_COLUMNS, "reading_id"
    )
    assert set(stored_rows) <= valid_rows
    assert Counter(row[:-1] for row in stored_rows) == Counter(
        {row[:-1] for row in valid_rows}
    )
    assert (
        stored_df.columns
        == READINGS.read(spark, str(tmp_path / "out" / "readings")).columns
    )


def test_drops_duplicates_before_shuffle(spark, tmp_path):
    path = write_table(tmp_path, READINGS, [reading(1)] * 30_000 + [reading(2)])
    with measured(spark, tmp_path) as metrics:
        output = meters.start_units(spark, path, str(tmp_path / "out")).wait()
    assert collect_sorted_rows(output.read(meters.METER_UNITS), "readings") == [(2,)]
    assert metrics.rows_shuffled < 10


def test_closed_days_with_readings_in_arrival_order(spark, awkward_dir, tmp_path):
    rows = sorted(awkward.tables()[READINGS], key=lambda row: row["received_at"])
    for offset in range(0, len(rows), 210):
        path = write_table(tmp_path, READINGS, rows[offset : offset + 210])
        output = days.start_closed_days(spark, path, str(tmp_path / "out")).wait()
    assert_result(days.stream_closed_days, output.read(days.CLOSED_DAYS), awkward_dir)
    late_rows = {
        (row["reading_id"], row["received_at"])
        for row in rows
        if row["meter_id"] is not None
        and row["ts"]
        and (row["received_at"].date() - row["ts"].date()).days >= 2
    }
    assert collect_sorted_rows(
        output.read(days.LATE_READINGS).distinct(), "reading_id", "received_at"
    ) == sorted(late_rows)


def test_only_ingestion_time_closes_day_and_evicts_state(spark, tmp_path, caplog):
    def run_batch(*rows):
        job = days.start_closed_days(
            spark, write_table(tmp_path, READINGS, list(rows)), str(tmp_path / "out")
        )
        closed_df, totals_df, ids_df = job.wait().read_together(
            days.CLOSED_DAYS, days.OPEN_DAYS, days.OPEN_DAY_IDS
        )
        return collect_sorted_rows(closed_df), collect_sorted_rows(
            totals_df, "reading_date", "readings"
        ) + collect_sorted_rows(ids_df, "id_word", "id_bits")

    before_cutoff = at(days=2, microseconds=-1)
    early = reading(1, received_at=at(minutes=-3))
    future_dated = reading(2, ts=at(days=900), received_at=before_cutoff)
    assert (
        run_batch(early, future_dated, reading(3, received_at=before_cutoff))[0] == []
    )
    out_of_order = reading(7, received_at=at(hours=1))
    assert (
        run_batch(
            reading(3, received_at=before_cutoff),
            reading(4, received_at=before_cutoff),
            early,
            out_of_order,
        )[0]
        == []
    )
    closed_rows, state_rows = run_batch(
        reading(5, meter_id=None, ts=None, received_at=at(days=2))
    )
    assert closed_rows == [("m", at().date(), 4, 28.0)]
    # Only the future-dated reading remains in state.
    assert state_rows == [(at(days=900).date(), 1), (0, 1 << 2)]
    assert run_batch(reading(6, received_at=at(days=2)))[0] == closed_rows
    assert "behind_watermark" not in caplog.text
    assert run_batch(reading(8))[0] == closed_rows
    assert caplog.text.count("{'behind_watermark': 1}") == 1
    late_df = Output(spark, str(tmp_path / "out")).read(days.LATE_READINGS)
    assert collect_sorted_rows(late_df, "reading_id", "reason") == [
        (6, "received_late"),
        (8, "behind_watermark"),
    ]


def test_out_of_order_reading_is_counted_or_quarantined(spark, tmp_path):
    for rows in (
        [reading(1)],
        [reading(2, meter_id=None, received_at=at(days=5))],
        [reading(3)],
        [reading(4)],
    ):
        path = write_table(tmp_path, READINGS, rows)
        time.sleep(0.02)
    output = days.start_closed_days(
        spark, path, str(tmp_path / "out"), ONE_FILE_PER_BATCH
    ).wait()
    assert collect_sorted_rows(output.read(days.CLOSED_DAYS), "readings") == [(1,)]
    late_rows = collect_sorted_rows(
        output.read(days.LATE_READINGS), "reading_id", "reason"
    )
    assert late_rows == [(3, "behind_watermark"), (4, "behind_watermark")]


@pytest.mark.parametrize("start", [meters.start_units, feed.start_dedup_ingest])
def test_seen_ids_expire_after_ttl(spark, tmp_path, start):
    for day in (0, 1, 10, 20):
        rows = [reading(day, ts=at(days=day), received_at=at(days=day)), reading(0)]
        job = start(
            spark,
            write_table(tmp_path, READINGS, rows),
            str(tmp_path / "out"),
            TriggerConfig(forget_after="3 days"),
        )
        output = job.wait()
    if start is meters.start_units:
        assert output.read(seen_ids_table("meter_units_reading_ids")).count() == 1
        assert collect_sorted_rows(
            output.read(meters.METER_UNITS), "readings", "units"
        ) == [(4, 78)]
    else:
        assert max(get_state_row_counts(job)) == 1
        assert collect_sorted_rows(output.read(feed.STORED_READINGS), "reading_id") == [
            (0,),
            (1,),
            (10,),
            (20,),
        ]
    assert collect_sorted_rows(output.read(LATE_ROWS), "reading_id", "reason") == [
        (0, "behind_watermark")
    ]


def test_running_feed_ingests_new_files_handles_oversized_loads_and_stops(
    spark, tmp_path
):
    inputs = (
        write_table(tmp_path, READINGS, [reading(1, status="Theft")]),
        write_table(tmp_path, METERS, []),
    )
    with feed.start_fanout(
        spark,
        *inputs,
        str(tmp_path / "out"),
        TriggerConfig(every="1 second", files_per_batch=1),
    ) as job:
        write_table(tmp_path, READINGS, [reading(2, current_load="1e300")])
        deadline = time.monotonic() + 120
        while job.output.last_commit() < 2 and time.monotonic() < deadline:
            time.sleep(0.2)
    assert not job.queries[0].isActive
    assert collect_sorted_rows(feed.fanout_totals(job.output)) == [
        ("m", 2, 2, 1, 1, at(), 57, 1995)
    ]
    assert collect_sorted_rows(job.output.read(OVERSIZED_AMOUNTS)) == [
        (2, "m", at(), 1e300, "load_too_large")
    ]


def test_screens_and_downstream_streams_read_feed_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_APPENDS", 2)
    feed_path = str(tmp_path / "live")
    meters_path = write_table(tmp_path, METERS, [])

    def run_batch(*rows):
        feed.start_fanout(
            spark, write_table(tmp_path, READINGS, list(rows)), meters_path, feed_path
        ).wait()

    theft_reading = reading(1, status="Theft", current_load="3,75", lat=1.0, lng=2.0)
    run_batch(theft_reading, reading(2, status="Normal", ts=at(hours=1)))
    with meters.start_latest(
        spark,
        f"{feed_path}/readings",
        str(tmp_path / "latest"),
        TriggerConfig(every="1 second"),
    ) as downstream_job:
        run_batch(
            theft_reading,
            reading(3, status="Fault", ts=at(hours=2)),
            reading(4, meter_id=None),
        )
        deadline = time.monotonic() + 120
        offset_key = "next commit of meter_readings for latest_readings"
        while (
            downstream_job.output.note(offset_key, 0)
            <= Output(spark, feed_path).last_commit()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    assert collect_sorted_rows(
        downstream_job.output.read(meters.LATEST_READINGS), "reading_id"
    ) == [(3,)]
    stats_output = meters.start_log_statistics(
        spark, f"{feed_path}/logs", str(tmp_path / "logs")
    ).wait()
    assert collect_sorted_rows(
        stats_output.read(meters.LOG_STATISTICS), "total_events", "avg_load"
    ) == [(3, 2400.0)]

    assert collect_sorted_rows(READINGS.read(spark, f"{feed_path}/readings"))[0] == (
        1,
        "m",
        "3,75",
        "Theft",
        1.0,
        2.0,
        at(),
        at(),
    )
    assert collect_sorted_rows(
        LOGS.read(spark, f"{feed_path}/logs"), "log_id", "load_value"
    ) == [(1, 0.0), (2, 3600.0), (3, 3600.0)]
    assert collect_sorted_rows(
        ALERTS.read(spark, f"{feed_path}/alerts"), "alert_id", "is_read"
    ) == [(1, False), (3, True)]
    views = screens.Screens(
        screens.start_screens(spark, feed_path, str(tmp_path / "screens")).wait()
    )
    assert collect_sorted_rows(views.pins(), "snippet") == [("Load: 3,75 kW",)]
    assert collect_sorted_rows(
        views.scorecard(), "efficiency_pct", "grid_loss", "active_cases"
    ) == [(33, 3600, 1)]
    assert collect_sorted_rows(views.timeline(), "list_position", "log_id") == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]
    assert collect_sorted_rows(views.archive(), "list_position", "alert_id") == [
        (1, 3),
        (2, 1),
    ]


def test_downstream_stream_reads_retried_batch_once_and_rejects_replaced_table(
    spark, tmp_path
):
    output = Output(spark, str(tmp_path / "live"))
    logs_df = make_df(spark, LOGS, [{"log_id": 1, "meter_id": "m"}])
    output.start_with(METER_STATE, make_df(spark, METERS, []))
    with pytest.raises(ZeroDivisionError), output.commit("job-0") as commit:
        commit.append(feed.READING_LOGS, logs_df)
        raise ZeroDivisionError
    start_downstream = partial(
        meters.start_log_statistics, spark, f"{output.path}/logs", str(tmp_path / "out")
    )
    assert (
        start_downstream().wait().read(meters.LOG_STATISTICS).isEmpty()
    ), "a batch that was never committed stays unseen"
    with output.commit("job-0") as commit:
        commit.append(feed.READING_LOGS, logs_df)
        commit.replace(feed.STORED_READINGS, make_df(spark, READINGS, [reading(1)]))
    assert collect_sorted_rows(
        start_downstream().wait().read(meters.LOG_STATISTICS), "total_events"
    ) == [(1,)]
    with pytest.raises(ValueError, match="can't be followed"):
        meters.start_units(spark, f"{output.path}/readings", str(tmp_path / "units"))
