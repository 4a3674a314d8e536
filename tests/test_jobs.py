"""Tests for batch jobs: side outputs, idempotency and crash recovery."""

import csv
import json
import logging
import math
from decimal import Decimal
from pathlib import Path

import pytest

from tests.tables import at, collect_sorted_rows, write_table
from wattwarden.plans.billing import statements, tariff
from wattwarden.plans.consumption import anomaly, drops, features, ingest, profile
from wattwarden.plans.desk import alert_updates, faults, lifecycle, portal
from wattwarden.plans.feed import documents, loads, meter_state
from wattwarden.sources import files
from wattwarden.sources.exports import FEATURES, Export, get_export_path, read_export
from wattwarden.sources.outputs import Output
from wattwarden.sources.tables import (
    ACTIONS,
    ALERTS,
    FAULTS,
    LOGS,
    METERS,
    READINGS,
    REGISTER_READS,
    STATEMENTS,
    ZONES,
)

MERGE_JOBS = [
    (meter_state.run_state_upsert, [METERS, READINGS], [meter_state.METER_STATE]),
    (
        alert_updates.run_backfill,
        [READINGS, ALERTS, ZONES],
        [alert_updates.ALERT_TABLE],
    ),
    (
        alert_updates.run_read_merge,
        [ALERTS, ACTIONS],
        [alert_updates.ALERT_TABLE, alert_updates.UNMATCHED_MARKS],
    ),
    (
        lifecycle.run_desk_merge,
        [FAULTS, ACTIONS],
        [lifecycle.FAULT_TABLE, lifecycle.REJECTED_REPORTS],
    ),
    (faults.run_archiving, [ACTIONS, FAULTS], [faults.ARCHIVE_MARKERS]),
    (tariff.run_billing, [REGISTER_READS], [tariff.BILLS, tariff.REJECTED_READS]),
    (
        statements.run_refresh,
        [REGISTER_READS, STATEMENTS],
        [statements.MONTHLY_STATEMENTS],
    ),
]


def read_csv_rows(output, table):
    (folder,) = output.folders(table)
    return [
        row
        for path in Path(folder).glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]


@pytest.mark.parametrize(
    ("job", "inputs", "tables"),
    MERGE_JOBS,
    ids=[job.__name__ for job, _, _ in MERGE_JOBS],
)
def test_merge_jobs_are_idempotent(spark, awkward_dir, tmp_path, job, inputs, tables):
    def run():
        job(spark, *(table.path_in(awkward_dir) for table in inputs), str(tmp_path))
        return [
            sorted(
                map(repr, collect_sorted_rows(Output(spark, str(tmp_path)).read(table)))
            )
            for table in tables
        ]

    first_result = run()
    assert all(first_result) and run() == first_result


def test_meter_state_upsert_handles_overlapping_batches_and_crash(
    spark, tmp_path, monkeypatch
):
    stored_meter = dict(
        meter_id="m",
        units=10.0,
        status="Normal",
        lat=1.0,
        lng=2.0,
        city="Alpha",
        ts=at(hours=5),
    )
    meters_path = write_table(tmp_path, METERS, [stored_meter])
    output = Output(spark, str(tmp_path / "out"))

    def upsert(*readings):
        rows = [
            {"meter_id": "m", "current_load": "3600", **reading} for reading in readings
        ]
        meter_state.run_state_upsert(
            spark, meters_path, write_table(tmp_path, READINGS, rows), output.path
        )

    def read_state():
        meters_df = METERS.read(spark, f"{output.path}/meters")
        return collect_sorted_rows(
            meters_df, "meter_id", "units", "status", "lat", "lng", "city", "ts"
        )

    upsert(dict(reading_id=1, ts=at(hours=6), lat=math.nan, lng=3.0))
    assert read_state() == [("m", 17.0, "Normal", 1.0, 3.0, "Alpha", at(hours=6))]

    def crash(*args):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "create_text", crash)
        upsert(
            dict(reading_id=2, ts=at(hours=1), status="Theft"),
            dict(reading_id=3, meter_id="new", ts=at()),
        )
    assert read_state() == [("m", 17.0, "Normal", 1.0, 3.0, "Alpha", at(hours=6))]

    upsert()
    assert read_state() == [
        ("m", 24.0, "Normal", 1.0, 3.0, "Alpha", at(hours=6)),
        ("new", 57.0, None, None, None, None, at()),
    ]


def test_backfilled_alerts_get_new_ids_and_can_be_marked_read(spark, tmp_path):
    alerts_path = write_table(
        tmp_path,
        ALERTS,
        [dict(alert_id=7, meter_id="m", status="Theft", ts=at(), title="Kept")],
    )
    readings = [
        dict(reading_id=hour, meter_id="m", status="Theft", ts=at(hours=hour))
        for hour in (0, 7, 9)
    ]
    input_paths = (
        write_table(tmp_path, READINGS, readings),
        alerts_path,
        write_table(tmp_path, ZONES, []),
    )
    alert_updates.run_backfill(spark, *input_paths, str(tmp_path / "out"))
    actions = [
        dict(action_id=alert_id or 0, kind="read_alert", ts=at(), alert_id=alert_id)
        for alert_id in (7, 9, 55, None)
    ]
    actions_path = write_table(tmp_path, ACTIONS, actions)
    output = alert_updates.run_read_merge(
        spark, alerts_path, actions_path, str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        output.read(alert_updates.ALERT_TABLE),
        "alert_id",
        "reading_id",
        "is_read",
        "title",
    ) == [
        (7, None, True, "Kept"),
        (8, 7, False, None),
        (9, 9, True, None),
    ]
    assert collect_sorted_rows(
        output.read(alert_updates.UNMATCHED_MARKS), "alert_id"
    ) == [(None,), (55,)]
    assert alert_updates.run_backfill(spark, *input_paths, output.path).isEmpty()


def test_archiving_keeps_latest_marker(spark, tmp_path):
    faults_path = write_table(tmp_path, FAULTS, [])
    for hour in (5, 9, 2):
        actions = [
            dict(action_id=hour, meter_id="m", kind="archive", ts=at(hours=hour))
        ]
        actions_path = write_table(tmp_path / str(hour), ACTIONS, actions)
        output = faults.run_archiving(spark, actions_path, faults_path, str(tmp_path))
    assert collect_sorted_rows(output.read(faults.ARCHIVE_MARKERS)) == [
        ("m", True, at(hours=9), 0)
    ]


def test_billing_rejects_invalid_reads_and_applies_custom_tariff(spark, tmp_path):
    reads = [
        ("m", 0, 1200.0),
        ("m", 1, 1350.0),
        ("m", 2, 20.0),
        ("m", 3, 21.0),
        ("m", 4, math.nan),
        (None, 0, 1.0),
    ]
    rows = [
        dict(meter_id=meter, ts=at(days=day), register_kwh=kwh)
        for meter, day, kwh in reads
    ] + [dict(meter_id="m")]
    path = write_table(tmp_path, REGISTER_READS, rows)
    tariff_options = dict(
        rate=Decimal(2), tax_percent=Decimal(10), fixed_charge=Decimal(1)
    )
    output = tariff.run_billing(spark, path, str(tmp_path), **tariff_options)
    assert collect_sorted_rows(output.read(tariff.BILLS), "total_bill") == [
        (None,),
        (Decimal("3.20"),),
        (Decimal("331.00"),),
    ]
    reasons = [
        reason
        for (reason,) in collect_sorted_rows(
            output.read(tariff.REJECTED_READS), "reason"
        )
    ]
    assert reasons == ["no_meter", "no_time", "no_value", "register_fell"]


def test_undated_and_superseded_statements_are_rejected(spark, tmp_path):
    timestamps = [None, at(days=9), at(days=9), at()]
    stored_statements = [
        dict(usage_id=usage_id, meter_id="m", ts=ts)
        for usage_id, ts in enumerate(timestamps)
    ]
    input_paths = (
        write_table(tmp_path, REGISTER_READS, []),
        write_table(tmp_path, STATEMENTS, stored_statements),
    )
    output = statements.run_refresh(spark, *input_paths, str(tmp_path))
    rejected_df = output.read(statements.REJECTED_STATEMENTS)
    assert collect_sorted_rows(rejected_df, "usage_id", "reason") == [
        (0, "undated"),
        (1, "superseded"),
        (3, "superseded"),
    ]


def test_document_ingest_casts_quarantines_and_deduplicates(spark, tmp_path):
    valid_doc = dict(
        reading_id=1,
        meterId="m",
        currentLoad=4.5,
        lat="NaN",
        timestamp="2024-05-01T00:00:00.000001Z",
    )
    # The last three lines are corrupted on purpose.
    lines = [
        json.dumps(valid_doc),
        json.dumps(dict(reversed(valid_doc.items()))),
        json.dumps({**valid_doc, "reading_id": 2, "currentLoad": "4 kW", "extra": [1]}),
        json.dumps({"reading_id": 3}),
        json.dumps({"reading_id": 4, "meterId": "m"}),
        "",
        json.dumps({**valid_doc, "reading_id": 5, "timestamp": "yesterday"}),
        json.dumps({"meterId": "m"}),
        '{"reading_id": 6, "meterId": "cut of',
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "first.json").write_text("\n".join(lines))
    documents.run_document_ingest(spark, str(input_dir), str(tmp_path))
    (input_dir / "repaired.json").write_text(json.dumps({**valid_doc, "reading_id": 5}))
    output = documents.run_document_ingest(spark, str(input_dir), str(tmp_path))

    assert collect_sorted_rows(
        output.read(documents.ACCEPTED),
        "reading_id",
        "ts",
        "load_kw",
        "load_defaulted",
        "lat",
    ) == [
        (1, at(microseconds=1), 4.5, False, None),
        (2, at(microseconds=1), 0.0, True, None),
        (5, at(microseconds=1), 4.5, False, None),
    ]
    assert collect_sorted_rows(
        output.read(documents.QUARANTINE), "reject_reason", "reading_id", "raw_line"
    ) == [
        ("no_meter", 3, None),
        ("no_time", 4, None),
        *(("unreadable", None, line) for line in sorted(lines[-3:])),
    ]


def test_reingesting_export_overwrites_long_table(spark, tmp_path):
    path = tmp_path / "export.csv"
    for body in ("old,0,1,1", 'new,1.0,"two\nlines",-1.5e1'):
        path.write_text(f"cons_no,flag,d_2024_05_02,d_2024_05_01\n{body}\n")
        output = ingest.run_ingest(
            spark, str(path), str(tmp_path / "out"), multiline=True
        )
    loaded_rows = collect_sorted_rows(output.read(ingest.DAILY_CONSUMPTION))
    assert loaded_rows == [
        ("new", 1, at().date(), -15.0),
        ("new", 1, at(days=1).date(), None),
    ]


def test_enriched_export_preserves_original_values(
    spark, awkward_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "wattwarden")
    output = features.run_features(spark, get_export_path(awkward_dir), str(tmp_path))
    source_df = spark.read.parquet(get_export_path(awkward_dir)).fillna("")
    csv_rows = read_csv_rows(output, features.ENRICHED_EXPORT)
    assert list(csv_rows[0]) == [*source_df.columns, *FEATURES]
    assert sorted(
        tuple(row[name] for name in source_df.columns) for row in csv_rows
    ) == collect_sorted_rows(source_df)
    means = [
        (
            row["cons_no"],
            float(row["mean_consumption"]) if row["mean_consumption"] else None,
        )
        for row in csv_rows
    ]
    assert sorted(means) == collect_sorted_rows(
        output.read(features.CONSUMER_FEATURES), "cons_no", "mean_consumption"
    )
    assert "Feature summary" in caplog.text and "Feature means by label" in caplog.text


def test_feed_export_is_valid_anomaly_scan_input(spark, small_dir, tmp_path):
    matrix_df = loads.run_feed_export(spark, READINGS.path_in(small_dir), str(tmp_path))
    path = str(tmp_path / loads.FEED_EXPORT.name)
    assert collect_sorted_rows(
        read_export(spark, path).series(), "cons_no", "kwh"
    ) == collect_sorted_rows(matrix_df, "meter_id", "kwh")
    assert anomaly.run_scan(spark, path, length=3).count() == 3


def test_meter_card_text_formatting(spark, tmp_path):
    meters = [
        dict(meter_id="a", current_load=4.5, units=1234.25, bill_est=43198),
        dict(meter_id="b", units=math.nan),
    ]
    write_table(tmp_path, METERS, meters)
    write_table(
        tmp_path,
        LOGS,
        [dict(log_id=1, meter_id="a", load_value=7.0), dict(log_id=2, meter_id="a")],
    )
    assert collect_sorted_rows(portal.meter_card_texts(spark, str(tmp_path))) == [
        ("a", "4.50 kW", "1234.3", "Rs. 43198", "02", "3.5kW"),
        ("b", "0.00 kW", "0.0", "Rs. 0", "00", "0.0kW"),
    ]


def test_chart_data(spark, small_dir, tmp_path):
    output = profile.run_chart_data(
        spark, get_export_path(small_dir), str(tmp_path / "new" / "folder")
    )
    label_counts = collect_sorted_rows(output.read(profile.LABEL_COUNTS))
    assert [label for label, _, _ in label_counts] == [0, 1] and sum(
        count for _, count, _ in label_counts
    ) == 100
    assert all(percent == count for _, count, percent in label_counts)
    assert (
        output.read(profile.MISSING_CELLS).count()
        == 100 * output.read(profile.DAILY_PROFILE).count()
    )


def test_anomaly_scan_applies_threshold_length_and_sort_options(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "wattwarden")
    path = tmp_path / "export.csv"
    path.write_text(
        "cons_no,flag,d_2024_05_01\nlow,1,0\na,0,10\nb,0,10\nhigh,0,12\nnone,1,\n"
    )

    def get_top_consumers(**options):
        return collect_sorted_rows(
            anomaly.run_scan(spark, str(path), length=2, **options),
            "rank_no",
            "cons_no",
            "verdict",
        )

    assert get_top_consumers() == [(1, "high", "Normal"), (2, "a", "Normal")]
    assert get_top_consumers(absolute=True, threshold=1.5) == [
        (1, "low", "Anomaly Detected"),
        (2, "high", "Normal"),
    ]
    header, values = (line.split() for line in caplog.messages[-1].splitlines()[1:])
    assert set(zip(header, values)) >= {
        ("global_mean", "8.0"),
        ("flagged_pct", "20.0"),
        ("theft_in_list", "1"),
    }


def test_reported_means_round_half_to_even(spark):
    series_df = spark.createDataFrame(
        [("a", 0, [0.1, 0.0001])], "cons_no string, label int, kwh array<double>"
    )
    assert collect_sorted_rows(
        anomaly.scan(series_df).most_suspicious(), "mean_consumption"
    ) == [(0.05,)]


def test_only_sustained_drops_are_detected(spark, tmp_path):
    series = {
        "bypassed": "9,,11,,2,4,3",
        "rising": "1,1,1,5,5,5,5",
        "idle": "0,0,0,0,0,0,0",
        "short": "9,9,1,,,,",
    }
    series |= {"one day away": "5,5,5,5,4,5,5", "unknown": ",,,,,,"}
    header = ",".join(["cons_no", "flag", *(f"2024/5/{day}" for day in range(1, 8))])
    (tmp_path / "export.csv").write_text(
        "\n".join([header, *(f"{name},0,{values}" for name, values in series.items())])
    )
    drops_df = drops.detect_sustained_drops(
        read_export(spark, str(tmp_path / "export.csv")), min_days=2
    )
    assert collect_sorted_rows(drops_df) == [
        ("bypassed", 0, at(days=4).date(), 10.0, 3.0, 3.5, 70.0, 21.0)
    ]


def test_drop_detection_is_robust_to_temporary_dips_and_spikes(spark):
    series = {
        "holiday": [10] * 120 + [0] * 21 + [10] * 41,
        "back after a season": [10] * 80 + [1] * 90 + [10] * 12,
        "lone spike": [10] * 13 + [100] + [10] * 168,
        "halved, then a spike": [10] * 100 + [5] * 40 + [500] + [5] * 41,
        "halved, spike at the end": [10] * 100 + [5] * 81 + [500],
    }
    columns = ["cons_no", "flag", *(str(at(days=day).date()) for day in range(182))]
    export = Export.of(
        spark.createDataFrame(
            [(name, "0", *values) for name, values in series.items()], columns
        )
    )
    assert collect_sorted_rows(
        drops.detect_sustained_drops(export),
        "cons_no",
        "drop_date",
        "drop_pct",
        "unmetered_kwh",
    ) == [
        (name, at(days=100).date(), 50.0, 410.0)
        for name in sorted(series)
        if name.startswith("halved")
    ]


def test_drop_scan_meets_theft_recall_and_precision_thresholds(spark, sample_dir):
    labels = [
        label
        for (label,) in collect_sorted_rows(
            drops.usage_drop_scan(spark, sample_dir), "label"
        )
    ]
    theft_count = (
        read_export(spark, get_export_path(sample_dir))
        .labels()
        .where("label = 1")
        .count()
    )
    assert sum(labels) > 0.7 * theft_count and sum(labels) > 0.6 * len(labels)


def test_identical_consumers_have_zero_z_score(spark):
    series_df = spark.createDataFrame(
        [([0.1] * days,) for days in range(1, 9)], "kwh array<double>"
    )
    assert {
        z for (z,) in collect_sorted_rows(anomaly.scan(series_df).scores, "z_score")
    } == {0.0}
