"""Tests that large amounts keep full precision and that values overflowing their column are rejected or flagged."""

from decimal import Decimal

from tests.tables import at, make_df, collect_sorted_rows, write_table
from wattwarden.plans.billing import tariff
from wattwarden.plans.feed import meter_state
from wattwarden.plans.feed.scorecards import compute_grid_metrics
from wattwarden.sources.tables import METERS, READINGS, REGISTER_READS
from wattwarden.streaming import feed, meters


def readings(*loads):
    defaults = {"ts": at(), "received_at": at(), "status": "Theft"}
    return [
        dict(defaults, reading_id=n, meter_id=meter, current_load=load)
        for n, (meter, load) in enumerate(loads)
    ]


def test_large_loads_accumulate_exact_units_in_every_query(spark, tmp_path):
    write_table(tmp_path, READINGS, readings(("a", "1e12"), ("b", "3.6e15")))
    write_table(tmp_path, METERS, [])
    expected = [
        (Decimal("1944444494.4444"), 68055557305),
        (Decimal("7000000000050"), 245000000001750),
    ]
    for query in (
        meter_state.running_units,
        meters.stream_meter_units,
        feed.live_feed_fanout,
    ):
        assert (
            collect_sorted_rows(query(spark, str(tmp_path)), "units", "bill_est")
            == expected
        )
    merged_df = meter_state.meter_state_upsert(spark, str(tmp_path))
    assert collect_sorted_rows(merged_df, "units", "bill_est") == [
        (float(units), bill) for units, bill in expected
    ]


def test_overflowing_amounts_are_flagged(spark, tmp_path, caplog):
    reading_rows = readings(
        ("load", "1e300"),
        ("load", "3600"),
        ("stored", "3600"),
        ("sum", "3.6e18"),
        ("sum", "3.6e18"),
    )
    stored_meters = [{"meter_id": "stored", "units": 1e30}]
    input_paths = write_table(tmp_path, METERS, stored_meters), write_table(
        tmp_path, READINGS, reading_rows
    )

    running_df = meter_state.compute_running_units(
        READINGS.load(spark, str(tmp_path)), METERS.load(spark, str(tmp_path))
    )
    assert collect_sorted_rows(
        running_df, "reading_id", "delta_units", "units", "problem"
    ) == [
        (0, None, None, "load_too_large"),
        (1, 7, None, "load_too_large"),
        (2, 7, None, "units_too_large"),
        (3, 7 * 10**15, 7 * 10**15 + 50, None),
        (4, 7 * 10**15, None, "units_too_large"),
    ]

    output = meter_state.run_state_upsert(spark, *input_paths, str(tmp_path / "merged"))
    assert collect_sorted_rows(output.read(meter_state.METER_STATE), "units") == [
        (57,),
        (14 * 10**15 + 50,),
        (1e30,),
    ]
    assert collect_sorted_rows(
        output.read(meter_state.OVERSIZED_AMOUNTS), "meter_id", "reading_id", "reason"
    ) == [
        ("load", 0, "load_too_large"),
        ("stored", None, "units_too_large"),
        ("sum", None, "units_too_large"),
    ]

    streamed_df = meters.stream_meter_units(spark, str(tmp_path))
    assert collect_sorted_rows(streamed_df, "meter_id", "units") == [
        ("load", 57),
        ("stored", 57),
        ("sum", None),
    ]
    assert all(
        f"1 rows have the problem {kind}_too_large" in caplog.text
        for kind in ("load", "units")
    )
    assert collect_sorted_rows(
        compute_grid_metrics(make_df(spark, READINGS, reading_rows)),
        "grid_loss",
        "problem",
    ) == [(None, "amount_too_large")]


def test_overflowing_bills_are_rejected_and_reads_quarantined(spark, tmp_path):
    reads = [
        dict(meter_id="m", ts=at(days=day), register_kwh=kwh)
        for day, kwh in enumerate([0, 150, 1e15, 1e30, 0])
    ]
    output = tariff.run_billing(
        spark, write_table(tmp_path, REGISTER_READS, reads), str(tmp_path / "out")
    )
    bills = [
        row[1:]
        for row in collect_sorted_rows(
            output.read(tariff.BILLS), "period_end", "rejected", "units", "total_bill"
        )
    ]
    assert bills == [(False, 150, 8925), *[(True, None, None)] * 3]
    assert collect_sorted_rows(
        output.read(tariff.REJECTED_READS), "register_kwh", "reason"
    ) == [
        (0, "register_fell"),
        (1e15, "amount_too_large"),
        (1e30, "amount_too_large"),
    ]


def test_large_register_values_are_billed_unless_bill_overflows(spark):
    register_values = [
        ("a", 1e18 - 128),
        ("a", 1e18),
        ("a", 1e18),
        ("a", 1e18 + 1024),
        ("b", 1e300),
        ("b", 1e300),
    ]
    register_values += [("c", -1.7e308), ("c", 1.7e308)]
    reads = [
        dict(meter_id=meter, ts=at(days=day), register_kwh=kwh)
        for day, (meter, kwh) in enumerate(register_values)
    ]
    bills = collect_sorted_rows(
        tariff.bills(make_df(spark, REGISTER_READS, reads)),
        "period_end",
        "units",
        "total_bill",
    )
    assert [row[1:] for row in bills] == [
        (128, 7638),
        (0, 150),
        (1024, 60054),
        (0, 150),
        (None, None),
    ]
