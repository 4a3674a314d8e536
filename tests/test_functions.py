"""Test column expressions against known inputs and outputs."""

import math
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from tests.tables import at
from wattwarden.functions import display, energy, numbers, rules, series, times


@pytest.fixture
def check(spark):
    def assert_cases(function, data_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {data_type}"
        ).coalesce(1)
        actual = [row[0] for row in input_df.select(function(F.col("value"))).collect()]
        assert actual == [expected for _, expected in cases]

    return assert_cases


def test_parse_number_accepts_only_finite_decimals(check):
    valid_cases = [
        ("4.5", 4.5),
        (" 4.5 ", 4.5),
        ("-0.35", -0.35),
        ("1.5e1", 15.0),
        ("+.5", 0.5),
        ("7.", 7.0),
        ("12", 12.0),
    ]
    invalid_inputs = [
        "3,75",
        "4 kW",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "4f",
        "0x1p3",
        "",
        ".",
        "- 1",
        "٣",
        None,
    ]
    check(
        numbers.parse_number,
        "string",
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_labels_round_half_to_even(check):
    theft = ["1", "1.0", "0.9", "1.49", "Theft"]
    normal = ["0", "0.5", "1.5", "2", "-1", "theft", "Theft ", "", None]
    check(
        rules.theft_label,
        "string",
        [(flag, 1) for flag in theft] + [(flag, 0) for flag in normal],
    )


def test_reading_units_round_half_to_even_in_exact_decimals(check):
    loads = [Decimal(step) / 100 for step in range(-300, 300, 3)] + [
        Decimal("0.5400000000000001")
    ]
    loads += [
        Decimal(base) + Decimal(tie)
        for base in (999_972, 36_000_000)
        for tie in ("0.18", "0.54", "0.540001")
    ]
    loads += [
        Decimal(text)
        for text in ("9.99e11", "1e12", "1000000000000.18", "-3.6e15", "5e18")
    ]
    cases = [
        (float(load), (load * 7 / 3600).quantize(Decimal("0.0001"), ROUND_HALF_EVEN))
        for load in loads
    ]
    assert (0.18, Decimal("0.0004")) in cases and (0.54, Decimal("0.0010")) in cases
    check(
        energy.reading_units, "double", [*cases, (None, 0), (6e18, None), (1e300, None)]
    )


def test_opening_units(check):
    cases = [
        (1.00005, Decimal("1.0000")),
        (1.00015, Decimal("1.0002")),
        (None, 50),
        (math.nan, 50),
        (math.inf, 50),
    ]
    check(
        energy.opening_units, "double", [*cases, (1e16, Decimal("1e16")), (1e300, None)]
    )


def test_flat_estimate_truncates_toward_zero(check):
    check(
        energy.flat_estimate,
        "decimal(20,4)",
        [(Decimal("0.9999"), 34), (Decimal("-0.9999"), -34)],
    )


def test_tariff_line_items(check):
    def make_charges_fn(tariff):
        return lambda reads: F.array(
            *tariff.charges(energy.register_delta(reads[0], reads[1])).values()
        )

    def parse_amounts(text):
        return [Decimal(amount) for amount in text.split()]

    standard_cases = [
        ([1200.0, 1350.0], parse_amounts("7500 1275 150 8925")),
        ([0.0, 0.01], parse_amounts("0.50 0.08 150 150.58")),
        ([0.0, 0.03], parse_amounts("1.50 0.26 150 151.76")),
        ([1.0, 1.025], parse_amounts("1.00 0.17 150 151.17")),
        ([5.0, 5.0], parse_amounts("0 0 150 150")),
        ([5.0, 4.99], [None] * 4),
    ]
    check(make_charges_fn(energy.STANDARD_TARIFF), "array<double>", standard_cases)
    custom_tariff = energy.Tariff(Decimal("12.345"), Decimal("7.5"), Decimal(0))
    check(
        make_charges_fn(custom_tariff),
        "array<double>",
        [([0.0, 1.0], parse_amounts("12.34 0.93 0 13.27"))],
    )


def test_timestamps_use_utc_regardless_of_session_time_zone(check):
    # 02:30 on this date falls in the session time zone's daylight saving gap.
    dst_gap_time = at(days=-52, hours=2, minutes=30)
    cases = [
        (at(), "1 May, 12:00 AM"),
        (at(microseconds=-1), "30 Apr, 11:59 PM"),
        (at(hours=12, minutes=7), "1 May, 12:07 PM"),
        (dst_gap_time, "10 Mar, 2:30 AM"),
        (None, "—"),
    ]
    check(display.short_time_text, "timestamp", cases)
    check(
        display.long_time_text,
        "timestamp",
        [(dst_gap_time, "10/3/2024 | 2:30 AM"), (None, "—")],
    )
    check(
        times.utc_month,
        "timestamp",
        [(at(), date(2024, 5, 1)), (at(microseconds=-1), date(2024, 4, 1))],
    )
    check(
        times.utc_date, "timestamp", [(at(days=-19844, seconds=-1), date(1969, 12, 31))]
    )


def test_load_band_bounds_are_inclusive(check):
    bands = ["night"] * 6 + ["day"] + ["peak"] * 4 + ["day"] * 7 + ["peak"] * 6
    check(
        rules.load_band,
        "timestamp",
        [(at(hours=hour, minutes=59), band) for hour, band in enumerate(bands)],
    )


def test_counters_are_zero_padded_without_truncation(check):
    check(display.counter_text, "bigint", [(0, "00"), (7, "07"), (1234, "1234")])


def test_format_decimal_rounds_exact_binary_value(check):
    cases = [
        (2.675, "2.67"),
        (0.125, "0.13"),
        (-0.125, "-0.13"),
        (1234.5, "1234.50"),
        (0.0, "0.00"),
    ]
    check(lambda value: display.format_decimal(value, 2), "double", cases)


def test_reported_fault_type_prioritizes_high_load(check):
    cases = [
        ("NO LOAD, HIGH LOAD", "HIGH_LOAD"),
        ("NO LOAD", "NO_LOAD"),
        ("no load", "POWER_FAULT"),
    ]
    check(rules.reported_fault_type, "string", [*cases, (None, "POWER_FAULT")])


def test_mean_of_equal_values_is_exact(check):
    check(
        series.array_mean,
        "array<double>",
        [([0.1] * 7, 0.1), ([1.0, 2.0], 1.5), ([], None)],
    )


def test_uniform_is_evenly_distributed_over_unit_interval(spark):
    histogram = (
        spark.range(100_000)
        .groupBy(F.floor(numbers.uniform(F.lit(1), "id") * 10))
        .count()
        .collect()
    )
    assert sorted(bucket for bucket, _ in histogram) == list(range(10))
    assert all(abs(count - 10_000) < 400 for _, count in histogram)
