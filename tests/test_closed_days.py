"""Test finalizing daily aggregates: parity with a Python reference, crash recovery, state size and batch cost."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.tables import at, make_df, collect_sorted_rows, write_table
from tests.work import measured
from wattwarden.sources import files
from wattwarden.sources.outputs import Output
from wattwarden.sources.tables import READINGS
from wattwarden.streaming import days, feed
from wattwarden.streaming.runner import TriggerConfig
from wattwarden.streaming.seen_ids import period_block_id


def reading(reading_id, hour, lag_hours=0):
    """Build a 7 kWh reading received at `hour`, `lag_hours` after its event time."""
    timestamps = {"ts": at(hours=hour - lag_hours), "received_at": at(hours=hour)}
    return {
        "reading_id": reading_id,
        "meter_id": f"m{reading_id % 3}",
        "current_load": "3600",
        **timestamps,
    }


def reference_close_days(batches):
    """Return the expected published rows, late reading IDs with reasons, and reading IDs per meter and open day."""
    published, late_rows, open_days, first_open_day = (
        [],
        [],
        defaultdict(set),
        at(days=-99).date(),
    )
    for batch in batches:
        for row in batch:
            day = row["ts"].date()
            if (row["received_at"].date() - day).days >= 2:
                late_rows.append((row["reading_id"], "received_late"))
            elif day < first_open_day:
                late_rows.append((row["reading_id"], "behind_watermark"))
            else:
                open_days[row["meter_id"], day].add(row["reading_id"])
        first_open_day = max(
            first_open_day,
            *(row["received_at"].date() - timedelta(days=1) for row in batch),
        )
        for key in [key for key in open_days if key[1] < first_open_day]:
            count = len(open_days.pop(key))
            published.append((*key, count, 7.0 * count))
    return sorted(published), sorted(late_rows), open_days


def test_downstream_job_matches_reference_and_stores_one_bit_per_reading(
    spark, tmp_path
):
    rng = random.Random(5)
    writer = Output(spark, str(tmp_path / "live"))
    sent_rows = []
    batches = []
    for hour in (10, 20, 60, 100):
        reading_ids = range(len(sent_rows) - 4000, len(sent_rows) - 1000)
        sent_rows += (
            new_rows := [
                reading(reading_id, hour, rng.choice([0, 0, 0, 1, 30, 70]))
                for reading_id in reading_ids
            ]
        )
        batches.append(new_rows + rng.sample(sent_rows, 500))
        with writer.commit() as commit:
            commit.append(feed.STORED_READINGS, make_df(spark, READINGS, batches[-1]))
    published, late_rows, open_days = reference_close_days(batches)

    output = days.start_closed_days(
        spark,
        f"{writer.path}/readings",
        f"{tmp_path}/out",
        TriggerConfig(files_per_batch=1),
    ).wait()
    assert output.note("next commit of meter_readings for closed_days") == len(batches)
    assert published and collect_sorted_rows(output.read(days.CLOSED_DAYS)) == published
    assert (
        collect_sorted_rows(output.read(days.LATE_READINGS), "reading_id", "reason")
        == late_rows
    )
    assert collect_sorted_rows(
        output.read(days.OPEN_DAYS), "meter_id", "reading_date"
    ) == sorted(open_days)
    word_count, bit_count = (
        output.read(days.OPEN_DAY_IDS)
        .agg(F.count("*"), F.sum(F.bit_count("id_bits")))
        .first()
    )
    assert bit_count == sum(map(len, open_days.values())) > 20 * word_count


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
def test_closed_day_is_published_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, committed
):
    create_text = files.create_text

    def process_rows(*rows):
        return days.start_closed_days(
            spark, write_table(tmp_path, READINGS, list(rows)), f"{tmp_path}/out"
        ).wait()

    def simulate_crash(*args):
        if committed:
            create_text(*args)
        raise OSError("power cut")

    process_rows(reading(0, hour=1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(files, "create_text", simulate_crash)
        process_rows(reading(0, hour=1), reading(3, hour=2), reading(6, hour=48))
    output = process_rows(reading(6, hour=48))
    assert collect_sorted_rows(output.read(days.CLOSED_DAYS)) == [
        ("m0", at().date(), 2, 14.0)
    ]
    assert collect_sorted_rows(output.read(days.OPEN_DAYS)) == [
        ("m0", at(days=2).date(), 1, 7.0)
    ]


def test_batch_closing_no_days_reads_only_matching_id_blocks(
    spark, tmp_path, small_buckets
):
    input_path = write_table(tmp_path, READINGS, [reading(-3, hour=1)])
    output = days.start_closed_days(spark, input_path, f"{tmp_path}/out").wait()
    # Seed the state with 64 million reading IDs for that day, without ingesting the readings.
    id_block = period_block_id(F.unix_date(F.lit(at().date())), "id").alias("id_block")
    bitmap_df = spark.range(0, 64_000_000, 64).select(
        F.expr("id div 64 AS id_word"), id_block, F.expr("-1L AS id_bits")
    )
    with output.commit() as commit:
        commit.upsert(days.OPEN_DAY_IDS, bitmap_df)
    write_table(
        tmp_path, READINGS, [reading(63_999_999, hour=2), reading(64_000_002, hour=2)]
    )
    with measured(spark, tmp_path) as metrics:
        days.start_closed_days(spark, input_path, output.path).wait()
    assert collect_sorted_rows(output.read(days.OPEN_DAYS), "meter_id", "readings") == [
        ("m0", 2)
    ]
    assert metrics.rows_read < 50_000
