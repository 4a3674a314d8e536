"""Test jobs that expire deduplication state: counts, late rows, state size and batch cost."""

import random
import time
from datetime import timedelta

import pytest

from tests.tables import at, make_df, collect_sorted_rows, write_table
from tests.work import measured
from wattwarden.sources.outputs import Output
from wattwarden.sources.tables import READINGS
from wattwarden.streaming import feed, meters
from wattwarden.streaming.runner import TriggerConfig
from wattwarden.streaming.seen_ids import seen_ids_table
from wattwarden.streaming.stragglers import LATE_ROWS

SEEN_IDS_TABLE = seen_ids_table("meter_units_reading_ids")
TWO_DAY_RETENTION = TriggerConfig(forget_after="2 days", files_per_batch=1)


def reading(reading_id, **offset):
    return {
        "reading_id": reading_id,
        "meter_id": "m",
        "current_load": "1",
        "ts": at(**offset),
        "received_at": at(**offset),
    }


def test_downstream_job_counts_and_late_rows_match_reference(spark, tmp_path):
    rng = random.Random(3)
    writer = Output(spark, str(tmp_path / "live"))
    sent_rows, accepted, late_rows, watermark = [], {}, [], at(days=-9)
    for day in (0, 2, 4, 6, 8):
        new_rows = [
            reading(rng.getrandbits(63), days=day, hours=-rng.randrange(110))
            for _ in range(100)
        ]
        boundary_rows = [
            reading(rng.getrandbits(63), days=day - 4, microseconds=step)
            for step in (0, 1)
        ]
        sent_rows += (batch := [*new_rows, *boundary_rows, reading(day, days=day)])
        batch = batch + rng.sample(sent_rows, 60)
        accepted |= {
            row["reading_id"]: row["received_at"]
            for row in batch
            if row["received_at"] > watermark
        }
        late_rows += [
            (row["reading_id"],) for row in batch if row["received_at"] <= watermark
        ]
        watermark = at(days=day - 2)
        with writer.commit() as commit:
            commit.append(feed.STORED_READINGS, make_df(spark, READINGS, batch))

    with measured(spark, tmp_path) as metrics:
        output = meters.start_units(
            spark, f"{writer.path}/readings", str(tmp_path / "out"), TWO_DAY_RETENTION
        ).wait()
    assert not metrics.python_nodes
    assert collect_sorted_rows(output.read(meters.METER_UNITS), "readings") == [
        (len(accepted),)
    ]
    assert late_rows and collect_sorted_rows(
        output.read(LATE_ROWS), "reading_id"
    ) == sorted(late_rows)
    recent_count = sum(
        received_at > watermark - timedelta(days=2) for received_at in accepted.values()
    )
    assert output.read(SEEN_IDS_TABLE).count() <= recent_count < len(accepted) / 2


def test_batch_of_sparse_ids_reads_only_matching_hourly_blocks(
    spark, tmp_path, small_buckets
):
    output = Output(spark, str(tmp_path / "out"))
    current_hour = int(at().timestamp()) // 3600
    # Seed the state with 40 hours of random IDs, without ingesting the readings.
    bitmap_df = spark.range(200_000).selectExpr(
        "if(id = 0, 0, shiftright(xxhash64(id), 6)) AS id_word",
        "2L AS id_bits",
        f"{current_hour} - id % 40 AS id_block",
    )
    with output.commit() as commit:
        commit.upsert(SEEN_IDS_TABLE, bitmap_df)
    meters.start_units(
        spark,
        write_table(tmp_path, READINGS, [reading(2)]),
        output.path,
        TWO_DAY_RETENTION,
    ).wait()
    input_path = write_table(
        tmp_path,
        READINGS,
        [reading(1), reading(2), *(reading(7**power) for power in range(5, 20))],
    )
    with measured(spark, tmp_path) as metrics:
        meters.start_units(spark, input_path, output.path, TWO_DAY_RETENTION).wait()
    assert collect_sorted_rows(output.read(meters.METER_UNITS), "readings") == [(16,)]
    assert metrics.rows_read < 20_000


def test_restart_with_longer_retention_does_not_recount_expired_ids(spark, tmp_path):
    def process_rows(trigger, *rows):
        return meters.start_units(
            spark,
            write_table(tmp_path, READINGS, list(rows)),
            f"{tmp_path}/out",
            trigger,
        ).wait()

    process_rows(TWO_DAY_RETENTION, reading(1))
    process_rows(TWO_DAY_RETENTION, reading(2, days=5))
    output = process_rows(TriggerConfig(forget_after="30 days"), reading(1))
    assert collect_sorted_rows(output.read(meters.METER_UNITS), "readings") == [(2,)]
    assert collect_sorted_rows(output.read(LATE_ROWS), "reading_id") == [(1,)]
    with pytest.raises(ValueError, match="forget_after"):
        process_rows(TriggerConfig(), reading(1))


def test_ingest_stores_out_of_order_readings_or_routes_them_to_late_rows(
    spark, tmp_path, caplog
):
    for reading_id, day in enumerate((0, 9, 1, 2, 8)):
        input_path = write_table(tmp_path, READINGS, [reading(reading_id, days=day)])
        time.sleep(0.02)
    output = feed.start_dedup_ingest(
        spark, input_path, str(tmp_path / "out"), TWO_DAY_RETENTION
    ).wait()
    assert collect_sorted_rows(output.read(feed.STORED_READINGS), "reading_id") == [
        (0,),
        (1,),
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(output.read(LATE_ROWS), "reading_id") == [(3,)]
    assert caplog.text.count("ignored 1 rows that came too far out of order") == 1


def test_ingest_with_retention_excludes_late_retries_and_stays_in_jvm(spark, tmp_path):
    def make_retry(reading_id, original, **offset):
        return {**original, "reading_id": reading_id, "received_at": at(**offset)}

    first_reading = reading(1)
    future_reading = {**reading(2), "ts": at(days=900)}
    for rows in (
        [*[first_reading] * 30_000, future_reading],
        [make_retry(3, first_reading, days=1), reading(4, days=9)],
        [reading(5, days=10)],
        [make_retry(6, first_reading, days=10), make_retry(7, future_reading, days=10)],
    ):
        input_path = write_table(tmp_path, READINGS, rows)
        time.sleep(0.02)
    with measured(spark, tmp_path) as metrics:
        output = feed.start_dedup_ingest(
            spark, input_path, str(tmp_path / "out"), TWO_DAY_RETENTION
        ).wait()
    assert collect_sorted_rows(output.read(feed.STORED_READINGS), "reading_id") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(output.read(LATE_ROWS), "reading_id") == [(6,)]
    assert not metrics.python_nodes and metrics.rows_shuffled < 100
