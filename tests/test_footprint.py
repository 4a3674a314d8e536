"""Test the write volume, shuffle volume and partition sizes of full-table jobs."""

import gzip

from tests.tables import largest_task_share, get_physical_plan, collect_sorted_rows
from tests.work import measured
from wattwarden.operators import duplicates
from wattwarden.plans.desk.logs import timeline
from wattwarden.plans.feed.maps import pins
from wattwarden.session import materialize
from wattwarden.sources import outputs
from wattwarden.sources.tables import LOGS, READINGS
from wattwarden.streaming import alerts, feed, screens


def read_compressed_csvs(directory):
    """Return the lines of each gzipped CSV file under `directory`, and the compressed-to-uncompressed size ratio."""
    compressed = [path.read_bytes() for path in directory.rglob("part-*.csv.gz")]
    decompressed = list(map(gzip.decompress, compressed))
    return [content.splitlines() for content in decompressed], sum(
        map(len, compressed)
    ) / sum(map(len, decompressed))


def test_pins_from_distinct_readings_avoid_shuffle(spark, awkward_dir):
    readings = READINGS.load(spark, awkward_dir)
    pins_df = pins(materialize(readings.distinct()), are_distinct=True)
    assert "Exchange" not in get_physical_plan(pins_df) and collect_sorted_rows(
        pins_df
    ) == collect_sorted_rows(pins(readings))


def test_timeline_limit_is_applied_before_shuffle(spark, awkward_dir):
    logs = LOGS.load(spark, awkward_dir)
    assert "row_number(), 2, Partial" in get_physical_plan(timeline(logs, 2))
    assert collect_sorted_rows(timeline(logs, 2)) == collect_sorted_rows(
        timeline(logs).where("list_position <= 2")
    )


def test_bulk_log_upsert_from_files_writes_each_row_once(
    spark, sample_dir, tmp_path, small_buckets
):
    logs = LOGS.load(spark, sample_dir)
    output = outputs.Output(spark, str(tmp_path / "out"))
    with measured(spark, tmp_path) as metrics, output.commit() as commit:
        commit.upsert(screens.LOG_ENTRIES, logs, from_files=True)
    assert (
        metrics.rows_written == logs.count() == output.read(screens.LOG_ENTRIES).count()
    )
    assert list(tmp_path.rglob("key_bucket=1/*.snappy.parquet"))
    with output.commit() as commit:
        commit.append(feed.READING_LOGS, logs)
    assert list(tmp_path.glob("out/logs/*/*.zstd.parquet"))


def test_bulk_alert_merge_avoids_staging_write(
    spark, sample_dir, tmp_path, small_buckets
):
    alerts_df = feed.build_alerts(READINGS.load(spark, sample_dir).distinct()).select(
        "*", alerts.alert_id_subject()
    )
    alerts_df = materialize(
        alerts_df.withColumn("is_read", alerts_df.alert_id.isNotNull())
    )
    output = outputs.Output(spark, str(tmp_path / "out"))
    with measured(spark, tmp_path) as metrics, output.commit() as commit:
        alerts.merge_alerts(
            commit, alerts_df, alerts_df.selectExpr("subject", "ts AS read_at").limit(0)
        )
    assert list(tmp_path.glob("out/live_alerts/*/key_bucket=1"))
    assert (
        output.read(alerts.LIVE_ALERTS).count() == alerts_df.count()
        and metrics.rows_written < 2.1 * alerts_df.count()
    )


def test_count_duplicates_bounds_partition_size_and_preaggregates_hot_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(duplicates, "ROWS_PER_TASK", 1000)
    df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 7, xxhash64(id div 2)) AS row_id"
    )
    counts_df = duplicates.count_duplicates(df, "row_id")
    with measured(spark, tmp_path) as metrics:
        actual = collect_sorted_rows(counts_df)
    assert actual == collect_sorted_rows(df.groupBy("row_id").count())
    assert (
        metrics.rows_shuffled < 20_010
        and largest_task_share(counts_df) * len(actual) < 1000
    )
