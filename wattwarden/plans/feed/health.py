"""Feed health checks: data quality, silent meters and active meter counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.numbers import fill_null
from wattwarden.functions.rules import PENDING, STATUSES, THEFT
from wattwarden.functions.times import MICROS_PER_HOUR, micros_between, utc_date
from wattwarden.operators.duplicates import count_duplicates
from wattwarden.plans.feed.readings import attributable, has_position, load_kw
from wattwarden.session import materialize
from wattwarden.sources.tables import FAULTS, METERS, READINGS

LATE_AFTER_HOURS = 1
SILENT_AFTER_HOURS = 168

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14


def audit(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Count delivered rows, distinct readings and each data quality issue per received date."""
    quality_flags = {
        "no_time": F.isnull("ts"),
        "bad_load": load_kw().isNull(),
        "unknown_status": ~fill_null(F.col("status").isin(*STATUSES), False),
        "no_position": ~has_position(),
        "late_readings": micros_between("ts", "received_at")
        > LATE_AFTER_HOURS * MICROS_PER_HOUR,
    }
    flagged = readings.withColumns(
        {"received_date": utc_date("received_at"), **quality_flags}
    )
    deduped = count_duplicates(
        flagged.select("reading_id", "meter_id", "received_date", *quality_flags),
        "reading_id",
    )
    # Pre-aggregate to one row per meter and day so high-volume meters don't skew the registry join.
    per_meter = deduped.groupBy("meter_id", "received_date").agg(
        F.sum("count").alias("delivered_rows"),
        F.count("*").alias("readings"),
        *(F.count_if(name).alias(name) for name in quality_flags),
    )
    missing_meter_id = F.isnull("meter_id")
    count_columns = (
        "delivered_rows",
        "readings",
        "no_meter",
        "unregistered",
        *quality_flags,
    )
    return (
        per_meter.join(
            meters.select("meter_id", F.lit(True).alias("registered")),
            "meter_id",
            "left",
        )
        .withColumns(
            {
                "no_meter": F.when(missing_meter_id, F.col("readings")).otherwise(0),
                "unregistered": F.when(
                    ~missing_meter_id & F.isnull("registered"), F.col("readings")
                ).otherwise(0),
            }
        )
        .groupBy("received_date")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def find_silent_meters(
    meters: DataFrame,
    readings: DataFrame,
    faults: DataFrame,
    threshold_hours: int = SILENT_AFTER_HOURS,
) -> DataFrame:
    """Return registered meters that never reported or have been silent for more than ``threshold_hours``.

    Silence is measured up to the latest ``received_at`` in the feed.
    """
    last_seen = materialize(
        readings.groupBy("meter_id").agg(F.max("received_at").alias("last_heard_at"))
    )
    pending = (
        faults.where(F.col("status") == PENDING)
        .select("meter_id", F.lit(True).alias("reported"))
        .distinct()
    )
    silence_micros = micros_between(
        "last_heard_at", last_seen.agg(F.max("last_heard_at")).scalar()
    )
    return (
        meters.join(last_seen, "meter_id", "left")
        .withColumn("silence", silence_micros)
        .where(
            F.isnull("last_heard_at")
            | (F.col("silence") > threshold_hours * MICROS_PER_HOUR)
        )
        .join(pending, "meter_id", "left")
        .select(
            "meter_id",
            "city",
            "last_heard_at",
            F.floor(F.col("silence") / MICROS_PER_HOUR).alias("silent_hours"),
            fill_null("reported", False).alias("has_pending"),
        )
    )


def estimate_active_meters(readings: DataFrame) -> DataFrame:
    """Estimate daily distinct meter counts: active, reporting theft, and active in the trailing seven days.

    The weekly count unions the daily HyperLogLog sketches, so readings are scanned once and never shuffled.
    """
    meter_hash = F.xxhash64("meter_id")
    sketches = (
        attributable(readings)
        .groupBy(utc_date("ts").alias("day"))
        .agg(
            F.hll_sketch_agg(meter_hash, SKETCH_BITS).alias("active"),
            F.hll_sketch_agg(
                F.when(F.col("status") == THEFT, meter_hash), SKETCH_BITS
            ).alias("theft"),
        )
    )
    is_same_day = F.col("day") == F.col("reading_date")
    return (
        sketches.withColumn(
            "reading_date",
            F.explode(F.array(*(F.date_add("day", offset) for offset in range(7)))),
        )
        .groupBy("reading_date")
        .agg(
            F.max(F.when(is_same_day, F.hll_sketch_estimate("active"))).alias(
                "active_meters"
            ),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("theft"))).alias(
                "theft_meters"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("active")).alias("week_meters"),
        )
        .where(F.col("active_meters").isNotNull())
    )


@query
def feed_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of late readings and those that dashboards would silently default, drop or double-count."""
    return audit(READINGS.load(spark, data_dir), METERS.load(spark, data_dir))


@query
def silent_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meters that have not reported for over a week, flagging those with a pending fault report."""
    return find_silent_meters(
        *(table.load(spark, data_dir) for table in (METERS, READINGS, FAULTS))
    )


@query
def approx_active_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of daily active, daily theft-reporting and trailing-week active meters."""
    return estimate_active_meters(READINGS.load(spark, data_dir))
