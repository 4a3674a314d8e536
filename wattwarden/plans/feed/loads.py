"""Per-meter load analysis: time-of-day profiles, daily energy, city-level anomalies and status episodes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.energy import energy_kwh
from wattwarden.functions.numbers import stable_mean, z_score
from wattwarden.functions.rules import FAULT, THEFT, load_band
from wattwarden.functions.times import utc_date
from wattwarden.operators.ordered import (
    lead_value,
    oldest_first,
    with_window_measures,
    running_count,
)
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.plans.consumption.anomaly import Z_THRESHOLD
from wattwarden.plans.feed.readings import (
    attributable,
    deduplicate_readings,
    get_meter_loads,
)
from wattwarden.plans.registry import with_meter_city
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.exports import to_wide
from wattwarden.sources.outputs import Output, Table
from wattwarden.sources.tables import METERS, READINGS

FEED_EXPORT = Table("feed_export")


def compute_time_band_profile(readings: DataFrame) -> DataFrame:
    """Compute reading count, theft count, and mean and max load per meter and time-of-day band."""
    return (
        get_meter_loads(readings, "status")
        .groupBy("meter_id", load_band("ts").alias("band"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("status") == THEFT).alias("theft_readings"),
            F.avg("load_kw").alias("mean_load"),
            F.max("load_kw").alias("max_load"),
        )
    )


def compute_daily_energy(readings: DataFrame) -> DataFrame:
    """Compute reading count, energy and max load per meter and UTC date."""
    return aggregate_loads_by_day(get_meter_loads(readings))


def aggregate_loads_by_day(loads: DataFrame) -> DataFrame:
    """Aggregate already deduplicated loads per meter and UTC date; see `compute_daily_energy`."""
    return loads.groupBy("meter_id", utc_date("ts").alias("reading_date")).agg(
        F.count("*").alias("readings"),
        energy_kwh(F.sum("load_kw")).alias("kwh"),
        F.max("load_kw").alias("max_load"),
    )


def build_daily_matrix(daily: DataFrame, days: Sequence[date]) -> DataFrame:
    """Build a ``kwh`` array per meter with one entry per day, null where missing. ``days`` must be ascending."""
    calendar = F.lit(list(days)).cast("array<date>")
    kwh_by_date = F.map_from_entries(F.collect_list(F.struct("reading_date", "kwh")))
    padded_kwh = F.map_zip_with(
        F.map_from_arrays(calendar, calendar), "known", lambda day, _, kwh: kwh
    )
    return (
        daily.groupBy("meter_id")
        .agg(kwh_by_date.alias("known"))
        .select(
            "meter_id",
            F.array_min(calendar).alias("first_day"),
            F.array_max(calendar).alias("last_day"),
            F.sort_array(F.map_entries(padded_kwh)).value.alias("kwh"),
        )
        .withColumn("missing_days", F.size(F.filter("kwh", F.isnull)))
    )


def score_meters_by_city(
    readings: DataFrame, meters: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Compute the z-score of each meter's mean load within its city and flag anomalies."""
    means = (
        get_meter_loads(readings)
        .groupBy("meter_id")
        .agg(stable_mean("load_kw").alias("mean_load"))
    )
    means = materialize(
        with_meter_city(means.where(F.col("mean_load").isNotNull()), meters)
    )
    city_stats = means.groupBy("city").agg(
        stable_mean("mean_load").alias("city_mean"),
        F.stddev_pop("mean_load").alias("city_deviation"),
    )
    z = z_score(F.col("mean_load"), F.col("city_mean"), F.col("city_deviation"))
    return salted_lookup_join(means, city_stats, "city", spread_by="meter_id").select(
        "meter_id",
        "city",
        "mean_load",
        z.alias("z_score"),
        (F.abs(z) > threshold).alias("is_anomaly"),
    )


def find_status_episodes(readings: DataFrame) -> DataFrame:
    """Return one row per episode: a meter's consecutive theft readings or consecutive fault readings.

    Uses gaps and islands: the running count of readings with any other status is constant within an episode,
    so it serves as the grouping key.
    """
    valid_readings = attributable(readings)
    gap_counts = {
        status: running_count(~F.col("status").eqNullSafe(status))
        for status in (THEFT, FAULT)
    }
    windowed = with_window_measures(
        deduplicate_readings(valid_readings, "meter_id", "ts", "status"),
        ["meter_id"],
        [oldest_first("ts"), F.col("reading_id")],
        {**gap_counts, "next_ts": lead_value(F.col("ts"))},
        sample_of=valid_readings,
    )
    episode_key = F.when(F.col("status") == THEFT, F.col(THEFT)).otherwise(F.col(FAULT))
    return (
        windowed.where(F.col("status").isin(THEFT, FAULT))
        .groupBy("meter_id", "status", episode_key.alias("run"))
        .agg(
            F.min(F.struct("ts", "reading_id")).reading_id.alias("first_reading_id"),
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("readings"),
            F.when(F.count("next_ts") == F.count("*"), F.max("next_ts")).alias(
                "next_reading_at"
            ),
        )
        .drop("run")
    )


def run_feed_export(
    spark: SparkSession, readings_path: str, output_path: str
) -> DataFrame:
    """Aggregate the feed by day and write an unlabelled CSV export for the consumption jobs."""
    daily = materialize(
        compute_daily_energy(READINGS.read(spark, readings_path)).select(
            "meter_id", "reading_date", "kwh"
        )
    )
    days = sorted(day for (day,) in daily.select("reading_date").distinct().collect())
    matrix = build_daily_matrix(daily, days)
    unlabelled = matrix.select(
        F.col("meter_id").alias("cons_no"),
        F.lit(None).cast("int").alias("label"),
        "kwh",
    )
    with Output(spark, output_path).commit() as commit:
        commit.replace_csv(FEED_EXPORT, to_wide(unlabelled, days))
    return matrix


@query
def load_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's load and theft count for the peak, night and day bands."""
    return compute_time_band_profile(READINGS.load(spark, data_dir))


@query
def daily_matrix_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed to the meter-by-day matrix that the consumption analyses expect."""
    return run_feed_export(
        spark, READINGS.path_in(data_dir), create_scratch_folder(spark, "matrix")
    )


@query
def feed_anomaly_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each meter's mean load relative to its city."""
    return score_meters_by_city(
        READINGS.load(spark, data_dir), METERS.load(spark, data_dir)
    )


@query
def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive theft or fault readings into episodes so each incident is counted once."""
    return find_status_episodes(READINGS.load(spark, data_dir))
