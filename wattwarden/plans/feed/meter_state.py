"""Cumulative meter state: units, bill estimate and latest known field values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.energy import (
    LOAD_TOO_LARGE,
    OPENING_UNITS,
    UNITS_TYPE,
    UNITS_TOO_LARGE,
    flat_estimate,
    opening_units,
    reading_units,
)
from wattwarden.functions.numbers import fill_null, nan_to_null
from wattwarden.operators.ordered import (
    oldest_first,
    with_window_measures,
    running_max,
    running_sum,
)
from wattwarden.plans.feed.readings import (
    attributable,
    deduplicate_readings,
    load_kw,
    get_meter_loads,
)
from wattwarden.session import create_scratch_folder
from wattwarden.sources.outputs import Commit, Output, Table
from wattwarden.sources.tables import METERS, READINGS

# When these fields are null in a reading, the meter keeps its existing values.
OPTIONAL_FIELDS = ("status", "lat", "lng")
_LATEST_FIELDS = ("current_load", *OPTIONAL_FIELDS)

METER_STATE = Table("meters", key=("meter_id",))
MERGED_READINGS = Table("merged_readings")
OVERSIZED_AMOUNTS = Table("oversized_amounts")


def compute_running_units(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each reading with its units delta, its meter's running total, the bill estimate and any ``problem``.

    An amount that overflows ``UNITS_TYPE`` is null, as is every total that includes it.
    """
    deltas = (
        get_meter_loads(readings)
        .withColumn("delta_units", reading_units(F.col("load_kw")))
        .drop("load_kw")
    )
    # Union in the stored units as each meter's first row (null timestamp) to avoid joining every reading.
    initial_offset = opening_units(F.col("units")).try_cast(UNITS_TYPE) - OPENING_UNITS
    delta = F.coalesce("delta_units", "head_start")
    is_reading = F.col("reading_id").isNotNull()
    running_totals = with_window_measures(
        deltas.unionByName(
            meters.select("meter_id", initial_offset.alias("head_start")),
            allowMissingColumns=True,
        ),
        ["meter_id"],
        [oldest_first("ts"), F.col("reading_id")],
        {
            "units": running_sum(fill_null(delta, 0)),
            "lacks_a_load": running_max(F.when(delta.isNull(), is_reading)),
        },
        sample_of=attributable(readings),
    )
    overflow_reason = F.when(F.col("lacks_a_load"), LOAD_TOO_LARGE).when(
        F.isnull("units"), UNITS_TOO_LARGE
    )
    return (
        running_totals.where(is_reading)
        .withColumn(
            "units",
            F.when(
                F.isnull("lacks_a_load"),
                (F.col("units") + OPENING_UNITS).try_cast(UNITS_TYPE),
            ),
        )
        .withColumns(
            {"bill_est": flat_estimate(F.col("units")), "problem": overflow_reason}
        )
        .drop("head_start", "lacks_a_load")
    )


def prepare_readings_for_merge(readings: DataFrame) -> DataFrame:
    """Convert attributable readings to the schema that `merge_readings` expects."""
    loads = readings.select(
        "reading_id", "meter_id", "ts", load_kw(default=0.0), *OPTIONAL_FIELDS
    )
    return loads.withColumns({name: nan_to_null(name) for name in ("lat", "lng")})


def build_initial_state(meters: DataFrame) -> DataFrame:
    """Replace NaN with null in the stored meters and add ``set_by``, each field's source timestamp and reading ID."""
    initial_version = F.struct("ts", F.lit(None).cast("bigint").alias("reading_id"))
    cleaned = meters.withColumns(
        {name: nan_to_null(name) for name, dtype in meters.dtypes if dtype == "double"}
    )
    return cleaned.withColumn(
        "set_by", F.struct(*(initial_version.alias(name) for name in _LATEST_FIELDS))
    )


def merge_readings(state: DataFrame, readings: DataFrame) -> DataFrame:
    """Return updated state rows for meters with readings; new meters start from the opening balance.

    Units are always summed. Other fields take the latest value by event time, then reading ID, so the result
    is independent of ordering and batching. A reading takes precedence over the stored row on a tie.
    """

    def get_latest_incoming(name: str) -> Column:
        versioned_value = F.struct(
            F.struct("ts", "reading_id").alias("at"), F.col(name).alias("value")
        )
        return F.max(F.when(F.col(name).isNotNull(), versioned_value)).alias(
            f"read_{name}"
        )

    def merge_field(name: str) -> Column:
        stored = F.struct(
            F.col(f"set_by.{name}").alias("at"), F.col(name).alias("value")
        )
        is_stored_valid = F.col(name).isNotNull() | F.lit(name not in OPTIONAL_FIELDS)
        return F.greatest(F.when(is_stored_valid, stored), f"read_{name}")

    added_units = fill_null(F.sum(reading_units(F.col("current_load"))), 0).alias(
        "added_units"
    )
    by_meter = readings.withColumnRenamed("load_kw", "current_load").groupBy("meter_id")
    units = opening_units(F.col("units")) + F.col("added_units")
    merged_columns = {
        "units": F.coalesce(
            units.cast("double"), F.col("units") + F.col("added_units")
        ),
        "bill_est": flat_estimate(units),
        **{name: merge_field(name).value for name in _LATEST_FIELDS},
        "ts": merge_field("current_load").at.ts,
        "set_by": F.struct(
            *(merge_field(name).at.alias(name) for name in _LATEST_FIELDS)
        ),
    }
    updates = by_meter.agg(added_units, *map(get_latest_incoming, _LATEST_FIELDS))
    return (
        updates.join(state, "meter_id", "left")
        .withColumns(merged_columns)
        .select(*state.columns)
    )


def upsert_meters(commit: Commit, readings: DataFrame) -> None:
    """Upsert readings into the meter table and quarantine loads and unit totals that overflow.

    ``readings`` must be the materialized output of `prepare_readings_for_merge`.
    """
    meters = commit.upsert(
        METER_STATE, merge_readings(commit.read_near(METER_STATE, readings), readings)
    )
    oversized_loads = readings.where(reading_units(F.col("load_kw")).isNull())
    oversized_totals = meters.where(F.col("units").try_cast(UNITS_TYPE).isNull())
    oversized = oversized_loads.select(
        "reading_id", "meter_id", "ts", "load_kw", F.lit(LOAD_TOO_LARGE)
    ).union(
        oversized_totals.select(
            F.lit(None), "meter_id", "ts", "units", F.lit(UNITS_TOO_LARGE)
        )
    )
    commit.set_aside(
        OVERSIZED_AMOUNTS,
        oversized.toDF("reading_id", "meter_id", "ts", "amount", "reason"),
    )


def run_state_upsert(
    spark: SparkSession, meters_path: str, readings_path: str, output_path: str
) -> Output:
    """Upsert a batch of readings into the meter table, which is initialised from the stored meters.

    The upsert is idempotent: readings are recorded in the same commit as the state they update, so duplicates
    in this or any later batch are not double-counted.
    """
    batch = attributable(READINGS.read(spark, readings_path))
    deduped = prepare_readings_for_merge(
        deduplicate_readings(batch, "meter_id", "ts", "current_load", *OPTIONAL_FIELDS)
    )
    output = Output(spark, output_path)
    output.start_with(METER_STATE, build_initial_state(METERS.read(spark, meters_path)))
    with output.commit() as commit:
        upsert_meters(
            commit, commit.append_unseen(MERGED_READINGS, deduped, "reading_id")
        )
    return output


@query
def running_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's cumulative units and bill estimate after every reading.

    An amount is null only if it or one of its components overflows; `compute_running_units` also gives the reason.
    """
    return compute_running_units(
        READINGS.load(spark, data_dir), METERS.load(spark, data_dir)
    ).drop("problem")


@query
def meter_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meter table after upserting the entire feed."""
    input_paths = (METERS.path_in(data_dir), READINGS.path_in(data_dir))
    return (
        run_state_upsert(spark, *input_paths, create_scratch_folder(spark, "meters"))
        .read(METER_STATE)
        .drop("set_by")
    )
