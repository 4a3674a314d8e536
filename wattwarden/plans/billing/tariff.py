"""Tariff billing for the periods between consecutive register reads, and revenue aggregates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.energy import (
    AMOUNT_TOO_LARGE,
    MONEY_TOTAL_TYPE,
    STANDARD_TARIFF,
    Tariff,
    flat_estimate,
    register_delta,
)
from wattwarden.functions.numbers import finite_or_null, fill_null
from wattwarden.functions.times import utc_month
from wattwarden.operators.ordered import oldest_first, with_window_measures, previous
from wattwarden.plans.registry import with_meter_city
from wattwarden.session import create_scratch_folder
from wattwarden.sources.outputs import Output, Table
from wattwarden.sources.tables import METERS, REGISTER_READS

BILLS = Table("bills")
REJECTED_READS = Table("set_aside_reads")


def build_billing_periods(reads: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive valid reads of a meter.

    Reads with the same meter and timestamp are deduplicated to the highest value. A period whose register
    delta is negative or too large to bill is marked ``rejected`` and has null ``units``. Its closing read
    still starts the next period, as it would after a meter replacement.
    """
    valid_reads = reads.where(_reject_reason().isNull())
    deduped = valid_reads.groupBy("meter_id", "ts").agg(
        F.max("register_kwh").alias("kwh")
    )
    paired = with_window_measures(
        deduped,
        ["meter_id"],
        [oldest_first("ts")],
        {"before": previous(F.struct("ts", "kwh"))},
        sample_of=valid_reads,
    )
    units = register_delta(F.col("before.kwh"), F.col("kwh"))
    return paired.where(F.col("before").isNotNull()).select(
        "meter_id",
        F.col("before.ts").alias("period_start"),
        F.col("ts").alias("period_end"),
        F.col("before.kwh").alias("previous_reading"),
        F.col("kwh").alias("current_reading"),
        units.isNull().alias("rejected"),
        units.alias("units"),
    )


def bills(reads: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compute charges per billing period. Periods whose total overflows are also rejected, with null amounts."""
    charges = tariff.charges(F.col("units"))
    has_total = F.col("total_bill").isNotNull()
    amounts = {name: F.when(has_total, F.col(name)) for name in ("units", *charges)}
    return (
        build_billing_periods(reads)
        .withColumns(charges)
        .withColumns({**amounts, "rejected": ~has_total})
    )


def set_aside_reads(reads: DataFrame, billed_periods: DataFrame) -> DataFrame:
    """Return the unbillable reads that need manual review, each with a rejection ``reason``."""
    invalid_reads = reads.withColumn("reason", _reject_reason()).where(
        F.col("reason").isNotNull()
    )
    register_decreased = F.col("current_reading") < F.col("previous_reading")
    unbilled_reads = billed_periods.where("rejected").select(
        "meter_id",
        F.col("period_end").alias("ts"),
        F.col("current_reading").alias("register_kwh"),
        F.when(register_decreased, "register_fell")
        .otherwise(AMOUNT_TOO_LARGE)
        .alias("reason"),
        "previous_reading",
    )
    return invalid_reads.unionByName(unbilled_reads, allowMissingColumns=True)


def compute_revenue_by_city(billed_periods: DataFrame, meters: DataFrame) -> DataFrame:
    """Aggregate bills, billed meters, units, tax and revenue by city and period-end month."""
    amount_cols = {
        "units": "units",
        "tax_amount": "tax_amount",
        "revenue": "total_bill",
    }
    per_meter = billed_periods.groupBy(
        "meter_id", utc_month("period_end").alias("month_start")
    ).agg(
        F.count_if(~F.col("rejected")).alias("bills"),
        F.count_if("rejected").alias("rejected_periods"),
        *(F.sum(source_col).alias(name) for name, source_col in amount_cols.items()),
    )
    return (
        with_meter_city(per_meter, meters)
        .groupBy("city", "month_start")
        .agg(
            F.sum("bills").alias("bills"),
            F.sum("rejected_periods").alias("rejected_periods"),
            F.count_if(F.col("bills") > 0).alias("billed_meters"),
            *(
                fill_null(F.sum(name), 0).cast(MONEY_TOTAL_TYPE).alias(name)
                for name in amount_cols
            ),
        )
    )


def compute_flat_rate_shortfall(billed_periods: DataFrame) -> DataFrame:
    """Compare each meter's tariff bills with the portal's flat-rate estimates for the same units."""
    return (
        billed_periods.where(~F.col("rejected"))
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("periods"),
            F.sum("units").alias("units"),
            F.sum("total_bill").alias("tariff_total"),
            F.sum(flat_estimate(F.col("units"))).alias("flat_total"),
        )
        .withColumn(
            "shortfall",
            (F.col("tariff_total") - F.col("flat_total")).cast(MONEY_TOTAL_TYPE),
        )
    )


def run_billing(
    spark: SparkSession,
    reads_path: str,
    output_path: str,
    *,
    rate: Decimal = STANDARD_TARIFF.rate,
    tax_percent: Decimal = STANDARD_TARIFF.tax_percent,
    fixed_charge: Decimal = STANDARD_TARIFF.fixed_charge,
) -> Output:
    """Bill every period between register reads and write rejected reads to a separate table.

    A rerun overwrites the bills. Appending would double-bill when a late-arriving read splits a period.
    """
    reads = REGISTER_READS.read(spark, reads_path)
    output = Output(spark, output_path)
    with output.commit() as commit:
        billed_periods = commit.replace(
            BILLS, bills(reads, Tariff(rate, tax_percent, fixed_charge))
        )
        commit.replace(REJECTED_READS, set_aside_reads(reads, billed_periods))
    return output


def _reject_reason() -> Column:
    return (
        F.when(F.isnull("meter_id"), "no_meter")
        .when(F.isnull("ts"), "no_time")
        .when(finite_or_null("register_kwh").isNull(), "no_value")
    )


@query
def tariff_billing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard-tariff bill for every period between consecutive register reads."""
    return run_billing(
        spark, REGISTER_READS.path_in(data_dir), create_scratch_folder(spark, "bills")
    ).read(BILLS)


@query
def register_read_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return register reads rejected for missing fields or a negative or excessive register delta."""
    reads = REGISTER_READS.load(spark, data_dir)
    return set_aside_reads(reads, bills(reads))


@query
def city_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy sold, tax and revenue by city and month."""
    return compute_revenue_by_city(
        bills(REGISTER_READS.load(spark, data_dir)), METERS.load(spark, data_dir)
    )


@query
def bill_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortfall of the portal's flat-rate estimate against each meter's tariff bills."""
    return compute_flat_rate_shortfall(bills(REGISTER_READS.load(spark, data_dir)))
