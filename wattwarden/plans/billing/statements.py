"""Monthly statement history: cards, trend bars, arrears, and the refresh job based on register reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.display import or_dash
from wattwarden.functions.energy import flat_estimate
from wattwarden.functions.numbers import fill_null, nan_to_null
from wattwarden.functions.rules import HIGH_RISK
from wattwarden.functions.times import utc_month
from wattwarden.operators.ordered import with_list_position
from wattwarden.plans.billing.tariff import build_billing_periods
from wattwarden.plans.registry import with_meter_city
from wattwarden.session import create_scratch_folder
from wattwarden.sources.outputs import Output, Table
from wattwarden.sources.tables import METERS, REGISTER_READS, STATEMENTS

TREND_BARS = 3
FULL_BAR_UNITS = 500
MIN_BAR_HEIGHT = 0.1

MONTHLY_STATEMENTS = Table("statements", key=("meter_id", "month_start"))
REJECTED_STATEMENTS = Table("set_aside_statements")


def build_statement_cards(statements: DataFrame) -> DataFrame:
    """Return each meter's statements, numbered newest first, with payment and risk labels."""
    numeric_cols = ["units", "amount", "confidence"]
    return with_list_position(
        statements.fillna(0, numeric_cols), ["meter_id"], "ts", "usage_id"
    ).select(
        "usage_id",
        "meter_id",
        "list_position",
        or_dash(F.coalesce("period_label", "month_name")).alias("caption"),
        *numeric_cols,
        F.when(F.col("is_paid"), "Paid").otherwise("Unpaid").alias("paid_label"),
        F.when(_is_high_risk(), "HIGH RISK").otherwise("LOW RISK").alias("risk_label"),
    )


def build_trend_bars(statements: DataFrame, num_bars: int = TREND_BARS) -> DataFrame:
    """Return each meter's latest ``num_bars`` statements as chart bars, numbered oldest first."""
    meter_window = Window.partitionBy("meter_id")
    recency_rank = F.row_number().over(
        meter_window.orderBy(F.desc_nulls_last("ts"), F.desc("usage_id"))
    )
    # Spark also applies the rank limit before the shuffle, so meters with long histories don't cause skew.
    latest = statements.withColumn("age", recency_rank).where(F.col("age") <= num_bars)
    height = fill_null(nan_to_null("units"), 0.0) / FULL_BAR_UNITS
    return latest.select(
        "meter_id",
        (F.max("age").over(meter_window) - F.col("age") + 1).alias("bar_no"),
        "usage_id",
        or_dash("month_name").alias("month_name"),
        F.least(F.greatest(height, F.lit(MIN_BAR_HEIGHT)), F.lit(1.0)).alias(
            "bar_height"
        ),
        _is_high_risk().alias("high_risk"),
    )


def get_latest_monthly_statements(statements: DataFrame) -> DataFrame:
    """Return the latest statement per meter and month, excluding statements with a null timestamp."""
    statement_struct = F.struct(
        "ts", "usage_id", "units", "amount", "is_paid", "theft_risk"
    )
    return (
        statements.where(F.col("ts").isNotNull())
        .groupBy("meter_id", utc_month("ts").alias("month_start"))
        .agg(F.max(statement_struct).alias("issue"))
        .select("meter_id", "month_start", "issue.*")
    )


def compute_arrears(statements: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute each meter's unpaid total, the portion rated high theft risk, and the oldest unpaid month."""
    amount = fill_null("amount", 0)
    arrears = (
        get_latest_monthly_statements(statements)
        .where(~fill_null("is_paid", False))
        .groupBy("meter_id")
        .agg(
            F.count("*").alias("unpaid_months"),
            F.sum(amount).alias("unpaid_amount"),
            F.sum(F.when(_is_high_risk(), amount).otherwise(0)).alias(
                "high_risk_amount"
            ),
            F.min("month_start").alias("oldest_unpaid_month"),
        )
    )
    return with_meter_city(arrears, meters).select(
        "meter_id", "city", *arrears.columns[1:]
    )


def compute_monthly_usage(reads: DataFrame) -> DataFrame:
    """Compute units and flat-rate amount per meter and month, assigning each period to the month it ends in."""
    return (
        build_billing_periods(reads)
        .where(~F.col("rejected"))
        .groupBy("meter_id", utc_month("period_end").alias("month_start"))
        .agg(
            F.sum("units").cast("double").alias("units"),
            flat_estimate(F.sum("units")).alias("amount"),
        )
    )


def run_refresh(
    spark: SparkSession, reads_path: str, statements_path: str, output_path: str
) -> Output:
    """Upsert monthly usage from register reads into the statement table, preserving payment and risk fields.

    The table is initialized with the latest source statement per meter and month. ``outcome`` records
    whether a row was kept, updated or inserted relative to that initial load.
    """
    usage = compute_monthly_usage(REGISTER_READS.read(spark, reads_path))
    output = Output(spark, output_path)
    if not output.has(MONTHLY_STATEMENTS):
        _import_statements(STATEMENTS.read(spark, statements_path), output)
    current = output.read(MONTHLY_STATEMENTS)
    outcome = F.when(F.col("outcome").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    refreshed = usage.join(
        current.drop("units", "amount"), list(MONTHLY_STATEMENTS.key), "left"
    )
    with output.commit() as commit:
        commit.upsert(MONTHLY_STATEMENTS, refreshed.withColumn("outcome", outcome))
    return output


def _import_statements(statements: DataFrame, output: Output) -> None:
    latest = get_latest_monthly_statements(statements)
    reason = F.when(F.isnull("ts"), "undated").otherwise("superseded")
    rejected = statements.join(latest, "usage_id", "left_anti").withColumn(
        "reason", reason
    )
    with output.commit() as commit:
        commit.replace(
            MONTHLY_STATEMENTS,
            latest.drop("ts", "usage_id").withColumn("outcome", F.lit("kept")),
        )
        commit.replace(REJECTED_STATEMENTS, rejected)


def _is_high_risk() -> Column:
    return F.col("theft_risk").eqNullSafe(HIGH_RISK)


@query
def usage_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's statement history, newest first."""
    return build_statement_cards(STATEMENTS.load(spark, data_dir))


@query
def usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend bars for each meter's latest three statements, oldest to newest."""
    return build_trend_bars(STATEMENTS.load(spark, data_dir))


@query
def unpaid_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's unpaid total and the portion rated high theft risk."""
    return compute_arrears(
        STATEMENTS.load(spark, data_dir), METERS.load(spark, data_dir)
    )


@query
def usage_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement history after upserting monthly usage from register reads."""
    input_paths = (REGISTER_READS.path_in(data_dir), STATEMENTS.path_in(data_dir))
    return run_refresh(
        spark, *input_paths, create_scratch_folder(spark, "statements")
    ).read(MONTHLY_STATEMENTS)
