"""Per-city ranking of meters for theft inspection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.display import UNKNOWN
from wattwarden.functions.numbers import fill_null
from wattwarden.functions.rules import HIGH_RISK, THEFT
from wattwarden.plans.feed.readings import deduplicate_readings
from wattwarden.sources.tables import ALERTS, METERS, READINGS, STATEMENTS

VISITS_PER_CITY = 10


def build_worklist(
    meters: DataFrame,
    statements: DataFrame,
    alerts: DataFrame,
    readings: DataFrame,
    top_n: int = VISITS_PER_CITY,
) -> DataFrame:
    """Return the ``top_n`` registered meters per city by theft indicators.

    Meters are ranked by their number of high-risk statements, then theft alerts, then theft readings.
    """
    is_theft = F.col("status") == THEFT
    indicators = {
        "high_risk_statements": statements.where(F.col("theft_risk") == HIGH_RISK),
        "theft_alerts": alerts.where(is_theft),
        "theft_readings": deduplicate_readings(readings.where(is_theft), "meter_id"),
    }
    tagged_dfs = (
        df.select("meter_id", F.lit(name).alias("sign"))
        for name, df in indicators.items()
    )
    counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("meter_id")
        .agg(*(F.count_if(F.col("sign") == name).alias(name) for name in indicators))
    )
    # Spark also applies the window group limit before the shuffle, so even a large city shuffles few rows.
    rank_window = Window.partitionBy("city").orderBy(
        *map(F.desc, indicators), "meter_id"
    )
    return (
        counts.join(
            meters.select("meter_id", fill_null("city", UNKNOWN).alias("city")),
            "meter_id",
        )
        .select(
            "city",
            F.row_number().over(rank_window).alias("rank_no"),
            "meter_id",
            *indicators,
        )
        .where(F.col("rank_no") <= top_n)
    )


@query
def inspection_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest-priority meters per city for theft inspection."""
    return build_worklist(
        *(
            table.load(spark, data_dir)
            for table in (METERS, STATEMENTS, ALERTS, READINGS)
        )
    )
