"""Grid operator KPIs: status breakdown, grid efficiency and theft loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.display import UNKNOWN, counter_text
from wattwarden.functions.energy import AMOUNT_TOO_LARGE
from wattwarden.functions.numbers import fill_null, percent
from wattwarden.functions.rules import FAULT, STATUSES, THEFT
from wattwarden.functions.times import utc_month
from wattwarden.operators.ordered import rank_small_table
from wattwarden.operators.zones import with_zone
from wattwarden.plans.feed.readings import deduplicate_readings, load_kw
from wattwarden.sources.tables import ALERTS, GRID_METRICS, READINGS, ZONES

# The loss estimate assumes that a meter flagged for theft actually draws this load all month.
TYPICAL_LOAD_KW = 5
HOURS_PER_MONTH = 720
DEFAULT_LAST_MONTH_EFFICIENCY = 62


def status_counts() -> list[Column]:
    """Return aggregates for ``total_readings`` and per-status counts; unrecognised statuses count only in the total."""
    per_status = (
        F.count_if(F.col("status") == status).alias(f"{status.lower()}_count")
        for status in STATUSES
    )
    return [F.count("*").alias("total_readings"), *per_status]


def compute_grid_metrics(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute status counts, ``efficiency_pct`` and the signed ``grid_loss`` in kWh, grouped by ``keys``.

    A loss that overflows a 64-bit integer is null and is flagged in ``problem``.
    """
    return with_grid_figures(
        aggregate_grid_totals(
            deduplicate_readings(readings, *keys, *grid_input_columns()), *keys
        )
    ).drop("unmetered_kw")


def grid_input_columns() -> list[Column]:
    """Return the input columns for `aggregate_grid_totals`.

    Only theft readings need their load, so it is set to null for the rest to reduce shuffle size.
    """
    return [
        F.col("status"),
        F.when(F.col("status") == THEFT, F.col("current_load")).alias("current_load"),
    ]


def aggregate_grid_totals(deduped: DataFrame, *keys: str) -> DataFrame:
    """Aggregate deduplicated readings into status counts and ``unmetered_kw``, which are additive across batches."""
    unmetered_kw = F.sum(
        F.when(F.col("status") == THEFT, TYPICAL_LOAD_KW - load_kw(default=0.0))
    )
    return deduped.groupBy(*keys).agg(
        *status_counts(), fill_null(unmetered_kw, 0.0).alias("unmetered_kw")
    )


def with_grid_figures(sums: DataFrame) -> DataFrame:
    """Add ``efficiency_pct``, ``grid_loss`` and ``problem`` to the output of `aggregate_grid_totals`."""
    loss = F.round(F.col("unmetered_kw") * HOURS_PER_MONTH).try_cast("bigint")
    overflow_reason = F.when(loss.isNull(), AMOUNT_TOO_LARGE)
    return sums.select(
        "*",
        _efficiency_pct(),
        loss.alias("grid_loss"),
        overflow_reason.alias("problem"),
    )


def with_city(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``city`` whose bounding box contains each reading, or ``Unknown`` if none does."""
    return (
        with_zone(readings, zones)
        .withColumn("city", fill_null("zone.city", UNKNOWN))
        .drop("zone")
    )


def scorecard(readings: DataFrame, alerts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build the analytics page's single-row summary: grid metrics, active theft cases and manual metrics."""
    kpis = with_manual_metrics(compute_grid_metrics(readings), metrics)
    return kpis.select(
        *kpis.columns[:-2],
        count_theft_alerts(alerts).alias("active_cases"),
        *kpis.columns[-2:],
    )


def count_theft_alerts(alerts: DataFrame) -> Column:
    """Return the theft alert count as a scalar subquery."""
    return alerts.where(F.col("status") == THEFT).agg(F.count("*")).scalar()


def with_manual_metrics(kpis: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add the ``loss_detected`` flag and the manually entered values for revenue and last month's efficiency."""
    return kpis.withColumns(
        {
            "loss_detected": F.col("grid_loss") > 0,
            "total_revenue": _manual_metric(
                metrics, "current_metrics", "total_revenue", 0.0
            ),
            "last_month_eff": _manual_efficiency(metrics),
        }
    )


def build_dashboard_counters(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build the counts and display text for the dashboard's three cards, plus its unread badge."""
    per_meter = deduplicate_readings(readings, "meter_id").groupBy("meter_id").count()
    totals = F.struct(
        fill_null(F.sum("count"), 0).alias("active_grids"),
        F.count("meter_id").alias("distinct_meters"),
    )
    counters = alerts.agg(
        per_meter.agg(F.array(totals)).scalar().alias("feed"),
        F.count_if(F.col("status") == THEFT).alias("theft_alerts"),
        F.count_if(F.col("status") == FAULT).alias("fault_alerts"),
        F.count_if(~F.col("is_read")).alias("unread_alerts"),
    )
    counters = counters.select(F.inline_outer("feed"), *counters.columns[1:])
    text_columns = {
        f"{name}_text": counter_text(name)
        for name in ("active_grids", "theft_alerts", "fault_alerts")
    }
    return counters.withColumns(
        {"has_unread": F.col("unread_alerts") > 0, **text_columns}
    )


def rank_cities(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute grid metrics per city, with ``loss_rank`` 1 for the highest loss."""
    city_metrics = compute_grid_metrics(with_city(readings, zones), "city")
    return rank_small_table(
        city_metrics, [-F.col("grid_loss"), F.col("city")], "loss_rank"
    )


def compute_monthly_efficiency(readings: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute month-over-month efficiency, comparing the first month with the manually entered baseline."""
    deduped = deduplicate_readings(
        readings.where(F.col("ts").isNotNull()),
        utc_month("ts").alias("month_start"),
        "status",
    )
    monthly_counts = deduped.groupBy("month_start").agg(*status_counts())
    # The collected array is bounded by the number of months, regardless of data volume.
    collected_months = monthly_counts.agg(
        F.sort_array(
            F.collect_list(F.struct("month_start", "total_readings", _efficiency_pct()))
        ).alias("months")
    )
    previous_efficiency = F.get("months", F.col("pos") - 1).efficiency_pct
    return (
        collected_months.select("months", F.posexplode("months"))
        .select(
            "col.*",
            F.coalesce(previous_efficiency, _manual_efficiency(metrics)).alias(
                "previous_pct"
            ),
        )
        .withColumn("change_points", F.col("efficiency_pct") - F.col("previous_pct"))
    )


def _efficiency_pct() -> Column:
    normal_pct = percent(F.col("normal_count"), F.col("total_readings"))
    return F.round(fill_null(normal_pct, 0.0)).cast("int").alias("efficiency_pct")


def _manual_metric(
    metrics: DataFrame, doc_id: str, field: str, default: float
) -> Column:
    return fill_null(
        metrics.where(F.col("doc_id") == doc_id).select(field).scalar(), default
    )


def _manual_efficiency(metrics: DataFrame) -> Column:
    return _manual_metric(
        metrics, "overall_metrics", "last_month_eff", DEFAULT_LAST_MONTH_EFFICIENCY
    )


@query
def system_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid-wide status breakdown, efficiency, estimated loss, theft cases and revenue."""
    return scorecard(
        *(table.load(spark, data_dir) for table in (READINGS, ALERTS, GRID_METRICS))
    ).drop("problem")


@query
def dashboard_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's reading, theft and fault counters and its unread badge."""
    return build_dashboard_counters(
        READINGS.load(spark, data_dir), ALERTS.load(spark, data_dir)
    )


@query
def city_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return efficiency and estimated loss by city to show where energy is lost."""
    return rank_cities(
        READINGS.load(spark, data_dir), ZONES.load(spark, data_dir)
    ).drop("problem")


@query
def monthly_efficiency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly grid efficiency and its month-over-month change."""
    return compute_monthly_efficiency(
        READINGS.load(spark, data_dir), GRID_METRICS.load(spark, data_dir)
    )
