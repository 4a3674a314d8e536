"""Change point detection for sustained drops in a consumer's consumption.

The anomaly scan compares consumers with each other, so it detects very large consumers. A meter bypass
instead lowers one consumer's series from a given day onward, which is only detectable against its own history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.numbers import fill_null, percent
from wattwarden.functions.series import (
    array_median,
    array_sum,
    evaluate_once,
    drop_missing,
)
from wattwarden.sources.exports import Export, load_export

# The smallest partial bypass reduces metered consumption by 20%.
MIN_DROP_PCT = 20
MIN_DAYS_EACH_SIDE = 14


def detect_sustained_drops(
    export: Export,
    min_drop_pct: float = MIN_DROP_PCT,
    min_days: int = MIN_DAYS_EACH_SIDE,
) -> DataFrame:
    """Return consumers whose consumption dropped by at least ``min_drop_pct`` and is still that far down.

    The change point comes from a least-squares fit of a single downward step to the non-null values, with
    at least ``min_days`` values on each side. A few of the highest and lowest values are clipped for the fit.
    The levels before and after are medians, so they are robust to spikes. The median of the latest
    ``min_days`` values must also show the drop, which excludes temporary dips such as holidays.
    No shuffle is required.
    """
    values = F.col("values")
    series = export.series().select("*", evaluate_once(values=drop_missing("kwh")))
    sorted_kwh = F.sort_array(values)
    n_clip = (min_days - 1) // 2
    bounds = evaluate_once(
        least=F.get(sorted_kwh, n_clip),
        greatest=F.get(sorted_kwh, F.size(values) - 1 - n_clip),
    )

    def clip(value: Column) -> Column:
        return F.when(
            value.isNotNull(), F.least(F.greatest(value, "least"), "greatest")
        )

    change_points = (
        series.select("*", bounds)
        .select("*", evaluate_once(clipped=F.transform("kwh", clip)))
        .select(
            "*",
            evaluate_once(
                all_days=F.size(values), all_kwh=array_sum(drop_missing("clipped"))
            ),
        )
        .select("*", evaluate_once(step=_find_change_point(min_days)))
    )
    days_after = F.col("all_days") - F.col("step.days")
    levels = evaluate_once(
        level_before=array_median(F.slice(values, 1, F.col("step.days"))),
        level_after=array_median(F.slice(values, F.col("step.days") + 1, days_after)),
        latest_level=array_median(F.slice(values, -min_days, min_days)),
    )
    before, after, latest = map(F.col, ("level_before", "level_after", "latest_level"))
    return (
        change_points.select("*", levels)
        .where(
            (before > 0)
            & (percent(before - F.greatest(after, latest), before) >= min_drop_pct)
        )
        .select(
            "cons_no",
            "label",
            export.day_at("step.index").alias("drop_date"),
            *(before, after, latest),
            percent(before - after, before).alias("drop_pct"),
            ((before - after) * days_after).alias("unmetered_kwh"),
        )
    )


def _find_change_point(min_days: int) -> Column:
    """Return the ``index`` of the first day after the best-fit drop, and the total ``days`` and ``kwh`` before it."""

    def make_split(index: Column, days: Column, kwh: Column) -> Column:
        return F.struct(index.alias("index"), days.alias("days"), kwh.alias("kwh"))

    def update_state(acc: Column, value: Column) -> Column:
        split, total_days = acc.here, F.col("all_days")
        scaled_cusum = split.kwh * total_days - split.days * F.col("all_kwh")
        is_candidate = value.isNotNull() & split.days.between(
            min_days, total_days - min_days
        )
        score = F.when(
            is_candidate,
            F.try_divide(scaled_cusum, F.sqrt(split.days * (total_days - split.days))),
        )
        return F.struct(
            make_split(
                split.index + 1,
                split.days + value.isNotNull().cast("int"),
                split.kwh + fill_null(value, 0),
            ).alias("here"),
            F.when(score > acc.fit, split).otherwise(acc.best).alias("best"),
            F.greatest(score, acc.fit).alias("fit"),
        )

    initial_split = make_split(F.lit(0), F.lit(0), F.lit(0.0))
    initial_state = F.struct(
        initial_split.alias("here"),
        initial_split.alias("best"),
        F.lit(0.0).alias("fit"),
    )
    return F.aggregate("clipped", initial_state, update_state).best


@query
def usage_drop_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumers with a sustained consumption drop of at least 20%, and the date of the drop."""
    return detect_sustained_drops(load_export(spark, data_dir))
