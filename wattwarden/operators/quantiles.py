"""Exact quantiles for groups of any size.

Spark's built-in ``percentile`` collects every distinct value of a group in one task. This module counts
the values first, then uses a cumulative count in value order to find the values at the target ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.operators.ordered import group_total, with_window_measures, running_sum
from wattwarden.session import materialize


def compute_exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return one row per group that has non-null values, with one column per named quantile.

    Quantile p is interpolated linearly at position p * (n - 1) of the n sorted values.
    """
    counts_df = (
        df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    return compute_quantiles_from_counts(
        materialize(counts_df), group_cols, value_col, "count", quantiles
    )


def compute_quantiles_from_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Like `compute_exact_quantiles`, but for precomputed counts with one row per group and non-null value."""
    ranked_df = with_window_measures(
        counts_df,
        group_cols,
        [F.col(value_col)],
        {
            "_up_to": running_sum(F.col(count_col)),
            "_all": group_total(F.col(count_col)),
        },
    )

    def interpolate_quantile(probability: float) -> Column:
        rank = (F.col("_all") - 1) * probability
        lower = F.min(F.when(F.col("_up_to") > F.floor(rank), F.col(value_col)))
        upper = F.min(F.when(F.col("_up_to") > F.ceil(rank), F.col(value_col)))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return ranked_df.groupBy(*group_cols).agg(
        *(interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )
