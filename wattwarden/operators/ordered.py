"""Skew-tolerant window functions: row numbers, running totals and lag/lead values over groups of any size.

A standard window sorts a whole group in one task, which fails when a gateway meter has a third of the
rows or when the group is the entire table. `with_window_measures` range-partitions hot groups into slices
at sampled sort keys and runs the window per slice. Each slice of a hot group is also aggregated to one
summary row; a window over those few rows gives each slice the contribution of earlier or later slices.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wattwarden.functions.numbers import fill_null
from wattwarden.operators.skew import (
    SAMPLES_PER_SLICE,
    has_key_among,
    key_hash,
    sample_slices,
)

_MAX_SORT_KEY = (1 << 63) - 1


class WindowMeasure(NamedTuple):
    """A window function decomposed so that it can be computed per slice and then merged."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def oldest_first(timestamp: Column | str) -> Column:
    """Return a sort key for ascending timestamps, nulls first."""
    return F.unix_micros(timestamp)


def newest_first(timestamp: Column | str) -> Column:
    """Return a sort key for descending timestamps, nulls last."""
    return fill_null(F.bitwise_not(F.unix_micros(timestamp)), _MAX_SORT_KEY)


def greatest_first(value: Column | str) -> Column:
    """Return a sort key for descending non-null integers."""
    return F.bitwise_not(value)


def running_sum(value: Column) -> WindowMeasure:
    """Sum a non-null value up to and including the current row."""
    return WindowMeasure(
        lambda window: F.sum(value).over(_up_to(window, 0)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(_up_to(window, -1)),
        lambda within, across: within + fill_null(across, 0),
    )


def running_count(condition: Column) -> WindowMeasure:
    """Count the rows that meet the condition, up to and including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def position() -> WindowMeasure:
    """Compute the 1-based row number within the group."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> WindowMeasure:
    """Compute the maximum non-null value up to and including the current row."""
    return WindowMeasure(
        lambda window: F.max(value).over(_up_to(window, 0)),
        lambda sort_key: F.max(value),
        lambda summary, window: F.max(summary).over(_up_to(window, -1)),
        F.greatest,
    )


def group_total(value: Column) -> WindowMeasure:
    """Sum the value over the entire group."""
    return WindowMeasure(
        lambda window: F.sum(value).over(_up_to(window, Window.unboundedFollowing)),
        lambda sort_key: F.sum(value),
        lambda summary, window: F.sum(summary).over(
            _up_to(window, Window.unboundedFollowing)
        ),
        lambda within, across: F.coalesce(across, within),
    )


def previous(value: Column) -> WindowMeasure:
    """Get the last non-null value before the current row."""
    return WindowMeasure(
        lambda window: F.last(value, ignorenulls=True).over(_up_to(window, -1)),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _up_to(window, -1)
        ),
        F.coalesce,
    )


def lead_value(value: Column) -> WindowMeasure:
    """Get the next row's value, or null for the last row of the group. ``value`` must be non-null."""
    return WindowMeasure(
        lambda window: F.lead(value).over(window),
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, window: F.lead(summary).over(window),
        F.coalesce,
    )


def with_window_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    *stages: Mapping[str, WindowMeasure],
    sample_of: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each named measure, partitioned by ``group_cols`` and ordered by ``order_by``.

    ``order_by`` lists numeric or string keys, sorted ascending with nulls first, that together are unique
    within a group. A later stage may use the columns of an earlier one. All stages and their summaries share
    one scan and one shuffle, which includes every column, so pass only the columns that are needed.
    ``df`` is counted and sampled first, so it should be a scan or a materialized table; otherwise
    pass ``sample_of``, a cheaper DataFrame with a similar key distribution.
    """
    sort_keys = {f"_order_{index}": key for index, key in enumerate(order_by)}
    boundaries = _choose_slice_boundaries(
        sample_slices(sample_of or df, key_hash(group_cols), *order_by)
    )
    df = df.withColumns(sort_keys)
    if not boundaries:
        window = Window.partitionBy(*group_cols).orderBy(*sort_keys)
        for stage in stages:
            df = df.withColumns(
                {name: measure.within_slice(window) for name, measure in stage.items()}
            )
        return df.drop(*sort_keys)

    is_hot = has_key_among(group_cols, {boundary[0] for boundary in boundaries})
    range_key = F.struct(key_hash(group_cols).alias("_group"), *sort_keys)
    df = df.withColumn(
        "_slice",
        F.when(is_hot, _find_slice_index(df, range_key, boundaries)).otherwise(0),
    )
    df = _repartition_for_reuse(df, [*group_cols, "_slice"])
    for stage in stages:
        df = _scan_slices(df, group_cols, list(sort_keys), is_hot, stage)
    return df.drop("_slice", *sort_keys)


def with_list_position(
    df: DataFrame, group_cols: Sequence[str], time_col: str, id_col: str
) -> DataFrame:
    """Add ``list_position``, the row number by descending time (nulls last), then descending ID."""
    return with_window_measures(
        df,
        group_cols,
        [newest_first(time_col), greatest_first(id_col)],
        {"list_position": position()},
    )


def top_n_per_key(df: DataFrame, key: str, n: int, *order_by: str) -> DataFrame:
    """Return the top ``n`` rows per key. Spark also applies the limit before the shuffle, so hot keys stay small."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def rank_small_table(
    df: DataFrame, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based row number to a table known to be small, such as a top-N list or one row per city."""
    keys = (key.alias(f"key_{index}") for index, key in enumerate(order_by))
    collected_df = df.agg(
        F.sort_array(F.collect_list(F.struct(*keys, F.struct("*").alias("row")))).alias(
            "rows"
        )
    )
    return collected_df.select(F.posexplode("rows.row")).select(
        "col.*", (F.col("pos") + 1).alias(rank_col)
    )


def _up_to(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _choose_slice_boundaries(sample: list[tuple]) -> list[tuple]:
    """Pick every `SAMPLES_PER_SLICE`-th sampled key in each group as a boundary; small groups get none."""
    sample.sort(
        key=lambda range_key: [(value is not None, value) for value in range_key]
    )
    return [
        boundary
        for _, range_keys in groupby(sample, key=lambda range_key: range_key[0])
        for boundary in list(range_keys)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    ]


def _find_slice_index(
    df: DataFrame, range_key: Column, boundaries: list[tuple]
) -> Column:
    """Count the sorted boundaries at or before a row's ``range_key``, using binary search."""
    key_type = df.select(range_key).schema[0].dataType
    boundaries_json = json.dumps(
        [dict(zip(key_type.names, boundary)) for boundary in boundaries]
    )
    boundary_array = F.from_json(F.lit(boundaries_json), ArrayType(key_type))
    strides = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + stride - 1) <= range_key, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` in a single shuffle that all downstream branches reuse.

    Spark reuses an exchange only if it is identical in every branch, but predicate pushdown and column pruning
    make the branches differ. This always-true filter blocks both, as it is nondeterministic and references
    every column.
    """
    return df.repartition(*keys).where(
        (F.spark_partition_id() >= 0) | (F.hash("*") == 0)
    )


def _scan_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_keys: list[str],
    is_hot: Column,
    stage: Mapping[str, WindowMeasure],
) -> DataFrame:
    slice_key = [*group_cols, "_slice"]
    summaries_df = (
        df.where(is_hot)
        .groupBy(*slice_key)
        .agg(
            *(
                measure.slice_summary(F.struct(*sort_keys)).alias(name)
                for name, measure in stage.items()
            )
        )
    )
    # An ungrouped scan has few summaries, so use an always-true key to suppress Spark's unpartitioned window warning.
    across_window = Window.partitionBy(*(group_cols or [F.col("_slice") >= 0])).orderBy(
        "_slice"
    )
    carry_df = summaries_df.select(
        *(F.col(name).alias(f"_carried_{name}") for name in slice_key),
        *(
            measure.across_slices(F.col(name), across_window).alias(f"_carried_{name}")
            for name, measure in stage.items()
        ),
    )
    within_window = Window.partitionBy(*slice_key).orderBy(*sort_keys)
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_carried_{name}")) for name in slice_key
    ]
    return (
        df.withColumns(
            {
                name: measure.within_slice(within_window)
                for name, measure in stage.items()
            }
        )
        # Safe to broadcast: at most two rows per boundary, and the sample size limits the number of boundaries.
        .join(F.broadcast(carry_df), join_condition, "left")
        .withColumns(
            {
                name: measure.combine(F.col(name), F.col(f"_carried_{name}"))
                for name, measure in stage.items()
            }
        )
        .drop(*carry_df.columns)
    )
