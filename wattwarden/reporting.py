"""Logging helpers for the summaries that jobs report alongside their output tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("wattwarden")


def report(title: str, summary_df: DataFrame, places: int | None = None) -> None:
    """Log a small DataFrame as a text table, optionally rounding doubles half-even to ``places`` decimals."""
    if places is not None:
        summary_df = summary_df.withColumns(
            {
                name: F.bround(name, places)
                for name, dtype in summary_df.dtypes
                if dtype == "double"
            }
        )
    lines = [
        summary_df.columns,
        *sorted([str(value) for value in row] for row in summary_df.collect()),
    ]
    widths = [max(map(len, column)) for column in zip(*lines)]
    table = "\n".join("  ".join(map(str.rjust, line, widths)) for line in lines)
    log.info("%s\n%s", title, table)


def warn_and_drop_problem_column(materialized_df: DataFrame) -> DataFrame:
    """Log a warning for each distinct non-null ``problem`` in a materialized DataFrame, then drop the column."""
    for problem, row_count in (
        materialized_df.where(F.col("problem").isNotNull())
        .groupBy("problem")
        .count()
        .collect()
    ):
        log.warning("%d rows have the problem %s", row_count, problem)
    return materialized_df.drop("problem")
