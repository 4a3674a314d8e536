"""The consumption export: one row per consumer, with an inspection flag and one string column per day.

Analyses use the *series* format: ``cons_no``, ``label`` and a date-ordered ``kwh`` array. A single
array keeps query plans small regardless of the number of days and avoids shuffles in per-consumer work.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wattwarden.functions.numbers import fill_null, parse_number
from wattwarden.functions.rules import theft_label
from wattwarden.reporting import log
from wattwarden.session import materialize
from wattwarden.sources import files
from wattwarden.sources.outputs import CSV_OPTIONS, resolve_table_path

# Per-consumer feature columns that follow the day columns in an enriched export.
FEATURES = (
    "mean_consumption",
    "peak_usage",
    "min_usage",
    "std_consumption",
    "usage_range",
    "zero_day_count",
    "missing_day_count",
)
_METADATA_COLUMNS = ("cons_no", "flag", "theft_type")
_NON_DAY_COLUMNS = {*_METADATA_COLUMNS, *FEATURES}

# Day column names: d_2023_10_01, 2023-10-01 and 2023/10/1, or month first as in 10/1/2023.
_DAY_COLUMN_PATTERNS = (
    re.compile(r"\D*(?P<year>\d{4})\D(?P<month>\d{1,2})\D(?P<day>\d{1,2})"),
    re.compile(r"(?P<month>\d{1,2})/(?P<day>\d{1,2})/(?P<year>\d{4})"),
)


@dataclass(frozen=True)
class Export:
    """A raw wide-format export and its day columns in date order."""

    wide: DataFrame
    days: tuple[date, ...]
    day_columns: tuple[str, ...]
    ignored_columns: tuple[str, ...]

    @classmethod
    def of(cls, wide_df: DataFrame, *, labelled: bool = True) -> Export:
        """Build an export from a wide DataFrame, detecting day columns by name. Headers are case-insensitive.

        Unrecognized columns are ignored with a warning. The flag column is required only if
        ``labelled`` is true.
        """
        column_names = {name.lower() for name in wide_df.columns}
        if "flag" not in column_names:
            if labelled:
                raise ValueError("The consumption export has no flag column")
            wide_df = wide_df.withColumn("flag", F.lit(None).cast("string"))
        column_dates = {
            name: _parse_column_date(name)
            for name in wide_df.columns
            if name.lower() not in _NON_DAY_COLUMNS
        }
        if ignored_columns := tuple(
            name for name, day in column_dates.items() if not day
        ):
            log.warning(
                "Ignoring columns of the consumption export that name no day: %s",
                ", ".join(ignored_columns),
            )
        dated_columns = sorted((day, name) for name, day in column_dates.items() if day)
        if not dated_columns:
            raise ValueError("The consumption export has no day columns")
        days, day_columns = zip(*dated_columns)
        if len(set(days)) < len(days):
            raise ValueError("The consumption export has two columns for the same day")
        if "cons_no" not in column_names:
            # Generate surrogate IDs for anonymized exports, materialized so they stay stable across actions.
            wide_df = materialize(
                wide_df.withColumn("cons_no", F.monotonically_increasing_id())
            )
        return cls(wide_df, days, day_columns, ignored_columns)

    def where(self, condition: Column) -> Export:
        """Filter the export's rows before any values are parsed."""
        return replace(self, wide=self.wide.where(condition))

    def only(self, consumer_ids: Sequence[str]) -> Export:
        """Filter the export to the given consumers."""
        return self.where(self.identity().isin(list(consumer_ids)))

    def labels(self) -> DataFrame:
        """Return ``cons_no`` and ``label`` without reading any day columns."""
        return self.wide.select(self.identity(), label_column())

    def series(self, fill: float | None = None) -> DataFrame:
        """Return ``cons_no``, ``label`` and ``kwh``. Missing, invalid or non-finite values become null or ``fill``."""
        return self.packed().select(self.identity(), label_column(), parse_cells(fill))

    def packed(self, *, with_ignored: bool = False) -> DataFrame:
        """Pack the day columns into the date-ordered string array ``cells``.

        Ignored columns are dropped, or packed into the ``ignored`` array if ``with_ignored`` is true.
        """
        array_sources = {"cells": self.day_columns} | (
            {"ignored": self.ignored_columns} if with_ignored else {}
        )
        element_exprs = {
            array: ", ".join(f"string({_quote_identifier(name)})" for name in names)
            for array, names in array_sources.items()
        }
        metadata_cols = [
            name for name in self.wide.columns if name.lower() in _METADATA_COLUMNS
        ]
        return self.wide.selectExpr(
            *metadata_cols,
            *(
                f"array({exprs}) AS {array}"
                for array, exprs in element_exprs.items()
                if exprs
            ),
        )

    def unpacked_columns(self) -> list[str]:
        """Return SQL expressions that restore the original non-feature columns after ``packed(with_ignored=True)``."""
        unpack_exprs = {
            name: f"{array}[{index}] AS {_quote_identifier(name)}"
            for array, names in (
                ("cells", self.day_columns),
                ("ignored", self.ignored_columns),
            )
            for index, name in enumerate(names)
        }
        return [
            unpack_exprs.get(name, name)
            for name in self.wide.columns
            if name.lower() not in FEATURES
        ]

    def day_at(self, index: Column | str) -> Column:
        """Return the date of the series element at a zero-based index."""
        date_literals = ", ".join(f"DATE '{day}'" for day in self.days)
        return F.get(F.expr(f"array({date_literals})"), index)

    def identity(self) -> Column:
        """Return a unique string ID for each row, aliased as ``cons_no``."""
        consumer_id = F.col("cons_no").cast("string")
        if "theft_type" in map(str.lower, self.wide.columns):
            # An augmented export repeats each consumer once per variant.
            consumer_id = F.concat_ws("/", consumer_id, "theft_type")
        return consumer_id.alias("cons_no")


def label_column() -> Column:
    """Derive the theft label from the ``flag`` column of a wide export."""
    return theft_label(F.col("flag").cast("string")).alias("label")


def parse_cells(fill: float | None = None) -> Column:
    """Parse the packed ``cells`` array into the numeric ``kwh`` array."""

    def parse_cell(cell: Column) -> Column:
        return (
            parse_number(cell) if fill is None else fill_null(parse_number(cell), fill)
        )

    return F.transform("cells", parse_cell).alias("kwh")


def get_export_path(data_dir: str) -> str:
    """Return the path of the consumption export in ``data_dir``."""
    return f"{data_dir}/consumption_wide.parquet"


def load_export(spark: SparkSession, data_dir: str) -> Export:
    """Read the consumption export from ``data_dir``."""
    return read_export(spark, get_export_path(data_dir))


def read_export(
    spark: SparkSession, path: str, *, multiline: bool = False, labelled: bool = True
) -> Export:
    """Read an export from Parquet or from CSV files with a header.

    ``path`` is a file, a folder, a glob or another job's output table. CSV is read with an all-string
    schema derived from the header, and every file's header is validated against it. ``multiline`` allows
    line breaks within quoted values, but makes the files non-splittable.
    """
    files.require(spark, path, "consumption export")
    output, table = resolve_table_path(spark, path)
    folders = output.folders(table) or [path]
    if is_parquet(spark, folders[0]):
        return Export.of(spark.read.parquet(*folders), labelled=labelled)
    options = csv_read_options(multiline)
    header = spark.read.options(**options).csv(folders).columns
    schema = StructType([StructField(name, StringType()) for name in header])
    return Export.of(
        spark.read.options(**options).schema(schema).csv(folders), labelled=labelled
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the path, or any file directly under it, has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet") or files.exists(
        spark, f"{path}/*.parquet"
    )


def csv_read_options(multiline: bool = False) -> dict[str, object]:
    """Return reader options for CSV exports. Empty fields become null, but quoted empty strings are preserved."""
    return {
        **CSV_OPTIONS,
        "enforceSchema": False,
        "multiLine": multiline,
        "nullValue": "\0",
    }


def to_wide(series_df: DataFrame, days: Sequence[date], *extra_cols: str) -> DataFrame:
    """Convert series back to wide format: ``cons_no``, ``flag``, the day columns, then ``extra_cols``."""
    day_exprs = (
        f"kwh[{index}] AS d_{day.isoformat().replace('-', '_')}"
        for index, day in enumerate(days)
    )
    return series_df.selectExpr("cons_no", "label AS flag", *day_exprs, *extra_cols)


def _parse_column_date(name: str) -> date | None:
    for pattern in _DAY_COLUMN_PATTERNS:
        if match := pattern.fullmatch(name):
            with suppress(ValueError):
                return date(int(match["year"]), int(match["month"]), int(match["day"]))
    return None


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
