"""Ingestion of a wide CSV export into a typed, long-format table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.sources.exports import Export, label_column, parse_cells, read_export
from wattwarden.sources.outputs import Output, Table

DAILY_CONSUMPTION = Table("daily_consumption")


def to_long(export: Export) -> DataFrame:
    """Unpivot the export to one row per consumer and day, and per ``theft_type`` if that column exists.

    Cells that don't parse as finite numbers are kept as rows with null ``kwh``.
    """
    packed = export.packed()
    key_cols = [
        name.lower() for name in packed.columns if name.lower() not in ("flag", "cells")
    ]
    cells = packed.select(*key_cols, label_column(), parse_cells()).select(
        *key_cols, "label", F.posexplode_outer("kwh").alias("day_index", "kwh")
    )
    return cells.select(
        *key_cols, "label", export.day_at("day_index").alias("reading_date"), "kwh"
    )


def run_ingest(
    spark: SparkSession, input_path: str, output_path: str, *, multiline: bool = False
) -> Output:
    """Load a wide export into the long-format ``daily_consumption`` table, overwriting it on reruns."""
    export = read_export(spark, input_path, multiline=multiline)
    output = Output(spark, output_path)
    with output.commit() as commit:
        commit.replace(DAILY_CONSUMPTION, to_long(export))
    return output
