"""Helpers for building small test inputs and collecting results as Python values."""

from __future__ import annotations

import uuid
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattwarden.sources.exports import load_export
from wattwarden.sources.tables import StoredTable

START = datetime(2024, 5, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from midnight UTC on 1 May 2024."""
    return START + timedelta(**offset)


def make_arrow_table(table: StoredTable, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the stored table's schema. Missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(table.schema)))


def make_df(spark: SparkSession, table: StoredTable, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the stored table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_table(data_dir: str | Path, table: StoredTable, rows: list[dict]) -> str:
    """Append rows as one Parquet file to a table under `data_dir`, and return the table's path."""
    table_dir = Path(table.path_in(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and then rename it, so a running stream never reads a partial file.
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)
    return str(table_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def load_consumption_matrix(
    spark: SparkSession, data_dir: str, fill: float = 0.0
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Load the consumer IDs, labels and consumption matrix from the export in `data_dir`."""
    consumer_ids, labels, values = zip(
        *collect_sorted_rows(load_export(spark, data_dir).series(fill=fill))
    )
    return list(consumer_ids), np.array(labels), np.array(values)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the DataFrame's final stage."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    df.sparkSession.conf.set(config_key, "false")
    try:
        partition_ids = (
            df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_numpy()
        )
    finally:
        df.sparkSession.conf.unset(config_key)
    return np.bincount(partition_ids).max() / len(partition_ids)
