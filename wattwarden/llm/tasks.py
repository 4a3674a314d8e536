"""Helpers for running Python functions over full-text columns with bounded memory."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence, Sized
from itertools import islice
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20
RESULT_BATCH_ROWS = 8192
MAX_TOKENIZER_BYTES = 64 << 20

Built = TypeVar("Built")


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def digest(value: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256 hash, enough to identify it in any corpus."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one megabyte, unless the session already configures a size.

    Array operations on a batch of texts need roughly fifty times the batch size in memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable:
    """Create a UDF that applies ``func`` to each Arrow batch."""
    limit_arrow_batch_size(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    # Mark as nondeterministic, or Spark would evaluate the UDF twice: for a filter on its result and for the projection.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def map_partition_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition's rows through a generator function as tuples, preserving their order."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        while chunk := list(islice(results, RESULT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    return df.mapInArrow(apply, schema)


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once. Existing columns with the same names are replaced."""
    return df.withColumn(names[0], struct).withColumns(
        {name: F.col(names[0])[name] for name in names}
    )


def broadcast_lazy_object(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a lazy getter for ``factory(*args)``. The caller must bound the size of ``args``.

    Each Python worker builds the object on first use and caches it for later tasks.
    """
    # Default broadcast pickling would reference this package's classes, which may not be installed on executors.
    broadcast = spark.sparkContext.broadcast({"data": cloudpickle.dumps(args)})

    def get_or_create() -> Built:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*cloudpickle.loads(state["data"]))
        return state["built"]

    return get_or_create


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against ``TOKENIZER_DIR`` if it is set."""
    file_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file_path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{file_path} is too large for a tokenizer: over {MAX_TOKENIZER_BYTES} bytes"
        )
    return file_path.read_bytes()


class BoundedCache(dict):
    """A size-limited memoization cache. Keys longer than ``MAX_KEY_LENGTH`` are not cached.

    When full, it evicts the newer half of its entries, since frequent keys tend to appear early.
    """

    MAX_KEY_LENGTH = 48

    def __init__(self, func: Callable, capacity: int) -> None:
        super().__init__()
        self._function, self._capacity = func, capacity

    def __missing__(self, key: Sized) -> object:
        value = self._function(key)
        if len(key) <= self.MAX_KEY_LENGTH:
            if len(self) >= self._capacity:
                while len(self) > self._capacity // 2:
                    self.popitem()
            self[key] = value
        return value
