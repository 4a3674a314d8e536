"""Hash-bucketed Parquet layout that keeps the cost of key lookups independent of table size.

Rows are partitioned by a hash of the key to enable partition pruning, and sorted by the key into small row
groups that Parquet can skip using statistics and dictionary filtering.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattwarden.session import estimate_size_bytes
from wattwarden.sources import files

BUCKET = "key_bucket"
BUCKET_BYTES = 16 << 20
# Must be a power of two. Beyond this limit, buckets grow and lookups rely more on row group skipping.
MAX_BUCKETS = 4096
ROW_GROUP_BYTES = 1 << 20
# Codec for fully scanned tables. Not used for keyed tables, where more rows per bucket would slow down lookups.
COMPRESSION = "zstd"
MAX_LISTED_VALUES = 256
# Longer IN lists are pushed down to Parquet only as a min/max range.
_VALUES_PER_IN_LIST = 10

# Collect dates and timestamps as integers to avoid time zone conversion and Python's maximum year.
_NUMERIC_CONVERTERS = {
    "date": (F.unix_date, F.date_from_unix_date),
    "timestamp": (F.unix_micros, F.timestamp_micros),
}


def choose_bucket_count(df: DataFrame, growth: int = 1) -> int:
    """Return a power-of-two bucket count for a materialized DataFrame at ``growth`` times its current size.

    Targets at most `BUCKET_BYTES` per bucket, up to `MAX_BUCKETS` buckets.
    """
    return min(
        MAX_BUCKETS,
        1 << (growth * estimate_size_bytes(df) // BUCKET_BYTES).bit_length(),
    )


def write_buckets(
    df: DataFrame,
    folder: str,
    buckets: int,
    found_by: Sequence[str],
    key: Sequence[str],
) -> None:
    """Write a materialized DataFrame bucketed by ``found_by``. The unique ``key`` splits hot buckets across tasks."""
    sort_cols = list(dict.fromkeys([BUCKET, *found_by, *key]))
    bucketed_df = df.withColumn(
        BUCKET, F.expr(_finest_bucket_expr(found_by)) % buckets
    ).repartitionByRange(*sort_cols)
    writer = bucketed_df.sortWithinPartitions(*sort_cols).write.partitionBy(BUCKET)
    writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)


@dataclass(frozen=True)
class BucketSelection:
    """Bucket IDs (out of `MAX_BUCKETS`) and a predicate for a set of lookup keys. May also match other keys."""

    buckets: frozenset[int]
    condition: Column

    @classmethod
    def of(cls, keys_df: DataFrame) -> BucketSelection:
        """Build a selection from lookup keys, using IN lists for low-cardinality columns and ranges otherwise."""
        converters = {
            name: _NUMERIC_CONVERTERS.get(dtype, (F.col, F.lit))
            for name, dtype in keys_df.dtypes
        }
        values = {name: encode(name) for name, (encode, _) in converters.items()}
        stats = (
            F.struct(F.min(value), F.max(value), F.approx_count_distinct(value))
            for value in values.values()
        )
        buckets, *stats = keys_df.agg(
            F.collect_set(F.expr(_finest_bucket_expr(keys_df.columns))), *stats
        ).first()
        in_list_cols = [
            name
            for name, col_stats in zip(values, stats)
            if col_stats[2] <= MAX_LISTED_VALUES
        ]
        distinct_values = (
            keys_df.agg(
                *(F.collect_set(values[name]).alias(name) for name in in_list_cols)
            ).first()
            if in_list_cols
            else None
        )

        # Bucket counts vary by folder. Filter on the finest bucket so all folders return the same false positives.
        conditions = [
            F.expr(
                f"{_finest_bucket_expr(keys_df.columns)} IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
        ]
        for (name, (_, decode)), (min_value, max_value, _) in zip(
            converters.items(), stats
        ):
            if name in in_list_cols:
                conditions.append(
                    _build_in_predicate(
                        name, [decode(F.lit(value)) for value in distinct_values[name]]
                    )
                )
            else:
                conditions.append(
                    F.col(name).between(
                        decode(F.lit(min_value)), decode(F.lit(max_value))
                    )
                )
        return cls(frozenset(buckets), reduce(operator.and_, conditions))

    def read(
        self, spark: SparkSession, schema: StructType, folder: str, buckets: int
    ) -> DataFrame:
        """Read matching rows from a folder with the given bucket count, listing only the selected buckets."""
        if buckets == 1:
            return spark.read.schema(schema).parquet(folder).where(self.condition)
        bucket_ids = ",".join(
            map(str, sorted({bucket % buckets for bucket in self.buckets}))
        )
        if not files.exists(
            spark, partition_glob := f"{folder}/{BUCKET}={{{bucket_ids}}}"
        ):
            return spark.range(0).select().to(schema.toNullable())
        return (
            spark.read.schema(schema)
            .option("basePath", folder)
            .parquet(partition_glob)
            .where(self.condition)
        )


def read_stored_schema(spark: SparkSession, folder: str, buckets: int) -> StructType:
    """Infer a folder's schema, reading only the first bucket if it exists."""
    if buckets > 1 and files.exists(spark, first_bucket_path := f"{folder}/{BUCKET}=0"):
        folder = first_bucket_path
    return spark.read.parquet(folder).drop(BUCKET).schema


def _finest_bucket_expr(found_by: Sequence[str]) -> str:
    return f"int(pmod(xxhash64({', '.join(found_by)}), {MAX_BUCKETS}))"


def _build_in_predicate(name: str, values: list[Column]) -> Column:
    chunks = (
        values[start : start + _VALUES_PER_IN_LIST]
        for start in range(0, len(values), _VALUES_PER_IN_LIST)
    )
    return reduce(operator.or_, map(F.col(name).isin, chunks), F.lit(False))
