"""Deterministic range partitioning with splitters (partition boundaries) that are exposed to the caller.

Spark's built-in range partitioner doesn't expose its boundaries and samples different ones on every run.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwarden.functions.numbers import uniform
from wattwarden.llm.tasks import make_arrow_udf, broadcast_lazy_object

SAMPLES_PER_SHARD = 12


def choose_splitters(
    df: DataFrame, key_col: str, weight_col: str, shard_weight: int, max_shards: int
) -> list[bytes]:
    """Return sorted binary keys that split a materialized DataFrame into shards of roughly equal weight.

    Collects about `SAMPLES_PER_SHARD` keys per shard to the driver. Once ``max_shards`` is reached, shards grow
    beyond ``shard_weight``.
    """
    total_weight = df.agg(F.sum(weight_col)).first()[0] or 0
    num_shards = min(max_shards, math.ceil(total_weight / shard_weight))
    if num_shards < 2:
        return []
    sample = (
        df.where(
            uniform(key_col)
            < F.col(weight_col) * (num_shards * SAMPLES_PER_SHARD / total_weight)
        )
        .select(key_col)
        .distinct()
    )
    return sorted(sample.toArrow()[key_col].to_pylist())[
        SAMPLES_PER_SHARD - 1 :: SAMPLES_PER_SHARD
    ]


def sorted_shards(df: DataFrame, key_col: str, splitters: list[bytes]) -> DataFrame:
    """Add ``shard`` and repartition to one partition per shard, sorted by ``key_col``.

    Splitter *n* is the inclusive upper bound of shard *n*.
    """
    spark = df.sparkSession
    get_splitters = broadcast_lazy_object(spark, list, splitters)

    def assign_shards(keys: pa.Array) -> pa.Array:
        boundaries = get_splitters()
        return pa.array(
            [bisect_left(boundaries, value) for value in keys.to_pylist()], pa.int32()
        )

    shard_id = (
        make_arrow_udf(spark, assign_shards, "int")(key_col) if splitters else F.lit(0)
    )
    return (
        df.withColumn("shard", shard_id)
        .repartitionById(len(splitters) + 1, "shard")
        .sortWithinPartitions(key_col)
    )
