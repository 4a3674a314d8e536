"""Batch and streaming deduplication. Heavily duplicated rows are aggregated map-side before any shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.operators.skew import (
    SAMPLES_PER_SLICE,
    has_key_among,
    key_hash,
    sample_slices,
)

ROWS_PER_TASK = 500_000
# IDs that differ only in these low bits go to the same partition, so adjacent rows still compress well.
_RUN_BITS = 6


def drop_redeliveries(df: DataFrame, id_col: str, *columns: Column | str) -> DataFrame:
    """Select ``id_col`` and the given columns, deduplicated by ID.

    Rows that share an ID must be exact duplicates. ``distinct`` is then sufficient, and Spark runs it as a
    hash aggregate with map-side partial aggregation.
    """
    return df.select(id_col, *columns).distinct()


def count_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stored table and add each row's ``count``. Rows that share an integer ID must be identical.

    When nearly all rows are distinct, an aggregate buffers its task's entire input. The rows are therefore first
    repartitioned to about `ROWS_PER_TASK` per task, and only hot keys, detected by sampling, are aggregated before
    the shuffle.
    """
    bucketed_df = df.withColumn("_run", F.shiftright(id_col, _RUN_BITS))
    sample_counts = Counter(
        key for (key,) in sample_slices(bucketed_df.select("_run"), key_hash(["_run"]))
    )
    is_hot = has_key_among(
        ["_run"],
        [key for key, count in sample_counts.items() if count > SAMPLES_PER_SLICE],
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK + 1
    )
    subsets = bucketed_df.where(~is_hot).repartition(
        num_partitions, "_run"
    ), bucketed_df.where(is_hot)
    return DataFrame.union(
        *(
            subset.groupBy(*bucketed_df.columns).count().drop("_run")
            for subset in subsets
        )
    )


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Requires update output mode.

    Built-in streaming deduplication has no map-side step, so every duplicate of a row would be shuffled to one
    task. An aggregate does have one, and a key is new if it has only been seen in the current micro-batch.
    """
    value_cols = [name for name in stream.columns if name not in key_cols]
    stamped_df = stream.select(
        *key_cols,
        F.struct(*value_cols).alias("_rest"),
        F.current_timestamp().alias("_batch"),
    )
    is_new = F.min("_batch") == F.max("_batch")
    aggregated_df = stamped_df.groupBy(*key_cols).agg(
        F.min("_rest").alias("_rest"), is_new.alias("_is_new")
    )
    return (
        aggregated_df.where("_is_new")
        .select(*key_cols, "_rest.*")
        .select(*stream.columns)
    )


def deduplicate_stream_with_watermark(
    stream: DataFrame, key_cols: Sequence[str], *, time: str, clock: str, delay: str
) -> DataFrame:
    """Apply `deduplicate_stream`, evicting a key's state once its ``time`` is ``delay`` behind the latest ``clock``.

    ``time`` is part of the key, so all duplicates expire together: a duplicate either matches existing state or
    is dropped as late data, and is never emitted as new. Only ``clock`` advances the watermark, and ``time`` then
    becomes the event-time column, as a window's end does. A far-future ``time`` therefore cannot evict any state.
    """
    watermarked_df = stream.withWatermark(clock, delay)
    return deduplicate_stream(
        watermarked_df.withMetadata(time, watermarked_df.schema[clock].metadata),
        key_cols,
    )
