"""Detect hot keys from a bounded sample and salt skewed joins.

The sample only affects how rows are partitioned. It never affects the results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.session import is_broadcastable

# A table is divided into equal-sized logical slices; a key that fills more than one slice is hot.
ROWS_PER_SLICE = 1_000_000
MIN_SLICES_PER_PARTITION = 4
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 8


def key_hash(keys: Sequence[str]) -> Column:
    """Hash key columns of any type to a 64-bit integer. Null and empty keys are supported."""
    return F.xxhash64(F.lit(0), *keys)


def has_key_among(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Check whether a row's `key_hash` is in ``hashes``."""
    return key_hash(keys).isin(sorted(hashes))


def sample_slices(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect a uniform sample of about `SAMPLES_PER_SLICE` rows per slice, up to about 131,000 rows in total."""
    row_count = df.count()
    if not row_count:
        return []
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        MAX_SLICES,
        max(MIN_SLICES_PER_PARTITION * num_partitions, row_count // ROWS_PER_SLICE),
    )
    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / row_count)
    return [
        tuple(row) for row in df.sample(fraction, seed=0).select(*columns).collect()
    ]


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    *,
    spread_by: str,
    how: str = "left",
    sample_of: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension that has one row per key, salting hot keys.

    Salting is skipped if the dimension is small enough to broadcast. Otherwise, fact rows with a hot key,
    including null, are salted by the hash of ``spread_by``, and the dimension row is replicated for each
    salt value. ``how`` is ``left``, ``inner`` or ``left_anti``. Pass ``sample_of`` to sample a cheaper
    DataFrame with the same keys as the facts.
    """
    if is_broadcastable(dimension):
        return facts.join(dimension, join_key, how)
    sample_counts = Counter(
        key for (key,) in sample_slices(sample_of or facts, key_hash([join_key]))
    )
    hot_keys = {
        key: count for key, count in sample_counts.items() if count > SAMPLES_PER_SLICE
    }
    if not hot_keys:
        return facts.join(dimension, join_key, how)
    num_salts = F.when(
        has_key_among([join_key], hot_keys),
        max(hot_keys.values()) // SAMPLES_PER_SLICE + 1,
    ).otherwise(1)
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_dimension, [join_key, "_salt"], how).drop("_salt")
