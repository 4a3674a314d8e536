"""Join and deduplication helpers that minimize shuffling of rows containing full document text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.operators.skew import salted_lookup_join

MAX_BROADCAST_GROUPS = 50_000
MAX_FILTER_WORDS = 1 << 21
KEYS_PER_FILTER_WORD = 4


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, on: str, *, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join a materialized lookup table with one narrow row per group. Broadcast it if small, otherwise salt the join."""
    if lookup.count() <= MAX_BROADCAST_GROUPS:
        return df.join(F.broadcast(lookup), on, how)
    return salted_lookup_join(df, lookup, on, spread_by=spread_by, how=how)


def deduplicate_by_key(df: DataFrame, key: Column, key_stats: DataFrame) -> DataFrame:
    """Return one row of ``df`` per wanted key, as the columns ``key`` and ``row`` (a struct of the original row).

    ``key_stats`` must be cheap to read and list every key of ``df`` once, with the columns ``key``, ``copies``
    (its row count) and ``wanted``. Two Bloom filters handle most rows map-side: rows that are definitely wanted
    and unique are kept, and definitely unwanted rows are dropped. Only the rest are shuffled, reduced to one
    per key and task, and checked with an exact join. A saturated filter affects performance, never correctness.
    """
    wanted_keys = key_stats.where("wanted").select("key")
    keys_to_check = key_stats.where("NOT wanted OR copies > 1").select("key")
    num_words = _bloom_word_count(key_stats)
    candidates, unique_rows = _split_by_bloom_filter(
        df.select(key.alias("key"), F.struct("*").alias("row")),
        keys_to_check,
        num_words,
    )
    candidates, _ = _split_by_bloom_filter(candidates, wanted_keys, num_words)
    return unique_rows.unionByName(
        candidates.dropDuplicates(["key"]).join(wanted_keys, "key")
    )


def bloom_filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys``, plus a few false positives, without shuffling ``df``.

    ``keys`` must be cheap to read.
    """
    return _split_by_bloom_filter(df, keys, _bloom_word_count(keys))[0]


def _bloom_word_count(keys: DataFrame) -> int:
    return min(MAX_FILTER_WORDS, keys.count() // KEYS_PER_FILTER_WORD + 1)


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``keys`` and definite non-matches, using a Bloom filter of 64-bit words."""
    word_idx = F.pmod(F.xxhash64("key"), F.lit(num_words)).alias("word")
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash({seed}, key) & 63)" for seed in range(4))
    )
    bloom = keys.groupBy(word_idx).agg(F.bit_or(bitmask).alias("bits"))
    probed = df.select("*", word_idx).join(F.broadcast(bloom), "word", "left")
    might_contain = F.coalesce("bits", F.lit(0)).bitwiseAND(bitmask) == bitmask
    return probed.where(might_contain).select(df.columns), probed.where(
        ~might_contain
    ).select(df.columns)
