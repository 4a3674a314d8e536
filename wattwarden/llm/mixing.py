"""Mix sources according to target weights, producing shards that are each representative of the whole mix.

Each source's documents are put in a seeded random order and repeated until its target is reached. That stream is
split into blocks of equal word count, and a document belongs to the block in which it starts. `splitting_tree`
assigns the blocks to shards, and documents are then shuffled within each shard. Planning uses only ids and sizes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwarden.llm.joins import deduplicate_by_key
from wattwarden.llm.splitting_tree import MAX_BLOCKS, assign_blocks_to_shards
from wattwarden.llm.tasks import make_arrow_udf, digest, sanitize_text
from wattwarden.llm.words import WordSpans, to_utf8_bytes
from wattwarden.operators.ordered import with_window_measures, running_sum
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.session import materialize

MAX_SOURCES = 200_000
SHARD_WORDS = 4_000_000
MIN_SHARDS = 16

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``placements`` has one row per sampled copy, with its ``doc_id, epoch, shard, position``."""

    docs: DataFrame
    key: Column
    stream: DataFrame
    placements: DataFrame
    shards: int

    def accounts(self) -> DataFrame:
        """Return sampling statistics per input row: ``doc_id, size, source_size, target, taken, source, shards``.

        ``taken`` is the number of words sampled, including repeats. ``shards`` lists the splitting tree leaves
        that the row's copies were assigned to.
        """
        join_keys = ["source_no", "end", "size"]
        doc_shards_df = self.placements.groupBy(join_keys).agg(
            F.sort_array(F.collect_list("shard")).alias("shards")
        )
        # Empty documents share a few join keys and are never sampled, so they bypass the join.
        stats_df = self.stream.where("size > 0").join(doc_shards_df, join_keys, "left")
        stats_df = stats_df.unionByName(
            self.stream.where("size = 0"), allowMissingColumns=True
        )
        shards = F.coalesce("shards", F.array()).alias("shards")
        sampled_words = (F.col("size") * F.size(shards)).alias("taken")
        return stats_df.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", shards
        )

    def rows(self) -> DataFrame:
        """Return the input rows, once per sampled copy, with ``shard`` and ``position`` added or replaced.

        Each shard is contained in a single partition and sorted by position.
        """
        key_counts_df = materialize(
            self.stream.groupBy("key").agg(
                F.count("*").alias("copies"), F.lit(True).alias("wanted")
            )
        )
        deduplicated_df = deduplicate_by_key(self.docs, self.key, key_counts_df)
        joined_df = salted_lookup_join(
            self.placements, deduplicated_df, "key", spread_by="position", how="inner"
        )
        row = (
            F.col("row")
            .withField("shard", F.col("shard"))
            .withField("position", F.col("position"))
        )
        # Hash partitioning would assign several shards to some tasks and leave others idle.
        num_partitions = min(
            self.shards,
            int(self.docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        sorted_df = joined_df.repartitionById(
            num_partitions, F.col("shard").cast("int")
        ).sortWithinPartitions("shard", "position")
        return sorted_df.select(row.alias("row")).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    shards: int | None = None,
    block_words: int = 2048,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, sampling each document at most ``max_epochs`` times.

    ``weights`` maps sources to weights (0 if absent), or is a function that takes all sources, sorted by code
    point with null last, and returns their weights. Up to `MAX_SOURCES` sources are supported. See
    `capped_targets` for how targets are computed. Documents are never split. After the last one that fits, a few
    more fill the remaining gap, so a source misses its target by at most half a document. By default a shard
    holds about `SHARD_WORDS` words.

    A document's size is its word count, splitting on ASCII whitespace. Null and empty texts have size 0 and are
    never sampled. Null is a valid source, null and duplicate ids are passed through, and each duplicate row is a
    separate document. Empty input gives an empty mix. The result depends on the rows and the seed, not on row
    order, partitioning or other columns.
    """
    if (
        min(share, seed) < 0
        or min(max_epochs, block_words, 1 if shards is None else shards) < 1
    ):
        raise ValueError(
            "share and seed can't be negative, and epochs, shards and block words must be positive"
        )
    spark = docs.sparkSession
    word_count = make_arrow_udf(
        spark, lambda texts: pa.array(WordSpans(to_utf8_bytes(texts)).counts), "long"
    )(sanitize_text(text))
    source_name = F.make_valid_utf8(F.col(source).cast("string"))
    key = digest(
        F.concat(
            F.to_json(F.array(F.col(doc_id).cast("string"), source_name)),
            sanitize_text(text),
        )
    )
    doc_sizes_df = materialize(
        docs.select(F.col(doc_id), source_name, word_count, key).toDF(
            "doc_id", "source", "size", "key"
        )
    )

    names, sizes = _source_sizes(doc_sizes_df)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = capped_targets(
        sizes, source_weights, Fraction(share) * sum(sizes), max_epochs
    )
    block_words = max(block_words, math.ceil(sum(targets) / (MAX_BLOCKS - MAX_SOURCES)))
    quotas = [math.ceil(target / block_words) for target in targets]
    sources_df = spark.createDataFrame(
        _build_source_table(names, sizes, targets, quotas)
    )

    shuffled_df = with_window_measures(
        doc_sizes_df,
        ["source"],
        [F.xxhash64(F.lit(seed), "key")],
        {"end": running_sum(F.col("size"))},
    )
    stream_df = materialize(
        shuffled_df.join(F.broadcast(sources_df), F.expr("source <=> name")).drop(
            "name"
        )
    )
    shards = shards or max(MIN_SHARDS, math.ceil(sum(targets) / SHARD_WORDS))
    assigned_df = _expand_epochs(stream_df, block_words).join(
        assign_blocks_to_shards(spark, quotas, shards, seed), ["source_no", "block"]
    )
    copy_keys = "source_no", "end", "epoch"
    position = (
        F.row_number().over(
            Window.partitionBy("shard").orderBy(
                F.xxhash64(F.lit(seed), *copy_keys), *copy_keys
            )
        )
        - 1
    )
    return MixPlan(
        docs,
        key,
        stream_df,
        materialize(assigned_df.withColumn("position", position)),
        shards,
    )


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each target at ``max_epochs`` times its source's size.

    The excess is redistributed among the other sources. If every source with a positive weight reaches its cap,
    the targets sum to less than ``total``.
    """
    if len(weights) != len(sizes) or not all(
        0 <= weight < math.inf for weight in weights
    ):
        raise ValueError("Every source needs a finite weight that is not negative")
    exact_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(exact_weights.values())
    for index in sorted(
        exact_weights, key=lambda index: sizes[index] / exact_weights[index]
    ):
        targets[index] = min(
            Fraction(max_epochs * sizes[index]),
            total * exact_weights[index] / remaining_weight,
        )
        total = total - targets[index]
        remaining_weight = remaining_weight - exact_weights[index]
    return targets


def _source_sizes(doc_sizes_df: DataFrame) -> tuple[list[str | None], list[int]]:
    size_by_source = dict(
        doc_sizes_df.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
    )
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before weighting them"
        )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    return names, [size_by_source[name] for name in names]


def _build_source_table(
    names: list[str | None],
    sizes: list[int],
    targets: list[Fraction],
    quotas: list[int],
) -> pa.Table:
    """Build one row per source. Spark reads Arrow tables directly, whereas a list would start extra Python workers."""
    epoch_splits = [divmod(target, size or 1) for target, size in zip(targets, sizes)]
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_no": pa.array(range(len(names)), pa.int64()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "epochs": pa.array([epochs for epochs, _ in epoch_splits], pa.int64()),
            "remainder": pa.array(
                [float(remainder) for _, remainder in epoch_splits], pa.float64()
            ),
            "quota": pa.array(quotas, pa.int64()),
        }
    )


def _expand_epochs(stream_df: DataFrame, block_words: int) -> DataFrame:
    """Return one row per sampled copy of a document, with its epoch and block."""
    non_empty_df = stream_df.where("size > 0")
    sampled_df = non_empty_df.join(
        F.broadcast(_select_gap_fillers(non_empty_df)), "source_no", "left"
    )
    in_last_epoch = F.expr("end <= remainder OR array_contains(fillers, end) IS TRUE")
    sampled_df = sampled_df.withColumn(
        "copies", F.col("epochs") + in_last_epoch.cast("int")
    ).where("copies > 0")
    sampled_df = sampled_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    block = F.expr(
        f"least((epoch * source_size + end - size) div {block_words}, quota - 1)"
    )
    return sampled_df.select(
        "doc_id", "key", "source_no", "end", "size", "epoch", block.alias("block")
    )


def _select_gap_fillers(stream_df: DataFrame) -> DataFrame:
    """Select, per source, the documents that fill the gap between the last document that fits and the target.

    Picks the single document closest in size to the gap, or several smaller ones of distinct sizes if their total
    is closer. Every size is considered. The gap is smaller than one document, so that document's word count bounds
    the length of the candidate list.
    """
    remaining_df = stream_df.where("end > remainder")
    gaps_df = remaining_df.groupBy("source_no").agg(
        F.expr("max(remainder - end + size)").alias("gap")
    )
    candidates_df = remaining_df.join(F.broadcast(gaps_df), "source_no").withColumn(
        "miss", F.expr("abs(size - gap)")
    )
    first_per_size_df = (
        candidates_df.where("miss < gap")
        .groupBy("source_no", "gap", "size", "miss")
        .agg(F.min("end").alias("end"))
    )
    choices_df = first_per_size_df.groupBy("source_no", "gap").agg(
        F.sort_array(F.collect_list(F.struct("size", "end")), asc=False).alias(
            "largest_first"
        ),
        F.min(F.struct("miss", "end")).alias("single"),
    )

    def add_if_fits(acc: Column, doc: Column) -> Column:
        updated = F.struct(
            (acc.miss - doc["size"]).alias("miss"),
            F.array_append(acc.ends, doc.end).alias("ends"),
        )
        return F.when(doc["size"] <= acc.miss, updated).otherwise(acc)

    initial = F.struct(
        F.col("gap").alias("miss"), F.array().cast("array<long>").alias("ends")
    )
    greedy_fill = F.aggregate("largest_first", initial, add_if_fits)
    fillers = F.when(
        greedy_fill.miss < F.col("single.miss"), greedy_fill.ends
    ).otherwise(F.array("single.end"))
    return choices_df.select("source_no", fillers.alias("fillers"))
