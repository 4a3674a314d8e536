"""Build a prefix trie over conversations to find shared prefixes and estimate the savings from prefix caching.

Each conversation is encoded as a path of turn digests, so no text is shuffled, and identical paths are merged. The
paths are range-partitioned, and the trie of the splitters (the skeleton) is broadcast. Each sorted shard computes
its non-skeleton nodes locally (see `trie_shards`); skeleton nodes are merged from per-shard partial aggregates.

A path holds at most `BAND_TURNS` turns. Longer conversations are split into depth bands with one path each, under
a root hash that identifies all preceding turns. The deeper tries are aggregated first and their totals are added
to the ends of the parent paths, so the result matches a single trie at any depth.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattwarden.functions.numbers import fill_null
from wattwarden.llm.ranges import choose_splitters, sorted_shards
from wattwarden.llm.tasks import (
    digest,
    map_partition_rows,
    broadcast_lazy_object,
    sanitize_text,
)
from wattwarden.llm.trie_shards import (
    DIGEST_BYTES,
    PATH_COLUMNS,
    STEP_BYTES,
    SHARD_NODE_SCHEMA,
    SplitterTrie,
    traverse_shard,
)
from wattwarden.operators.ordered import (
    WindowMeasure,
    group_total,
    with_window_measures,
    position,
    running_sum,
)
from wattwarden.session import materialize

BAND_TURNS = 64
SHARD_TURNS = 20_000
# Caps the skeleton at MAX_SHARDS * (BAND_TURNS + 1) nodes (about half a million), regardless of the input.
MAX_SHARDS = 8192

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)
_SUM_COLUMNS = NODE_COLUMNS[3:]
_SUBTREE_COLUMNS = PATH_COLUMNS[4:]


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie. ``nodes`` has `NODE_COLUMNS`; ``ends`` joins each ``conv_id`` to its last node on ``ending``.

    A node is a distinct prefix of ``depth`` turns, shared by ``n_convs`` conversations. ``conv_id`` is their
    minimum id; together with ``depth`` it identifies the node and can be used to look up its text.
    ``n_leaves`` counts the leaves of its subtree, which includes the node itself. ``saved_tokens`` sums, over that
    subtree, the character length of each node's last turn multiplied by ``n_convs - 1``.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    band_turns: int = BAND_TURNS,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build the trie from a single scan of ``conv_id, turn, role, text`` rows, comparing turns by role and text.

    ``conversations`` may supply additional ``conv_id`` values; those without turns count only toward the root.
    Null roles and texts are treated as empty. Null turn numbers sort first, and tied or duplicate rows are all kept
    and ordered by digest. Rows with a null ``conv_id`` are dropped and other columns are ignored. With no
    conversations the trie has no nodes, not even a root. ``band_turns`` and ``shard_turns`` affect only the
    execution plan, never the result.
    """
    bands = _split_into_bands(turns, conversations, band_turns)
    if bands.where(F.col("n_turns") == band_turns).isEmpty():
        paths = bands.select(
            "*",
            _path_column(F.lit("00" * DIGEST_BYTES)),
            *(F.lit(0).alias(name) for name in _SUBTREE_COLUMNS),
        )
    else:
        paths = _with_subtree_totals(_with_paths(bands, band_turns), shard_turns)
    nodes = _build_trie_nodes(paths, shard_turns).where("band = 0 OR level > 0")
    nodes = nodes.withColumn("depth", F.col("band") * band_turns + F.col("level"))
    ends = paths.where("is_last").select(
        "conv_id", digest(F.col("path")).alias("ending")
    )
    return PrefixTrie(nodes.select(*NODE_COLUMNS, "ending"), ends)


def _hex(number: Column | str, width: int) -> Column:
    return F.lpad(F.hex(number), width, "0")


def _path_column(root: Column) -> Column:
    return F.concat(F.unhex(F.concat(root, _hex("band", 8))), "steps").alias("path")


def _split_into_bands(
    turns: DataFrame, conversations: DataFrame | None, band_turns: int
) -> DataFrame:
    """Return one row per conversation and depth ``band``, with its encoded ``steps``, turn count and ``is_last`` flag."""
    role = sanitize_text("role")
    text = sanitize_text("text")
    content_hash = F.hex(digest(F.concat(_hex(F.octet_length(role), 8), role, text)))
    conv_id = F.col("conv_id").cast("long")
    step = F.concat(content_hash, _hex(F.length(text), 8))
    steps = turns.select(conv_id, F.col("turn").cast("long"), step).toDF(
        "conv_id", "turn", "step"
    )
    steps = materialize(steps.where("conv_id IS NOT NULL"))
    measures = {"depth": position(), "total": group_total(F.lit(1))}
    ranked_steps = with_window_measures(
        steps, ["conv_id"], [F.col("turn"), F.col("step")], measures
    )
    bands = ranked_steps.groupBy(
        "conv_id", F.floor((F.col("depth") - 1) / band_turns).alias("band")
    ).agg(
        F.unhex(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("depth", "step"))).step, ""
            )
        ).alias("steps"),
        F.count("*").alias("n_turns"),
        F.bool_or(F.col("depth") == F.col("total")).alias("is_last"),
    )
    if conversations is not None:
        conv_ids = conversations.select(conv_id.alias("conv_id")).dropna().distinct()
        empty_conv_ids = conv_ids.join(
            steps.select("conv_id").distinct(), "conv_id", "left_anti"
        )
        bands = bands.union(
            empty_conv_ids.select(
                "conv_id", F.lit(0), F.lit(b""), F.lit(0), F.lit(True)
            )
        )
    return materialize(bands)


def _with_paths(bands: DataFrame, band_turns: int) -> DataFrame:
    """Add each band's ``path``, whose root is the XOR of the digests of the conversation's preceding bands."""
    # A band's root must count every conversation with that prefix, including those that end on the band boundary.
    ending_at_boundary = bands.where(
        F.col("is_last") & (F.col("n_turns") == band_turns)
    )
    empty_bands = ending_at_boundary.select(
        "conv_id", F.col("band") + 1, F.lit(b""), F.lit(0), F.lit(False)
    )
    band_hash = F.sha2(F.concat(F.unhex(_hex("band", 8)), "steps"), 256)
    xor_measures = {
        f"root_{word_index}": _prefix_xor(
            F.conv(F.substring(band_hash, 8 * word_index + 1, 8), 16, 10).cast("long")
        )
        for word_index in range(DIGEST_BYTES // 4)
    }
    with_roots = with_window_measures(
        bands.union(empty_bands), ["conv_id"], [F.col("band")], xor_measures
    )
    root = F.concat(*(_hex(name, 8) for name in xor_measures))
    return materialize(
        with_roots.select("conv_id", "band", "is_last", _path_column(root))
    )


def _prefix_xor(value: Column) -> WindowMeasure:
    def xor_preceding(values: Column, window: WindowSpec) -> Column:
        return fill_null(
            F.bit_xor(values).over(window.rowsBetween(Window.unboundedPreceding, -1)), 0
        )

    return WindowMeasure(
        lambda window: xor_preceding(value, window),
        lambda order: F.bit_xor(value),
        xor_preceding,
        lambda local_xor, carry: local_xor.bitwiseXOR(fill_null(carry, 0)),
    )


def _with_subtree_totals(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Add the totals of deeper bands to each path's end, attributing each deeper trie to its minimum ``conv_id``."""
    deeper_paths = paths.where("band > 0").withColumns(
        dict.fromkeys(_SUBTREE_COLUMNS, F.lit(0))
    )
    # Each deeper trie replaces one leaf of its parent band, hence n_leaves - 1.
    totals = _build_trie_nodes(deeper_paths, shard_turns).where("level = 0")
    totals = totals.selectExpr(
        "conv_id",
        "band - 1 AS band",
        "n_children",
        "n_leaves - 1 AS n_leaves",
        "saved_tokens",
    )
    with_totals = paths.join(totals, ["conv_id", "band"], "left").fillna(0)
    subtree_sums = {
        "leaves_below": running_sum(F.col("n_leaves")),
        "saved_below": running_sum(F.col("saved_tokens")),
    }
    rolled_up = with_window_measures(
        with_totals, ["conv_id"], [-F.col("band")], subtree_sums, sample_of=paths
    )
    return materialize(
        rolled_up.select(
            *paths.columns, F.col("n_children").alias("children_below"), *subtree_sums
        )
    )


def _build_trie_nodes(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Build fully aggregated trie nodes from the paths, each with its ``band`` and ``level`` below the band's root."""
    unique_paths = paths.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        *(F.sum(name).alias(name) for name in _SUBTREE_COLUMNS),
    )
    unique_paths = materialize(unique_paths.withColumn("bytes", F.length("path")))
    splitters = choose_splitters(
        unique_paths, "path", "bytes", shard_turns * STEP_BYTES, MAX_SHARDS
    )
    get_skeleton = broadcast_lazy_object(paths.sparkSession, SplitterTrie, splitters)
    shards = sorted_shards(unique_paths.drop("bytes"), "path", splitters).select(
        *PATH_COLUMNS
    )
    nodes = materialize(
        map_partition_rows(
            shards,
            lambda rows: traverse_shard(get_skeleton(), rows),
            StructType.fromDDL(SHARD_NODE_SCHEMA),
        )
    )

    partial_aggs = nodes.where("skeleton_id IS NOT NULL").groupBy(
        "skeleton_id", "parent_skeleton_id", "band", "level"
    )
    skeleton_nodes = partial_aggs.agg(
        F.min("conv_id").alias("conv_id"),
        F.max("ending").alias("ending"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )
    parents = skeleton_nodes.selectExpr(
        "skeleton_id AS parent_skeleton_id", "conv_id AS skeleton_conv_id"
    )
    return (
        nodes.where("skeleton_id IS NULL")
        .unionByName(skeleton_nodes, allowMissingColumns=True)
        .join(F.broadcast(parents), "parent_skeleton_id", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "skeleton_conv_id"))
    )
