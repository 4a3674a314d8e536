"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Spark detects each row's fault and applies the edits. `edit_search` receives only a conversation's shape (one
character per row encoding its role and fault), never its text. Conversations are processed in bounded segments;
nearly all fit in one and are shuffled once. Longer ones are split using a distributed prefix sum. Each segment's
cost is computed for every pair of entry and exit states, and those few costs determine the boundary states.
The resulting edits are identical to those of a single search over the whole conversation.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wattwarden.functions.numbers import fill_null
from wattwarden.functions.series import evaluate_once
from wattwarden.llm.edit_search import (
    DELETE_COST,
    MUST_DELETE,
    END,
    START,
    find_min_cost_path,
    crossings,
    route,
)
from wattwarden.llm.joins import broadcast_or_salted_join
from wattwarden.llm.tasks import make_arrow_udf, digest, sanitize_text
from wattwarden.operators.ordered import with_window_measures, running_sum
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.session import materialize

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
ROLES = {"u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Bounds the recursion depth, since the search recurses once per row of a segment.
MAX_SEGMENT_ROWS = 256
# Every BYTES_PER_ROW bytes of text count as an extra row, which also bounds a segment's size in bytes.
BYTES_PER_ROW = 16_384
_CUT_POINT_CHARS = 100


def repair_conversations(
    turns: DataFrame, *, segment_rows: int = MAX_SEGMENT_ROWS
) -> DataFrame:
    """Repair ``conv_id, turn, role, text`` rows and return segments for `get_repaired_turns` and `repair_report`.

    Rows are ordered by turn (nulls first), role and text. Each row gets the first fault that applies: *blank* if it
    is empty or all whitespace, *duplicate* if its role and text occurred earlier, and *truncated* unless it ends in
    ``.``, ``!`` or ``?``. Keeping a row costs 0, changing its role or inserting an empty turn costs 2, and deleting
    it costs 3. Blanks and duplicates must be deleted, and retaining a truncated row costs 1 extra. Ties between
    minimum-cost repairs are broken by the ASCII order of their edit codes. Roles are matched by their first letter.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Repeated rows
    count as duplicates. Other columns are ignored, and empty input returns no rows. ``turns`` is scanned up to
    three times.
    """
    if not 1 <= segment_rows <= MAX_SEGMENT_ROWS:
        raise ValueError(f"A segment has from 1 to {MAX_SEGMENT_ROWS} rows")
    # Wrap the id in a struct to make the join key null-safe.
    df = turns.select(
        F.struct("conv_id").alias("key"),
        F.col("turn").cast("long").alias("turn"),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    )
    size_flags = df.groupBy("key").agg(
        (F.sum(_row_weight()) > segment_rows).alias("is_long")
    )
    long_conv_keys = materialize(size_flags.where("is_long"))
    if long_conv_keys.isEmpty():
        return _apply_segment_edits(_build_single_segments(df))
    df = broadcast_or_salted_join(
        df.withColumn("salt", F.hash("turn", "text")),
        long_conv_keys,
        "key",
        spread_by="salt",
    )
    segments = _split_long_conversations(df.where("is_long"), segment_rows)
    return _apply_segment_edits(
        _build_single_segments(df.where("is_long IS NULL")).unionByName(segments)
    )


def get_repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode repaired segments into ``conv_id, turn, role, text`` rows. Turns start at 0, with gaps between segments."""
    turn_offset = F.col("segment") * (2 * MAX_SEGMENT_ROWS + 2)
    exploded = segments.select("conv_id", "segment", F.posexplode("turns"))
    return exploded.select(
        "conv_id", (turn_offset + F.col("pos")).alias("turn"), "col.role", "col.text"
    )


def repair_report(segments: DataFrame) -> DataFrame:
    """Summarize the faults found and the edits applied in each conversation.

    Reports the counts of missing turn numbers (``gaps``), rows with each fault and ``illegal`` role transitions, plus
    the repair ``cost`` and its ``audit``: the ordered edit codes K (keep), R (change role), D (delete) and I (insert).
    """

    def concat_segments(name: str) -> Column:
        return F.array_join(
            F.sort_array(F.collect_list(F.struct("segment", name)))[name], ""
        )

    # Only a segment's first and last turn numbers can also appear in another segment.
    turn_numbers = F.col("turn_numbers")
    bounds = F.array_distinct(
        F.array_compact(F.array(F.array_min(turn_numbers), F.array_max(turn_numbers)))
    )
    distinct_count = F.sum(F.size(turn_numbers) - F.size(bounds)) + F.size(
        F.array_distinct(F.flatten(F.collect_list(bounds)))
    )
    span = (
        F.max(F.array_max(turn_numbers)).cast("decimal(20,0)")
        - F.min(F.array_min(turn_numbers))
        + 1
    )
    valid_transitions = F.regexp_count(
        concat_segments("initials"), F.lit("s(?=u)|u(?=a)|a(?=u)")
    )
    return segments.groupBy("conv_id").agg(
        fill_null(span - distinct_count, 0).try_cast("long").alias("gaps"),
        *(F.sum(fault).alias(fault) for fault in FAULTS),
        (F.sum(F.length("initials")) - 1 - valid_transitions).alias("illegal"),
        F.sum("cost").alias("cost"),
        concat_segments("audit").alias("audit"),
    )


def _row_weight() -> Column:
    return 1 + F.floor(F.octet_length("text") / BYTES_PER_ROW)


def _build_single_segments(df: DataFrame) -> DataFrame:
    # Repartition first: collecting rows doesn't reduce their size, so map-side aggregation wouldn't help.
    defaults = {
        "segment": F.lit(0).cast("long"),
        "copies": F.lit(1).cast("long"),
        "came_earlier": F.lit(False),
    }
    return _aggregate_segments(df.repartition("key").withColumns(defaults)).withColumn(
        "passage", F.lit(START + END)
    )


def _split_long_conversations(df: DataFrame, segment_rows: int) -> DataFrame:
    """Split long conversations into segments, storing each segment's entry and exit states in ``passage``."""
    deduped = df.groupBy("key", "turn", "role", "text").agg(
        F.count("*").alias("copies")
    )
    deduped = materialize(
        deduped.withColumn(
            "content", digest(F.to_json(F.struct("key", "role", "text")))
        )
    )
    first_occurrences = deduped.groupBy("content").agg(
        F.min(F.struct("turn")).alias("first")
    )
    flagged = salted_lookup_join(
        deduped, first_occurrences, "content", spread_by="turn"
    ).select(
        *deduped.drop("content").columns,
        (F.struct("turn") != F.col("first")).alias("came_earlier"),
    )
    sort_cols = [F.col("turn"), F.col("role"), F.col("text")]
    sample_source = deduped.withColumn("text", F.substring("text", 1, _CUT_POINT_CHARS))
    weighted = with_window_measures(
        flagged,
        ["key"],
        sort_cols,
        {"weight": running_sum(_row_weight())},
        sample_of=sample_source,
    )
    segments = materialize(
        _aggregate_segments(
            weighted.withColumn(
                "segment", F.floor((F.col("weight") - 1) / segment_rows)
            )
        )
    )

    transitions = _make_distinct_value_udf(
        segments, crossings, "array<struct<entry string, goal string, cost int>>"
    )("shape")
    sorted_segments = F.sort_array(F.collect_list(F.struct("segment", "ways"))).alias(
        "all"
    )
    candidates = (
        segments.select("key", "segment", transitions.alias("ways"))
        .groupBy("key")
        .agg(sorted_segments)
    )
    best_paths = candidates.select(
        "key",
        "all.segment",
        make_arrow_udf(df.sparkSession, _compute_segment_transitions, "array<string>")(
            "all.ways"
        ).alias("passage"),
    )
    return segments.join(
        best_paths.select("key", F.inline(F.arrays_zip("segment", "passage"))),
        ["key", "segment"],
    )


def _compute_segment_transitions(conversations: pa.Array) -> pa.Array:
    candidates = (
        [[tuple(edge.values()) for edge in edges.as_py()] for edges in segments]
        for segments in conversations
    )
    return pa.array(map(route, candidates), pa.list_(pa.string()))


def _aggregate_segments(df: DataFrame) -> DataFrame:
    """Aggregate each segment into its sorted ``rows``, their ``faults`` (null for valid rows) and its ``shape``."""

    def detect_fault(row: Column, index: Column) -> Column:
        trimmed = F.rtrim(row.text, F.lit(WHITE_SPACE))
        is_duplicate = F.exists(
            F.slice("rows", 1, index),
            lambda other: (other.text == row.text) & (other.role == row.role),
        )
        is_complete = (
            trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
        )
        return (
            F.when(trimmed == "", BLANK)
            .when(row.came_earlier | is_duplicate, DUPLICATE)
            .when(~is_complete, TRUNCATED)
        )

    def encode_row(row: Column, fault: Column) -> Column:
        return (
            F.when(fault.isNull(), _role_initial(row))
            .when(fault == TRUNCATED, F.upper(_role_initial(row)))
            .otherwise(MUST_DELETE)
        )

    sorted_rows = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", "copies", "came_earlier"))
    )
    segments = df.groupBy("key", "segment").agg(sorted_rows.alias("rows"))
    segments = segments.withColumn("faults", F.transform("rows", detect_fault))
    return segments.select(
        "*",
        evaluate_once(shape=F.array_join(F.zip_with("rows", "faults", encode_row), "")),
    )


def _role_initial(row: Column) -> Column:
    initial = F.substring(row.role, 1, 1)
    return F.when(initial.isin("s", "u", "a"), initial).otherwise("o")


def _apply_segment_edits(segments: DataFrame) -> DataFrame:
    """Plan and apply each segment's edits. Extra copies of a row are deleted immediately after that row's edit."""

    def get_source_row(edit: Column) -> Column:
        return F.get("rows", edit.row)

    def build_edit_codes(edit: Column) -> Column:
        return F.concat(
            edit.initial,
            F.repeat(
                F.lit("D"), fill_null(get_source_row(edit).copies - 1, 0).cast("int")
            ),
        )

    def build_turn(edit: Column) -> Column:
        role = F.coalesce(edit.role, get_source_row(edit).role)
        text = fill_null(get_source_row(edit).text, "")
        return F.struct(role.alias("role"), text.alias("text"))

    def sum_over_rows(count_fn: Callable[[Column, Column], Column]) -> Column:
        return F.aggregate(
            F.zip_with("faults", "rows.copies", count_fn),
            F.lit(0).cast("long"),
            lambda acc, x: acc + x,
        )

    plan_schema = (
        "struct<cost long, edits array<struct<initial string, row int, role string>>>"
    )
    planned = segments.withColumn(
        "plan",
        _make_distinct_value_udf(segments, _plan_edits, plan_schema)(
            F.concat("passage", "shape")
        ),
    )
    return planned.select(
        "key.conv_id",
        "segment",
        (F.col("passage") == START + END).alias("is_whole"),
        F.transform(
            F.filter("plan.edits", lambda edit: edit.initial != "D"), build_turn
        ).alias("turns"),
        F.array_join(F.transform("plan.edits", build_edit_codes), "").alias("audit"),
        (
            F.col("plan.cost")
            + DELETE_COST * sum_over_rows(lambda _, copies: copies - 1)
        ).alias("cost"),
        sum_over_rows(
            lambda fault, copies: F.when(fault == BLANK, copies).otherwise(0)
        ).alias(BLANK),
        sum_over_rows(
            lambda fault, copies: F.when(fault == BLANK, 0)
            .when(fault == DUPLICATE, copies)
            .otherwise(copies - 1)
        ).alias(DUPLICATE),
        sum_over_rows(
            lambda fault, _: F.when(fault == TRUNCATED, 1).otherwise(0)
        ).alias(TRUNCATED),
        F.array_join(
            F.transform(
                "rows", lambda row: F.repeat(_role_initial(row), row.copies.cast("int"))
            ),
            "",
        ).alias("initials"),
        F.array_distinct(F.array_compact("rows.turn")).alias("turn_numbers"),
    )


def _plan_edits(problem: str) -> tuple[int, list[tuple[str, int | None, str | None]]]:
    """Return the minimum repair cost and an ``(edit code, row index, new role)`` tuple for each edit.

    ``problem`` concatenates the segment's entry state, exit state and shape.
    """
    path = find_min_cost_path(problem[2:], *problem[:2])
    row_indices = iter(range(len(problem)))
    return path.cost, [
        (
            edit_code,
            None if edit_code == "I" else next(row_indices),
            ROLES[state] if edit_code in "IR" else None,
        )
        for edit_code, state in zip(path.audit, path.states)
    ]


def _make_distinct_value_udf(
    df: DataFrame, func: Callable[[str], object], return_type: str
) -> Callable:
    """Create an Arrow UDF that calls ``func`` once per distinct string in a batch, since most shapes repeat."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        return pa.array(map(func, encoded.dictionary.to_pylist()), arrow_type).take(
            encoded.indices
        )

    return make_arrow_udf(df.sparkSession, process_batch, return_type)
