"""Bitmap-based stream deduplication, using one bit per seen id.

Each state row packs 64 consecutive ids into one word. Sequentially assigned ids fill whole words, which Parquet
compresses to a few bytes. The state is organized in blocks of about a million ids, so a batch reads only the blocks
containing its ids, however late they arrive. Everything runs in the JVM, and duplicates are combined map-side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.functions.numbers import fill_null
from wattwarden.sources.outputs import Commit, Table

_WORD_BITS, _BLOCK_BITS = 6, 20
_BLOCKS_PER_PERIOD = 1 << 32


def seen_ids_table(stream_name: str) -> Table:
    """Return the state table that tracks the ids seen by the named stream."""
    return Table(
        f"seen_{stream_name}", key=("id_word", "id_block"), found_by=("id_block",)
    )


def period_block_id(period: Column, id_column: str) -> Column:
    """Build a ``block`` id from a period number, such as a day, and the id's range; see `expire_periods`."""
    return period.cast("long") * _BLOCKS_PER_PERIOD + F.pmod(
        F.shiftright(id_column, _BLOCK_BITS), _BLOCKS_PER_PERIOD
    )


def expire_periods(commit: Commit, state_table: Table, before: int) -> None:
    """Evict the ids of all periods earlier than ``before``. The state must use `period_block_id` blocks."""
    commit.replace(
        state_table,
        commit.read(state_table).where(
            F.col("id_block") >= before * _BLOCKS_PER_PERIOD
        ),
    )


def deduplicate_and_store(
    commit: Commit,
    state_table: Table,
    batch_df: DataFrame,
    id_column: str,
    store: Callable[[DataFrame], DataFrame],
    block: Column | None = None,
) -> DataFrame:
    """Deduplicate a batch against itself and earlier commits, pass the new rows to ``store``, and record their ids.

    Ids must be non-null integers of any sign, and rows that share an id must be exact duplicates. ``block``
    overrides the default id-range block with another integer expression, which must also be non-null.
    """
    word_index = F.shiftright(id_column, _WORD_BITS)
    bit_mask = F.expr(f"shiftleft(1L, int({id_column} & 63))")
    state_keys = {
        "id_word": word_index,
        "id_block": F.shiftright(id_column, _BLOCK_BITS) if block is None else block,
    }
    new_rows, seen_bitmaps = batch_df.distinct(), None
    if commit.output.has(state_table):
        seen_bitmaps = commit.output.read_near(
            state_table, batch_df.withColumns(state_keys)
        ).withColumnRenamed("id_bits", "known_bits")
        new_rows = new_rows.withColumns(state_keys).join(
            seen_bitmaps, [*state_keys], "left"
        )
        new_rows = new_rows.where(
            fill_null("known_bits", 0).bitwiseAND(bit_mask) == 0
        ).select(*batch_df.columns)
    stored_rows = store(new_rows)

    bitmaps = (
        stored_rows.withColumns(state_keys)
        .groupBy(*state_keys)
        .agg(F.bit_or(bit_mask).alias("id_bits"))
    )
    if seen_bitmaps is not None:
        merged_bits = F.col("id_bits").bitwiseOR(fill_null("known_bits", 0))
        bitmaps = bitmaps.join(seen_bitmaps, [*state_keys], "left").select(
            *state_keys, merged_bits.alias("id_bits")
        )
    commit.upsert(state_table, bitmaps)
    return stored_rows
