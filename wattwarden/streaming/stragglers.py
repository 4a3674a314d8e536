"""Watermarks on ingestion time (``received_at``), used to bound a job's state and quarantine late rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.session import materialize
from wattwarden.sources.outputs import Commit, Table
from wattwarden.streaming.seen_ids import deduplicate_and_store

BEHIND_WATERMARK = "behind_watermark"

LATE_ROWS = Table("stragglers")

_HOUR_MICROS = 3_600_000_000
_MIN_TIMESTAMP_MICROS = -(1 << 63)


def deduplicate_within_watermark(
    commit: Commit,
    state_table: Table,
    batch_df: DataFrame,
    id_column: str,
    watermark_delay: str,
) -> DataFrame:
    """Return the deduplicated new rows as a scratch table, retaining ids for ``watermark_delay`` after ``received_at``.

    A row that lags that far behind the latest row of all earlier batches is indistinguishable from a redelivery. It
    goes to `LATE_ROWS` in the same commit instead, so every row is processed, dropped as a duplicate or quarantined.

    Duplicates share their ``received_at``, so ids are stored in hourly blocks and a batch reads only its own hours,
    however sparse the ids are. Expired hours are evicted each time the watermark advances by half the delay.
    """
    watermark_key = f"horizon of {state_table.name}"
    last_eviction_key = f"last sweep of {state_table.name}"
    watermark = commit.notes.get(watermark_key, _MIN_TIMESTAMP_MICROS)
    received_micros = F.unix_micros("received_at")
    is_late = received_micros <= watermark
    max_received_micros, delay_micros, late_count = batch_df.agg(
        F.max(received_micros),
        _interval_to_micros(watermark_delay),
        F.count_if(is_late),
    ).first()
    if late_count:
        commit.set_aside(
            LATE_ROWS,
            batch_df.where(is_late).withColumn("reason", F.lit(BEHIND_WATERMARK)),
        )
    if max_received_micros is not None:
        commit.notes[watermark_key] = watermark = max(
            watermark, max_received_micros - delay_micros
        )
    if commit.output.has(state_table) and watermark - commit.notes.get(
        last_eviction_key, _MIN_TIMESTAMP_MICROS
    ) >= max(delay_micros // 2, _HOUR_MICROS):
        commit.notes[last_eviction_key] = watermark
        commit.replace(
            state_table,
            commit.output.read(state_table).where(
                F.col("id_block") >= watermark // _HOUR_MICROS
            ),
        )
    hour = F.call_function(
        "div",
        received_micros - F.pmod(received_micros, F.lit(_HOUR_MICROS)),
        F.lit(_HOUR_MICROS),
    )
    return deduplicate_and_store(
        commit,
        state_table,
        batch_df.where(~is_late),
        id_column,
        materialize,
        block=hour,
    )


def advance_watermark(commit: Commit, batch_df: DataFrame) -> None:
    """Record the latest ``received_at`` seen so far in the commit metadata.

    Spark advances its watermark the same way: between batches, and in whole milliseconds.
    """
    previous_max_millis = commit.notes.get("clock", 0)
    commit.notes["clock"] = max(
        previous_max_millis,
        batch_df.agg(F.unix_millis(F.max("received_at"))).first()[0] or 0,
    )
    commit.notes["previous clock"] = previous_max_millis


def get_late_event_watermark(commit: Commit, watermark_delay: str) -> Column:
    """Return the watermark up to which Spark drops this batch's rows. It lags one batch, so call before `advance_watermark`."""
    previous_max_micros = F.lit(1000 * commit.notes.get("previous clock", 0))
    return F.timestamp_micros(
        F.greatest(previous_max_micros - _interval_to_micros(watermark_delay), F.lit(0))
    )


def _interval_to_micros(interval: str) -> Column:
    return F.unix_micros(
        F.timestamp_micros(F.lit(0)) + F.lit(interval).cast("interval")
    )
