"""Streaming fault lifecycle tracking: pending, resolved, acknowledged.

In-order actions need only their meter's open faults, which are stored in a separate table. A late action can
change the outcome of every later one, and may even turn an accepted report into a rejected one. Only then is
the meter's history read: its faults are rolled back to their state just before the late action, and the actions
from that point on are replayed. Both paths reuse the batch lifecycle plan's running counts, so a skewed meter
with a third of all actions is spread over many tasks and never has to fit in a single state store entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.numbers import fill_null
from wattwarden.functions.rules import PENDING, RESOLVED, awaits_acknowledgement
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.plans.desk.lifecycle import (
    NEW,
    OPERATOR,
    with_stored_origin,
    compute_fault_changes,
    reports_to_faults,
    typed_actions,
)
from wattwarden.plans.desk.portal import open_fault_counts
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.outputs import IS_DELETED, Commit, Output, Table
from wattwarden.sources.tables import ACTIONS, FAULTS
from wattwarden.streaming.jobs import Source, start_job
from wattwarden.streaming.runner import AVAILABLE_NOW, TriggerConfig, RunningJob

ACTION_LOG = Table("actions", key=("action_id",), found_by=("meter_id",))
LIVE_FAULTS = Table("faults", key=("origin", "fault_id"), found_by=("meter_id",))
OPEN_FAULTS = Table("open_faults", LIVE_FAULTS.key, LIVE_FAULTS.found_by)
FAULT_SUMMARIES = Table("desks", key=("meter_id",))

_TRANSITION_TIME_COLUMNS = ("closed_at", "acknowledged_at")


def fault_actions_source(actions_path: str) -> Source:
    """Return a source of the app's report, resolve and acknowledge actions, deduplicated by ``action_id``."""
    return Source(ACTIONS, actions_path, typed_actions, "action_id")


def initialize_fault_tables(output: Output, faults: DataFrame) -> None:
    """Seed the live fault tables from the stored ``faults``, unless they are already initialized.

    A repair always requires its own acknowledgement, even if the fault was stored as pending and acknowledged.
    """
    if output.has(FAULT_SUMMARIES):
        return
    faults = _with_initial_state(with_stored_origin(faults)).withColumn(
        IS_DELETED, F.lit(False)
    )
    null_last_action = (
        F.lit(None).cast("struct<ts timestamp, action_id bigint>").alias("last_action")
    )
    with output.commit() as commit:
        commit.copy(LIVE_FAULTS, faults)
        open_faults = commit.replace(
            OPEN_FAULTS, faults.where(F.col("meter_id").isNotNull() & _is_open())
        )
        commit.upsert(
            FAULT_SUMMARIES,
            open_faults.groupBy("meter_id")
            .agg(*open_fault_counts())
            .select("*", null_last_action),
        )


def apply_batch(commit: Commit, actions: DataFrame) -> None:
    """Apply a materialized `fault_actions_source` batch to the faults and recompute its meters' open fault counts."""
    output = commit.output
    sort_key = F.struct("ts", "action_id")
    action_ranges = actions.groupBy("meter_id").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    meters = materialize(
        action_ranges.join(
            output.read_near(FAULT_SUMMARIES, actions), "meter_id", "left"
        ).select(
            "meter_id",
            F.when(F.col("first") < F.col("last_action"), F.col("first.ts")).alias(
                "since"
            ),
            F.greatest("last", "last_action").alias("last_action"),
        )
    )
    faults = _lookup_meter_rows(output, OPEN_FAULTS, meters.where("since IS NULL"))
    actions_to_apply = actions
    if not (late_meters := meters.where("since IS NOT NULL")).isEmpty():
        logged_actions = _lookup_meter_rows(output, ACTION_LOG, late_meters).where(
            "ts >= since"
        )
        actions_to_apply = materialize(
            actions.unionByName(logged_actions.drop("since"))
        )
        faults = faults.unionByName(
            _lookup_meter_rows(output, LIVE_FAULTS, late_meters)
        )
    updated_faults = materialize(
        _apply_fault_actions(materialize(_rewind_faults(faults)), actions_to_apply)
    )

    commit.upsert(ACTION_LOG, actions)
    changed_faults = updated_faults.where("changed").drop("changed")
    commit.upsert(LIVE_FAULTS, changed_faults)
    commit.upsert(
        OPEN_FAULTS,
        changed_faults.withColumn(IS_DELETED, F.col(IS_DELETED) | ~_is_open()),
    )
    counts = (
        updated_faults.where(~F.col(IS_DELETED))
        .groupBy("meter_id")
        .agg(*open_fault_counts())
    )
    commit.upsert(
        FAULT_SUMMARIES,
        meters.join(counts, "meter_id", "left")
        .fillna(0)
        .select(*counts.columns, "last_action"),
    )


def start_lifecycle(
    spark: SparkSession,
    actions_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    *,
    faults_path: str = "",
) -> RunningJob:
    """Start a job that maintains the state of every fault and corrects it when an action arrives late.

    The fault table is seeded from ``faults_path`` if given, and otherwise starts empty.
    """
    output = Output(spark, output_path)
    initialize_fault_tables(
        output, FAULTS.read(spark, faults_path) if faults_path else FAULTS.empty(spark)
    )
    return start_job(
        "reports", [fault_actions_source(actions_path)], output, pace, apply_batch
    )


def accepted_reports(output: Output) -> DataFrame:
    """Return the current state of each accepted fault report."""
    reports = output.read(LIVE_FAULTS).where(F.col("origin") == NEW)
    return reports.select(
        F.col("fault_id").alias("report_id"),
        "meter_id",
        F.col("ts").alias("reported_at"),
        *("fault_type", "status", "resolved_at"),
        fill_null("consumer_ack", False).alias("consumer_ack"),
    )


def _is_open() -> Column:
    return fill_null((F.col("status") == PENDING) | awaits_acknowledgement(), False)


def _lookup_meter_rows(output: Output, table: Table, meters: DataFrame) -> DataFrame:
    rows = output.read_near(table, meters)
    return salted_lookup_join(
        rows,
        meters.select("meter_id", "since"),
        "meter_id",
        spread_by=table.key[-1],
        how="inner",
    )


def _with_initial_state(faults: DataFrame) -> DataFrame:
    """Add a snapshot of each fault's state before any action, and null transition timestamp columns."""
    initial_state = F.struct("status", "resolved_at", "resolved_by", "consumer_ack")
    return faults.withColumns(
        {
            "as_found": initial_state,
            **dict.fromkeys(_TRANSITION_TIME_COLUMNS, F.lit(None).cast("timestamp")),
        }
    )


def _with_transitions(
    faults: DataFrame, transition_times: dict[str, Column]
) -> DataFrame:
    """Set each fault's closed and acknowledged timestamps, and the columns derived from them."""
    is_closed, is_acknowledged = (
        F.col(name).isNotNull() for name in _TRANSITION_TIME_COLUMNS
    )
    initial_ack = F.col("as_found.consumer_ack")
    return faults.withColumns(transition_times).withColumns(
        {
            "status": F.when(is_closed, RESOLVED).otherwise(F.col("as_found.status")),
            "resolved_at": F.coalesce("closed_at", "as_found.resolved_at"),
            "resolved_by": F.when(is_closed, OPERATOR).otherwise(
                F.col("as_found.resolved_by")
            ),
            "consumer_ack": F.when(is_acknowledged, True)
            .when(is_closed & initial_ack, False)
            .otherwise(initial_ack),
        }
    )


def _rewind_faults(faults: DataFrame) -> DataFrame:
    """Roll faults back to just before ``since`` and return the open ones. A null ``since`` keeps the current state."""

    def is_rolled_back(timestamp: Column) -> Column:
        return fill_null(timestamp >= F.col("since"), False)

    existing = faults.where(~((F.col("origin") == NEW) & is_rolled_back(F.col("ts"))))
    flagged = existing.withColumn(
        "changed", is_rolled_back(F.greatest(*_TRANSITION_TIME_COLUMNS))
    )
    retained_times = {
        name: F.when(~is_rolled_back(F.col(name)), F.col(name))
        for name in _TRANSITION_TIME_COLUMNS
    }
    return _with_transitions(flagged, retained_times).where(_is_open()).drop("since")


def _apply_fault_actions(faults: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply actions to faults and reports. Rejected reports are marked deleted, as they may have been accepted before."""
    reports = _with_initial_state(reports_to_faults(actions)).withColumns(
        {"changed": F.lit(True), "is_report": F.lit(True)}
    )
    candidates = faults.withColumn("is_report", F.lit(False)).unionByName(reports)
    changes = compute_fault_changes(
        faults.withColumn("consumer_ack", F.lit(False)), actions
    )
    changes = changes.select(
        *LIVE_FAULTS.key, F.struct(*_TRANSITION_TIME_COLUMNS).alias("step")
    )
    joined = candidates.join(changes, list(LIVE_FAULTS.key), "left")
    updated_faults = _with_transitions(
        joined,
        {name: F.coalesce(f"step.{name}", name) for name in _TRANSITION_TIME_COLUMNS},
    )
    is_unmatched = F.isnull("step")
    flags = {
        "changed": F.col("changed") | ~is_unmatched,
        IS_DELETED: F.col("is_report") & is_unmatched,
    }
    return updated_faults.withColumns(flags).drop("step", "is_report")


@query
def stream_fault_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of every accepted fault report after all actions have been processed."""
    return accepted_reports(
        start_lifecycle(
            spark, ACTIONS.path_in(data_dir), create_scratch_folder(spark, "faults")
        ).wait()
    )
