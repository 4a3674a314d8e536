"""Fault lifecycle: reported, resolved by an operator, then acknowledged by the consumer.

Actions are applied per meter in timestamp order:

* a report opens a fault unless one is pending;
* a resolve action closes the oldest pending fault, if any;
* an acknowledgement applies to the oldest resolved, unacknowledged fault, if any.

Looping over each meter's history would turn one hot meter into a straggler task. Instead, every
outcome is derived from running counts, which `with_window_measures` computes for histories of any
length:

* A fault is pending if the stored pending faults outnumber the resolve actions so far, or if the
  latest report or resolve action was a report.
* Faults close in FIFO order, so the n-th opening and n-th closing share sequence number n (``ticket``).
* A ticket is matched to the first acknowledgement that follows its closing, the previous ticket's
  acknowledgement, and those consumed by older stored faults. This recurrence reduces to a running
  maximum over the tickets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.numbers import fill_null
from wattwarden.functions.rules import (
    ACKNOWLEDGE,
    PENDING,
    REPORT,
    RESOLVE,
    RESOLVED,
    awaits_acknowledgement,
    reported_fault_type,
)
from wattwarden.operators.duplicates import drop_redeliveries
from wattwarden.operators.ordered import (
    group_total,
    oldest_first,
    with_window_measures,
    position,
    previous,
    running_count,
    running_max,
)
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.outputs import Output, Table
from wattwarden.sources.tables import ACTIONS, FAULTS

STORED, NEW = "stored", "new"
OPERATOR = "Admin"

FAULT_TABLE = Table("faults", key=("origin", "fault_id"), found_by=("meter_id",))
APPLIED_ACTIONS = Table("applied_actions")
REJECTED_REPORTS = Table("refused_reports")

# Sort order of a meter's events: stored faults, then faults added by earlier merges, then actions.
_STORED_PHASE, _ADDED_PHASE, _ACTION_PHASE = range(3)
_EVENT_COLUMNS = ("meter_id", "phase", "ts", "event_id", "kind")

# A fault stored as both pending and acknowledged consumes a resolve action but no acknowledgement.
_PENDING_BUT_MARKED = "Pending, marked"


def get_distinct_actions(actions: DataFrame) -> DataFrame:
    """Return the deduplicated result of `typed_actions`."""
    fault_actions = typed_actions(actions)
    return drop_redeliveries(fault_actions, *fault_actions.columns)


def typed_actions(actions: DataFrame) -> DataFrame:
    """Select report, resolve and acknowledge actions that have a meter ID, deriving ``fault_type`` from their text."""
    fault_actions = actions.where(
        F.col("meter_id").isNotNull() & _is_kind(REPORT, RESOLVE, ACKNOWLEDGE)
    )
    fault_type = reported_fault_type(F.col("report_text")).alias("fault_type")
    return fault_actions.select(
        "action_id", "meter_id", "ts", "kind", "report_text", fault_type
    )


def with_stored_origin(faults: DataFrame) -> DataFrame:
    """Add an ``origin`` column to stored faults to distinguish their IDs from report IDs."""
    return faults.select(F.lit(STORED).alias("origin"), "*")


def reports_to_faults(actions: DataFrame) -> DataFrame:
    """Convert each report to the pending fault it would open if accepted."""
    reports = actions.where(_is_kind(REPORT)).withColumnsRenamed(
        {"action_id": "fault_id", "report_text": "description"}
    )
    return (
        reports.withColumn("status", F.lit(PENDING))
        .to(FAULTS.struct)
        .select(F.lit(NEW).alias("origin"), "*")
    )


def compute_action_outcomes(actions: DataFrame) -> DataFrame:
    """Replay actions against an empty fault table and return whether each was applied, and to which report.

    ``actions`` is the materialized result of `get_distinct_actions`.
    """
    applied_actions = _find_accepted_reports(actions).select(
        F.explode(
            F.array_compact(F.array("report_id", "resolve_id", "acknowledge_id"))
        ).alias("action_id"),
        "report_id",
    )
    return actions.join(applied_actions, "action_id", "left").select(
        "action_id",
        "meter_id",
        "kind",
        F.col("report_id").isNotNull().alias("applied"),
        "report_id",
    )


def compute_fault_changes(faults: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the faults that the actions open, close or acknowledge, with ``closed_at`` and ``acknowledged_at``.

    ``actions`` is the materialized result of `get_distinct_actions`.
    """
    events = _replay_events(
        _faults_to_events(faults).unionByName(_actions_to_events(actions))
    )
    tickets = materialize(
        _build_tickets(events).where(
            (F.col("phase") == _ACTION_PHASE) | F.col("closed_at").isNotNull()
        )
    )
    acks = events.where(_is_kind(ACKNOWLEDGE)).selectExpr(
        "meter_id", "acks AS ack_no", "ts AS acknowledged_at"
    )

    # Assign the n-th acknowledgement without a matching ticket to the n-th previously resolved fault.
    unmatched_acks = acks.join(tickets, ["meter_id", "ack_no"], "left_anti")
    unmatched_acks = with_window_measures(
        unmatched_acks,
        ["meter_id"],
        [F.col("ack_no")],
        {"unmarked": position()},
        sample_of=acks,
    )
    resolved = events.where(_is_kind(RESOLVED)).selectExpr(
        "meter_id", "unmarked", "phase", "event_id AS fault_id"
    )
    changes = tickets.join(acks, ["meter_id", "ack_no"], "left").unionByName(
        resolved.join(unmatched_acks, ["meter_id", "unmarked"]),
        allowMissingColumns=True,
    )
    return changes.select(
        _origin().alias("origin"), "fault_id", "closed_at", "acknowledged_at"
    )


def apply_actions(faults: DataFrame, actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply actions to a fault table and return the new or changed rows and the rejected reports.

    ``actions`` is the materialized result of `get_distinct_actions`.
    """
    events = _replay_events(
        _faults_to_events(faults).unionByName(_actions_to_events(actions))
    )
    tickets = materialize(_build_tickets(events))

    # Assign acknowledgements without a matching ticket to previously resolved faults, oldest first.
    used_ack_counts = tickets.groupBy("meter_id").agg(
        F.count_if("acknowledged").alias("acks_used")
    )
    already_resolved = salted_lookup_join(
        events.where(_is_kind(RESOLVED)),
        used_ack_counts,
        "meter_id",
        spread_by="event_id",
    )
    newly_acked = already_resolved.where(
        F.col("unmarked") + fill_null("acks_used", 0) <= F.col("all_acks")
    ).select(
        "phase", F.col("event_id").alias("fault_id"), F.lit(True).alias("acknowledged")
    )
    changes = (
        tickets.where(
            (F.col("phase") == _ACTION_PHASE) | F.col("closed_at").isNotNull()
        )
        .select("phase", "fault_id", "acknowledged", "closed_at")
        .unionByName(newly_acked, allowMissingColumns=True)
    )

    reports = reports_to_faults(actions).withColumn("phase", F.lit(_ACTION_PHASE))
    candidates = faults.withColumn("phase", _fault_phase()).unionByName(reports)
    is_closed = F.col("closed_at").isNotNull()
    updated = candidates.join(changes, ["phase", "fault_id"]).withColumns(
        {
            "status": F.when(is_closed, RESOLVED).otherwise(F.col("status")),
            "resolved_at": F.coalesce("closed_at", "resolved_at"),
            "resolved_by": F.when(is_closed, OPERATOR).otherwise(F.col("resolved_by")),
            "consumer_ack": F.when(F.col("acknowledged"), True).otherwise(
                F.col("consumer_ack")
            ),
        }
    )
    return updated.select(*faults.columns), _find_rejected_reports(events, actions)


def refused_reports(faults: DataFrame, actions: DataFrame) -> DataFrame:
    """Replay actions against a fault table and return each rejected report with the fault that blocks it.

    ``actions`` is the materialized result of `get_distinct_actions`.
    """
    return _find_rejected_reports(
        _replay_events(
            _faults_to_events(faults).unionByName(_actions_to_events(actions))
        ),
        actions,
    )


def run_desk_merge(
    spark: SparkSession, faults_path: str, actions_path: str, output_path: str
) -> Output:
    """Merge app actions into the fault table, initialized from the stored faults, and record rejected reports.

    The merge is idempotent: actions are recorded in the same commit as their effects, so none is applied twice.
    """
    actions = get_distinct_actions(ACTIONS.read(spark, actions_path))
    output = Output(spark, output_path)
    output.start_with(FAULT_TABLE, with_stored_origin(FAULTS.read(spark, faults_path)))
    with output.commit() as commit:
        new_actions = commit.append_unseen(APPLIED_ACTIONS, actions, "action_id")
        updated, rejected = apply_actions(
            output.read_near(FAULT_TABLE, new_actions), new_actions
        )
        commit.upsert(FAULT_TABLE, updated)
        commit.append(REJECTED_REPORTS, rejected)
    return output


def _is_kind(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def _origin() -> Column:
    return F.when(F.col("phase") == _STORED_PHASE, STORED).otherwise(NEW)


def _fault_phase() -> Column:
    return F.when(F.col("origin") == STORED, _STORED_PHASE).otherwise(_ADDED_PHASE)


def _faults_to_events(faults: DataFrame) -> DataFrame:
    """Convert faults that are pending or awaiting acknowledgement to events, using their status as the kind."""
    is_actionable = F.col("meter_id").isNotNull() & (
        (F.col("status") == PENDING) | awaits_acknowledgement()
    )
    kind = F.when(F.col("consumer_ack"), _PENDING_BUT_MARKED).otherwise(F.col("status"))
    return (
        faults.where(is_actionable)
        .select("meter_id", _fault_phase(), "ts", "fault_id", kind)
        .toDF(*_EVENT_COLUMNS)
    )


def _actions_to_events(actions: DataFrame) -> DataFrame:
    return actions.select(
        "meter_id", F.lit(_ACTION_PHASE), "ts", "action_id", "kind"
    ).toDF(*_EVENT_COLUMNS)


def _replay_events(events: DataFrame) -> DataFrame:
    """Add per-meter running counts to each event and flag whether it ``opens`` or ``closes`` a fault."""
    is_stored_pending = _is_kind(PENDING, _PENDING_BUT_MARKED)
    earlier_resolves = F.col("resolves") - _is_kind(RESOLVE).cast("int")
    was_pending = (F.col("stored_pending") > earlier_resolves) | F.col(
        "last_move"
    ).eqNullSafe(REPORT)
    opens_fault = is_stored_pending | (_is_kind(REPORT) & ~was_pending)
    closes_fault = _is_kind(RESOLVE) & was_pending
    replayed = with_window_measures(
        events,
        ["meter_id"],
        [F.col("phase"), oldest_first("ts"), F.col("event_id")],
        {
            "stored_pending": running_count(is_stored_pending),
            "unmarked": running_count(_is_kind(RESOLVED)),
            "resolves": running_count(_is_kind(RESOLVE)),
            "last_move": previous(F.when(_is_kind(REPORT, RESOLVE), F.col("kind"))),
            "acks": running_count(_is_kind(ACKNOWLEDGE)),
            "all_acks": group_total(_is_kind(ACKNOWLEDGE).cast("int")),
        },
        {
            "openings": running_count(opens_fault),
            "closings": running_count(closes_fault),
            "marks_needed": running_count(opens_fault & ~_is_kind(_PENDING_BUT_MARKED)),
        },
    )
    return materialize(
        replayed.withColumns({"opens": opens_fault, "closes": closes_fault})
    )


def _find_rejected_reports(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Join each rejected report to the oldest fault pending at that time, which is the next ticket to close."""
    rejected = events.where(_is_kind(REPORT) & ~F.col("opens")).select(
        F.col("event_id").alias("action_id"),
        F.struct("meter_id", (F.col("closings") + 1).alias("no")).alias("ticket"),
    )
    pending = events.where("opens").select(
        F.struct("meter_id", F.col("openings").alias("no")).alias("ticket"),
        _origin().alias("pending_origin"),
        F.col("event_id").alias("pending_fault_id"),
    )
    blocking_faults = salted_lookup_join(
        rejected, pending, "ticket", spread_by="action_id"
    ).drop("ticket")
    return actions.drop("kind").join(blocking_faults, "action_id")


def _build_tickets(events: DataFrame) -> DataFrame:
    """Return one row per fault that was ever pending, with its closing event and required acknowledgement number."""
    open_events = events.where("opens").select(
        "meter_id",
        F.col("openings").alias("ticket"),
        "phase",
        F.col("event_id").alias("fault_id"),
        F.when(~_is_kind(_PENDING_BUT_MARKED), F.col("marks_needed")).alias("turn"),
        "unmarked",
        "all_acks",
    )
    close_events = events.where("closes").select(
        "meter_id",
        F.col("closings").alias("ticket"),
        F.col("event_id").alias("closed_by"),
        F.col("ts").alias("closed_at"),
        "acks",
    )
    # Number of acknowledgements that occurred too early to apply to this ticket or any earlier one.
    early_ack_count = running_max(F.col("acks") - F.col("turn") + 1)
    tickets = with_window_measures(
        open_events.join(close_events, ["meter_id", "ticket"], "left"),
        ["meter_id"],
        [F.col("ticket")],
        {"too_early": early_ack_count},
        sample_of=open_events,
    )
    ack_no = F.when(
        F.col("closed_at").isNotNull(),
        F.col("turn") + F.greatest("unmarked", "too_early"),
    )
    return tickets.withColumns(
        {
            "ack_no": ack_no,
            "acknowledged": fill_null(ack_no <= F.col("all_acks"), False),
        }
    )


def _find_accepted_reports(actions: DataFrame) -> DataFrame:
    """Return the reports accepted starting from an empty fault table, with their resolve and acknowledge action IDs."""
    events = _replay_events(_actions_to_events(actions))
    acks = events.where(_is_kind(ACKNOWLEDGE)).select(
        "meter_id", F.col("acks").alias("ack_no"), "event_id"
    )
    return (
        _build_tickets(events)
        .join(acks, ["meter_id", "ack_no"], "left")
        .select(
            F.col("fault_id").alias("report_id"),
            F.col("closed_by").alias("resolve_id"),
            F.col("event_id").alias("acknowledge_id"),
        )
    )


@query
def fault_action_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay fault actions against an empty fault table and return whether each was applied, and to which report."""
    actions = get_distinct_actions(ACTIONS.load(spark, data_dir)).drop(
        "report_text", "fault_type"
    )
    return compute_action_outcomes(materialize(actions))


@query
def fault_desk_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fault table after applying all reports, resolutions and acknowledgements."""
    input_paths = (FAULTS.path_in(data_dir), ACTIONS.path_in(data_dir))
    return (
        run_desk_merge(spark, *input_paths, create_scratch_folder(spark, "faults"))
        .read(FAULT_TABLE)
        .drop("description")
    )


@query
def refused_fault_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reports rejected because a fault was already pending, each with the blocking fault."""
    actions = materialize(get_distinct_actions(ACTIONS.load(spark, data_dir)))
    return refused_reports(with_stored_origin(FAULTS.load(spark, data_dir)), actions)
