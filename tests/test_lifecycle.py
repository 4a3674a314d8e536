"""Tests comparing the batch and streaming fault lifecycle with a sequential reference implementation."""

import random

import pytest

from tests.tables import at, collect_sorted_rows, write_table
from tests.work import measured
from wattwarden.plans.desk import lifecycle
from wattwarden.session import materialize
from wattwarden.sources.tables import ACTIONS, FAULTS
from wattwarden.streaming import reports
from wattwarden.streaming.reports import (
    ACTION_LOG,
    FAULT_SUMMARIES,
    LIVE_FAULTS,
    OPEN_FAULTS,
    accepted_reports,
    start_lifecycle,
)

ACTION_TYPES = ["report", "resolve", "acknowledge"]


def replay_actions(faults, actions):
    """Apply actions in order and return the fault table and the rejected reports with their blocking faults."""
    sorted_faults = sorted(
        faults, key=lambda fault: (fault["ts"] or at(days=-999), fault["fault_id"])
    )
    table = [
        {"origin": "stored", "resolved_at": None, **fault} for fault in sorted_faults
    ]
    rejected = []
    for action in actions:
        meter_faults = [
            fault for fault in table if fault["meter_id"] == action["meter_id"]
        ]
        pending = [fault for fault in meter_faults if fault["status"] == "Pending"]
        unacknowledged = [
            fault
            for fault in meter_faults
            if fault["status"] == "Resolved" and not fault["consumer_ack"]
        ]
        if action["kind"] == "report" and pending:
            rejected.append(
                (action["action_id"], pending[0]["origin"], pending[0]["fault_id"])
            )
        elif action["kind"] == "report":
            initial_state = dict(
                origin="new", status="Pending", resolved_at=None, consumer_ack=None
            )
            table.append(
                {
                    "fault_id": action["action_id"],
                    "meter_id": action["meter_id"],
                    **initial_state,
                }
            )
        elif action["kind"] == "resolve" and pending:
            pending[0].update(status="Resolved", resolved_at=action["ts"])
        elif action["kind"] == "acknowledge" and unacknowledged:
            unacknowledged[0]["consumer_ack"] = True
    columns = ("origin", "fault_id", "status", "resolved_at", "consumer_ack")
    return sorted(tuple(fault[name] for name in columns) for fault in table), sorted(
        rejected
    )


def sort_actions(actions):
    return sorted(actions, key=lambda action: (action["ts"], action["action_id"]))


def random_fault_histories(seed):
    """Generate many short meter histories with random action weights, plus a hot key with about a third of the rows."""
    rng = random.Random(seed)
    meters = ["hot"] * 100 + [f"m{i}" for i in range(200)]
    action_weights = {
        meter: [rng.uniform(0.2, 1) for _ in ACTION_TYPES] for meter in meters
    }
    faults = [
        {
            "fault_id": fault_id,
            "meter_id": rng.choice(meters),
            "ts": rng.choice([None, *(at(hours=hour) for hour in range(8))]),
            "status": rng.choice(
                ["Pending", "Pending", "Resolved", "Resolved", "Withdrawn"]
            ),
            "consumer_ack": rng.choice([True, False, None]),
        }
        for fault_id in range(1500)
    ]
    actions = [
        {
            "action_id": action_id,
            "meter_id": meter,
            "ts": at(hours=rng.randrange(30)),
            "kind": rng.choices(ACTION_TYPES, action_weights[meter])[0],
        }
        for action_id, meter in enumerate(rng.choices(meters, k=3600))
    ]
    return faults, actions


@pytest.mark.parametrize("deliveries", [1, 2])
def test_merge_matches_reference(spark, tmp_path, deliveries):
    faults, actions = random_fault_histories(deliveries)
    faults_path = write_table(tmp_path, FAULTS, faults)
    applied_actions = []
    for batch_index in range(deliveries):
        batch = actions[batch_index::deliveries]
        if deliveries > 1:
            batch = [
                {**action, "ts": action["ts"].replace(month=5 + batch_index)}
                for action in batch
            ]
        applied_actions += sort_actions(batch)
        actions_path = write_table(tmp_path, ACTIONS, batch)
        output = lifecycle.run_desk_merge(
            spark, faults_path, actions_path, str(tmp_path / "out")
        )
    expected_faults, expected_rejected = replay_actions(faults, applied_actions)
    merged_df = output.read(lifecycle.FAULT_TABLE)
    assert (
        collect_sorted_rows(
            merged_df, "origin", "fault_id", "status", "resolved_at", "consumer_ack"
        )
        == expected_faults
    )
    assert (
        collect_sorted_rows(
            output.read(lifecycle.REJECTED_REPORTS),
            "action_id",
            "pending_origin",
            "pending_fault_id",
        )
        == expected_rejected
    )


def test_stream_matches_reference_after_every_batch(spark, tmp_path):
    rng = random.Random(5)
    sorted_actions = sort_actions(random_fault_histories(5)[1])
    batches = [[] for _ in range(4)]
    for i, action in enumerate(sorted_actions):
        on_time_index = i * len(batches) // len(sorted_actions)
        batches[
            rng.randrange(len(batches)) if rng.random() < 0.1 else on_time_index
        ].append(action)
    seen = []
    for batch in batches:
        path = write_table(tmp_path, ACTIONS, batch + seen[::10])
        seen += batch
        output = start_lifecycle(spark, path, str(tmp_path / "out")).wait()
        table, _ = replay_actions([], sort_actions(seen))
        expected = [
            (fault_id, status, resolved_at, bool(ack))
            for _, fault_id, status, resolved_at, ack in table
        ]
        assert (
            collect_sorted_rows(
                accepted_reports(output),
                "report_id",
                "status",
                "resolved_at",
                "consumer_ack",
            )
            == expected
        )


def test_late_report_supersedes_newer_report_without_rewriting_closed_faults(
    spark, tmp_path
):
    def run_batch(*actions):
        rows = [
            {"action_id": hour, "meter_id": "m", "ts": at(hours=hour), "kind": kind}
            for hour, kind in actions
        ]
        return start_lifecycle(
            spark, write_table(tmp_path, ACTIONS, rows), str(tmp_path / "out")
        ).wait()

    output = run_batch(
        (1, "report"), (2, "resolve"), (3, "acknowledge"), (6, "report"), (7, "resolve")
    )
    assert collect_sorted_rows(
        accepted_reports(output), "report_id", "resolved_at"
    ) == [(1, at(hours=2)), (6, at(hours=7))]
    output = run_batch((5, "report"))
    assert collect_sorted_rows(
        accepted_reports(output), "report_id", "resolved_at"
    ) == [(1, at(hours=2)), (5, at(hours=7))]
    assert collect_sorted_rows(
        spark.read.parquet(output.folders(LIVE_FAULTS)[-1]), "fault_id"
    ) == [(5,), (6,)]


def test_late_action_materializes_only_affected_meter_rows(
    spark, tmp_path, monkeypatch
):
    def run_batch(rows):
        start_lifecycle(
            spark, write_table(tmp_path, ACTIONS, rows), str(tmp_path / "out")
        ).wait()

    run_batch(
        [
            {"action_id": n, "meter_id": f"m{n}", "ts": at(hours=n), "kind": "report"}
            for n in range(1, 50)
        ]
    )
    materialized_rows = []
    monkeypatch.setattr(
        reports,
        "materialize",
        lambda df: materialized_rows.extend(df.collect()) or materialize(df),
    )
    run_batch([{"action_id": 0, "meter_id": "m7", "ts": at(), "kind": "report"}])
    assert sorted(row.action_id for row in materialized_rows if "action_id" in row) == [
        0,
        7,
    ]


def test_late_actions_also_correct_stored_faults(spark, tmp_path, no_broadcasts):
    faults, actions = random_fault_histories(6)
    faults = [
        {**fault, "consumer_ack": None} if fault["status"] == "Pending" else fault
        for fault in faults
    ]
    faults_path = write_table(tmp_path, FAULTS, faults)
    on_time_actions = sort_actions(actions[300:])
    for batch in (
        on_time_actions[:2000],
        on_time_actions[2000:] + actions[:150],
        actions[100:300],
    ):
        path = write_table(tmp_path, ACTIONS, batch)
        output = start_lifecycle(
            spark, path, str(tmp_path / "out"), faults_path=faults_path
        ).wait()
    expected = replay_actions(faults, sort_actions(actions))[0]
    columns = ("origin", "fault_id", "status", "resolved_at", "consumer_ack")
    assert collect_sorted_rows(output.read(LIVE_FAULTS), *columns) == expected
    expected_open = [
        row
        for row in expected
        if row[2] == "Pending" or row[2] == "Resolved" and not row[4]
    ]
    assert collect_sorted_rows(output.read(OPEN_FAULTS), *columns) == expected_open
    assert sum(
        map(
            sum,
            collect_sorted_rows(
                output.read(FAULT_SUMMARIES), "pending", "unacknowledged"
            ),
        )
    ) == len(expected_open)


def test_in_order_actions_do_not_scan_history(spark, tmp_path):
    def run_batch(action_ids):
        rows = [
            {
                "action_id": n,
                "meter_id": "m",
                "ts": at(hours=n // 2),
                "kind": ACTION_TYPES[n % 3],
            }
            for n in action_ids
        ]
        return start_lifecycle(
            spark, write_table(tmp_path, ACTIONS, rows), str(tmp_path / "out")
        ).wait()

    run_batch(range(301))
    # The first new action shares its timestamp with the last processed one, and action 7 is a redelivered duplicate.
    with measured(spark, tmp_path) as metrics:
        output = run_batch([7, 301, 302, 303])
    scanned = [
        table
        for table in (ACTION_LOG, LIVE_FAULTS, OPEN_FAULTS)
        if metrics.has_scanned(f"/out/{table.name}/")
    ]
    assert scanned == [OPEN_FAULTS] and not metrics.python_nodes
    assert collect_sorted_rows(accepted_reports(output), "report_id", "consumer_ack")[
        -2:
    ] == [(300, True), (303, False)]
