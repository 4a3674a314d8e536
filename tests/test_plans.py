"""Tests for physical plans: column pruning, predicate pushdown, Parquet scan counts and shuffles."""

import re

import pytest

from tests.tables import get_physical_plan
from wattwarden.plans.billing.statements import usage_trend
from wattwarden.plans.consumption.drops import detect_sustained_drops
from wattwarden.plans.consumption.features import with_features
from wattwarden.plans.desk import lifecycle
from wattwarden.plans.desk.faults import pending_fault_queue
from wattwarden.plans.desk.inspections import inspection_worklist
from wattwarden.plans.desk.logs import meter_history_stats
from wattwarden.plans.feed.maps import reading_zone_assignment
from wattwarden.plans.feed.meter_state import running_units
from wattwarden.plans.feed.scorecards import dashboard_counters, system_scorecard
from wattwarden.plans.models.preprocessing import stratified_split
from wattwarden.session import materialize


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (system_scorecard, {"reading_id", "current_load", "status"}),
        (meter_history_stats, {"meter_id", "load_value", "status"}),
        (stratified_split, {"cons_no", "flag"}),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, query, columns):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(query(spark, small_dir))
    )
    assert columns in [set(re.findall(r"(\w+):", schema)) for schema in read_schemas]


def test_pending_queue_pushes_down_filter_without_shuffle(spark, small_dir):
    plan = get_physical_plan(pending_fault_queue(spark, small_dir))
    assert "EqualTo(status,Pending)" in plan and "Exchange" not in plan


@pytest.mark.parametrize("query", [usage_trend, inspection_worklist])
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, small_dir))
    )


def test_zone_assignment_avoids_join_for_small_zone_table(spark, small_dir):
    assert "Join" not in get_physical_plan(reading_zone_assignment(spark, small_dir))


def get_executed_plan(df):
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def test_running_units_scans_each_input_once_despite_skew(spark, sample_dir):
    plan = get_executed_plan(running_units(spark, sample_dir))
    assert plan.count("Scan parquet") == 2 and "ReusedExchange" in plan


def test_fault_replay_scans_each_input_once(spark, awkward_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        lifecycle,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    lifecycle.refused_fault_reports(spark, awkward_dir)
    assert plans[-1].count("Scan parquet") == 2 and "ReusedExchange" in plans[-1]


def test_dashboard_scans_feed_once(spark, small_dir):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", get_physical_plan(dashboard_counters(spark, small_dir))
    )
    assert (
        sum("meter_id" in schema or "reading_id" in schema for schema in read_schemas)
        == 1
    )
