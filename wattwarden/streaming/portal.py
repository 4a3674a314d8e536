"""Streaming job that maintains each consumer's portal page from the live feed and fault actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattwarden.catalog import query
from wattwarden.functions.numbers import finite_or_null
from wattwarden.plans.desk.portal import build_pages_from_counts
from wattwarden.plans.feed.meter_state import (
    METER_STATE,
    build_initial_state,
    prepare_readings_for_merge,
    upsert_meters,
)
from wattwarden.plans.feed.readings import attributable
from wattwarden.session import create_scratch_folder
from wattwarden.sources.outputs import Commit, Output, Table
from wattwarden.sources.tables import ACTIONS, FAULTS, METERS, READINGS
from wattwarden.streaming.jobs import deduplicated_readings_source, start_job
from wattwarden.streaming.reports import (
    FAULT_SUMMARIES,
    apply_batch,
    fault_actions_source,
    initialize_fault_tables,
)
from wattwarden.streaming.runner import AVAILABLE_NOW, TriggerConfig, RunningJob

PORTAL_PAGES = Table("portal_pages", key=("meter_id",))


def start_portal(
    spark: SparkSession,
    readings_path: str,
    actions_path: str,
    meters_path: str,
    faults_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Maintain meter state, faults and each consumer's portal page, starting from the stored tables.

    Each batch upserts the pages of the meters affected by either stream, in the same commit as their state and
    faults. An unregistered meter gets a page only when its first reading arrives.
    """
    output = Output(spark, output_path)
    output.start_with(METER_STATE, build_initial_state(METERS.read(spark, meters_path)))
    initialize_fault_tables(output, FAULTS.read(spark, faults_path))
    if not output.has(PORTAL_PAGES):
        with output.commit() as commit:
            commit.upsert(
                PORTAL_PAGES,
                _build_portal_pages(
                    *output.read_together(METER_STATE, FAULT_SUMMARIES)
                ),
            )

    def update_portal(commit: Commit, readings: DataFrame, actions: DataFrame) -> None:
        if not readings.isEmpty():
            upsert_meters(commit, readings)
        if not actions.isEmpty():
            apply_batch(commit, actions)
        affected_meter_ids = readings.select("meter_id").union(
            actions.select("meter_id")
        )
        meters = commit.read_near(METER_STATE, affected_meter_ids).join(
            affected_meter_ids.distinct(), "meter_id", "left_semi"
        )
        commit.upsert(
            PORTAL_PAGES,
            _build_portal_pages(
                meters, commit.read_near(FAULT_SUMMARIES, affected_meter_ids)
            ),
        )

    sources = [
        deduplicated_readings_source(
            readings_path, lambda df: prepare_readings_for_merge(attributable(df))
        ),
        fault_actions_source(actions_path),
    ]
    return start_job("portal", sources, output, pace, update_portal)


def portal_tiles(output: Output) -> DataFrame:
    """Return each page's action tile, with the load and open fault counts that determine it."""
    pages = output.read(PORTAL_PAGES).withColumnRenamed("current_load", "load_kw")
    return pages.select(
        "meter_id", "ts", "load_kw", "pending", "unacknowledged", "tile"
    )


def _build_portal_pages(meters: DataFrame, fault_summaries: DataFrame) -> DataFrame:
    return build_pages_from_counts(
        meters.withColumn("current_load", finite_or_null("current_load")),
        fault_summaries,
        "ts",
        "pending",
        "unacknowledged",
    )


@query
def live_consumer_portal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's load, open fault counts and action tile after streaming all readings and actions."""
    input_paths = (
        table.path_in(data_dir) for table in (READINGS, ACTIONS, METERS, FAULTS)
    )
    return portal_tiles(
        start_portal(spark, *input_paths, create_scratch_folder(spark, "portal")).wait()
    )
