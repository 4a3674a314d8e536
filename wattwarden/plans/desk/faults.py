"""Fault desk listings and metrics, computed from the stored fault reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.display import (
    UNKNOWN,
    format_fault_type,
    or_dash,
    short_time_text,
)
from wattwarden.functions.numbers import fill_null
from wattwarden.functions.rules import (
    ARCHIVE,
    PENDING,
    REPORT,
    RESOLVED,
    measured_fault_type,
    reported_fault_type,
)
from wattwarden.functions.times import MICROS_PER_HOUR, micros_between
from wattwarden.operators.ordered import (
    newest_first,
    oldest_first,
    with_window_measures,
    position,
    previous,
    with_list_position,
)
from wattwarden.operators.quantiles import compute_quantiles_from_counts
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.plans.feed.readings import attributable, deduplicate_readings, load_kw
from wattwarden.plans.registry import with_meter_city
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.outputs import Output, Table
from wattwarden.sources.tables import ACTIONS, FAULTS, METERS, READINGS

ARCHIVE_MARKERS = Table("archive_markers", key=("meter_id",))


def build_pending_queue(faults: DataFrame) -> DataFrame:
    """Return pending fault reports formatted for display."""
    return faults.where(F.col("status") == PENDING).select(
        "fault_id",
        or_dash("meter_id").alias("meter_id"),
        or_dash("description").alias("description"),
        format_fault_type("fault_type").alias("fault_type"),
        F.col("ts").alias("reported_at"),
        short_time_text("ts").alias("reported_text"),
    )


def count_pending_by_meter(meters: DataFrame, faults: DataFrame) -> DataFrame:
    """Count pending reports for every known meter. One blocks new reports; more than one should never occur."""
    is_pending = F.col("status") == PENDING
    pending = (
        faults.where(F.col("meter_id").isNotNull())
        .select(
            "meter_id", F.when(is_pending, F.struct("ts", "fault_id")).alias("pending")
        )
        .unionByName(meters.select("meter_id"), allowMissingColumns=True)
    )
    return pending.groupBy("meter_id").agg(
        F.count("pending").alias("pending_reports"),
        (F.count("pending") > 0).alias("has_pending"),
        (F.count("pending") > 1).alias("has_duplicates"),
        F.min("pending").fault_id.alias("oldest_pending_id"),
    )


def get_archived_meters(actions: DataFrame) -> DataFrame:
    """Return the meters whose resolved faults an operator has archived, with the latest archive time."""
    archive_actions = actions.where(
        (F.col("kind") == ARCHIVE) & F.col("meter_id").isNotNull()
    )
    return archive_actions.groupBy("meter_id").agg(F.max("ts").alias("archived_at"))


def summarize_resolved_by_meter(faults: DataFrame, actions: DataFrame) -> DataFrame:
    """Return one row per unarchived meter with resolved faults, numbered most recently resolved first."""
    latest = F.max(F.struct("resolved_at", "fault_id", "fault_type"))
    meter_summaries = (
        _filter_resolved(faults)
        .groupBy("meter_id")
        .agg(F.count("*").alias("report_count"), latest.alias("latest"))
        .join(get_archived_meters(actions), "meter_id", "left_anti")
        .select(
            "meter_id",
            "report_count",
            F.col("latest.resolved_at").alias("latest_resolved_at"),
            format_fault_type("latest.fault_type").alias("latest_type"),
        )
    )
    order_by = [newest_first("latest_resolved_at"), F.col("meter_id")]
    return with_window_measures(
        materialize(meter_summaries), [], order_by, {"list_position": position()}
    )


def build_resolved_history(faults: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the resolved faults of unarchived meters, numbered per meter by descending resolution time."""
    resolved = _filter_resolved(faults).select(
        "fault_id", "meter_id", "fault_type", "ts", "resolved_at"
    )
    unarchived = salted_lookup_join(
        resolved,
        get_archived_meters(actions),
        "meter_id",
        spread_by="fault_id",
        how="left_anti",
    )
    return with_list_position(
        materialize(unarchived), ["meter_id"], "resolved_at", "fault_id"
    ).select(
        "fault_id",
        "meter_id",
        "list_position",
        format_fault_type("fault_type").alias("fault_type"),
        short_time_text("ts").alias("reported_text"),
        short_time_text("resolved_at").alias("resolved_text"),
    )


def compute_resolution_times(faults: DataFrame, meters: DataFrame) -> DataFrame:
    """Compute the backlog and resolution hours per city and fault type.

    Faults resolved before their report time are excluded from the duration statistics.
    """
    group_cols = ["city", "fault_type"]
    is_resolved = F.col("status") == RESOLVED
    duration_micros = F.when(
        is_resolved & (F.col("resolved_at") >= F.col("ts")),
        micros_between("ts", "resolved_at"),
    )
    reports = faults.select(
        "fault_id",
        "meter_id",
        "status",
        fill_null("fault_type", UNKNOWN).alias("fault_type"),
        (duration_micros / MICROS_PER_HOUR).alias("hours"),
    )
    counts = materialize(
        with_meter_city(reports, meters, spread_by="fault_id")
        .groupBy(*group_cols, "hours")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("status") == PENDING).alias("pending_reports"),
            F.count_if(is_resolved).alias("resolved_reports"),
            F.count("hours").alias("timed_reports"),
        )
    )
    totals = counts.groupBy(*group_cols).agg(
        *(
            F.sum(name).alias(name)
            for name in (
                "reports",
                "pending_reports",
                "resolved_reports",
                "timed_reports",
            )
        ),
        F.try_divide(
            F.sum(F.col("hours") * F.col("timed_reports")), F.sum("timed_reports")
        ).alias("mean_hours"),
    )
    probabilities = {"median_hours": 0.5, "p90_hours": 0.9}
    quantiles = compute_quantiles_from_counts(
        counts.where(F.col("hours").isNotNull()),
        group_cols,
        "hours",
        "timed_reports",
        probabilities,
    )
    return totals.join(quantiles, group_cols, "left")


def match_reports_to_readings(actions: DataFrame, readings: DataFrame) -> DataFrame:
    """Match each fault report to its meter's latest reading at or before it, and check that the fault types agree.

    This as-of join sorts reports and readings into one sequence per meter, so each report matches at most one reading.
    """
    reports = actions.where(
        (F.col("kind") == REPORT) & F.col("meter_id").isNotNull()
    ).select(
        "meter_id",
        "ts",
        "action_id",
        reported_fault_type(F.col("report_text")).alias("reported_type"),
    )
    valid_readings = attributable(readings).select(
        "reading_id", "meter_id", "ts", "current_load"
    )
    reading_struct = F.when(
        F.col("reading_id").isNotNull(), F.struct("reading_id", "current_load")
    )
    # Readings have a null action_id and nulls sort first, so they precede reports with the same timestamp.
    events = with_window_measures(
        deduplicate_readings(
            valid_readings, "meter_id", "ts", "current_load"
        ).unionByName(reports.distinct(), allowMissingColumns=True),
        ["meter_id"],
        [oldest_first("ts"), F.col("action_id"), F.col("reading_id")],
        {"evidence": previous(reading_struct)},
        sample_of=valid_readings.unionByName(reports, allowMissingColumns=True),
    )
    return (
        events.where(F.col("action_id").isNotNull())
        .select("action_id", "meter_id", "reported_type", "evidence.*")
        .withColumn(
            "load_kw", F.when(F.col("reading_id").isNotNull(), load_kw(default=0.0))
        )
        .withColumn("measured_type", measured_fault_type(F.col("load_kw")))
        .withColumn("confirmed", F.col("reported_type") == F.col("measured_type"))
        .drop("current_load")
    )


def run_archiving(
    spark: SparkSession, actions_path: str, faults_path: str, output_path: str
) -> Output:
    """Upsert one marker per archived meter. The faults are only hidden, never changed or deleted."""
    archived = get_archived_meters(ACTIONS.read(spark, actions_path))
    resolved_counts = (
        FAULTS.read(spark, faults_path)
        .where(F.col("status") == RESOLVED)
        .groupBy("meter_id")
        .count()
    )
    output = Output(spark, output_path)
    if output.has(ARCHIVE_MARKERS):
        combined = archived.union(
            output.read(ARCHIVE_MARKERS).select(*archived.columns)
        )
        archived = combined.groupBy("meter_id").agg(
            F.max("archived_at").alias("archived_at")
        )
    markers = archived.join(resolved_counts, "meter_id", "left").select(
        "meter_id",
        F.lit(True).alias("archived"),
        "archived_at",
        fill_null("count", 0).alias("hidden_reports"),
    )
    with output.commit() as commit:
        commit.upsert(ARCHIVE_MARKERS, markers)
    return output


def _filter_resolved(faults: DataFrame) -> DataFrame:
    return faults.where(F.col("status") == RESOLVED).withColumn(
        "meter_id", or_dash("meter_id")
    )


@query
def pending_fault_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fault reports awaiting operator action."""
    return build_pending_queue(FAULTS.load(spark, data_dir))


@query
def pending_report_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag meters whose next report would be rejected and meters with duplicate pending reports."""
    return count_pending_by_meter(
        METERS.load(spark, data_dir), FAULTS.load(spark, data_dir)
    )


@query
def resolved_fault_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group resolved faults by meter, most recently resolved first, excluding archived meters."""
    return summarize_resolved_by_meter(
        FAULTS.load(spark, data_dir), ACTIONS.load(spark, data_dir)
    )


@query
def resolved_fault_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each unarchived meter's resolved reports, most recently resolved first."""
    return build_resolved_history(
        FAULTS.load(spark, data_dir), ACTIONS.load(spark, data_dir)
    )


@query
def fault_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog and the mean, median and 90th-percentile resolution hours by city and fault type."""
    return compute_resolution_times(
        FAULTS.load(spark, data_dir), METERS.load(spark, data_dir)
    )


@query
def fault_report_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every fault report against its meter's latest reading as of the report time."""
    return match_reports_to_readings(
        ACTIONS.load(spark, data_dir), READINGS.load(spark, data_dir)
    )


@query
def archive_marker_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return one marker per archived meter, with its count of hidden resolved reports."""
    input_paths = (ACTIONS.path_in(data_dir), FAULTS.path_in(data_dir))
    return run_archiving(
        spark, *input_paths, create_scratch_folder(spark, "archive")
    ).read(ARCHIVE_MARKERS)
