"""Command-line interface. Each job is a subcommand with options derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import sys
import threading
from collections.abc import Callable, Sequence
from decimal import Decimal, InvalidOperation
from typing import get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wattwarden.catalog import named_queries
from wattwarden.plans.billing import statements, tariff
from wattwarden.plans.consumption import (
    anomaly,
    balancing,
    features,
    ingest,
    profile,
    variants,
)
from wattwarden.plans.desk import alert_updates, faults, lifecycle, records
from wattwarden.plans.feed import documents, loads, meter_state
from wattwarden.plans.models import (
    chain,
    preprocessing,
    reading_status,
    statement_risk,
    theft,
    theft_types,
)
from wattwarden.reporting import log
from wattwarden.session import build_session
from wattwarden.sources.exports import is_parquet
from wattwarden.sources.outputs import CSV_OPTIONS, Output, Table, resolve_table_path
from wattwarden.streaming import (
    alerts,
    days,
    feed,
    grid,
    meters,
    portal,
    reports,
    scoring,
    screens,
)
from wattwarden.streaming.runner import TriggerConfig, RunningJob

SHOWN_ROWS = 20


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    *,
    where: str = "true",
    output_path: str = "",
) -> DataFrame:
    """Run a named query on a data directory with an optional filter, and show or write the result."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query named {name!r}; the command 'queries' lists them"
        )
    df = queries[name](spark, data_dir).where(where)
    if not output_path:
        return df
    with Output(spark, output_path).commit() as commit:
        return commit.replace(Table(name), df)


def show_table(spark: SparkSession, path: str, *, where: str = "true") -> DataFrame:
    """Show the current rows of a job's output table, specified as <output>/<table>."""
    output, table = resolve_table_path(spark, path)
    folders = output.require(table)
    df = (
        output.read(table)
        if is_parquet(spark, folders[0])
        else spark.read.options(**CSV_OPTIONS).csv(folders)
    )
    return df.where(where)


JOBS: dict[str, Callable[..., DataFrame | Output | RunningJob]] = {
    "query": run_query,
    "show": show_table,
    "ingest-export": ingest.run_ingest,
    "profile": profile.run_profile,
    "chart-data": profile.run_chart_data,
    "features": features.run_features,
    "scan": anomaly.run_scan,
    "augment": variants.run_augmentation,
    "balance": balancing.run_balancing,
    "sequences": preprocessing.run_sequences,
    "standardise": preprocessing.run_standard_scaling,
    "train": theft.run_training,
    "evaluate": theft.run_evaluation,
    "detect": theft.run_two_stages,
    "chain": chain.run_chain,
    "chain-unseen": chain.run_unseen_chain,
    "train-on-features": theft.run_feature_training,
    "score-on-features": theft.run_feature_scoring,
    "train-theft-types": theft_types.run_type_training,
    "type-theft-cases": theft_types.run_case_typing,
    "train-reading-status": reading_status.run_status_training,
    "backfill-confidence": reading_status.run_confidence_backfill,
    "train-statement-risk": statement_risk.run_risk_training,
    "rate-statements": statement_risk.run_risk_rating,
    "ingest-documents": documents.run_document_ingest,
    "export-feed": loads.run_feed_export,
    "merge-readings": meter_state.run_state_upsert,
    "backfill-alerts": alert_updates.run_backfill,
    "merge-read-marks": alert_updates.run_read_merge,
    "merge-fault-actions": lifecycle.run_desk_merge,
    "archive": faults.run_archiving,
    "bill": tariff.run_billing,
    "refresh-statements": statements.run_refresh,
    "store-records": records.run_record_store,
    "look-up": records.run_lookup,
    "publish-screens": screens.start_screens,
    "show-screen": screens.show_screen,
    "stream-console": screens.start_console,
    "stream-portal": portal.start_portal,
    "stream-feed": feed.start_fanout,
    "stream-record": feed.start_recording,
    "stream-dedup": feed.start_dedup_ingest,
    "stream-scorecard": grid.start_scorecard,
    "stream-city-hours": grid.start_city_hours,
    "stream-units": meters.start_units,
    "stream-latest": meters.start_latest,
    "stream-log-statistics": meters.start_log_statistics,
    "stream-daily-load": days.start_daily_load,
    "stream-closed-days": days.start_closed_days,
    "stream-alerts": alerts.start_alerts,
    "stream-alert-counters": alerts.start_counters,
    "stream-fault-reports": reports.start_lifecycle,
    "stream-scoring": scoring.start_scoring,
}

_STREAM_OPTIONS = {
    "every": (
        str,
        "keep running and look for files at this interval, such as '7 seconds'",
    ),
    "files_per_batch": (int, "take at most this many files into one batch"),
    "forget_after": (
        str,
        "forget reading ids this long after receipt, such as '7 days'; later ones are set aside",
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="wattwarden", description="Electricity-meter analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    subparsers.add_parser("queries", help="List the named queries.")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=inspect.getdoc(job)
        )
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS.get(options.pop("job"))
    if job is None:
        print(
            "\n".join(
                f"{name}: {_docstring_summary(query)}"
                for name, query in named_queries().items()
            )
        )
        return 0
    if "every" in options:
        options["pace"] = TriggerConfig(
            **{name: options.pop(name) for name in _STREAM_OPTIONS}
        )
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _report_result(job(build_session(), **options))
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"wattwarden: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, kind: type
) -> None:
    converter = _parse_amount if kind is Decimal else kind
    if kind is TriggerConfig:
        for name, (option_type, help_text) in _STREAM_OPTIONS.items():
            parser.add_argument(_to_flag(name), type=option_type, help=help_text)
    elif kind == list[str]:
        parser.add_argument(_to_flag(parameter.name), nargs="+", required=True)
    elif kind is bool:
        parser.add_argument(_to_flag(parameter.name), action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(_to_flag(parameter.name), type=converter, required=True)
    else:
        parser.add_argument(
            _to_flag(parameter.name),
            type=converter,
            default=parameter.default,
            help="default: %(default)s",
        )


def _report_result(result: DataFrame | Output | RunningJob) -> None:
    if isinstance(result, RunningJob):
        result = _wait_for_end_or_signal(result)
    if isinstance(result, Output):
        log.info("The tables are in %s", result.path)
    else:
        result.show(SHOWN_ROWS, truncate=40)


def _wait_for_end_or_signal(job: RunningJob) -> Output:
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        return job.wait(stop_event)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _parse_amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is no amount") from None


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]
