"""Shared utilities for streaming jobs: file sources, triggers, state store settings and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wattwarden.reporting import log
from wattwarden.session import is_local, short_lived_scratch
from wattwarden.sources import files
from wattwarden.sources.outputs import (
    BATCH_SUFFIX,
    Commit,
    Output,
    Table,
    resolve_table_path,
)
from wattwarden.sources.tables import READINGS, StoredTable

# State grows with the feed, so it is stored off-heap. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval, batch size limits and state retention for a streaming job.

    ``every`` is the interval at which to poll for new files, such as ``"7 seconds"``; by default the job processes
    the available files and stops. Batches are limited by file count if set, otherwise by bytes, so that a backlog
    or a burst of duplicates of one row is not ingested all at once.

    By default reading ids are retained indefinitely as bitmaps, so files may arrive in any order. If ids are
    too sparse for that, set ``forget_after``, such as ``"7 days"``, to bound the state. This assumes that no file
    lags the latest ``received_at`` by more than that delay; readings that do are quarantined (see `stragglers`).
    """

    every: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int | None = 16 << 30
    forget_after: str | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class RunningJob:
    """Handle to a running job. When used as a context manager, it stops the job on exit."""

    output: Output
    queries: tuple[StreamingQuery, ...]

    def wait(self, stop_event: Event | None = None) -> Output:
        """Block until the job terminates or ``stop_event`` is set. If one query fails, all are stopped."""
        last_logged_batch_ids = dict.fromkeys(self.queries, -1)
        with self:
            terminated = False
            while not terminated and not (stop_event and stop_event.is_set()):
                terminated = all([query.awaitTermination(1) for query in self.queries])
                last_logged_batch_ids = {
                    query: _log_dropped_late_rows(query, batch_id)
                    for query, batch_id in last_logged_batch_ids.items()
                }
        return self.output

    def stop(self) -> None:
        """Stop the job. An interrupted batch is not visible to readers and is replayed on restart."""
        for query in self.queries:
            query.stop()

    def __enter__(self) -> RunningJob:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()


def stream_table(
    spark: SparkSession, table: StoredTable, path: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream the Parquet files of a stored table, or of an ``<output>/<table>`` that another stream appends to.

    Spark lists all files on every trigger. `jobs.start_job` avoids this when it can read a table's commits instead.
    """
    files.require(spark, path, f"{table.name} table")
    output, output_table = resolve_table_path(spark, path)
    if files.exists(spark, batch_glob := f"{path}/*{BATCH_SUFFIX}"):
        path = batch_glob
    elif output.has(output_table) and not files.exists(
        spark, f"{path}/_spark_metadata"
    ):
        raise ValueError(
            f"{path} can't be followed: only a table that a stream appends to can"
        )
    return stream_files(spark, path, table.schema, trigger_config, "parquet")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    trigger_config: TriggerConfig,
    file_format: str,
    **options: object,
) -> DataFrame:
    """Return a streaming DataFrame over the existing and newly arriving files at ``path``."""
    if trigger_config.files_per_batch:
        options["maxFilesPerTrigger"] = trigger_config.files_per_batch
    elif trigger_config.bytes_per_batch:
        options["maxBytesPerTrigger"] = trigger_config.bytes_per_batch
    if files.is_file(spark, path):
        # The file source accepts only directories and globs, so convert the path to a glob matching just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


def start_batch_commits(
    name: str,
    stream: DataFrame,
    output: Output,
    trigger_config: TriggerConfig,
    write_batch: Callable[[DataFrame, Commit], object],
    output_mode: str = "append",
) -> RunningJob:
    """Start a query that calls ``write_batch`` to write each micro-batch to the output as a single commit.

    Each commit records its batch id, so a batch that Spark replays after a restart is not written twice.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= output.note(last_batch_key(name), -1):
            return discard(batch_df)
        with short_lived_scratch(), output.commit(f"{name}-{batch_id}") as commit:
            commit.notes[last_batch_key(name)] = batch_id
            write_batch(batch_df, commit)

    return start_foreach_batch(
        name, stream, output, trigger_config, commit_batch, output_mode
    )


def start_foreach_batch(
    name: str,
    stream: DataFrame,
    output: Output,
    trigger_config: TriggerConfig,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str,
) -> RunningJob:
    """Start a query that calls ``process_batch`` with each micro-batch and its id, checkpointing under the output."""
    return RunningJob(
        output,
        (
            _start(
                stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
                output,
                name,
                trigger_config,
            ),
        ),
    )


def last_batch_key(job_name: str) -> str:
    """Return the commit metadata key that stores a job's last committed batch id."""
    return f"last batch of {job_name}"


def discard(batch_df: DataFrame) -> None:
    """Write an already committed batch to the noop sink so that upstream state stores are still updated."""
    batch_df.write.format("noop").mode("append").save()


def start_file_sinks(
    streams: dict[Table, DataFrame], output: Output, trigger_config: TriggerConfig
) -> RunningJob:
    """Append each stream to its table using Spark's built-in file sink."""
    queries = []
    for table, stream in streams.items():
        writer = stream.writeStream.format("parquet").option(
            "path", f"{output.path}/{table.name}"
        )
        queries.append(_start(writer, output, table.name, trigger_config))
    return RunningJob(output, tuple(queries))


def _log_dropped_late_rows(query: StreamingQuery, last_logged_batch_id: int) -> int:
    """Log how many rows Spark silently dropped behind the watermark, and return the last batch id checked."""
    last_progress = query.lastProgress
    if last_progress is None or last_progress.batchId <= last_logged_batch_id:
        return last_logged_batch_id
    for progress in query.recentProgress:
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if dropped_count and progress.batchId > last_logged_batch_id:
            log.warning(
                "Batch %d ignored %d rows that came too far out of order",
                progress.batchId,
                dropped_count,
            )
    # An idle query reports the id of the next batch, which has not run yet.
    return (
        last_progress.batchId
        if last_progress.numInputRows
        else last_progress.batchId - 1
    )


def _start(
    writer: DataStreamWriter, output: Output, name: str, trigger_config: TriggerConfig
) -> StreamingQuery:
    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    settings = dict(STATE_SETTINGS)
    if is_local(output.spark):
        # State partitions are never coalesced, and Spark's default of 200 would overload a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            output.spark.sparkContext.defaultParallelism
        )
    with _default_settings(output.spark, settings):
        return (
            writer.option("checkpointLocation", f"{output.path}/_checkpoints/{name}")
            .trigger(**trigger_options)
            .start()
        )


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any unset ``settings``. A query copies the session config at startup, so they need not persist."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
