"""Streaming jobs that process each input row exactly once and write each batch's results in one commit.

An input is a landing directory or a table that an upstream job appends to. Upstream tables are read incrementally
by commit number, and the downstream job stores its offset in the same commit as its results. A trigger therefore
checks for one file regardless of the history's length, and sees only committed batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwarden.session import materialize, short_lived_scratch
from wattwarden.sources.buckets import COMPRESSION
from wattwarden.sources.outputs import Commit, Output, Table, resolve_table_path
from wattwarden.sources.tables import READINGS, StoredTable
from wattwarden.streaming.runner import (
    TriggerConfig,
    RunningJob,
    last_batch_key,
    start_foreach_batch,
    stream_table,
)
from wattwarden.streaming.seen_ids import seen_ids_table, deduplicate_and_store
from wattwarden.streaming.stragglers import deduplicate_within_watermark

# Maximum upstream commits read per step when a job is catching up. TriggerConfig.files_per_batch overrides it.
COMMITS_PER_STEP = 256


@dataclass(frozen=True)
class Source:
    """A job input. ``prepare`` applies row-level filters and projections.

    If ``row_id`` is set, rows are deduplicated on it and materialized, in ``kept_in`` or else a scratch table.
    """

    table: StoredTable
    path: str
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    row_id: str = ""
    kept_in: Table | None = None


def deduplicated_readings_source(
    path: str, prepare: Callable[[DataFrame], DataFrame], kept_in: Table | None = None
) -> Source:
    """Return a readings source deduplicated on ``reading_id``."""
    return Source(READINGS, path, prepare, "reading_id", kept_in)


def start_job(
    name: str,
    sources: Sequence[Source],
    output: Output,
    pace: TriggerConfig,
    write_batch: Callable[..., None],
) -> RunningJob:
    """Call ``write_batch`` with a commit and each source's new rows for every batch, exactly once across restarts."""
    job = _Job(name, sources, output, pace, write_batch)
    return start_foreach_batch(
        name, job.stream(), output, pace, job.take_batch, "append"
    )


class _Job:
    def __init__(
        self,
        name: str,
        sources: Sequence[Source],
        output: Output,
        pace: TriggerConfig,
        write_batch: Callable,
    ) -> None:
        self.name = name
        self.sources = sources
        self.output = output
        self.pace = pace
        self.write = write_batch
        self.forgetting_note, self.forgets = f"{name} forgets ids", any(
            map(self._forgets, sources)
        )
        if output.note(self.forgetting_note, self.forgets) != self.forgets:
            raise ValueError(
                f"forget_after lays out the ids of {output.path}, so it can't be turned on or off later"
            )
        locations = {
            source: resolve_table_path(output.spark, source.path) for source in sources
        }
        self.followed = {
            source: location
            for source, location in locations.items()
            if location[0].only_grows(location[1])
        }
        self.folders = [source for source in sources if source not in self.followed]

    def stream(self) -> DataFrame:
        """Build one stream with a struct column per file source, plus a tick per trigger to poll any upstream tables."""
        spark = self.output.spark
        streams = [
            self._files(source).select(F.struct("*").alias(source.table.name))
            for source in self.folders
        ]
        if self.followed:
            ticks = (
                spark.readStream.format("rate-micro-batch")
                .options(rowsPerBatch=1, numPartitions=1)
                .load()
            )
            streams.append(ticks.select(F.col("value").alias("tick")))
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit the batch's files, unless already committed before a restart, and catch up with upstream tables."""
        has_files = bool(self.folders) and batch_id > self.output.note(
            last_batch_key(self.name), -1
        )
        if has_files and self.followed:
            has_files = batch.where(F.isnull("tick")).count() > 0
        # Read all tables of an upstream output up to the same commit.
        latest_commits = {
            upstream.path: upstream.last_commit()
            for upstream, _ in self.followed.values()
        }
        while (
            any((commit_ranges := self._next_steps(latest_commits)).values())
            or has_files
        ):
            # A batch that reads upstream tables may have more rows on retry, so its commit gets no stable name.
            with short_lived_scratch(), self.output.commit(
                "" if commit_ranges else f"{self.name}-{batch_id}"
            ) as commit:
                commit.notes.update(
                    {
                        last_batch_key(self.name): batch_id,
                        self.forgetting_note: self.forgets,
                    }
                )
                commit.notes.update(
                    {
                        self._offset_note(source): commit_range.stop
                        for source, commit_range in commit_ranges.items()
                    }
                )
                source_dfs = self._split(batch if has_files else batch.limit(0))
                source_dfs |= {
                    source: self._read_step(source, commit_range)
                    for source, commit_range in commit_ranges.items()
                }
                self.write(
                    commit,
                    *(
                        self._fresh(commit, source, source_dfs[source])
                        for source in self.sources
                    ),
                )
            has_files = False

    def _forgets(self, source: Source) -> bool:
        return (
            bool(self.pace.forget_after and source.row_id) and source.table == READINGS
        )

    def _files(self, source: Source) -> DataFrame:
        """Stream a file source, preparing rows in the stream since operations on a batch aren't pushed down to its scan."""
        return self._prepared(
            source,
            stream_table(self.output.spark, source.table, source.path, self.pace),
        )

    def _prepared(self, source: Source, df: DataFrame) -> DataFrame:
        """Apply ``prepare``, or defer it if ids expire so all rows advance the watermark and late rows keep all columns."""
        return df if self._forgets(source) else source.prepare(df)

    def _split(self, batch: DataFrame) -> dict[Source, DataFrame]:
        """Split a batch by file source. Each use rescans all its files, so a multi-source batch is materialized first."""
        df = materialize(batch, COMPRESSION) if len(self.folders) > 1 else batch
        column_names = {source: source.table.name for source in self.folders}
        return {
            source: df.where(F.col(name).isNotNull()).select(f"{name}.*")
            for source, name in column_names.items()
        }

    def _offset_note(self, source: Source) -> str:
        return f"next commit of {source.table.name} for {self.name}"

    def _next_steps(self, latest_commits: dict[str, int]) -> dict[Source, range]:
        commit_ranges = {}
        for source, (upstream, _) in self.followed.items():
            offset = self.output.note(self._offset_note(source), 0)
            end = latest_commits[upstream.path] + 1
            if end < offset:
                raise ValueError(
                    f"{source.path} has fewer commits than {self.output.path} has already taken from it"
                )
            commit_ranges[source] = range(
                offset,
                min(end, offset + (self.pace.files_per_batch or COMMITS_PER_STEP)),
            )
        return commit_ranges

    def _read_step(self, source: Source, commit_range: range) -> DataFrame:
        upstream, table = self.followed[source]
        df = upstream.read_appended(table, commit_range) or source.table.empty(
            upstream.spark
        )
        return self._prepared(source, source.table.conform(df, source.path))

    def _fresh(self, commit: Commit, source: Source, df: DataFrame) -> DataFrame:
        if not source.row_id:
            return df
        write_to_scratch = partial(materialize, compression=COMPRESSION)
        store = (
            partial(commit.append, source.kept_in)
            if source.kept_in
            else write_to_scratch
        )
        seen_ids = seen_ids_table(f"{self.name}_{source.row_id}s")
        if self._forgets(source):
            return store(
                source.prepare(
                    deduplicate_within_watermark(
                        commit, seen_ids, df, source.row_id, self.pace.forget_after
                    )
                )
            )
        return deduplicate_and_store(commit, seen_ids, df, source.row_id, store)
