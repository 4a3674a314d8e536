"""Job outputs: plain Parquet or CSV folders with atomic multi-table commits.

Each run writes every table to a new subfolder, then commits a small numbered manifest::

    <output>/bills/00000002-5f3a9c1e.full/            full snapshot that replaces the table
    <output>/alerts/00000002-5f3a9c1e.more/           append
    <output>/logs/fanout-17.batch/                    append of a streaming micro-batch
    <output>/meters/00000002-5f3a9c1e.by.meter_id/    upsert by key
    <output>/meters/00000000-0be1c2d4.in64.full/      large folder of a keyed table, in 64 `buckets`
    <output>/_commits/00000002.json

The manifest records each table's active folders, so reads and writes never list the full history, and a
failed job leaves the previous version readable. Data is never overwritten or deleted. An output supports
one writer at a time and, like a streaming checkpoint, requires storage with atomic renames.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwarden.reporting import log
from wattwarden.session import estimate_size_bytes
from wattwarden.sources import files
from wattwarden.sources.buckets import (
    BUCKET,
    COMPRESSION,
    BucketSelection,
    choose_bucket_count,
    read_stored_schema,
    write_buckets,
)

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Unrounded numbers rarely repeat, so gzip's string matching would dominate compression time without saving space.
_NUMERIC_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.strategy": "HUFFMAN_ONLY",
}
# Gzip files are not splittable, so cap the number of values per file.
VALUES_PER_GZIP_FILE = 8_000_000

# Compaction threshold for upserts. Bounds the number of folders to read and of versions per key.
MAX_UPSERTS = 16
# Tiered compaction factor for appends: this many folders in one tier are merged into one in the next.
MAX_APPENDS = 16

# Optional tombstone column for keyed tables. An upsert that sets it to true deletes the row.
IS_DELETED = "is_deleted"

BATCH_SUFFIX = ".batch"
_FULL = ".full"
_MORE = ".more"
_BY = ".by."
_MERGED = ".merged"
_NUMBER_DIGITS = 8


@dataclass(frozen=True)
class Table:
    """An output table definition. Upserts require a primary ``key`` of non-null columns.

    Lookups are optimized for the ``found_by`` columns, which default to the key and must be immutable for each row.
    """

    name: str
    key: tuple[str, ...] = ()
    found_by: tuple[str, ...] = ()


@dataclass
class _Manifest:
    """Output state at one commit: each table's active folders, append count and new folders, plus job metadata."""

    number: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)
    appends: dict[str, int] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)
    written: dict[str, list[str]] | None = None


@dataclass
class Output:
    """The root folder of a job's output tables."""

    spark: SparkSession
    path: str
    _known: _Manifest = field(
        default_factory=_Manifest, init=False, repr=False, compare=False
    )

    def last_commit(self) -> int:
        """Return the number of the latest completed commit, or -1 if there is none."""
        return self._manifest().number

    def note(self, name: str, default: object = None) -> object:
        """Return the latest committed value of a metadata entry in `Commit.notes`."""
        return self._manifest().notes.get(name, default)

    def has(self, table: Table) -> bool:
        """Return whether any completed commit wrote the table."""
        return bool(self.folders(table))

    def folders(self, table: Table) -> list[str]:
        """Return the table's active folders, oldest first."""
        table_path = f"{self.path}/{table.name}"
        if folder_names := self._manifest().folders.get(table.name):
            return [f"{table_path}/{name}" for name in folder_names]
        # Spark's streaming file sink tracks files in its own metadata log.
        return (
            [table_path]
            if files.exists(self.spark, f"{table_path}/_spark_metadata")
            else []
        )

    def require(self, table: Table) -> list[str]:
        """Like `folders`, but raise `FileNotFoundError` if the table was never written."""
        folders = self.folders(table)
        if not folders:
            raise FileNotFoundError(f"No {table.name} found at {self.path}")
        return folders

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot of a Parquet table. Later commits don't affect the returned DataFrame."""
        return _exclude_deleted(_read_latest_rows(self.spark, self.require(table)))

    def read_near(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows of a keyed table whose lookup columns match ``keys``.

        Unrelated buckets and row groups are pruned. ``keys`` should be materialized because it is read twice.
        """
        return _exclude_deleted(
            _read_latest_rows(
                self.spark,
                self.require(table),
                keys.select(*table.found_by or table.key),
            )
        )

    def read_appended(self, table: Table, commits: range) -> DataFrame | None:
        """Return the rows appended by ``commits``, or None. Reads one manifest per commit instead of listing folders."""
        folder_names = []
        for number in commits:
            written = self._read_manifest(number).written
            if written is None or not all(
                name.endswith((_MORE, BATCH_SUFFIX))
                for name in written.get(table.name, [])
            ):
                raise ValueError(
                    f"{self.path}/{table.name} can't be followed: commit {number} did more than append"
                )
            folder_names += written.get(table.name, [])
        folders = [f"{self.path}/{table.name}/{name}" for name in folder_names]
        return _read_latest_rows(self.spark, folders) if folders else None

    def only_grows(self, table: Table) -> bool:
        """Return whether the table is append-only or its first batch is pending, as `read_appended` requires."""
        if folder_names := self._manifest().folders.get(table.name):
            return all(name.endswith((_MORE, BATCH_SUFFIX)) for name in folder_names)
        return files.exists(self.spark, f"{self.path}/{table.name}/*{BATCH_SUFFIX}")

    def read_together(self, *tables: Table) -> list[DataFrame]:
        """Read a consistent snapshot of several tables at the same commit, even with a concurrent writer."""
        while True:
            number, table_folders = self.last_commit(), [
                self.require(table) for table in tables
            ]
            if self.last_commit() == number:
                return [
                    _exclude_deleted(_read_latest_rows(self.spark, folders))
                    for folders in table_folders
                ]

    def start_with(self, table: Table, df: DataFrame) -> None:
        """Initialize the table with ``df`` if it doesn't exist yet."""
        if not self.has(table):
            with self.commit() as commit:
                commit.replace(table, df)

    @contextmanager
    def commit(self, batch_id: str = "") -> Iterator[Commit]:
        """Open a transaction whose writes are committed atomically when the context exits without an error.

        ``batch_id`` identifies a streaming micro-batch, which must contain the same rows on every retry.
        """
        manifest = deepcopy(self._manifest())
        manifest.number, manifest.written = manifest.number + 1, {}
        yield Commit(
            self,
            f"{manifest.number:0{_NUMBER_DIGITS}d}-{uuid.uuid4().hex[:8]}",
            batch_id,
            manifest,
        )
        try:
            files.create_text(
                self.spark,
                self._manifest_path(manifest.number),
                json.dumps(asdict(manifest)),
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"Another job has written to {self.path} in the meantime"
            ) from error

    def _manifest(self) -> _Manifest:
        """Find the latest manifest by exponential search from the cached one. Relies on contiguous commit numbers."""
        number, step = self._known.number, 1
        while files.is_file(self.spark, self._manifest_path(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * files.is_file(
                self.spark, self._manifest_path(number + step)
            )
        if number > self._known.number:
            self._known = self._read_manifest(number)
        return self._known

    def _read_manifest(self, number: int) -> _Manifest:
        return _Manifest(
            **json.loads(files.read_text(self.spark, self._manifest_path(number)))
        )

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:0{_NUMBER_DIGITS}d}.json"


@dataclass(frozen=True)
class Commit:
    """A transaction for one run's writes. Write methods return the written rows for reuse."""

    output: Output
    name: str
    batch: str
    _manifest: _Manifest

    @property
    def notes(self) -> dict[str, object]:
        """Small JSON metadata that persists across commits and is updated atomically with the tables."""
        return self._manifest.notes

    def folder(self, table: Table) -> str:
        """Register and return a new folder that replaces the table, for objects with their own writer, such as models."""
        return self._enter(table, self.name + _FULL, keeping=0)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return (
            self._write_keyed(table, df, _FULL, keeping=0)
            if table.key
            else self._write(df, self.folder(table))
        )

    def copy(self, table: Table, source_df: DataFrame) -> DataFrame:
        """`replace` a keyed table with a file-backed DataFrame. Its size is known, so no staging write is needed."""
        if (num_buckets := choose_bucket_count(source_df)) > 1:
            return self._write_buckets(table, source_df, num_buckets, _FULL, keeping=0)
        return self._write(source_df, self.folder(table), compression=None)

    def replace_csv(
        self, table: Table, df: DataFrame, *, compressed: bool = False
    ) -> None:
        """Replace the table with ``df`` as CSV files with a header, using ``.csv.gz`` if ``compressed`` is true."""
        writer = df.write.options(**CSV_OPTIONS)
        if compressed:
            writer = writer.options(
                **_NUMERIC_GZIP_OPTIONS,
                maxRecordsPerFile=VALUES_PER_GZIP_FILE // len(df.columns),
            )
        writer.csv(self.folder(table))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table, or upsert it if the table has a key.

        Tiered compaction keeps both the folder count and the write amplification logarithmic
        in the number of appends.
        """
        if table.key:
            return self.upsert(table, df)
        append_count = self._manifest.appends.get(table.name, 0) + 1
        if self.batch:
            appended_df = self._write_once(
                df, self._enter(table, self.batch + BATCH_SUFFIX)
            )
        else:
            appended_df = self._write(df, self._enter(table, self.name + _MORE))
        self._manifest.appends[table.name] = append_count
        num_to_compact = 1
        while append_count % MAX_APPENDS == 0:
            append_count = append_count // MAX_APPENDS
            num_to_compact = num_to_compact + MAX_APPENDS - 1
        if num_to_compact > 1:
            compacted_df = _read_latest_rows(
                self.output.spark, self._folders(table)[-num_to_compact:]
            )
            self._write(
                compacted_df,
                self._enter(
                    table, self.name + _MERGED + _MORE, keeping=-num_to_compact
                ),
            )
        return appended_df

    def set_aside(self, table: Table, rejected_df: DataFrame) -> None:
        """Quarantine any rejected rows in ``table`` and log a warning with the count per ``reason``."""
        if reason_counts := dict(rejected_df.groupBy("reason").count().collect()):
            self.append(table, rejected_df)
            log.warning(
                "Set aside in %s/%s: %s", self.output.path, table.name, reason_counts
            )

    def append_unseen(self, table: Table, df: DataFrame, id_col: str) -> DataFrame:
        """Append only the rows whose ID is not already in the table."""
        if self.output.has(table):
            # IDs mostly increase over time, so a range predicate lets Parquet skip nearly all historical data.
            min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
            existing_df = self.output.read(table).where(
                F.col(id_col).between(min_id, max_id)
            )
            df = df.join(existing_df, id_col, "left_anti").select(*df.columns)
        return self.append(table, df)

    def upsert(
        self, table: Table, df: DataFrame, *, from_files: bool = False
    ) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key.

        A folder is compacted only once later changes reach half its size, so the cost of an upsert scales
        with the changed rows rather than the table. Set ``from_files`` if ``df`` is read directly from files,
        so its size can be estimated without a staging write.
        """
        spark = self.output.spark
        upsert_suffix = _BY + ".".join(table.key)
        # The source files may have a higher compression ratio than the bucketed output.
        if (
            from_files
            and (num_buckets := choose_bucket_count(df, growth=2)) > 1
            and not df.isEmpty()
        ):
            written_df = self._write_buckets(
                table, df, num_buckets, upsert_suffix, keeping=None
            )
        else:
            written_df = self._write_keyed(table, df, upsert_suffix)
        if len(folders := self._folders(table)) <= MAX_UPSERTS:
            return written_df
        sizes = [
            estimate_size_bytes(spark.read.schema(df.schema).parquet(folder))
            for folder in folders
        ]
        compaction_candidates = (
            index
            for index, size in enumerate(sizes)
            if size <= 2 * sum(sizes[index + 1 :])
        )
        num_retained = min(next(compaction_candidates, len(sizes)), len(sizes) - 2)
        compacted_df = _read_latest_rows(spark, folders[num_retained:])
        if not num_retained and IS_DELETED in compacted_df.columns:
            compacted_df = compacted_df.where(~F.col(IS_DELETED))
        self._write_keyed(
            table,
            compacted_df,
            _MERGED + (upsert_suffix if num_retained else _FULL),
            num_retained,
        )
        return written_df

    def read(self, table: Table) -> DataFrame:
        """Like `Output.read`, but include this commit's pending writes."""
        return _exclude_deleted(
            _read_latest_rows(self.output.spark, self._folders(table))
        )

    def read_near(self, table: Table, keys: DataFrame) -> DataFrame:
        """Like `Output.read_near`, but include this commit's pending writes."""
        return _exclude_deleted(
            _read_latest_rows(
                self.output.spark,
                self._folders(table),
                keys.select(*table.found_by or table.key),
            )
        )

    def _folders(self, table: Table) -> list[str]:
        return [
            f"{self.output.path}/{table.name}/{name}"
            for name in self._manifest.folders[table.name]
        ]

    def _enter(self, table: Table, name: str, keeping: int | None = None) -> str:
        """Register a new folder in the manifest after the retained folders ``[:keeping]`` and return its path."""
        self._manifest.folders[table.name] = [
            *self._manifest.folders.get(table.name, [])[:keeping],
            name,
        ]
        if _MERGED not in name:
            self._manifest.written.setdefault(table.name, []).append(name)
        if name.endswith(_FULL):
            self._manifest.appends.pop(table.name, None)
        return self._folders(table)[-1]

    def _write(
        self, df: DataFrame, folder: str, compression: str | None = COMPRESSION
    ) -> DataFrame:
        df.write.parquet(folder, compression=compression)
        return self.output.spark.read.schema(df.schema).parquet(folder)

    def _write_once(self, df: DataFrame, folder: str) -> DataFrame:
        """Write a micro-batch atomically. Keep any folder from an earlier attempt, as file streams may have read it."""
        spark = self.output.spark
        with self._draft() as staging_path:
            self._write(df, staging_path)
            if not files.exists(spark, folder):
                files.rename_to_final_path(spark, staging_path, folder)
        return spark.read.schema(df.schema).parquet(folder)

    def _write_keyed(
        self, table: Table, df: DataFrame, kind: str, keeping: int | None = None
    ) -> DataFrame:
        """Stage ``df``, then rewrite it into buckets if it is large, or otherwise rename it into place."""
        with self._draft() as staging_path:
            staged_df = self._write(df, staging_path, compression=None)
            if (num_buckets := choose_bucket_count(staged_df)) > 1:
                return self._write_buckets(table, staged_df, num_buckets, kind, keeping)
            folder = self._enter(table, self.name + kind, keeping)
            files.rename_to_final_path(self.output.spark, staging_path, folder)
        return self.output.spark.read.schema(df.schema).parquet(folder)

    def _write_buckets(
        self,
        table: Table,
        df: DataFrame,
        num_buckets: int,
        kind: str,
        keeping: int | None,
    ) -> DataFrame:
        folder = self._enter(table, f"{self.name}.in{num_buckets}{kind}", keeping)
        write_buckets(df, folder, num_buckets, table.found_by or table.key, table.key)
        return self.output.spark.read.schema(df.schema).parquet(folder).drop(BUCKET)

    @contextmanager
    def _draft(self) -> Iterator[str]:
        staging_folder = files.TemporaryFolder(
            self.output.spark, self.output.path, "_draft"
        )
        try:
            yield f"{staging_folder.path}/rows"
        finally:
            staging_folder.remove()


def resolve_table_path(spark: SparkSession, path: str) -> tuple[Output, Table]:
    """Parse a path as ``<output>/<table>``. Use `Output.has` to check that the table exists."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return Output(spark, parent or "."), Table(name)


def _read_latest_rows(
    spark: SparkSession, folders: list[str], keys: DataFrame | None = None
) -> DataFrame:
    """Read ``folders``, merging upserts on read. Unbucketed tables are too small to be worth pruning by ``keys``."""
    base_folder, *change_folders = folders
    schema = read_stored_schema(spark, base_folder, _parse_bucket_count(base_folder))
    key_cols = max(map(_parse_key_columns, change_folders), default=None)
    is_bucketed = max(map(_parse_bucket_count, folders)) > 1
    if not key_cols and not is_bucketed:
        return spark.read.schema(schema).parquet(*folders)
    selection = None
    if keys is not None and is_bucketed:
        selection = BucketSelection.of(
            keys.select(
                *(F.col(name).cast(schema[name].dataType) for name in keys.columns)
            )
        )

    def scan(folder: str) -> DataFrame:
        if selection:
            return selection.read(
                spark, schema, folder, _parse_bucket_count(folder)
            ).drop(BUCKET)
        return spark.read.schema(schema).parquet(folder).drop(BUCKET)

    if not change_folders:
        return scan(base_folder)
    # Deduplicate only the changes with a window; the larger base folder needs just an anti join.
    changes_df = reduce(
        DataFrame.union,
        (
            scan(path).withColumn("_age", F.lit(-i))
            for i, path in enumerate(change_folders)
        ),
    )
    unchanged_df = (
        scan(base_folder).join(changes_df, key_cols, "left_anti").select(*schema.names)
    )
    if len(change_folders) > 1:
        version_rank = F.row_number().over(
            Window.partitionBy(*key_cols).orderBy("_age")
        )
        changes_df = changes_df.withColumn("_version", version_rank).where(
            "_version = 1"
        )
    return unchanged_df.union(changes_df.select(*schema.names))


def _exclude_deleted(df: DataFrame) -> DataFrame:
    return (
        df.where(~F.col(IS_DELETED)).drop(IS_DELETED)
        if IS_DELETED in df.columns
        else df
    )


def _parse_bucket_count(folder: str) -> int:
    match = re.search(r"\.in(\d+)\.[^/]*$", folder)
    return int(match[1]) if match else 1


def _parse_key_columns(folder: str) -> list[str]:
    _, is_upsert, key = folder.rpartition("/")[2].partition(_BY)
    return key.split(".") if is_upsert else []
