"""Spark session setup and shared scratch storage for intermediate tables."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wattwarden.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Small row groups limit the write buffer size and let multiple tasks read a single file.
SCRATCH_ROW_GROUP_BYTES = 8 << 20

_scoped_folders: ContextVar[list[files.TemporaryFolder]] = ContextVar(
    "folders_of_block"
)


def build_session(app_name: str = "wattwarden") -> SparkSession:
    """Return a session for the CLI. The master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``; it is removed when the application ends."""
    return _create_temp_folder(spark, purpose).path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so streaming jobs don't accumulate them."""
    created_folders: list[files.TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Checkpoint ``rows`` to Parquet in shared scratch storage and return a DataFrame backed by those files.

    This truncates the lineage and tolerates executor loss. Subsequent reads benefit from
    column pruning, and Spark plans joins using the table's actual size.
    """
    return _checkpoint_to_parquet(
        rows, create_scratch_folder(rows.sparkSession, "stage"), compression
    )


def materialize_steps(
    rows: DataFrame,
    steps: Iterable[Callable[[DataFrame], DataFrame]],
    until: Callable[[DataFrame], bool] = lambda df: False,
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result and then deleting the intermediate tables behind it.

    Stop early at the first result that satisfies ``until``.
    """
    previous_folder = None
    for step in steps:
        folder = _create_temp_folder(rows.sparkSession, "stage")
        with short_lived_scratch():
            rows = _checkpoint_to_parquet(step(rows), folder.path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
        if until(rows):
            break
    return rows


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``, without reading any data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _create_temp_folder(spark: SparkSession, purpose: str) -> files.TemporaryFolder:
    folder = files.TemporaryFolder(spark, _shared_root(spark), f"wattwarden-{purpose}")
    _scoped_folders.get([]).append(folder)
    return folder


def _checkpoint_to_parquet(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    rows.write.option("parquet.block.size", SCRATCH_ROW_GROUP_BYTES).parquet(
        f"{folder}/rows", compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattwarden-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")
