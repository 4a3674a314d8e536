"""Build and query a record store optimized for per-meter lookups of state, logs, faults and statements."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.operators.ordered import with_list_position
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.outputs import Output, Table
from wattwarden.sources.tables import (
    FAULTS,
    LOGS,
    METERS,
    STATEMENTS,
    USERS,
    StoredTable,
)

METER, NOT_FOUND = "meter", "not_found"


class RecordKind(NamedTuple):
    """Source table, target table and status column for one kind of record."""

    source: StoredTable
    table: Table
    status: str = "status"


RECORD_KINDS = {
    METER: RecordKind(METERS, Table("meters", key=("meter_id",))),
    "log": RecordKind(LOGS, Table("logs", key=("log_id",), found_by=("meter_id",))),
    "fault": RecordKind(
        FAULTS, Table("faults", key=("fault_id",), found_by=("meter_id",))
    ),
    "statement": RecordKind(
        STATEMENTS,
        Table("statements", key=("usage_id",), found_by=("meter_id",)),
        "theft_risk",
    ),
}


def normalize_meter_requests(df: DataFrame) -> DataFrame:
    """Trim and deduplicate user-entered ``meter_id`` values, drop null or empty ones, and materialize the result."""
    return materialize(
        df.select(F.trim("meter_id").alias("meter_id"))
        .where("meter_id != ''")
        .distinct()
    )


def read_requested_records(store: Output, kind: str, requests: DataFrame) -> DataFrame:
    """Read full records of one kind for the requested meters, pruning other buckets and row groups.

    ``requests`` is the result of `normalize_meter_requests`.
    """
    table = RECORD_KINDS[kind].table
    return salted_lookup_join(
        store.read_near(table, requests),
        requests,
        "meter_id",
        spread_by=table.key[0],
        how="inner",
    )


def list_records(store: Output, requests: DataFrame) -> DataFrame:
    """List each requested meter's records, numbered newest first within each kind.

    ``requests`` is the result of `normalize_meter_requests`. Unknown meters get a ``not_found`` row.
    """
    history_dfs = (
        read_requested_records(store, name, requests).select(
            "meter_id", F.lit(name), *kind.table.key, "ts", kind.status
        )
        for name, kind in RECORD_KINDS.items()
        if name != METER
    )
    history = reduce(DataFrame.union, history_dfs).toDF(
        "meter_id", "record_kind", "record_id", "ts", "status"
    )
    ranked = with_list_position(
        materialize(history), ["meter_id", "record_kind"], "ts", "record_id"
    )

    meters = store.read_near(RECORD_KINDS[METER].table, requests).select(
        "meter_id", "ts", "status"
    )
    states = requests.join(
        meters.withColumn("record_kind", F.lit(METER)), "meter_id", "left"
    )
    states = states.fillna({"record_kind": NOT_FOUND}).withColumn(
        "list_position", F.lit(1)
    )
    records = ranked.unionByName(states, allowMissingColumns=True)
    return records.select(
        "meter_id", "record_kind", "list_position", "record_id", "ts", "status"
    )


def run_record_store(
    spark: SparkSession,
    meters_path: str,
    logs_path: str,
    faults_path: str,
    statements_path: str,
    store_path: str,
) -> Output:
    """Write meters, logs, faults and statements bucketed by meter. A rerun overwrites all four in one commit."""
    store = Output(spark, store_path)
    with store.commit() as commit:
        for kind, path in zip(
            RECORD_KINDS.values(),
            (meters_path, logs_path, faults_path, statements_path),
        ):
            commit.copy(kind.table, kind.source.read(spark, path))
    return store


def run_lookup(
    spark: SparkSession, store_path: str, meter_ids: list[str], *, kind: str = ""
) -> DataFrame:
    """List the given meters' records using only the store. If ``kind`` is set, return full records of that kind."""
    if kind and kind not in RECORD_KINDS:
        raise ValueError(
            f"There are no records of kind {kind!r}, only {', '.join(RECORD_KINDS)}"
        )
    raw_requests = spark.range(1).select(
        F.explode(F.lit(list(meter_ids)).cast("array<string>")).alias("meter_id")
    )
    store = Output(spark, store_path)
    requests = normalize_meter_requests(raw_requests)
    if kind:
        return read_requested_records(store, kind, requests)
    return list_records(store, requests).orderBy(
        "meter_id", "record_kind", "list_position"
    )


@query
def meter_record_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the state, logs, faults and statements from the store for every meter ID entered by an app user."""
    input_paths = (kind.source.path_in(data_dir) for kind in RECORD_KINDS.values())
    store = run_record_store(
        spark, *input_paths, create_scratch_folder(spark, "records")
    )
    return list_records(store, normalize_meter_requests(USERS.load(spark, data_dir)))
