"""Ingest schemaless reading documents from JSON Lines into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.functions.numbers import fill_null, nan_to_null
from wattwarden.plans.feed.readings import load_kw
from wattwarden.session import materialize
from wattwarden.sources import files
from wattwarden.sources.buckets import COMPRESSION
from wattwarden.sources.outputs import Output, Table

DOCUMENT_SCHEMA = (
    "reading_id bigint, meterId string, currentLoad string, status string, lat double, lng double, "
    "timestamp timestamp, received_at timestamp"
)
# Maps the document store's field names to table column names.
FIELD_NAMES = {"meterId": "meter_id", "currentLoad": "current_load", "timestamp": "ts"}

ACCEPTED = Table("readings")
QUARANTINE = Table("quarantine")

UNREADABLE = "unreadable"


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse the JSON lines in ``value`` into typed columns, setting ``reject_reason`` on invalid rows.

    A line that is malformed, doesn't match the schema or has no ID is ``unreadable``. Its text is kept
    in ``raw_line`` and its ID is set to null, so a corrected copy can still be loaded later.
    """
    options = {"columnNameOfCorruptRecord": "broken", "timeZone": "UTC"}
    parsed = (
        lines.where(F.trim("value") != "")
        .select(
            "value",
            F.from_json("value", f"{DOCUMENT_SCHEMA}, broken string", options).alias(
                "document"
            ),
        )
        .select("value", "document.*")
        .withColumnsRenamed(FIELD_NAMES)
        .select("*", load_kw())
    )
    is_unreadable = F.col("broken").isNotNull() | F.isnull("reading_id")
    reason = (
        F.when(is_unreadable, UNREADABLE)
        .when(F.isnull("meter_id"), "no_meter")
        .when(F.isnull("ts"), "no_time")
    )
    return parsed.select(
        F.when(~is_unreadable, F.col("reading_id")).alias("reading_id"),
        "meter_id",
        "ts",
        "status",
        fill_null("load_kw", 0.0).alias("load_kw"),
        F.isnull("load_kw").alias("load_defaulted"),
        nan_to_null("lat").alias("lat"),
        nan_to_null("lng").alias("lng"),
        "current_load",
        "received_at",
        reason.alias("reject_reason"),
        F.when(is_unreadable, F.col("value")).alias("raw_line"),
    )


def run_document_ingest(
    spark: SparkSession, input_path: str, output_path: str
) -> Output:
    """Append JSON reading documents to a table, quarantining invalid ones and skipping those already ingested."""
    files.require(spark, input_path, "reading documents")
    documents = materialize(
        parse_documents(spark.read.text(input_path)).distinct(), COMPRESSION
    )
    accepted = documents.where(F.isnull("reject_reason")).drop(
        "reject_reason", "raw_line"
    )
    dedup_key = F.coalesce(F.col("reading_id").cast("string"), F.sha2("raw_line", 256))
    rejected = documents.where(F.col("reject_reason").isNotNull()).withColumn(
        "document_key", dedup_key
    )
    output = Output(spark, output_path)
    with output.commit() as commit:
        commit.append_unseen(ACCEPTED, accepted, "reading_id")
        commit.append_unseen(QUARANTINE, rejected, "document_key")
    return output
