"""Read web archives (WARC 1.0 and 1.1) into a DataFrame with one row per record."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.llm.tasks import limit_arrow_batch_size

_BLANK_LINE = "\r\n\r\n"
_VERSION = "WARC/1."
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})", re.IGNORECASE
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives one record at a time into ``file`` and binary ``record`` columns.

    Spark splits the files at every apparent record delimiter, and fragments within a record's declared length
    are reassembled. A record is left incomplete only if an input split of an uncompressed file falls inside
    a nested archive; gzipped files are never split across tasks.
    """
    limit_arrow_batch_size(spark)
    fragments = spark.read.text(path, lineSep=_BLANK_LINE + _VERSION)
    fragments = fragments.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    return fragments.mapInArrow(_reassemble_records, "file string, record binary")


def parse_records(raw_df: DataFrame, *, record: str = "record") -> DataFrame:
    """Parse WARC records using only built-in functions, so that Spark can prune unused columns.

    Returns ``record_id, warc_type, target_uri, warc_date, profile, refers_to, payload_digest`` from the WARC
    header, ``status, headers, payload`` from the HTTP message, and ``is_complete``, which is true if the block
    has its declared length and is neither truncated nor a segment. The payload retains any content or transfer
    encoding. If a block has no HTTP response, the whole block is the payload. Null, empty or malformed records
    get nulls for missing fields and are marked incomplete. Other input columns are ignored.
    """
    data = F.col(record).cast("binary")
    df = raw_df.select(data.alias("data"), _extract_header_block(data).alias("head"))
    df = df.withColumn(
        "fields", _unfold_headers(F.make_valid_utf8(F.col("head").cast("string")))
    )
    df = df.withColumn("length", _extract_warc_field("Content-Length").try_cast("int"))
    df = df.withColumn(
        "block",
        F.substring("data", F.length("head") + len(_BLANK_LINE) + 1, F.col("length")),
    )
    df = df.withColumn(
        "http",
        F.when(
            F.startswith("block", F.lit(b"HTTP/")),
            _extract_header_block(F.col("block")),
        ),
    )
    df = df.withColumn("lines", _unfold_headers(F.decode("http", "ISO-8859-1")))

    def parse_header(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        return F.struct(
            name.alias("name"),
            F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t")).alias("value"),
        )

    is_partial = F.col("fields").rlike(r"(?i)\nWARC-(Truncated|Segment-Number):")
    payload_start = F.coalesce(F.length("http") + len(_BLANK_LINE), F.lit(0)) + 1
    return df.select(
        _extract_warc_field("WARC-Record-ID").alias("record_id"),
        F.lower(_extract_warc_field("WARC-Type")).alias("warc_type"),
        F.btrim(_extract_warc_field("WARC-Target-URI"), F.lit("<>")).alias(
            "target_uri"
        ),
        _extract_warc_field("WARC-Date").try_cast("timestamp").alias("warc_date"),
        _extract_warc_field("WARC-Profile").alias("profile"),
        _extract_warc_field("WARC-Refers-To").alias("refers_to"),
        _extract_warc_field("WARC-Payload-Digest").alias("payload_digest"),
        F.regexp_extract("lines", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.transform(
            F.regexp_extract_all("lines", F.lit(r"\n([^\s:]+:[^\r\n]*)")), parse_header
        ).alias("headers"),
        F.substr("block", payload_start).alias("payload"),
        F.coalesce(
            (F.length("block") == F.col("length")) & ~is_partial, F.lit(False)
        ).alias("is_complete"),
    )


def header_values(headers_col: str, name: str) -> Column:
    """Return all values of a header, in order, from a parsed headers column. ``name`` must be lowercase."""
    return F.filter(headers_col, lambda header: F.lower(header["name"]) == name)[
        "value"
    ]


def _extract_header_block(message: Column) -> Column:
    """Return the bytes before the first blank line. The search is bytewise, so the body may be binary."""
    return F.substring_index(message.cast("string"), _BLANK_LINE, 1).cast("binary")


def _unfold_headers(header_block: Column) -> Column:
    return F.regexp_replace(header_block, r"\r\n[ \t]+", " ")


def _extract_warc_field(name: str) -> Column:
    return F.get(
        F.regexp_extract_all("fields", F.lit(rf"(?i)\n{name}:[ \t]*+([^\r\n]*[^\s])")),
        0,
    )


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blank_line = _BLANK_LINE.encode()
    version = _VERSION.encode()
    schema = pa.schema([("file", pa.string()), ("record", pa.binary())])
    current_split = None
    fragments = []
    remaining_bytes = 0
    for batch in batches:
        records = []
        for file, split_start, fragment in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if (file, split_start) == current_split and remaining_bytes > 0:
                fragments.append(blank_line + version + fragment)
                remaining_bytes -= len(fragments[-1])
                continue
            if fragments:
                records.append(
                    {"file": current_split[0], "record": b"".join(fragments)}
                )
            current_split = (file, split_start)
            fragments = [
                fragment if fragment.startswith(version) else version + fragment
            ]
            header, _, block = fragments[0].partition(blank_line)
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
            remaining_bytes = int(length_match[1]) - len(block) if length_match else 0
        yield pa.RecordBatch.from_pylist(records, schema)
    if fragments:
        yield pa.RecordBatch.from_pylist(
            [{"file": current_split[0], "record": b"".join(fragments)}], schema
        )
