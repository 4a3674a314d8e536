"""Helpers for building small test corpora. All texts are generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
TURNS = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh st".split(),
    "de": "en er ch ie ge sch ung keit ö ü ver zu pf tz ein".split(),
    "ru": "по на ст ов ен ко ра ни ль то ско пре жи ще ый".split(),
}


def generate_text(seed: int, num_words: int = 100, lang: str = "en") -> str:
    """Generate sentences of synthetic words. The output is deterministic for the given arguments."""
    rng = random.Random(f"{seed} {lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def table(schema: pa.Schema, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing fields with null."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text, lang, source)`` rows, adding ``extra_columns`` to test name collisions."""
    return with_extra_columns(
        spark.createDataFrame(table(DOCUMENTS, rows)), *extra_columns
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Coalesce to at most two partitions and add a constant string column for each name."""
    return df.coalesce(2).select("*", *(F.lit("extra").alias(name) for name in names))


def write_data_dir(data_dir: Path, table_name: str, arrow_table: pa.Table) -> str:
    """Write a single Parquet table to ``data_dir`` and return the directory path."""
    pq.write_table(arrow_table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
