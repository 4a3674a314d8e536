"""Tests for each stage of the corpus pipeline, using a synthetic corpus with known edge cases."""

import hashlib
import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow.compute as pc
import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, PIPELINE_STAGES, run
from tests.llm.corpus import (
    DOCUMENTS,
    write_data_dir,
    generate_text,
    table,
    with_extra_columns,
)
from tests.tables import collect_sorted_rows
from wattwarden.session import materialize

# Only the driver has the library on sys.path; its Python workers start in a different directory.
SUBPROCESS_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from corpus_pipeline import run
from tests.conftest import SETTINGS
print(run(SparkSession.builder.master("local[2]").config(map=SETTINGS).getOrCreate(), sys.argv[2]).count())
"""


def make_corpus(rows):
    docs = table(DOCUMENTS, rows)
    return docs.append_column("n_chars", pc.utf8_length(docs["text"]).cast("int64"))


def test_each_stage_produces_expected_output(spark):
    clean = [
        (n, generate_text(n, 100, lang), lang, "ab"[n % 4 == 0])
        for n, lang in enumerate(["en", "en", "de"] * 60)
    ]
    clean += [
        (180, generate_text(180, 20_000), None, "a"),
        (None, generate_text(181), "en", None),
    ]
    # Synthetic rows to filter out: texts with no language, low-quality texts and duplicates.
    no_language = [
        (200, None, "en", "a"),
        (201, "", None, None),
        (202, "12 34 56 " * 20, "en", "a"),
    ]
    low_quality = [
        (210, generate_text(210).upper(), "en", "a"),
        (211, generate_text(211, 5), "en", "a"),
    ]
    duplicates = [
        clean[1],
        (220, *clean[0][1:]),
        (221, clean[0][1] + " more", "en", "a"),
    ]
    docs = with_extra_columns(
        spark.createDataFrame(
            make_corpus(clean + no_language + low_quality + duplicates)
        ),
        "score",
        "kept",
        "key",
        "ids",
    )
    results = []
    for _, stage in PIPELINE_STAGES:
        results.append(docs := materialize(stage(spark, docs, "")))

    assert all(result.columns == DOCUMENT_COLUMNS for result in results[:-1])
    for result, expected in zip(
        results, [clean + low_quality + duplicates, clean + duplicates, clean]
    ):
        labelled = [
            (doc_id, text, lang or "en", source)
            for doc_id, text, lang, source in expected
        ]
        assert Counter(collect_sorted_rows(result.drop("n_chars"))) == Counter(labelled)
    mixed = collect_sorted_rows(results[3], "doc_id", "text", "source")
    assert Counter(source for *_, source in mixed if source != "a") == {
        "b": 3 * 45,
        None: 3,
    }
    digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text, _ in mixed
    ]
    assert collect_sorted_rows(results[4], "doc_id", "decoded_sha256") == digests


@pytest.mark.parametrize("rows", [[], [(7, generate_text(7))]])
def test_handles_empty_or_unlabelled_corpus(spark, tmp_path, rows):
    result = run(spark, write_data_dir(tmp_path, "documents", make_corpus(rows)))
    assert collect_sorted_rows(result, "doc_id") == [row[:1] for row in rows]


def test_runs_without_library_installed_on_executors(tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        "documents",
        make_corpus(
            [(1, generate_text(1), "en"), (2, generate_text(1) + " more", "en")]
        ),
    )
    command = [
        sys.executable,
        "-c",
        SUBPROCESS_SCRIPT,
        str(Path(__file__).parents[2]),
        data_dir,
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.split()[-1:] == ["1"], result.stderr
