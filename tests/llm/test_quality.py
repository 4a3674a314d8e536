"""Tests for text metrics against SQL, the MCD against exhaustive search, and quality filtering of corrupted texts."""

import random
import re
import tracemalloc
from importlib.resources import files
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    DOCUMENTS,
    write_data_dir,
    documents,
    generate_text,
    stored,
    table,
)
from tests.tables import get_physical_plan, collect_sorted_rows
from wattwarden.llm import quality
from wattwarden.llm.covariance import fit_mcd, find_mcd_support
from wattwarden.llm.quality import (
    COUNT_COLUMNS,
    score_quality,
    fit_quality_baselines,
    compute_text_metrics,
)
from wattwarden.llm.queries import document_quality

# Synthetic corruptions that turn a clean text into a low-quality one.
TEXT_CORRUPTIONS = {
    "symbols": lambda text: text.replace(" ", "$$$ "),
    "table": lambda text: text.replace(" ", " | "),
    "shouting": str.upper,
    "no spaces": lambda text: " ".join(
        text.replace(" ", "")[start : start + 40] for start in range(0, 440, 40)
    ),
    "numbers": lambda text: " ".join(str(len(text) * 7 + i) for i in range(80)),
    "stutter": lambda text: " ".join(word for word in text.split() for _ in range(3)),
}


def run_quality_scoring(spark, rows, *extra_columns):
    metrics = compute_text_metrics(documents(spark, rows, *extra_columns))
    return score_quality(metrics, fit_quality_baselines(metrics))


def test_text_metrics_match_reference_sql(spark, small_dir, tmp_path):
    texts = [
        None,
        "",
        " \n\x0b",
        "a",
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "x\n\n \nx\nx \nx\r\nx",
    ]
    texts += [
        "é\xa0字\x1c🙂 <#> \x00",
        "a b c d e f g " * 3,
        f"{'long' * 9}a {'long' * 9}b " * 4,
        generate_text(1, 3_000),
    ]
    rows = [(doc["doc_id"], doc["text"]) for doc in stored(small_dir, "documents")]
    rows += [(None, text) for text in texts * 2]
    data_dir = write_data_dir(tmp_path, "documents", table(DOCUMENTS, rows))
    statement = (files("wattwarden.llm") / "sql" / "text_statistics.sql").read_text()
    assert_matches_sql(
        document_quality(spark, data_dir).drop("kept", "distance"), statement, data_dir
    )


def test_base_counts_match_reference_implementation(spark):
    def compute_reference_counts(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [
            line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)
        ]
        ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
        repeated = {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngrams.count(ngram) > 1
            for n in range(5)
        }
        symbol_count = len(re.findall(r"[#*$%&|<>]", text))
        return (
            len(words),
            sum(map(len, words)),
            symbol_count,
            len(lines) - len(set(lines)),
            len(repeated),
        )

    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "é#\t", "\xa0", "\r\n", " "], k=size))
        for size in range(200)
    ]
    counts = collect_sorted_rows(
        compute_text_metrics(documents(spark, enumerate(texts))),
        "doc_id",
        *COUNT_COLUMNS[:5],
    )
    assert counts == [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("piece", [1, 7, 100])
def test_counts_are_independent_of_chunk_size(monkeypatch, piece):
    rng = random.Random(1)
    char_classes = quality._build_char_class_lookup()
    parts = ["a ", "a ", "B1\n", "é#\t", "字" * 9, "\r\n", " "]
    texts = pa.array(
        ["".join(rng.choices(parts, k=size)) for size in range(120) for _ in range(2)]
        + ["a a a"] * 9
    )
    expected = quality._count(texts, char_classes)
    monkeypatch.setattr("wattwarden.llm.words.PIECE_BYTES", piece)
    monkeypatch.setattr(quality, "_CHARACTERS_AT_ONCE", piece)
    assert quality._count(texts, char_classes) == expected and not any(
        expected.field("n_repeat_words").to_pylist()[-9:]
    )


def test_counts_very_long_text_with_bounded_memory():
    lines = (
        " ".join(f"{i:06x}" for i in range(start, start + 20))
        for start in range(0, 3_000_000, 20)
    )
    texts = pa.array(["\n".join(["a b c d e", *lines, "a b c d e"])])
    char_classes = quality._build_char_class_lookup()
    tracemalloc.start()
    try:
        (counts,) = quality._count(texts, char_classes).to_pylist()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (counts["n_words"], counts["n_dup_lines"], counts["n_repeat_words"]) == (
        3_000_010,
        1,
        10,
    )
    assert peak < 6 * texts.nbytes


@pytest.mark.parametrize("seed", range(5))
def test_mcd_support_has_minimum_determinant(seed):
    rng = np.random.default_rng(seed)
    points = np.vstack([rng.normal(0, 5, (8, 2)), rng.normal(60, 30, (5, 2))])

    def compute_determinant(indices):
        return np.linalg.det(np.cov(points[list(indices)].T, bias=True) + np.eye(2))

    assert compute_determinant(find_mcd_support(points)) == pytest.approx(
        min(map(compute_determinant, combinations(range(13), 8)))
    )


def test_pooled_mcd_recovers_covariance_with_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[900.0, 800.0], [800.0, 900.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, -5], covariance, 4_000),
            rng.normal([60, -60], 10, (2_000, 2)),
        ]
    )
    points_df = spark.createDataFrame(
        pa.table({"cohort": ["large"] * 5_990 + ["small"] * 10, "point": list(points)})
    )
    (cohort, (centre, whitening), _), _ = sorted(
        fit_mcd(points_df, 2, block_points=1_000).collect()
    )
    whitening = np.reshape(whitening, (2, 2))
    assert cohort == "large" and centre == pytest.approx([5, -5], abs=2)
    assert whitening @ covariance @ whitening.T == pytest.approx(np.eye(2), abs=0.15)


def test_rejects_low_quality_texts_using_per_cohort_baselines(spark):
    cases = [
        (generate_text(seed, 20 + 5 * seed), "en", "web", True) for seed in range(150)
    ]
    cases += [
        (TEXT_CORRUPTIONS["table"](generate_text(seed)), "en", "tables", True)
        for seed in range(60)
    ]
    cases += [
        (corrupt(generate_text(7)), "en", source, False)
        for corrupt in TEXT_CORRUPTIONS.values()
        for source in ("web", "rare", None)
    ]
    cases += [(generate_text(8).upper(), "en", "web", False)] * 300
    cases += [
        (generate_text(9), "en", "tables", False),
        (generate_text(9), None, None, True),
        (generate_text(9, 100_000), "en", "web", True),
    ]
    cases += [
        (text, "en", "web", False)
        for text in (None, "", "too few words", "one two three four five " * 9)
    ]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    result = run_quality_scoring(
        spark, rows, "kept", "distance", "n_words", "row", "group", "point", "estimate"
    )
    assert "Exchange hash" not in get_physical_plan(
        result
    ) and "hashpartitioning" not in get_physical_plan(result)
    assert collect_sorted_rows(result, "doc_id", "kept", "row") == [
        (doc_id, case[3], "extra") for doc_id, case in enumerate(cases)
    ]


def test_source_baseline_changes_gradually_with_sample_size(spark):
    rows = [(0, generate_text(seed, 20 + seed), "en", "web") for seed in range(900)]
    for size in (1, 19, 20, 49, 50):
        rows += [
            (size, TEXT_CORRUPTIONS["table"](generate_text(seed)), "en", f"{size}")
            for seed in range(size)
        ]
    distances = [
        distance
        for _, distance in collect_sorted_rows(
            run_quality_scoring(spark, rows).groupBy("doc_id").avg("distance")
        )[1:]
    ]
    assert (
        distances == sorted(distances, reverse=True) and distances[0] > 7 > distances[3]
    )
    assert distances[1] < 1.1 * distances[2] and distances[3] < 1.1 * distances[4]


def test_falls_back_to_base_rules_with_too_few_texts(spark):
    result = run_quality_scoring(spark, [(1, generate_text(1).upper()), (2, None)])
    assert collect_sorted_rows(result, "doc_id", "distance", "kept") == [
        (1, 0, True),
        (2, None, False),
    ]
    assert not run_quality_scoring(spark, []).collect()


def test_quality_predictions_match_sample_labels(spark, sample_dir):
    predictions = dict(
        collect_sorted_rows(
            document_quality(spark, sample_dir).where("NOT base_failed"),
            "doc_id",
            "kept",
        )
    )
    labels = [
        label
        for label in stored(sample_dir, "labels")
        if label["doc_id"] in predictions
    ]
    assert (
        np.mean([predictions[label["doc_id"]] == label["quality"] for label in labels])
        >= 0.9
    )
