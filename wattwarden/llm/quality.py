"""Text quality filtering that fits a baseline per language and source and rejects outliers.

Each text is mapped to a feature vector of seven ratios, transformed to be roughly normal and independent of length.
A robust location and scatter estimate per cohort (see `covariance`) gives each vector a Mahalanobis distance, so
frequent low-quality text is still detected, and sources of code or tables are not scored against prose.
"""

from __future__ import annotations

import io
import sys
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.llm.covariance import (
    BLOCK_POINTS,
    chi_squared_quantile,
    fit_mcd,
    squared_distance,
)
from wattwarden.llm.joins import broadcast_or_salted_join
from wattwarden.llm.tasks import (
    make_arrow_udf,
    broadcast_lazy_object,
    sanitize_text,
    with_struct_fields,
)
from wattwarden.llm.words import (
    to_code_points,
    salt_hashes,
    to_utf8_bytes,
    window_hashes,
    iter_word_chunks,
)
from wattwarden.session import materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
ECHO_MAX_DISTANCE = 4
# Word count at which half of a text's squared distance is attributed to sampling noise.
NOISY_WORDS = 20

COUNT_COLUMNS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_capitals", "n_digits", "n_echoes"),
)
# Maps each feature's SQL expression to its scale: the smallest meaningful difference in that feature.
QUALITY_FEATURES = {
    "ln(word_chars / n_words)": 0.1,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.07,
    "asin(sqrt(n_digits / word_chars))": 0.1,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
    "asin(sqrt(n_echoes / n_words))": 0.08,
}

_CHARACTERS_AT_ONCE = 1 << 18


def compute_text_metrics(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add or replace `COUNT_COLUMNS` and ``base_failed`` for each full text. Counts are 0 for null or empty text.

    * ``n_words``: words delimited by ASCII whitespace. ``word_chars``: their code points, of which
      ``n_symbols`` are `SYMBOLS`, ``n_capitals`` are uppercase and ``n_digits`` are digits.
    * ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    * ``n_repeat_words``: words in five-word windows that occur more than once, compared by 64-bit hash.
    * ``n_echoes``: words that repeat one of the previous four words.
    * ``base_failed``: the text has fewer than ten words, or over 20% of them are in repeated windows.

    Long texts are processed in chunks. Only distinct lines and one hash per word are retained across chunks,
    so memory use is about 30 bytes per word. Empty input returns no rows.
    """
    get_char_classes = broadcast_lazy_object(
        docs.sparkSession, _build_char_class_lookup
    )
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts = make_arrow_udf(
        docs.sparkSession, lambda texts: _count(texts, get_char_classes()), schema
    )(sanitize_text(text))
    fails_base_rules = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return with_struct_fields(docs, counts, COUNT_COLUMNS).withColumn(
        "base_failed", fails_base_rules
    )


def fit_quality_baselines(
    metrics: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    *,
    shrinkage_midpoint: int = 20,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Fit a baseline ``estimate`` for each ``group`` of ``group_cols`` in the output of `compute_text_metrics`.

    Uses all texts that pass the base rules. Feature vectors are deduplicated within each group so that heavily
    duplicated text can't dominate the baseline. Null is a valid group value, and empty input returns no groups.

    Each group's minimum covariance determinant (MCD) estimate is shrunk toward its language's, which is shrunk toward
    the corpus's. At any size, a cohort of *n* texts has weight ``n**2 / (n**2 + shrinkage_midpoint**2)``. The corpus
    estimate is shrunk toward an uninformative prior, so a very small corpus produces no outliers.
    """
    features = materialize(
        metrics.select(
            _group_key(group_cols).alias("labels"), _feature_vector().alias("point")
        )
        .dropna()
        .distinct()
    )
    # Each prefix of the labels defines a cohort; shorter prefixes are coarser.
    cohorts = F.array(
        *(
            F.to_json(F.slice("labels", 1, length))
            for length in range(len(group_cols) + 1)
        )
    )
    cohort_features = features.select(F.explode(cohorts).alias("cohort"), "point")
    estimates = fit_mcd(
        cohort_features, len(QUALITY_FEATURES), block_points=block_points
    )

    def apply_shrinkage(prior: Column, cohort: Column) -> Column:
        def interpolate(name: str) -> Column:
            return F.zip_with(
                prior[name],
                cohort.estimate[name],
                lambda old, new: old + cohort.trust * (new - old),
            )

        return F.struct(
            *(interpolate(name).alias(name) for name in ("centre", "whitening"))
        )

    group_cohorts = (
        features.select("labels")
        .distinct()
        .select("labels", F.posexplode(cohorts).alias("detail", "cohort"))
    )
    group_estimates = broadcast_or_salted_join(
        group_cohorts, estimates, "cohort", spread_by="labels", how="inner"
    )
    weight = (1 / (1 + (shrinkage_midpoint / F.col("points")) ** 2)).alias("trust")
    coarse_to_fine = F.sort_array(
        F.collect_list(F.struct("detail", weight, "estimate"))
    )
    corpus_estimate = coarse_to_fine[0].estimate
    flat_prior = corpus_estimate.withField(
        "whitening", F.transform(corpus_estimate.whitening, lambda value: value * 0)
    )
    estimate = F.aggregate(coarse_to_fine, flat_prior, apply_shrinkage).alias(
        "estimate"
    )
    return materialize(
        group_estimates.groupBy(F.to_json("labels").alias("group")).agg(estimate)
    )


def score_quality(
    metrics: DataFrame,
    baselines: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    *,
    false_positive_rate: float = 1e-6,
) -> DataFrame:
    """Add or replace ``distance`` and ``kept`` in the output of `compute_text_metrics`, without dropping rows.

    ``kept`` is true if a text passes the base rules and its Mahalanobis distance, damped for short texts, is within
    the chi-squared threshold for ``false_positive_rate``. The distance is null for texts that fail the base rules
    and for groups without a baseline, where only the base rules apply. Rows are not shuffled as long as the
    baselines are small enough to broadcast.
    """
    features = metrics.select(
        F.struct("*"), F.to_json(_group_key(group_cols)), _feature_vector()
    ).toDF("row", "group", "point")
    damping = F.col("row.n_words") / (F.col("row.n_words") + NOISY_WORDS)
    distance = F.sqrt(squared_distance(len(QUALITY_FEATURES)) * damping)
    scored = broadcast_or_salted_join(features, baselines, "group", spread_by="point")
    scored = scored.select(
        F.col("row").withField("distance", distance).alias("row")
    ).select("row.*")
    is_outlier = (
        F.col("distance")
        > chi_squared_quantile(len(QUALITY_FEATURES), 1 - false_positive_rate) ** 0.5
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & ~is_outlier.eqNullSafe(True)
    )


def _group_key(group_cols: Sequence[str]) -> Column:
    return F.array(
        *(F.make_valid_utf8(F.col(name).cast("string")) for name in group_cols)
    ).cast("array<string>")


def _feature_vector() -> Column:
    scaled_features = ", ".join(
        f"{expression} / {scale}" for expression, scale in QUALITY_FEATURES.items()
    )
    return F.expr(f"CASE WHEN NOT base_failed THEN array({scaled_features}) END")


def _build_char_class_lookup() -> np.ndarray:
    """Map every code point to a character class: 0 whitespace, 1 symbol, 2 uppercase, 3 digit or 4 other."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    masks = [np.isin(characters, list(charset)) for charset in (" \t\n\v\f\r", SYMBOLS)]
    return np.select(
        [*masks, np.char.isupper(characters), np.char.isdigit(characters)], range(4), 4
    ).astype(np.uint8)


def _count(batch: pa.Array, char_classes: np.ndarray) -> pa.Array:
    texts = to_utf8_bytes(batch)
    char_counts = np.array(
        [_count_characters(text.decode(), char_classes) for text in texts]
    )
    line_counts, distinct_line_counts = np.array(
        [_count_lines(text) for text in texts]
    ).T
    hashes, word_counts = _hash_words(texts)

    def count_per_text(is_flagged: np.ndarray) -> list[int]:
        return [
            np.count_nonzero(is_flagged[end - count : end])
            for count, end in zip(word_counts, np.cumsum(word_counts))
        ]

    counts = {
        "n_words": word_counts,
        "word_chars": char_counts[:, 1:].sum(axis=1),
        "n_symbols": char_counts[:, 1],
        "n_dup_lines": line_counts - distinct_line_counts,
        "n_repeat_words": count_per_text(_is_in_repeated_window(hashes)),
        "n_lines": line_counts,
        "n_capitals": char_counts[:, 2],
        "n_digits": char_counts[:, 3],
        "n_echoes": count_per_text(_is_echo(hashes)),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _count_characters(text: str, char_classes: np.ndarray) -> np.ndarray:
    chunks = (
        text[start : start + _CHARACTERS_AT_ONCE]
        for start in range(0, len(text) + 1, _CHARACTERS_AT_ONCE)
    )
    return sum(
        np.bincount(char_classes.take(to_code_points(chunk)), minlength=5)
        for chunk in chunks
    )


def _count_lines(text: bytes) -> tuple[int, int]:
    """Return the total and distinct counts of non-blank lines."""
    line_counts = Counter(
        line.removesuffix(b"\n") for line in io.BytesIO(text) if not line.isspace()
    )
    return line_counts.total(), len(line_counts)


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text word counts. Hashes are salted by text index to prevent cross-text matches."""
    hashes = []
    counts = np.zeros(len(texts), np.int64)
    for text_indices, words in iter_word_chunks(texts):
        hashes.append(salt_hashes(words.hashes(), text_indices[words.text_numbers]))
        np.add.at(counts, text_indices, words.counts)
    return np.concatenate(hashes), counts


def _is_in_repeated_window(hashes: np.ndarray) -> np.ndarray:
    windows = window_hashes(hashes, REPEAT_WINDOW)
    order = windows.argsort()
    windows.sort()
    has_duplicate, is_repeated = np.zeros((2, len(windows)), bool)
    has_duplicate[1:] = windows[1:] == windows[:-1]
    has_duplicate[:-1] |= has_duplicate[1:]
    is_repeated[order] = has_duplicate
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[offset : offset + len(windows)] |= is_repeated
    return is_covered


def _is_echo(hashes: np.ndarray) -> np.ndarray:
    repeats_recent_word = np.zeros(len(hashes), bool)
    for lag in range(1, ECHO_MAX_DISTANCE + 1):
        repeats_recent_word[lag:] |= hashes[lag:] == hashes[:-lag]
    return repeats_recent_word
