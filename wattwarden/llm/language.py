"""Word-based language identification with backoff to progressively shorter character n-grams.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word gets the mean
score of its longest n-grams found in the model, backing off to shorter n-grams if none match. This is the
HeLI method (Jauhiainen, Lindén and Jauhiainen, 2016). Words are lowercased runs of letters and marks.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwarden.functions.numbers import fill_null
from wattwarden.llm.tasks import (
    make_arrow_udf,
    limit_arrow_batch_size,
    digest,
    broadcast_lazy_object,
    sanitize_text,
    with_struct_fields,
)
from wattwarden.llm.words import WordSpans, to_code_points, concat_ranges, salt_hashes
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.session import materialize

UNDETERMINED = "und"
UNSEEN_FREQUENCY = 1e-7
MAX_LANGUAGES = 2_000
# Larger models are joined instead of broadcast, with identical results. Each entry takes 20 bytes.
MAX_BROADCAST_ENTRIES = 2_000_000

_WHOLE_WORD = 0
_HASH_RANGE = 1 << 52


class LanguageModel(NamedTuple):
    """A trained model whose materialized ``entries`` hold one row per observed ``feature`` and ``language``.

    A feature is a word or n-gram hash. Its ``gain`` is the log ratio of its frequency to `UNSEEN_FREQUENCY`,
    so languages without an entry have zero gain.
    """

    languages: list[str]
    longest_gram: int
    entries: DataFrame


def learn_languages(
    docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 2_000,
    longest_gram: int = 4,
) -> LanguageModel:
    """Train a model on labelled texts. Rows without a label or text are ignored, and duplicates count once.

    Languages with more than ``texts_per_language`` distinct texts are downsampled by hash to roughly that many.
    The model keeps every word and n-gram in the sample. If there are no labelled rows, it has no languages.
    """
    spark = docs.sparkSession
    labelled = docs.where(F.col(label).isNotNull())
    labelled = labelled.select(
        F.col(label).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    label_counts = sorted(
        labelled.groupBy("label")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has more than {MAX_LANGUAGES} values, so it is no language label"
        )
    if not label_counts:
        return LanguageModel(
            [],
            longest_gram,
            spark.range(0).selectExpr("id feature", "0 language", "0D gain"),
        )

    languages = [language for language, _ in label_counts]
    cutoffs = F.lit(
        [
            min(1.0, texts_per_language / num_texts) * _HASH_RANGE
            for _, num_texts in label_counts
        ]
    )
    language_idx = (F.array_position(F.lit(languages), F.col("label")) - 1).cast("int")
    sampled = labelled.select(language_idx.alias("language"), "text")
    sampled = sampled.where(
        F.pmod(F.xxhash64("text"), F.lit(_HASH_RANGE)) < cutoffs[F.col("language")]
    ).distinct()

    get_normaliser = broadcast_lazy_object(spark, _CharNormaliser)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _feature_counts(batch, get_normaliser(), longest_gram)

    limit_arrow_batch_size(spark)
    counts = materialize(
        sampled.sortWithinPartitions("language")
        .mapInArrow(count_features, "language int, width int, feature long, seen long")
        .groupBy("language", "width", "feature")
        .agg(F.sum("seen").alias("seen"))
    )
    totals = counts.groupBy("language", "width").agg(F.sum("seen").alias("total"))
    gain = F.greatest(
        F.log(F.col("seen") / F.col("total")) - math.log(UNSEEN_FREQUENCY), F.lit(0.0)
    )
    entries = counts.join(F.broadcast(totals), ["language", "width"]).select(
        "feature", "language", gain.alias("gain")
    )
    return LanguageModel(languages, longest_gram, materialize(entries))


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, based only on each row's full text.

    The score, from 0 to 1, is the top language's normalised likelihood times the fraction of words with at
    least one known feature. It is therefore low for ambiguous texts and for scripts not seen in training.
    Ties go to the language that sorts first. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. No shuffle is needed if the model can be broadcast.
    """
    if model.entries.count() > MAX_BROADCAST_ENTRIES:
        return _identify_by_joins(docs, model, sanitize_text(text))
    get_scorer = broadcast_lazy_object(
        docs.sparkSession,
        _Scorer,
        model.languages,
        model.longest_gram,
        model.entries.toArrow(),
    )
    predict = make_arrow_udf(
        docs.sparkSession,
        lambda texts: get_scorer().predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(
        docs, predict(sanitize_text(text)), ["lang_pred", "score"]
    )


def _identify_by_joins(
    docs: DataFrame, model: LanguageModel, text: Column
) -> DataFrame:
    """Compute the `_Scorer` predictions with joins, for models of any size. Each distinct word and text is scored once."""
    spark = docs.sparkSession
    get_normaliser = broadcast_lazy_object(docs.sparkSession, _CharNormaliser)
    count_words = make_arrow_udf(
        spark,
        lambda texts: get_normaliser().tally(texts),
        "array<struct<word binary, uses long>>",
    )
    word_counts = docs.select(
        digest(text).alias("key"), count_words(text).alias("words")
    ).select("key", F.inline("words"))
    word_counts = materialize(word_counts.distinct())
    gains = materialize(_word_gains(word_counts.select("word").distinct(), model))
    scored = materialize(
        salted_lookup_join(word_counts, gains, "word", spread_by="key").drop("word")
    )

    coverage = scored.groupBy("key").agg(
        F.expr("sum(uses) AS words"), F.expr("sum(nvl2(gains, uses, 0)) AS known")
    )
    total_gains = scored.select("key", "uses", F.inline("gains")).groupBy(
        "key", "language"
    )
    total_gains = total_gains.agg(F.expr("sum(uses * gain) AS gain")).where("gain > 0")
    best_language = F.expr("min_by(language, struct(-gain, language))")
    ranked = total_gains.groupBy("key").agg(
        F.collect_list("gain").alias("gains"), best_language.alias("best")
    )
    gains = F.coalesce("gains", F.array())
    max_gain = F.zeroifnull(F.array_max("gains"))
    zero_gain_mass = (len(model.languages) - F.size(gains)) * F.exp(
        -max_gain / F.sqrt("words")
    )
    softmax_denom = F.aggregate(
        gains,
        zero_gain_mass,
        lambda acc, gain: acc + F.exp((gain - max_gain) / F.sqrt("words")),
    )
    predictions = coverage.join(ranked, "key", "left").select(
        "key",
        F.lit(model.languages)[F.zeroifnull("best")].alias("lang_pred"),
        (F.col("known") / F.col("words") / softmax_denom).alias("score"),
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), digest(text).alias("key"))
    row = F.col("row").withField("lang_pred", fill_null("lang_pred", UNDETERMINED))
    row = row.withField("score", fill_null("score", 0.0))
    return (
        salted_lookup_join(keyed_docs, materialize(predictions), "key", spread_by="row")
        .select(row.alias("row"))
        .select("row.*")
    )


def _word_gains(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each word's per-language ``gains``, averaged over its known features at the first matching backoff level."""
    extract_features = partial(_features_by_preference, model.longest_gram)
    extract_features = make_arrow_udf(
        words.sparkSession,
        extract_features,
        "array<struct<preference int, feature long>>",
    )
    features = materialize(
        words.withColumn("listed", extract_features("word")).select(
            "word", F.inline("listed")
        )
    )
    entries = model.entries.groupBy("feature").agg(
        F.collect_list(F.struct("language", "gain")).alias("gains")
    )
    matched = salted_lookup_join(
        features, entries, "feature", spread_by="word", how="inner"
    )
    by_preference = Window.partitionBy("word").orderBy("preference")
    ranked = matched.withColumns(
        {
            "rank": F.rank().over(by_preference),
            "peers": F.count("*").over(by_preference),
        }
    )
    top_ranked = ranked.where("rank = 1").select("word", "peers", F.inline("gains"))
    mean_gains = top_ranked.groupBy("word", "language").agg(
        F.expr("sum(gain / peers) AS gain")
    )
    return mean_gains.groupBy("word").agg(
        F.collect_list(F.struct("language", "gain")).alias("gains")
    )


class _CharNormaliser:
    """Lowercases letters and marks, and replaces all other characters with spaces."""

    def __init__(self) -> None:
        categories = np.fromiter(
            (
                unicodedata.category(chr(code_point))[0]
                for code_point in range(sys.maxunicode + 1)
            ),
            "U1",
        )
        word_chars = np.flatnonzero((categories == "L") | (categories == "M"))
        self._folded = np.full(len(categories), ord(" "), "<u4")
        self._folded[word_chars] = [
            ord(chr(code_point).lower()[0]) for code_point in word_chars.tolist()
        ]

    def words(self, texts: list[str]) -> WordSpans:
        return WordSpans(list(map(self._fold, texts)))

    def tally(self, texts: pa.Array) -> pa.Array:
        """Return the word counts of each text, or an empty list for a text without letters."""
        normalised = (
            self._fold(text) if any(map(str.isalpha, text)) else b""
            for text in texts.to_pylist()
        )
        result_type = pa.list_(pa.struct({"word": pa.binary(), "uses": pa.int64()}))
        return pa.array(
            [list(Counter(text.split()).items()) for text in normalised], result_type
        )

    def _fold(self, text: str) -> bytes:
        return (
            self._folded.take(to_code_points(text))
            .tobytes()
            .decode("utf-32-le")
            .encode()
        )


def _hash_ngrams(
    words: WordSpans, selected: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of the selected words, and each n-gram's index into ``selected``.

    For n > 1, the n-grams include the space on either side of the word.
    """
    padding = int(width > 1)
    lengths = words.ends[selected] - words.starts[selected] + 2 * padding + 1
    offsets = concat_ranges(words.starts[selected] - padding, lengths)
    word_idx = np.repeat(np.arange(len(selected)), lengths)
    is_char_boundary = words.data[offsets] & 0xC0 != 0x80
    offsets = offsets[is_char_boundary]
    word_idx = word_idx[is_char_boundary]
    starts = np.flatnonzero(word_idx[width:] == word_idx[:-width])
    return (
        salt_hashes(words.span_hashes(offsets[starts], offsets[starts + width]), width),
        word_idx[starts],
    )


def _features_by_preference(longest_gram: int, batch: pa.Array) -> pa.Array:
    """Return each word's feature hashes in backoff order: the word at preference 0, then n-grams from longest to shortest."""
    words = WordSpans(batch.to_pylist())
    all_indices = np.arange(len(batch))
    levels = [
        (words.hashes(), all_indices),
        *(
            _hash_ngrams(words, all_indices, width)
            for width in range(longest_gram, 0, -1)
        ),
    ]
    hashes, word_idx = map(np.concatenate, zip(*levels))
    preferences = np.repeat(
        np.arange(len(levels), dtype=np.int32), [len(indices) for _, indices in levels]
    )
    order = np.argsort(word_idx, kind="stable")
    features = pa.StructArray.from_arrays(
        [preferences[order], hashes.view(np.int64)[order]], ["preference", "feature"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_idx[order], np.arange(len(batch) + 1)), features
    )


def _feature_counts(
    batch: pa.RecordBatch, normaliser: _CharNormaliser, longest_gram: int
) -> Iterator[pa.RecordBatch]:
    languages = batch["language"].to_numpy()
    for language in np.unique(languages):
        words = normaliser.words(
            batch["text"].filter(languages == language).to_pylist()
        )
        word_hashes, first_idx, word_counts = np.unique(
            words.hashes(), return_index=True, return_counts=True
        )
        for width in range(longest_gram + 1):
            hashes, word_idx = (
                (word_hashes, slice(None))
                if width == _WHOLE_WORD
                else _hash_ngrams(words, first_idx, width)
            )
            feature_idx, features = pd.factorize(hashes)
            yield pa.record_batch(
                {
                    "language": np.full(len(features), language, np.int32),
                    "width": np.full(len(features), width, np.int32),
                    "feature": features.view(np.int64),
                    "seen": np.bincount(feature_idx, word_counts[word_idx]).astype(
                        np.int64
                    ),
                }
            )


class _Scorer:
    """Scores texts against an in-memory model with a hash index on its features."""

    def __init__(
        self, languages: list[str], longest_gram: int, entries: pa.Table
    ) -> None:
        self._languages = languages
        self._longest_gram = longest_gram
        self._alphabet = _CharNormaliser()
        features, language_idx, gains = (
            column.to_numpy() for column in entries.columns
        )
        order = np.lexsort((language_idx, features := features.view(np.uint64)))
        self._language_numbers = language_idx[order]
        self._gains = gains[order]
        features, self._firsts, self._entries = np.unique(
            features[order], return_index=True, return_counts=True
        )
        self._index = pd.Index(features)

    def predict(self, batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        scorable_idx = [
            i for i, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if scorable_idx and self._languages:
            words = self._alphabet.words([texts[i] for i in scorable_idx])
            gains, unknown_counts = self._back_off(words)
            # Words within a text are highly correlated, so evidence grows only with the square root of the word count.
            logits = (gains - gains.max(axis=1, keepdims=True)) / np.sqrt(words.counts)[
                :, None
            ]
            labels[scorable_idx] = np.array(self._languages, object)[
                gains.argmax(axis=1)
            ]
            scores[scorable_idx] = (1 - unknown_counts / words.counts) / np.exp(
                logits
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _back_off(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's gain per language and its count of words with no known features."""
        feature_idx = self._index.get_indexer(words.hashes())
        known = np.flatnonzero(feature_idx >= 0)
        unknown = np.flatnonzero(feature_idx < 0)
        gains = self._sum_gains(words, known, feature_idx[known], np.ones(len(known)))
        for width in range(self._longest_gram, 0, -1):
            hashes, word_idx = _hash_ngrams(words, unknown, width)
            feature_idx = self._index.get_indexer(hashes)
            feature_idx, word_idx = (
                feature_idx[feature_idx >= 0],
                word_idx[feature_idx >= 0],
            )
            match_counts = np.bincount(word_idx, minlength=len(unknown))
            gains = gains + self._sum_gains(
                words, unknown[word_idx], feature_idx, 1 / match_counts[word_idx]
            )
            unknown = unknown[match_counts == 0]
        return gains, np.bincount(
            words.text_numbers[unknown], minlength=len(words.counts)
        )

    def _sum_gains(
        self,
        words: WordSpans,
        word_idx: np.ndarray,
        feature_idx: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        shape = len(words.counts), len(self._languages)
        entry_counts = self._entries[feature_idx]
        entry_idx = concat_ranges(self._firsts[feature_idx], entry_counts)
        flat_idx = (
            np.repeat(words.text_numbers[word_idx] * shape[1], entry_counts)
            + self._language_numbers[entry_idx]
        )
        gains = self._gains[entry_idx] * np.repeat(weights, entry_counts)
        return np.bincount(flat_idx, gains, minlength=shape[0] * shape[1]).reshape(
            shape
        )
