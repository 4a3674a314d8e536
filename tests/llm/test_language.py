"""Tests for language identification against a reference backoff implementation and on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
import regex

from tests.llm.corpus import (
    DOCUMENTS,
    SYLLABLES,
    write_data_dir,
    documents,
    generate_text,
    stored,
    table,
)
from tests.tables import get_physical_plan, collect_sorted_rows
from wattwarden.llm import language
from wattwarden.llm.language import (
    UNSEEN_FREQUENCY,
    identify_languages,
    learn_languages,
)
from wattwarden.llm.queries import document_languages

TRAINING_ROWS = [
    (seed, generate_text(seed, 60, lang), lang)
    for lang in SYLLABLES
    for seed in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [*TRAINING_ROWS[:1] * 20, (1, None, "en"), (2, "qqq", None)]
    return learn_languages(documents(spark, TRAINING_ROWS + ignored_rows, "label"))


def features(word, width):
    padded = f" {word} " if width > 1 else word
    return (
        [padded[start : start + width] for start in range(len(padded) - width + 1)]
        if width
        else [word]
    )


def reference_prediction(text):
    counts = defaultdict(Counter)
    for _, training_text, lang in TRAINING_ROWS:
        for word in regex.findall(r"\p{L}+", training_text.lower()):
            for width in range(5):
                counts[lang, width].update(features(word, width))
    scores = dict.fromkeys(sorted(SYLLABLES), 0.0)
    words = regex.findall(r"\p{L}+", text.lower())
    recognised = 0
    for word in words:
        for width in (0, 4, 3, 2, 1):
            if known := [
                feature
                for feature in features(word, width)
                if any(counts[lang, width][feature] for lang in scores)
            ]:
                for lang in scores:
                    freqs = [
                        counts[lang, width][feature] / counts[lang, width].total()
                        for feature in known
                    ]
                    scores[lang] += sum(
                        math.log(freq / UNSEEN_FREQUENCY) for freq in freqs if freq
                    ) / len(known)
                recognised += 1
                break
    best_lang = max(scores, key=scores.get)
    normaliser = sum(
        math.exp((score - scores[best_lang]) / math.sqrt(len(words)))
        for score in scores.values()
    )
    return best_lang, recognised / len(words) / normaliser


@pytest.mark.parametrize(
    "broadcast_entries",
    [language.MAX_BROADCAST_ENTRIES, 0],
    ids=["broadcast", "joined"],
)
def test_scores_match_reference_backoff(spark, model, monkeypatch, broadcast_entries):
    monkeypatch.setattr(language, "MAX_BROADCAST_ENTRIES", broadcast_entries)
    texts = [
        "er",
        "ER, er!",
        "qqungq",
        "xöx",
        "qжq er",
        "xxxx",
        "漢字 the",
        *(generate_text(99, 3, lang) for lang in SYLLABLES),
    ]
    result = identify_languages(documents(spark, enumerate(texts)), model)
    for text, lang, score in collect_sorted_rows(result, "text", "lang_pred", "score"):
        assert (lang, pytest.approx(score)) == reference_prediction(text), text


@pytest.mark.parametrize(
    "broadcast_entries",
    [language.MAX_BROADCAST_ENTRIES, 0],
    ids=["broadcast", "joined"],
)
def test_handles_edge_case_rows(spark, model, monkeypatch, broadcast_entries):
    monkeypatch.setattr(language, "MAX_BROADCAST_ENTRIES", broadcast_entries)
    long_text = generate_text(1, 2_000, "en") + " " + generate_text(2, 200_000, "de")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (4, "漢字"),
        (5, long_text, "en"),
        (None, generate_text(7, 9, "ru")),
    ]
    result = identify_languages(
        documents(spark, rows + rows[-1:], "score", "lang_pred"), model
    )
    assert ("Exchange" not in get_physical_plan(result)) == bool(broadcast_entries)
    actual = [
        (doc_id, lang, round(score, 2))
        for doc_id, lang, score in collect_sorted_rows(
            result, "doc_id", "lang_pred", "score"
        )
    ]
    assert actual == [
        *[(None, "ru", 1)] * 2,
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (4, "de", 0),
        (5, "de", 1),
    ]
    assert not identify_languages(documents(spark, []), model).collect()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], "und"), ([(1, "text", None)], "und"), ([(1, "123", "xx")], "xx")],
)
def test_handles_empty_or_unusable_training_data(spark, rows, expected):
    result = identify_languages(
        documents(spark, [(1, "text")]), learn_languages(documents(spark, rows))
    )
    assert collect_sorted_rows(result, "lang_pred", "score") == [(expected, 0)]


def test_model_contains_all_words_and_ngrams(model):
    words = {
        (lang, word)
        for _, text, lang in TRAINING_ROWS
        for word in regex.findall(r"\p{L}+", text.lower())
    }
    entries = {
        (lang, width, feature)
        for lang, word in words
        for width in range(5)
        for feature in features(word, width)
    }
    assert model.entries.count() == len(entries)


def test_sampling_limits_model_size(spark):
    rows = [
        (seed, generate_text(seed, 30, lang), lang)
        for lang in SYLLABLES
        for seed in range(100)
    ]
    rows += [(0, "ξένη γλώσσα", "el")] * 5_000
    sampled_model = learn_languages(documents(spark, rows), texts_per_language=20)
    assert (
        sampled_model.entries.count()
        < learn_languages(documents(spark, rows)).entries.count() / 2
    )
    assert (
        not identify_languages(documents(spark, rows), sampled_model)
        .where("lang != lang_pred")
        .collect()
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(30)]
    rows = [
        (
            (n, generate_text(n, 30, "de"), "secret")
            if is_held_out
            else (n, generate_text(n, 30), "en")
        )
        for n, is_held_out in enumerate(held_out)
    ]
    result = document_languages(
        spark, write_data_dir(tmp_path, "documents", table(DOCUMENTS, rows))
    )
    assert collect_sorted_rows(result, "doc_id", "held_out", "lang_pred") == [
        (n, is_held_out, "en") for n, is_held_out in enumerate(held_out)
    ]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(sample_dir, "documents")}
    held_out = collect_sorted_rows(
        document_languages(spark, sample_dir).where("held_out"), "doc_id", "lang_pred"
    )
    assert (
        sum(labels[doc_id] == lang for doc_id, lang in held_out)
        >= 0.99 * len(held_out)
        > 250
    )
