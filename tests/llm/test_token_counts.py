"""Test token counts against the tokenizer libraries, and verify caching."""

import os
from dataclasses import replace

import pytest
import sentencepiece
import tokenizers

from tests.llm.corpus import documents, generate_text, stored
from tests.tables import collect_sorted_rows
from wattwarden.llm.queries import COUNTING_TOKENIZER_FILE, document_token_counts
from wattwarden.llm.token_counts import Tokenizer, count_tokens

EDGE_CASE_TEXTS = [
    *(None, "", " \n\t", "same", "same", "a  b\r\nc ", "a b c"),
    *(
        "x<|endoftext|>y <|ENDOFTEXT|>",
        "e \u0301 e\u0301 ΟΔΟΣ İ",
        "no\xa0break\x1cfield\u3000wide",
        "it 's it's",
    ),
    generate_text(1, 50_000),
    "z" * 50_000,
]


def make_reference_counter(filename):
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    if filename.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    model = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(model.encode(text, add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load(COUNTING_TOKENIZER_FILE, by_words=True)


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER_FILE, "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_edge_case_counts_match_tokenizer_library(spark, tmp_path, name):
    rows = [
        (None if i % 5 == 0 else i // 3, text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = documents(spark, rows, "n_tokens", "key", "row", "cached")
    counts_df = count_tokens(
        docs,
        Tokenizer.load(name, by_words=name == COUNTING_TOKENIZER_FILE),
        str(tmp_path),
    )
    reference_count = make_reference_counter(name)
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text or ""), False)
        for doc_id, text in rows
    ]
    assert sorted(collect_sorted_rows(counts_df), key=repr) == sorted(
        expected, key=repr
    )


def test_only_distinct_cache_misses_are_appended(spark, tmp_path, tokenizer):
    def run(texts, tokenizer=tokenizer):
        counts_df = count_tokens(
            documents(spark, enumerate(texts)), tokenizer, str(tmp_path)
        )
        return [
            cached for _, cached in collect_sorted_rows(counts_df, "doc_id", "cached")
        ], spark.read.parquet(str(tmp_path)).count()

    assert run(["one two", " one\n\ntwo", "three"]) == ([False, False, False], 2)
    assert run(["one  two", "four", "four"]) == ([True, False, False], 3)
    assert run(["three", "four"]) == ([True, True], 3)
    assert run(["three"], replace(tokenizer, content=tokenizer.content + b"\n")) == (
        [False],
        4,
    )


def test_cache_hit_skips_encoding(spark, tmp_path, tokenizer):
    cache_entry = spark.sql(
        "SELECT unhex(left(sha2('one two', 256), 32)) AS content_digest, 77L AS n_tokens"
    )
    cache_entry.union(cache_entry).write.parquet(
        f"{tmp_path}/tokenizer_digest={tokenizer.version}"
    )
    assert collect_sorted_rows(
        count_tokens(documents(spark, [(1, "one two ")]), tokenizer, str(tmp_path))
    ) == [(1, 8, 77, True)]


def test_empty_input_writes_no_cache(spark, tmp_path, tokenizer):
    assert not count_tokens(documents(spark, []), tokenizer, str(tmp_path)).collect()
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("name", "message"),
    [("byte_bpe_50k.json", "by words"), ("byte_bpe_50k.tiktoken", "is no")],
)
def test_rejects_unsupported_tokenizers(name, message):
    with pytest.raises(ValueError, match=message):
        Tokenizer.load(name, by_words=True)


def test_query_counts_tokens_for_every_document(spark, small_dir):
    reference_count = make_reference_counter(COUNTING_TOKENIZER_FILE)
    counts = [
        (doc["doc_id"], len(doc["text"].encode()), reference_count(doc["text"]))
        for doc in stored(small_dir, "documents")
    ]
    assert collect_sorted_rows(document_token_counts(spark, small_dir)) == sorted(
        (*row, row[2] > 2048) for row in counts
    )
