"""Tests that divide-and-conquer BPE encoding matches tiktoken and that decoding round-trips exactly."""

import hashlib
import random
import struct
import sys
import weakref

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text, stored
from tests.tables import get_physical_plan, collect_sorted_rows
from wattwarden.llm.bpe import (
    SPLIT_PATTERN,
    Encoder,
    decode_ids,
    encode_texts,
    join,
    read_ranks,
    round_trip,
)
from wattwarden.llm.pieces import Splitter, disputed_characters
from wattwarden.llm.queries import RANKS_FILE, token_round_trips
from wattwarden.llm.tasks import BoundedCache

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2028'.=0éß字🙂\u0301\x00",
    "  ",
    *"'ll 're l r e a aaaa the 12".split(),
]


def make_splitter():
    return Splitter(SPLIT_PATTERN, disputed_characters())


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def deepest_trees(ranks):
    return [
        Encoder(ranks, make_splitter(), leaf_chars=size, leaf_bytes=size)
        for size in (1, 3)
    ]


def encode_to_ids(encoder, text):
    return list(memoryview(b"".join(encoder.encode(text))).cast("i"))


@settings(max_examples=600, deadline=None, derandomize=True)
@given(
    st.one_of(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
        st.text(max_size=40),
    )
)
def test_matches_tiktoken_across_chunk_boundaries(deepest_trees, library, text):
    for encoder in deepest_trees:
        assert encode_to_ids(encoder, text) == library.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)}
    )
    rng.shuffle(merged_tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for _ in range(30):
        text = "".join(rng.choices("ab", k=rng.randint(1, 90)))
        assert encode_to_ids(
            Encoder(ranks, make_splitter(), leaf_bytes=1), text
        ) == reference.encode_ordinary(text)


def test_matches_tiktoken_on_new_unicode_characters(deepest_trees, library):
    for character in map(chr, sorted(disputed_characters())[::25]):
        text = f"the{character}'s {character}{character}'ll 1{character}.{character} {character}"
        for encoder in deepest_trees:
            assert encode_to_ids(encoder, text) == library.encode_ordinary(text)


def test_character_classes_match_tiktoken():
    # With these ranks, "a" or "1" merges with the next byte if and only if both are in the same pre-tokenized piece.
    tokens = [
        prefix + bytes([byte]) for prefix in (b"", b"a", b"1") for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    splitter = make_splitter()
    characters = [
        chr(code_point)
        for code_point in range(0x80, sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(characters), 256):
        for prefix in "a1":
            text = "".join(
                f"{prefix}{character}\n"
                for character in characters[start : start + 256]
            )
            merge_count = sum(
                piece.startswith(prefix) and piece != prefix
                for piece in splitter.split(text)
            )
            assert merge_count == sum(
                token > 255 for token in reference.encode_ordinary(text)
            )


def test_boundary_window_expands_only_on_changed_side():
    windows = []

    def drop_zeros(window):
        windows.append(window)
        return [item for item in window if item]

    assert join([1, 2, 3, 4], [0, 0, 5, 6, 7, 8], drop_zeros, margin=1) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
    ]
    assert windows == [[4, 0], [4, 0, 0], [4, 0, 0, 5, 6]]


def test_edge_case_rows_round_trip(spark, library):
    long_word = "".join(random.Random(1).choices("abcdefghé", k=30_000))
    texts = [
        None,
        "",
        "<|endoftext|>",
        "same",
        "same",
        generate_text(1, 150_000),
        f"x {long_word} y",
        " " + "a" * 20_001,
    ]
    texts.append("\U000323b0's and \ua7ce's letters came with Unicode 17")
    docs = documents(spark, [(None, text) for text in texts], "ids", "decoded")
    result_df = decode_ids(encode_texts(docs, RANKS_FILE), RANKS_FILE)
    assert result_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        result_df
    )
    actual = collect_sorted_rows(result_df, "text", "ids", "decoded")
    assert len(actual) == len(texts) and actual == collect_sorted_rows(
        round_trip(docs, RANKS_FILE), "text", "ids", "decoded"
    )
    for text, ids, decoded in actual:
        assert (
            ids == library.encode_ordinary(text or "")
            and decoded == (text or "").encode()
        )
    assert not decode_ids(
        encode_texts(documents(spark, []), RANKS_FILE), RANKS_FILE
    ).collect()


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        enumerate([None, [], [64, None], [-1], [10**6], [64]]), "n int, ids array<int>"
    )
    decoded = collect_sorted_rows(decode_ids(ids_df, RANKS_FILE), "n", "decoded")
    assert [value for _, value in decoded] == [None, b"", None, None, None, b"a"]


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        read_ranks(str(tmp_path / "few.tiktoken"))


def test_query_digests_match_tiktoken(spark, sample_dir, library):
    expected = []
    for doc in stored(sample_dir, "documents"):
        ids = library.encode_ordinary(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(token_round_trips(spark, sample_dir)) == sorted(expected)


def test_unreferenced_encoder_is_freed_immediately(ranks):
    encoder = Encoder(ranks, make_splitter())
    encoder.encode(generate_text(1))
    encoder_ref = weakref.ref(encoder)
    del encoder
    assert encoder_ref() is None


def test_full_cache_evicts_newer_half():
    cache = BoundedCache(str.upper, 4)
    assert "".join(cache[letter] for letter in "abcdeab") == "ABCDEAB"
    assert list(cache) == ["a", "b", "e"]
