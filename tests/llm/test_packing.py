"""Tests for sequence packing against the tokenizers library, and for cut selection against brute-force search."""

import json
import zlib
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text, stored
from tests.tables import largest_task_share, get_physical_plan, collect_sorted_rows
from wattwarden.llm import token_ids
from wattwarden.llm.packing import pack_documents, padded_sequences
from wattwarden.llm.queries import PACKING_TOKENIZER_FILE, packed_pieces
from wattwarden.llm.tasks import read_tokenizer
from wattwarden.llm.token_ids import Encoder
from wattwarden.llm.window_cuts import (
    WindowCosts,
    find_allowed_cuts,
    find_min_cost_cuts,
)

END, PAD = 1, 0
FRAGMENTS = [
    *" \n\t\r.,'!aZé1中😀\xa0 \x85　᠎\x1c\x00",
    "  ",
    "'s",
    "'ll",
    " word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_buffer(read_tokenizer(PACKING_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer(PACKING_TOKENIZER_FILE))


def encode_to_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack(docs, costs, **options):
    return pack_documents(docs, PACKING_TOKENIZER_FILE, END, costs, **options)


@settings(max_examples=1000, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4),
    st.sampled_from([3, 999]),
)
def test_per_word_encoding_matches_reference_tokenizer(
    library, encoder, texts, chunk_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_ids, "STRETCH_BYTES", chunk_bytes)
        patch.setattr(token_ids, "REMEMBERED_WORDS", 50)
        ids, ends = encoder.encode([text.encode() for text in texts])
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [
        encode_to_ids(library, text) for text in texts
    ]
    assert ends[-1] == len(ids)


def test_other_tokenizers_fall_back_to_whole_text_encoding():
    config = json.loads(read_tokenizer(PACKING_TOKENIZER_FILE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    for tokenizer_json in (
        json.dumps(config).encode(),
        read_tokenizer("word_bpe_49k.json"),
    ):
        text = "One, two.\nThree"
        ids, _ = Encoder(tokenizer_json).encode([text.encode(), b""])
        assert ids.tolist() == encode_to_ids(
            tokenizers.Tokenizer.from_buffer(tokenizer_json), text
        )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 14), st.booleans()), min_size=1, max_size=6),
    st.sampled_from([(), (1, 2, 4, 8)]),
    st.integers(0, 12),
)
def test_min_cost_cuts_match_brute_force(sentences, unpadded_sizes, penalty):
    costs = WindowCosts(
        12, unpadded_sizes, sentence_penalty=penalty, forced_penalty=20, forced_step=7
    )
    ends = np.cumsum([length for length, _ in sentences])
    positions, penalties = find_allowed_cuts(
        ends[[*(is_last for _, is_last in sentences[:-1]), True]], ends, costs
    )
    penalty_by_position = dict(zip(positions, penalties))

    def compute_cost(cuts):
        sizes = [end - start for start, end in pairwise(cuts)]
        padding = sum(12 - size for size in sizes if size not in unpadded_sizes)
        return (
            padding + sum(map(penalty_by_position.get, cuts))
            if max(sizes) <= 12
            else np.inf
        )

    candidates = (
        inner_cuts
        for count in range(len(positions))
        for inner_cuts in combinations(positions[1:-1], count)
    )
    actual = find_min_cost_cuts(positions, penalties, costs)
    assert (actual[0], actual[-1]) == (0, ends[-1])
    assert (
        compute_cost(actual)
        == min(compute_cost([0, *inner_cuts, ends[-1]]) for inner_cuts in candidates)
        < np.inf
    )


def test_prefers_document_boundary_when_padding_is_small():
    costs = WindowCosts(10, forced_step=5)
    positions, penalties = find_allowed_cuts(
        np.array([7, 17]), np.array([10, 13]), costs
    )
    assert find_min_cost_cuts(positions, penalties, costs).tolist() == [0, 7, 17]


def test_preserves_tokens_and_order_for_edge_case_rows(spark, library):
    rows = [(i, generate_text(i, 5 + i % 90)) for i in range(-20, 300)]
    rows += [
        (None, "No id."),
        (300, None),
        (301, ""),
        (302, "Twice."),
        (302, "Twice."),
        (303, "run on " * 900),
    ]
    rows += [
        (304, generate_text(1, 30_000)),
        (2**63 - 1, "Last."),
        (-(2**63), "First."),
    ]
    costs = WindowCosts(128, (32, 64))
    docs = documents(spark, rows, "key", "shard", "start", "length", "offset")
    pieces = pack(docs, costs, shard_bytes=10_000)
    assert get_physical_plan(pieces).count(") Exchange") == 1
    piece_rows = collect_sorted_rows(
        pieces,
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "packed_ids",
    )
    repacked = pack(docs.repartition(5), costs, shard_bytes=10_000)
    assert collect_sorted_rows(repacked, "sequence_id", "offset", "doc_id") == [
        piece[:3] for piece in piece_rows
    ]

    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    tokens_by_doc = {
        doc_id: [*encode_to_ids(library, text), END] for doc_id, text in rows
    }
    for _, _, doc_id, start, length, doc_tokens, packed in piece_rows:
        ids = np.frombuffer(packed, "<u4").tolist()
        assert (ids, len(ids), doc_tokens) == (
            tokens_by_doc[doc_id][start : start + length],
            length,
            len(tokens_by_doc[doc_id]),
        )
        assert (
            start + length == doc_tokens
            or library.decode(ids)[-1] in ".\n"
            or doc_id == 303
        )

    token_stream = []
    for _, ids, doc_ids, lengths in collect_sorted_rows(
        padded_sequences(pieces, PAD, costs)
    ):
        assert len(ids) == (sum(lengths) if sum(lengths) in (32, 64) else 128) and len(
            doc_ids
        ) == len(lengths)
        assert set(ids[sum(lengths) :]) <= {PAD}
        token_stream += ids[: sum(lengths)]
    assert token_stream == [
        token for doc_id, _ in sorted_rows for token in tokens_by_doc[doc_id]
    ]


def test_skewed_doc_id_is_distributed_across_shards(spark):
    docs = documents(spark, [(None, generate_text(seed)) for seed in range(600)])
    assert largest_task_share(pack(docs, WindowCosts(), shard_bytes=40_000)) < 0.3


def test_handles_empty_input_and_rejects_invalid_costs(spark):
    assert not pack(documents(spark, []), WindowCosts()).collect()
    with pytest.raises(ValueError, match="window length"):
        WindowCosts(100, (128,))


def test_query_packs_sample_data_with_low_padding(spark, sample_dir, library):
    pieces = collect_sorted_rows(packed_pieces(spark, sample_dir))
    texts = {row["doc_id"]: row["text"] for row in stored(sample_dir, "documents")}
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece[0]):
        ids = np.array([*encode_to_ids(library, texts.pop(doc_id)), END], "<u4")
        next_start = 0
        for _, start, length, checksum, doc_tokens, _, _ in doc_pieces:
            assert (start, checksum, doc_tokens) == (
                next_start,
                zlib.crc32(ids[start : start + length]),
                len(ids),
            )
            next_start += length
        assert next_start == len(ids)
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        (*piece[5:], piece[2]) for piece in pieces
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert not texts and max(sequence_lengths.values()) <= 2048
    assert (
        sum(2048 - size for size in sequence_lengths.values() if size.bit_count() > 1)
        < 0.01 * sequence_lengths.total()
    )
