"""Test that sequence packing preserves token IDs, keeps padding low and balances cost."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cuffline.llm import tokens
from cuffline.llm.packing import Packer, assemble_sequences, pack_documents
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

no_deadline = settings(database=None, deadline=None)


def tokenizer_file(name: str = tokens.DEFAULT_TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder()


@settings(no_deadline, max_examples=500)
@given(st.text() | st.text("aZ'stll 1\t\n\r\x1c\x85\u00a0\u180e\u2028é.\U0001f600"))
@example("before <|endoftext|> after")
@example("a" + " " * 30_000 + "b")
def test_encoder_matches_tokenizer(encoder, ids_of, text):
    assert encoder.encode(text.encode()).tolist() == ids_of(text)


def test_encoder_matches_tokenizer_on_first_two_unicode_planes(encoder, ids_of):
    for start in (*range(0, 0xD800, 16), *range(0xE000, 0x20000, 16)):
        text = "".join(
            f"e{chr(code)}'s {chr(code)}1" for code in range(start, start + 16)
        )
        assert encoder.encode(text.encode()).tolist() == ids_of(text)


def test_encoder_supports_other_tokenizer_types():
    path = tokenizer_file("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert tokens.Encoder(path).encode(b"Two  Words").tolist() == expected


def test_packer_selects_sequence_by_cost_not_free_capacity():
    placements = Packer(capacity=20, attention_parity=1).place([10, 6, 6, 3])
    assert [(p.sequence, p.document) for p in placements] == [
        (0, 0),
        (1, 1),
        (1, 2),
        (1, 3),
    ]


@no_deadline
@given(st.lists(st.integers(1, 100), min_size=1), st.integers(0, 40))
def test_placements_cover_documents_and_sequences_without_gaps_or_overlaps(
    lengths, smallest_gap
):
    placements = Packer(capacity=32, smallest_gap=smallest_gap).place(lengths)
    sequence_lengths = Counter()
    for piece in placements:
        assert piece.offset == sequence_lengths[piece.sequence] and piece.length > 0
        sequence_lengths[piece.sequence] += piece.length
    assert max(sequence_lengths.values()) <= 32
    assert sorted(
        (p.document, p.start + n) for p in placements for n in range(p.length)
    ) == [
        (doc_index, n)
        for doc_index, length in enumerate(lengths)
        for n in range(length)
    ]


def test_sequences_have_high_utilization_and_balanced_cost():
    packer = Packer(attention_parity=256)
    costs = defaultdict(float)
    lengths = np.random.default_rng(0).integers(1, 500, 4000).tolist()
    for piece in packer.place(lengths):
        costs[piece.sequence] += packer.cost(piece.length)
    assert sum(lengths) / (len(costs) * 1024) > 0.995
    assert np.std(list(costs.values())) / np.mean(list(costs.values())) < 0.1


def test_every_token_is_packed_exactly_once(spark, encoder, ids_of):
    rng = random.Random(5)
    rows = [
        *((n, generate_text(rng, rng.randrange(500))) for n in range(100)),
        *make_edge_case_rows(),
    ]
    pieces = pack_documents(
        make_documents_df(spark, rows), encoder, Packer(pool_tokens=20_000)
    ).collect()
    actual, sequence_lengths = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    tokenized_docs = [(doc_id, [*ids_of(text), 0]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )
    assert max(sequence_lengths.values()) == 1024


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark, encoder, ids_of):
    docs_df = make_documents_df(spark, [(1, "a b c"), (2, "a b")], partitions=1)
    sequences_df = assemble_sequences(
        pack_documents(docs_df, encoder, Packer(capacity=8), col("doc_id")), 8, pad_id=7
    )
    actual = collect_row_counts(sequences_df, "shard", "ids")
    assert {shard: np.frombuffer(ids, "<u4").tolist() for shard, ids in actual} == {
        1: [*ids_of("a b c"), 0],
        2: [*ids_of("a b"), 0, 7, 7, 7, 7, 7],
    }


def test_empty_input_returns_no_rows(spark, encoder):
    assert pack_documents(make_documents_df(spark, []), encoder).isEmpty()
