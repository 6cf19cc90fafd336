"""Tests for sequence packing: token preservation, sequence limits and the placement heuristic."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_extra_columns,
)
from tests.llm.test_tokenizer import reference_token_ids
from tests.support import physical_plan, settings
from veilframe.llm.batches import sizes_to_offsets
from veilframe.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    place_pieces,
)
from veilframe.llm.tokenizer import Tokenizer
from veilframe.plans.shaping import create_local_df


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load("byte_bpe_50k.json")


def decode_token_ids(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


def validate_and_group_sequences(pieces, limits):
    """Group pieces by sequence in offset order, asserting that each sequence is contiguous and within the limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for seq_pieces in sequences.values():
        usage = (
            sum(piece.length for piece in seq_pieces),
            len(seq_pieces),
            sum(piece.loss_tokens for piece in seq_pieces),
        )
        assert all(amount <= limit for amount, limit in zip(usage, limits))
    return sequences


def reassemble_examples(pieces):
    """Reassemble each example from its pieces as a list of (token id, loss mask) pairs."""
    examples = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(examples[piece.doc_id]) and piece.length > 0
        loss_mask = [False] * (piece.length - piece.loss_tokens) + [
            True
        ] * piece.loss_tokens
        examples[piece.doc_id] += zip(decode_token_ids(piece), loss_mask, strict=True)
    assert all(piece.example_tokens == len(examples[piece.doc_id]) for piece in pieces)
    return [examples[doc_id] for doc_id in sorted(examples)]


def test_dot_product_heuristic_pairs_complementary_examples():
    lengths = np.array([5, 5, 5, 5])
    loss_tokens = np.array([1, 1, 5, 5])
    offsets = sizes_to_offsets(lengths)
    placements = place_pieces(
        offsets, offsets[1:] - loss_tokens, SequenceLimits(10, 4, 6), None
    )
    assert placements.tolist() == [
        [0, 0, 10, 15],
        [0, 5, 0, 5],
        [1, 0, 15, 20],
        [1, 5, 5, 10],
    ]


def test_packing_preserves_all_tokens_with_low_padding(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT[:100_000],
        *(prose(seed, 150) for seed in range(300)),
    ]
    documents = with_extra_columns(
        make_documents_df(spark, texts), "start", "prompt", "task", "key_0"
    )
    packed_df = pack_examples(documents, tokenizer, max_padding=8)
    pieces = packed_df.collect()
    encoded = reference_token_ids(tokenizer, [text or "" for text in texts])
    expected = [[(token, True) for token in [*ids, 0]] for ids in encoded]
    assert reassemble_examples(pieces) == expected
    assert sum(map(len, expected)) > 0.98 * 1024 * len(
        validate_and_group_sequences(pieces, SequenceLimits())
    )
    assert "Exchange" not in physical_plan(packed_df)


def test_instruction_packing_respects_all_sequence_limits(spark, tokenizer):
    # Synthetic prompts and answers.
    rng = random.Random(1)
    limits = SequenceLimits(tokens=256, segments=4, loss_tokens=96)
    rows = [
        (
            doc_id,
            prose(doc_id, rng.choice([0, 3, 40, 130])),
            prose(-doc_id, rng.randint(0, 45)),
        )
        for doc_id in range(300)
    ]
    examples = create_local_df(
        spark, rows, "doc_id long, question string, answer string"
    ).coalesce(2)
    packed_df = pack_examples(
        examples, tokenizer, limits, text="answer", prompt="question", end_id=50256
    )
    pieces = packed_df.collect()
    prompts, answers = (
        reference_token_ids(tokenizer, [row[col_index] for row in rows])
        for col_index in (1, 2)
    )
    expected = [
        [(t, False) for t in p] + [(t, True) for t in [*a, 50256]]
        for p, a in zip(prompts, answers)
    ]
    assert reassemble_examples(pieces) == expected
    oversized_ids = {
        doc_id
        for doc_id, tokens in enumerate(expected)
        if len(tokens) > 256 or len(answers[doc_id]) + 1 > 96
    }
    assert {piece.doc_id for piece in pieces if piece.start} == oversized_ids

    sequences = validate_and_group_sequences(pieces, limits)
    min_sequences = sum(
        1 if piece.length == limits.tokens else piece.loss_tokens / limits.loss_tokens
        for piece in pieces
    )
    assert len(sequences) < 1.05 * min_sequences
    for sequence in assemble_sequences(packed_df, limits, pad_id=7).collect():
        seq_pieces = sequences.pop(sequence.sequence_id)
        assert (
            decode_token_ids(sequence)
            == (
                [token for piece in seq_pieces for token in decode_token_ids(piece)]
                + [7] * 256
            )[:256]
        )
        assert sequence[2:] == (
            [piece.length for piece in seq_pieces],
            [piece.loss_tokens for piece in seq_pieces],
        )
    assert not sequences


def test_partition_packing_is_independent_of_row_order_and_batch_size(spark, tokenizer):
    rows = [
        (None, "a"),
        (None, "b"),
        (1, "twice"),
        (1, "twice"),
        *((doc_id, "x " * (doc_id % 9)) for doc_id in range(2, 9000)),
    ]

    def pack_rows(rows):
        return pack_examples(
            create_local_df(spark, rows, "doc_id long, text string").coalesce(1),
            tokenizer,
        ).collect()

    pieces = pack_rows(rows)
    assert len(pieces) == len(rows) and validate_and_group_sequences(
        pieces, SequenceLimits()
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "777"}):
        assert pack_rows(rows[::-1]) == pieces


def test_empty_input_and_invalid_limits(spark, tokenizer):
    assert pack_examples(make_documents_df(spark, []), tokenizer).collect() == []
    with pytest.raises(ValueError, match="limit"):
        pack_examples(
            make_documents_df(spark, []), tokenizer, SequenceLimits(segments=0)
        )
