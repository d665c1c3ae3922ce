from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given
from tokenizers import Tokenizer

from meterline.llm import queries
from meterline.llm.encoding import Encoder
from meterline.llm.packing import (
    PackingLimits,
    assemble_sequences,
    fill_sequences,
    pack_pieces,
    tokenize_examples,
)
from meterline.llm.tables import WORD_MODEL, get_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    generate_text,
    quick_settings,
    text_batches,
)

END, PAD = 2, 70_000


def load_reference_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_rows(
    rows: list[dict], key_col: str, offset_col: str
) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        groups[row[key_col]].append(row)
    for pieces in groups.values():
        end_offsets = list(accumulate(piece["length"] for piece in pieces))
        assert [piece[offset_col] for piece in pieces] == [0, *end_offsets[:-1]]
    return groups


@pytest.mark.parametrize("name", [WORD_MODEL, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    encoder = Encoder(get_tokenizer_path(name))
    reference_encode = load_reference_encoder(get_tokenizer_path(name))

    @quick_settings
    @given(text_batches)
    def check(texts):
        ids, offsets = encoder.encode(make_text_batch(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
            map(reference_encode, texts)
        )

    check()


def test_unicode_letter_pairs_match_reference_tokenizer(word_model):
    rng = Random(1)
    letters = [chr(code) for code in range(0x600) if chr(code).isalpha()]
    text = " ".join(
        f"{a}{b}{rng.choice('.,?s')}" for a in letters for b in rng.sample(letters, 20)
    )
    assert Encoder(word_model).encode(make_text_batch([text]))[
        0
    ].tolist() == load_reference_encoder(word_model)(text)


def test_fill_sequences_selects_feasible_piece_with_highest_dot_product():
    rng, capacity = Random(1), (64, 4, 32)
    demands = [
        (n, 1, rng.randint(0, min(n, 32))) for n in rng.choices(range(1, 65), k=120)
    ]
    lengths, _, loss_tokens = np.array(demands).T
    pending, current_sequence, residual = set(range(120)), 0, capacity

    def compute_dot_products() -> dict[int, Fraction]:
        return {
            piece: sum(
                Fraction(d * r, c * c)
                for d, r, c in zip(demands[piece], residual, capacity)
            )
            for piece in pending
            if all(d <= r for d, r in zip(demands[piece], residual))
        }

    for piece, sequence, offset in fill_sequences(
        lengths, loss_tokens, PackingLimits(*capacity)
    ):
        if sequence != current_sequence:
            assert not compute_dot_products()
            current_sequence, residual = sequence, capacity
        assert (
            compute_dot_products()[piece] == max(compute_dot_products().values())
            and offset == 64 - residual[0]
        )
        residual = [r - d for r, d in zip(residual, demands[piece])]
        pending.remove(piece)
    assert not pending
    with pytest.raises(ValueError, match="exceeds"):
        list(fill_sequences(lengths, loss_tokens, PackingLimits(64, 4, 8)))


def test_instruction_data_round_trips_within_packing_limits(spark, word_model):
    # Synthetic prompt-response pairs.
    pairs = [(generate_text(n, n % 23), generate_text(-n, n % 7)) for n in range(150)]
    pairs += zip(EDGE_CASE_TEXTS[:10], reversed(EDGE_CASE_TEXTS[:10]))
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    examples_df = spark.createDataFrame(
        rows, "doc_id long, prompt string, text string"
    ).coalesce(2)
    limits = PackingLimits(tokens=48, segments=3, loss_tokens=16)
    reference_encode = load_reference_encoder(word_model)
    pieces_df = tokenize_examples(
        examples_df, word_model, END, limits, prompt_col="prompt"
    )
    packed_df = pack_pieces(pieces_df, limits, lane_pieces=60)
    assert_same_rows(
        pack_pieces(pieces_df.repartition(3), limits, 60), packed_df.toArrow()
    )

    packed_rows = packed_df.toArrow().to_pylist()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, PAD, limits).collect()
    }
    for sequence_id, pieces in group_rows(packed_rows, "sequence_id", "offset").items():
        ids, n_tokens = np.frombuffer(sequences[sequence_id].token_ids, "<u4"), sum(
            p["length"] for p in pieces
        )
        assert len(ids) == 48 and ids[n_tokens:].tolist() == [PAD] * (48 - n_tokens)
        assert len(pieces) <= 3 and sum(piece["loss_tokens"] for piece in pieces) <= 16
        for piece, (offset, length, loss_tokens) in zip(
            pieces, sequences[sequence_id].segments, strict=True
        ):
            piece["read"] = [
                (ids[offset + i], i >= length - loss_tokens) for i in range(length)
            ]
    pieces_by_doc = group_rows(packed_rows, "doc_id", "start")
    for doc_id, (prompt, text) in enumerate(pairs):
        expected = [(i, False) for i in reference_encode(prompt)] + [
            (i, True) for i in [*reference_encode(text), END]
        ]
        assert [
            token for piece in pieces_by_doc[doc_id] for token in piece["read"]
        ] == expected


def test_duplicate_pieces_are_balanced_across_buckets_and_packed_densely(spark):
    pieces_df = spark.range(4_000).selectExpr(
        "if(id % 2 = 0, 6L, 4L) AS length", "1L AS loss_tokens"
    )
    packed_rows = (
        pack_pieces(pieces_df, PackingLimits(tokens=10), lane_pieces=500)
        .toArrow()
        .to_pylist()
    )
    assert Counter(piece["length"] for piece in packed_rows) == {4: 2_000, 6: 2_000}
    assert (
        max(Counter(piece["sequence_id"] % 8 for piece in packed_rows).values()) < 600
    )
    assert len(group_rows(packed_rows, "sequence_id", "offset")) < 2_100


def test_packs_all_sample_tokens_with_little_padding(
    spark, sample_dir, sample_docs, word_model
):
    packed_rows = queries.packed_documents(spark, sample_dir).toArrow().to_pylist()
    pieces_by_doc = group_rows(packed_rows, "doc_id", "start")
    reference_encode = load_reference_encoder(word_model)
    for doc in sample_docs:
        ids, pieces = np.array(
            [*reference_encode(doc["text"]), END], "<u4"
        ), pieces_by_doc.pop(doc["doc_id"])
        assert sum(piece["length"] for piece in pieces) == len(ids)
        for piece in pieces:
            piece_token_ids = ids[piece["start"] :][: piece["length"]]
            assert (piece["ids_crc32"], piece["doc_tokens"]) == (
                zlib.crc32(piece_token_ids),
                len(ids),
            )
    sequences = group_rows(packed_rows, "sequence_id", "offset").values()
    sizes = [sum(piece["length"] for piece in pieces) for pieces in sequences]
    assert (
        not pieces_by_doc
        and max(sizes) <= 4096
        and sum(sizes) > 0.99 * 4096 * len(sizes)
    )
