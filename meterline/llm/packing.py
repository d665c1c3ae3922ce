"""Pack training examples into sequences, subject to token, segment and loss token limits.

Implements vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for
Vector Bin Packing", 2011). Sequences are filled one at a time: among the pieces that still fit, the
one whose demand has the highest dot product with the residual capacity is added, until none fits.
Pieces are hash-partitioned into buckets ("lanes") of a fixed target size, which are packed in
parallel. This also shuffles the corpus.

    pieces = tokenize_examples(examples, tokenizer_path, end_id, limits, prompt_col="prompt")
    sequences = assemble_sequences(pack_pieces(pieces, limits), pad_id, limits)
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import (
    BatchTextUDF,
    broadcast,
    columns_except,
    group_values_by_row,
    sizes_to_offsets,
)
from meterline.llm.draws import with_salted_hash
from meterline.llm.encoding import ID_TYPE, Encoder
from meterline.llm.words import split_bytes
from meterline.storage import Workspace

# Target pieces per bucket. Only a bucket's last sequence runs out of candidates, so larger buckets
# reduce padding but make piece selection slower.
LANE_PIECES = 4096

_PIECE = pa.struct(
    {"start": pa.int64(), "length": pa.int64(), "loss_tokens": pa.int64()}
    | {"doc_tokens": pa.int64(), "token_ids": pa.binary()}
)


@dataclass(frozen=True)
class PackingLimits:
    """Maximum number of tokens, segments (pieces) and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def tokenize_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: PackingLimits = PackingLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenize examples and split them into pieces, returning one row per piece.

    Each example consists of its prompt tokens (excluded from the loss), its text tokens and
    ``end_id``. Examples that do not fit in one sequence are split into as few pieces as possible.
    Output columns are the id, ``start`` (token offset within the example), ``length``,
    ``loss_tokens``, ``doc_tokens`` (total tokens in the example) and ``token_ids`` (the piece's ids
    as little-endian 32-bit integers).

    Null texts and prompts are treated as empty, so every row yields at least one piece, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    encoder = broadcast(examples.sparkSession, Encoder(tokenizer_path))

    def tokenize(texts: pa.LargeStringArray, prompts: pa.Array) -> list[pa.ListArray]:
        prompt_ids, prompt_offsets = encoder.value.encode(
            prompts.cast(texts.type).fill_null("")
        )
        text_ids, text_offsets = encoder.value.encode(texts)
        prompt_lengths = np.diff(prompt_offsets)
        ids = np.insert(
            text_ids, np.repeat(text_offsets[:-1], prompt_lengths), prompt_ids
        )
        ids = np.insert(ids, (text_offsets + prompt_offsets)[1:], end_id)
        return [
            _split_into_pieces(
                ids, prompt_lengths + np.diff(text_offsets) + 1, prompt_lengths, limits
            )
        ]

    prompt = F.make_valid_utf8(prompt_col) if prompt_col else F.lit("")
    pieces = BatchTextUDF(tokenize, pieces=pa.list_(_PIECE))(text_col, prompt)["pieces"]
    return examples.select(id_col, F.inline_outer(pieces))


def _split_into_pieces(
    ids: np.ndarray,
    doc_lengths: np.ndarray,
    prompt_lengths: np.ndarray,
    limits: PackingLimits,
) -> pa.ListArray:
    rows = []
    for example_idx, (doc_length, prompt_length) in enumerate(
        zip(doc_lengths.tolist(), prompt_lengths.tolist())
    ):
        start = 0
        while start < doc_length:
            loss_start = max(start, prompt_length)
            end = min(
                doc_length, start + limits.tokens, loss_start + limits.loss_tokens
            )
            rows.append(
                (example_idx, start, end - start, max(end - loss_start, 0), doc_length)
            )
            start = end
    example_indices, *columns = np.array(rows).T
    token_ids = split_bytes(ids, sizes_to_offsets(columns[1]) * ID_TYPE.itemsize).cast(
        pa.binary()
    )
    pieces = pa.StructArray.from_arrays(
        [*map(pa.array, columns), token_ids], fields=list(_PIECE)
    )
    return group_values_by_row(example_indices, pieces, len(doc_lengths))


def pack_pieces(
    pieces: DataFrame,
    limits: PackingLimits = PackingLimits(),
    lane_pieces: int = LANE_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, placing pieces contiguously from 0.

    Only ``length`` and ``loss_tokens`` are required, and both must be within the limits. Other
    columns are passed through, so drop ``token_ids`` first if you only need the packing plan.
    Sequence ids are unique but not consecutive. Ties are broken by length (longest first) and then
    by row hash, so the result is independent of input order. Duplicate rows are all packed and are
    distributed across buckets like any other rows. Existing output columns are overwritten, and
    empty input returns an empty DataFrame.
    """
    columns = columns_except(pieces, ["sequence_id", "offset"])
    input_df = Workspace(pieces.sparkSession).keep(pieces.select(*columns))
    num_buckets = max(1, math.ceil(input_df.count() / lane_pieces))
    bucketed_df = with_salted_hash(input_df).selectExpr(
        "row AS piece", "draw", f"pmod(draw, {num_buckets}) AS lane"
    )

    def pack_bucket(table: pa.Table) -> pa.Table:
        sorted_pieces = table.sort_by("draw")["piece"].combine_chunks()
        lengths, loss_tokens = (
            sorted_pieces.field(name).to_numpy() for name in ("length", "loss_tokens")
        )
        order, sequence_indices, offsets = np.array(
            list(fill_sequences(lengths, loss_tokens, limits))
        ).T
        sequence_ids = sequence_indices * num_buckets + table["lane"][0].as_py()
        return pa.table(
            {
                "piece": sorted_pieces.take(order),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    schema = bucketed_df.selectExpr(
        "piece", "draw AS sequence_id", "draw AS offset"
    ).schema.toNullable()
    packed_df = bucketed_df.groupBy("lane").applyInArrow(pack_bucket, schema)
    return packed_df.select("piece.*", "sequence_id", "offset")


def fill_sequences(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: PackingLimits
) -> Iterator[tuple[int, int, int]]:
    """Pack pieces greedily, yielding (piece index, sequence index, offset) in placement order."""
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    demands = np.stack([lengths, np.ones_like(lengths), loss_tokens], axis=1)
    if (demands > capacity).any():
        raise ValueError(f"a piece exceeds {limits}")
    # Pieces with equal demands are interchangeable, so select among demand groups sorted by length.
    group_demands, group_ids, group_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    piece_indices = np.argsort(group_ids, kind="stable")
    group_cursors = sizes_to_offsets(group_counts)
    group_lengths = group_demands[:, 0].copy()
    group_loss_tokens = group_demands[:, 2].copy()
    scaled_demands = group_demands / capacity**2

    sequence_idx = 0
    residual = capacity.copy()
    num_remaining = len(lengths)
    while num_remaining:
        cutoff = group_lengths.searchsorted(residual[0], "right") if residual[1] else 0
        candidates = np.flatnonzero(
            (group_counts[:cutoff] > 0) & (group_loss_tokens[:cutoff] <= residual[2])
        )[::-1]
        if not len(candidates):
            sequence_idx = sequence_idx + 1
            residual = capacity.copy()
            continue
        best_group = candidates[
            (scaled_demands.take(candidates, axis=0) @ residual).argmax()
        ]
        yield piece_indices[group_cursors[best_group]], sequence_idx, capacity[
            0
        ] - residual[0]
        residual -= group_demands[best_group]
        group_counts[best_group] -= 1
        group_cursors[best_group] += 1
        num_remaining -= 1


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, limits: PackingLimits = PackingLimits()
) -> DataFrame:
    """Build one row per sequence from ``tokenize_examples`` output packed by ``pack_pieces``.

    ``token_ids`` is padded to the token limit. ``segments`` lists each piece's ``offset``,
    ``length`` and ``loss_tokens`` for building attention and loss masks. The loss applies to the
    last ``loss_tokens`` tokens of each piece.
    """
    piece = F.struct("offset", "length", "loss_tokens", "token_ids")
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(piece)).alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, p: F.concat(acc, p["token_ids"])
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return grouped_df.select(
        "sequence_id",
        F.rpad(token_ids, limits.tokens * ID_TYPE.itemsize, padding).alias("token_ids"),
        F.transform("pieces", lambda p: p.dropFields("token_ids")).alias("segments"),
    )
