"""Exact token counting that runs the tokenizer's merges on only a small fraction of the text.

Two properties are established from the vocabulary before any text is read. First, no merge can
span a byte pair that does not occur in any piece, so text can be split there into independent
pre-tokens. Second, most vocabulary strings encode to exactly one token in isolation, so a matching
pre-token counts as one. Only the remaining distinct pre-tokens are passed to the tokenizer.

For a SentencePiece ``.model``, text is split at those byte pairs. A ``tokenizers`` model (a
``.json`` file) applies its own pre-tokenization pattern, so text is split only where whitespace
begins.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterline.llm.batches import BatchTextUDF, WordCache, broadcast
from meterline.llm.words import split_bytes, segment_sums, get_utf8_buffers

# The symbol that SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# No piece contains a newline, so prepending one stops a pre-token from merging with the implicit
# prefix space.
_BARRIER = "\n"
# Any of SentencePiece's normalisation rules would change this text.
_NORMALISATION_PROBE = (
    "  A\N{LATIN SMALL LIGATURE FI}  e\N{COMBINING ACUTE ACCENT}\t\x01  "
)
# Splitting at whitespace is safe only if these parts give the same token IDs separately and joined.
_SPLITTING_PROBE = [
    "It's",
    " 12,5",
    "\t(a)",
    "  of",
    " the",
    "\r\n\nb.",
    " \nAz,",
    "\n\nc",
]
# The ideographic space (U+3000) is the highest whitespace code point.
_SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()]


def get_text_pieces(model: SentencePieceProcessor) -> list[str]:
    """Return vocabulary pieces with plain spaces, excluding control, unknown and byte pieces."""
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    piece_ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    return [piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(piece_ids)]


class _FastPathTables(ABC):
    """Base class for token counters that use precomputed lookup tables.

    ``candidates`` are strings that may encode to a single token. ``split_mask`` marks the byte
    pairs at which text can be split.
    """

    def __init__(self, candidates: list[str], split_mask: np.ndarray):
        counts = self._merged_counts(candidates)
        single_tokens = [
            candidate.encode()
            for candidate, count in zip(candidates, counts)
            if count == 1
        ]
        self.whole_tokens = pa.array(single_tokens, pa.large_binary())
        self._cuts = split_mask
        self._memo = WordCache()

    def count(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, text_offsets = self._spelt(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(_byte_pairs(data))
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)

        pre_tokens = split_bytes(data, offsets).dictionary_encode()
        distinct = pre_tokens.dictionary
        needs_encoding = ~pc.is_in(distinct, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(distinct), np.int64)
        counts[needs_encoding] = self._memo.look_up(
            distinct.filter(needs_encoding), self._merged_counts
        )
        segment_offsets = np.searchsorted(offsets, text_offsets)
        return segment_sums(counts[pre_tokens.indices.to_numpy()], segment_offsets)

    def _spelt(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte buffer to split and the offset of each text within it."""
        return get_utf8_buffers(texts)

    @abstractmethod
    def _merged_counts(self, pre_tokens: list[str]) -> list[int]:
        """Run the tokenizer on each pre-token and return the token counts."""


class TokenCounter(_FastPathTables):
    """Token counter for SentencePiece BPE models with byte fallback and no normalisation."""

    def __init__(self, model_path: str):
        self._model = SentencePieceProcessor(model_file=model_path)
        pieces = get_text_pieces(self._model)
        expected = f" {_NORMALISATION_PROBE}".replace(" ", SPACE_MARK)
        if self._model.normalize(_NORMALISATION_PROBE) != expected:
            raise ValueError(
                f"{model_path} normalises texts, so they cannot be cut beforehand"
            )
        if not self._model.is_byte(
            self._model.encode(_BARRIER)[-1]
        ) or _BARRIER in "".join(pieces):
            raise ValueError(f"{model_path} must encode a line feed by byte fallback")
        super().__init__(pieces, _safe_split_points(pieces))

    def _spelt(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        return _add_prefix_space(pc.replace_substring(texts, SPACE_MARK, " "))

    def _merged_counts(self, pre_tokens: list[str]) -> list[int]:
        prefix_len = len(self._model.encode(_BARRIER))
        encoded = self._model.encode(
            [_BARRIER + text for text in pre_tokens], num_threads=1
        )
        return [len(ids) - prefix_len for ids in encoded]


class SplitTokenCounter(_FastPathTables):
    """Token counter for ``tokenizers`` models that always end a token where whitespace begins.

    Special tokens in the text are counted according to the library's default behaviour.
    """

    def __init__(self, model_path: str):
        self._model = Tokenizer.from_file(model_path)
        self._model.no_truncation()
        self._model.no_padding()
        added_tokens = self._model.get_added_tokens_decoder().values()
        parts = [
            *_SPLITTING_PROBE,
            *(f" {word}" for t in added_tokens for word in t.content.split()),
            " ",
        ]
        if self._ids("".join(parts)) != [i for part in parts for i in self._ids(part)]:
            raise ValueError(
                f"{model_path} reads across white space, so texts cannot be cut there"
            )

        split_mask = np.zeros((256, 256), bool)
        split_mask[:, list(b" \t\r\n")] = True
        split_mask[[space.encode()[-1] for space in _SPACES]] = False
        words = {
            self._model.decode([i]).strip() for i in range(self._model.get_vocab_size())
        }
        super().__init__(
            sorted(words | {f" {word}" for word in words}), split_mask.ravel()
        )

    def _merged_counts(self, pre_tokens: list[str]) -> list[int]:
        return [len(self._ids(text)) for text in pre_tokens]

    def _ids(self, text: str) -> list[int]:
        return self._model.encode(text, add_special_tokens=False).ids


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _safe_split_points(pieces: list[str]) -> np.ndarray:
    """Return a mask of the byte pairs that always have a token boundary between them."""
    split_mask = np.ones((256, 256), bool)
    split_mask.flat[
        _byte_pairs(np.frombuffer(_BARRIER.join(pieces).encode(), np.uint8))
    ] = False
    split_mask[ord(_BARRIER), :] = split_mask[:, ord(_BARRIER)] = True
    split_mask[:, 0x80:0xC0] = False
    return split_mask.ravel()


def _add_prefix_space(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Prepend a space to each non-empty text and return the byte buffer and text offsets."""
    data, offsets = get_utf8_buffers(texts)
    non_empty_starts = offsets[:-1][np.diff(offsets) > 0]
    return np.insert(data, non_empty_starts, ord(" ")), offsets + np.searchsorted(
        non_empty_starts, offsets
    )


def token_count(
    spark: SparkSession, model_path: str, text: Column | str = "text"
) -> Column:
    """Return a text's token count, excluding BOS and EOS tokens, or 0 if it is null or empty."""
    counter_cls = SplitTokenCounter if model_path.endswith(".json") else TokenCounter
    counter = broadcast(spark, counter_cls(model_path))
    count_udf = BatchTextUDF(
        lambda texts: [counter.value.count(texts)], n_tokens=pa.int64()
    )
    return count_udf(text)["n_tokens"]


def count_tokens(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens``, the ``token_count`` of each text, without truncation or a shuffle.

    Rows are processed independently, so duplicates are preserved and other columns may contain
    nulls. An existing ``n_tokens`` column is replaced, and empty input produces empty output.
    """
    return docs.withColumn(
        "n_tokens", token_count(docs.sparkSession, model_path, text_col)
    )
