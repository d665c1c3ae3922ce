"""Vectorised word splitting over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from meterline.llm.batches import group_values_by_row, sizes_to_offsets

# A span of words in a text, as zero-based word and code point offsets. End offsets are exclusive.
SPAN_TYPE = pa.struct(
    {name: pa.int64() for name in ("first_word", "end_word", "start", "end")}
)


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Return a boolean mask of which of the 256 byte values match the regular expression."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NON_WHITESPACE_MASK = build_byte_mask(rb"[^\x20\x09-\x0D]")


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and text offsets of an Arrow large string or large binary array."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split a byte buffer into the segments between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment between consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


@dataclass(frozen=True)
class WordSpans:
    """Word positions (maximal runs of word bytes) in a batch of texts, indexed across the batch."""

    data: np.ndarray
    text_offsets: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_of_text: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.LargeStringArray,
        word_byte_mask: np.ndarray = NON_WHITESPACE_MASK,
    ) -> WordSpans:
        data, text_offsets = get_utf8_buffers(texts)
        in_word = np.frombuffer(
            data.tobytes().translate(word_byte_mask.tobytes()), bool
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            text_offsets,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def per_text(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first_of_text)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.text_offsets) - 1), self.per_text())

    def coded(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words and return the indices and the batch's distinct words."""
        words = split_bytes(
            self.data[self.inside], sizes_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def lengths(self) -> np.ndarray:
        """Return each word's length in code points. All non-ASCII bytes must be word bytes."""
        word_indices = np.searchsorted(self.starts, self._continuations(), "right") - 1
        return (
            self.ends
            - self.starts
            - np.bincount(word_indices, minlength=len(self.starts))
        )

    def union(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Merge word ranges into a mask of covered words and a ``SPAN_TYPE`` list for each text."""
        size = len(self.starts) + 1
        depth = np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        covered = depth[:-1] > 0
        continues_span = np.zeros(size, bool)
        continues_span[1:-1] = covered[1:] & covered[:-1]
        continues_span[self.first_of_text] = False
        first = np.flatnonzero(covered & ~continues_span[:-1])
        last = np.flatnonzero(covered & ~continues_span[1:])

        text_indices = np.searchsorted(self.first_of_text, first, "right") - 1
        byte_offsets = np.stack(
            [self.text_offsets[text_indices], self.starts[first], self.ends[last]]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            self._continuations(), byte_offsets
        )
        word_offset = self.first_of_text[text_indices]
        fields = [
            first - word_offset,
            last + 1 - word_offset,
            start - text_start,
            end - text_start,
        ]
        spans = pa.StructArray.from_arrays(
            [pa.array(field) for field in fields], fields=list(SPAN_TYPE)
        )
        return covered, group_values_by_row(
            text_indices, spans, len(self.text_offsets) - 1
        )

    def _continuations(self) -> np.ndarray:
        """Return the positions of UTF-8 continuation bytes."""
        return np.flatnonzero((self.data & 0xC0) == 0x80)
