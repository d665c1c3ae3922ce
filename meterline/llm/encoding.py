"""Encode full texts to token ids with a ``tokenizers`` model, without adding special tokens."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from meterline.llm.batches import WordCache
from meterline.llm.words import WordSpans, build_byte_mask, get_utf8_buffers

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Per-word encoding is enabled only if whitespace does not affect this text's token ids.
_SPACING_PROBE = "It's 12,5\t(a)  b\r\n\N{COMBINING ACUTE ACCENT}e\x0b\x0c... Az,"
_TRAILING_PUNCTUATION = ".,;:!?"
_IS_MARK = build_byte_mask(f"[{_TRAILING_PUNCTUATION}]".encode())
_IS_LETTER = build_byte_mask(b"[A-Za-z]")


class Encoder:
    """Text encoder that caches ids per word if the model marks word ends and ignores whitespace.

    Normalisation and pre-tokenisation dominate the library's per-word cost, so alphabetic words
    with an optional trailing punctuation mark take a fast path: they are normalised with a lookup
    table and passed directly to the model.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        word_suffix = json.loads(self._tokenizer.to_str())["model"].get(
            "end_of_word_suffix"
        )
        per_word_ids = b"".join(
            map(self._encode_text, _SPACING_PROBE.replace("z,", "z ,").split())
        )
        self._by_word = (
            bool(word_suffix) and self._encode_text(_SPACING_PROBE) == per_word_ids
        )
        self._spellings = (
            _get_normalised_letters(self._tokenizer) if self._by_word else {}
        )
        letters = "".join(map(chr, self._spellings))
        self._plain_word = re.compile(
            f"([{letters}]+)([{_TRAILING_PUNCTUATION}]?)" if letters else "(?!)"
        )
        self._mark_ids = {
            punct: self._encode_text(punct) for punct in ["", *_TRAILING_PUNCTUATION]
        }
        self._memo = WordCache()

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        if self._by_word:
            words = _split_trailing_punctuation(WordSpans.of(texts))
            codes, vocab = words.coded()
            vocab_ids = pa.array(
                self._memo.look_up(vocab, self._encode_words), pa.large_binary()
            )
            data, offsets = get_utf8_buffers(vocab_ids.take(codes))
            offsets = offsets[words.first_of_text]
        else:
            encoded = list(map(self._encode_text, texts.to_pylist()))
            data, offsets = get_utf8_buffers(pa.array(encoded, pa.large_binary()))
        return (
            data.view(np.uint32).astype(ID_TYPE, copy=False),
            offsets // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if match := self._plain_word.fullmatch(word):
                ids = array(
                    "I",
                    [
                        token.id
                        for token in tokenize(match[1].translate(self._spellings))
                    ],
                )
                yield ids.tobytes() + self._mark_ids[match[2]]
            else:
                yield self._encode_text(word)

    def _encode_text(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()


def _split_trailing_punctuation(words: WordSpans) -> WordSpans:
    """Split off a trailing punctuation mark after an ASCII letter, to shrink the vocabulary."""
    last = words.ends - 1
    should_split = (
        _IS_MARK[words.data[last]]
        & _IS_LETTER[words.data[last - 1]]
        & (last > words.starts)
    )
    split_idx = np.flatnonzero(should_split)
    return replace(
        words,
        starts=np.insert(words.starts, split_idx + 1, last[split_idx]),
        ends=np.insert(words.ends, split_idx, last[split_idx]),
        first_of_text=words.first_of_text
        + np.searchsorted(split_idx, words.first_of_text),
    )


def _get_normalised_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Map Latin, Greek and Cyrillic letters that do not split a word to their normalised forms."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        re.fullmatch(rf"\w*[{_TRAILING_PUNCTUATION}]?", token.content)
        for token in added_tokens
    ):
        return {}

    def pre_tokenize(text: str) -> list[str]:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        ]

    letter_forms = {
        letter: "".join(pre_tokenize(letter))
        for letter in map(chr, range(0x530))
        if letter.isalpha()
    }
    return {
        ord(letter): form
        for letter, form in letter_forms.items()
        if pre_tokenize(f"a{letter}a") == [letter_forms["a"] + form + letter_forms["a"]]
    }
