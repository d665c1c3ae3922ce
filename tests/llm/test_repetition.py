from __future__ import annotations

import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from meterline.llm import queries
from meterline.llm.repetition import (
    RepetitionLimits,
    judge_repetition,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    quick_settings,
)


def reference_repetition_stats(text: str | None) -> dict:
    words = re.findall(r"[^ \t-\r]+", text or "")
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "repeat_chars": sum(len(words[i]) for i in repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


@quick_settings
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9))
def test_suffix_array_and_maximal_repeats_match_brute_force(symbols, min_length):
    positions = range(len(symbols))
    array = np.array(symbols, np.int64)
    assert build_suffix_array(array)[0].tolist() == sorted(
        positions, key=lambda i: symbols[i:]
    )
    max_lcp = [
        max(
            (
                len(commonprefix([symbols[a:], symbols[b:]]))
                for b in positions
                if b != a
            ),
            default=0,
        )
        for a in positions
    ]
    assert list(zip(*find_maximal_repeats(array, min_length))) == [
        (a, max_lcp[a])
        for a in positions
        if max_lcp[a] >= min_length
        and all(b + max_lcp[b] < a + max_lcp[a] for b in range(a))
    ]


def test_repetition_stats_match_reference(spark, sample_dir, sample_docs):
    rows = collect_sorted_by_id(queries.repetition_verdicts(spark, sample_dir))
    rows += collect_sorted_by_id(
        judge_repetition(make_documents_df(spark, EDGE_CASE_TEXTS))
    )
    for row, text in zip(
        rows, [*(doc["text"] for doc in sample_docs), *EDGE_CASE_TEXTS], strict=True
    ):
        assert reference_repetition_stats(text).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_each_repetition_limit_rejects_independently(spark):
    def make_text_with_repeat(phrase: str, n_filler_words: int) -> str:
        return f"{phrase} {generate_text(1, n_filler_words)} {phrase}"

    long_words = " ".join(letter * 40 for letter in "abcdefgé")
    texts = [
        make_text_with_repeat(generate_text(2, 12), 300),
        make_text_with_repeat(generate_text(2, 13), 300),
        make_text_with_repeat(long_words, 100),
    ]
    rows = collect_sorted_by_id(
        judge_repetition(
            make_documents_df(spark, texts),
            RepetitionLimits(max_longest_repeat_words=12),
        )
    )
    assert [
        (row["longest_repeat"], row["base_failed"], row["kept"]) for row in rows
    ] == [
        (12, False, True),
        (13, False, False),
        (8, False, False),
    ]
    spans = [texts[2][span["start"] : span["end"]] for span in rows[2]["repeat_spans"]]
    assert spans == [long_words, long_words]
