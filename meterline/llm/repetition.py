"""Quality filters for repetitive text, computed from a word-level suffix array.

Suffixes that share a prefix are adjacent in the suffix array and form an interval of its
longest-common-prefix (LCP) array. The innermost interval around a suffix gives the longest repeat
starting there. Repeats that cannot be extended to the left are maximal, and their union is the
part of the text that occurs more than once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import BatchTextUDF
from meterline.llm.words import SPAN_TYPE, WordSpans, segment_sums

_SYMBOL = r"[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a text must meet to pass the filter. All limits are inclusive."""

    # Shorter repeats are treated as common phrases and ignored.
    min_repeat_words: int = 8
    # Base rules.
    min_words: int = 20
    max_repeated_word_percent: int = 30
    # Maximal-repeat rules: character coverage and length of the longest repeat.
    max_covered_percent: int = 25
    max_longest_repeat_words: int = 200


def judge_repetition(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    text_col: str = "text",
) -> DataFrame:
    """Add repetition metrics and pass/fail flags for each full text, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. The added columns are:

    - ``n_words`` and ``word_chars``: the word count and the total code points in those words;
    - ``n_repeat_words``, ``repeat_chars`` and ``repeat_spans``: coverage by maximal repeats,
      including first and overlapping occurrences; ``longest_repeat``: in words, or 0 if none;
    - ``n_symbols``: the count of ``#*$%&|<>`` characters; ``n_dup_lines``: the count of non-blank
      lines that duplicate an earlier line;
    - ``base_failed``: true if any base rule fails; ``kept``: true if all rules pass.

    Existing columns with these names are overwritten. Null or empty texts have zero metrics and
    fail the minimum length. Rows are evaluated independently, so duplicates are preserved, other
    columns may contain nulls, and empty input gives empty output.
    """
    metrics_udf = BatchTextUDF(
        lambda texts: _compute_repetition_metrics(texts, limits.min_repeat_words),
        n_words=pa.int64(),
        word_chars=pa.int64(),
        n_repeat_words=pa.int64(),
        repeat_chars=pa.int64(),
        longest_repeat=pa.int64(),
        repeat_spans=pa.list_(SPAN_TYPE),
    )
    text = F.coalesce(text_col, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
    dup_lines = F.transform(
        F.array(lines), lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )
    base_failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words")
        > limits.max_repeated_word_percent * F.col("n_words")
    )
    within_limits = (F.col("longest_repeat") <= limits.max_longest_repeat_words) & (
        100 * F.col("repeat_chars") <= limits.max_covered_percent * F.col("word_chars")
    )
    return metrics_udf.add_to(docs, text_col).withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)).cast("long"),
            "n_dup_lines": dup_lines[0].cast("long"),
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def _compute_repetition_metrics(texts: pa.LargeStringArray, min_length: int) -> tuple:
    words = WordSpans.of(texts)
    text_idx = words.owners()
    text_offsets = words.first_of_text
    # Encode the text index in each symbol so that one suffix array serves the whole batch.
    symbols = text_idx << 32 | words.coded()[0]
    starts, lengths = find_maximal_repeats(symbols, min_length)
    covered, spans = words.union(starts, starts + lengths)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text_idx[starts], lengths)
    chars = words.lengths()
    sums = [
        segment_sums(values, text_offsets)
        for values in (chars, covered, chars * covered)
    ]
    return words.per_text(), *sums, longest, spans


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeat occurrences not contained in a longer repeat."""
    suffixes, ranks = build_suffix_array(symbols)
    lcp = np.zeros(len(symbols) + 1, np.int64)
    lcp[1:-1] = _build_lcp_array(suffixes, ranks, min_length)
    longest = np.empty(len(symbols), np.int64)
    longest[suffixes] = np.maximum(lcp[:-1], lcp[1:])
    left_maximal = np.diff(longest, prepend=0) >= 0
    starts = np.flatnonzero(left_maximal & (longest >= min_length))
    return starts, longest[starts]


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and the suffix ranks for prefix lengths 1, 2, 4, ...

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied
    (Larsson and Sadakane, "Faster suffix sorting", 2007). The empty suffix has rank 0.
    """
    suffixes = np.arange(len(symbols))
    rank = np.zeros(len(symbols) + 1, np.int32)
    ranks = []
    positions = suffixes.copy()
    tied = suffixes.copy()
    keys = symbols
    while len(positions):
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        suffixes[positions] = tied
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        rank = rank.copy()
        rank[tied] = np.maximum.accumulate(positions * is_boundary[:-1]) + 1
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        positions = positions[still_tied]
        tied = tied[still_tied]
        keys = rank[tied].astype(np.int64) << 32 | rank[tied + (1 << len(ranks))]
        ranks.append(rank)
    return suffixes, ranks


def _build_lcp_array(
    suffixes: np.ndarray, ranks: list[np.ndarray], min_length: int
) -> np.ndarray:
    """Return the LCP of adjacent suffixes. Values below ``min_length`` may be reported as 0."""
    lcp = np.zeros(max(len(suffixes) - 1, 0), np.int64)
    level = min_length.bit_length() - 1
    if level >= len(ranks):
        return lcp
    pairs = np.flatnonzero(np.diff(ranks[level][suffixes]) == 0)
    left, right = suffixes[pairs], suffixes[pairs + 1]
    lengths = np.zeros(len(pairs), np.int64)
    for level in reversed(range(len(ranks))):
        lengths += (
            ranks[level][left + lengths] == ranks[level][right + lengths]
        ) << level
    lcp[pairs] = lengths
    return lcp
