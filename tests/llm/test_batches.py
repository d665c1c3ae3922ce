from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from pyspark.sql import functions as F

from meterline.llm.batches import BatchTextUDF, WordCache, bounded_slices
from meterline.llm.words import WordSpans
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    make_text_batch,
    make_documents_df,
    quick_settings,
    text_batches,
)


@quick_settings
@given(text_batches)
def test_word_spans_match_regex_tokenization(texts):
    expected = [re.findall(r"[^ \t-\r]+", text) for text in texts]
    spans = WordSpans.of(make_text_batch(texts))
    codes, vocabulary = spans.coded()
    assert spans.per_text().tolist() == [len(words) for words in expected]
    assert vocabulary.take(codes).to_pylist() == [
        word.encode() for words in expected for word in words
    ]
    assert spans.lengths().tolist() == [
        len(word) for words in expected for word in words
    ]


def test_bounded_slices_respect_limit_without_splitting_items():
    slices = bounded_slices(np.array([2, 3, 9, 0, 1, 4, 1]), 5)
    assert [(chunk.start, chunk.stop) for chunk in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_word_cache_computes_each_word_once_until_full(monkeypatch):
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return map(len, words)

    cache = WordCache()
    assert cache.look_up(pa.array([b"", b"bc"]), compute_lengths) == [0, 2]
    assert cache.look_up(pa.array([b"bc", b"def", b""]), compute_lengths) == [2, 3, 0]
    monkeypatch.setattr(WordCache, "_CAPACITY_BYTES", 100)
    for _ in range(2):
        assert cache.look_up(pa.array([b"bc", b"g"]), compute_lengths) == [2, 1]
    monkeypatch.setattr(WordCache, "_REFILL_AFTER", 2)
    assert cache.look_up(pa.array([b"bc"]), compute_lengths) == [2]
    assert cache_misses == ["", "bc", "def", "g", "g", "bc"]


def test_text_udf_receives_valid_utf8_and_is_evaluated_once_when_filtered(
    spark, capsys
):
    identity_udf = BatchTextUDF(lambda texts: [texts.to_pylist()], seen=pa.string())
    invalid_utf8_df = spark.range(9, 10).select(
        "id", F.unhex(F.lit("61FF")).cast("string")
    )
    result_df = identity_udf.add_to(
        make_documents_df(spark, [None, "x"]).union(invalid_utf8_df).coalesce(1), "text"
    )
    assert collect_sorted_tuples(result_df, "doc_id", "seen") == [
        (0, ""),
        (1, "x"),
        (9, "a\N{REPLACEMENT CHARACTER}"),
    ]
    result_df.filter("seen != ''").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
