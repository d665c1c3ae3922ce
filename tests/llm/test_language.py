from __future__ import annotations

from collections import Counter
from math import prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import queries
from meterline.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from meterline.llm.lattice import Lattice, Vocabulary
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "sch tz ung ei pf", "cc": "да ни ско ов ет"}


def segmentations(word: bytes, pieces: list[bytes]) -> list[list[int]]:
    if not word:
        return [[]]
    return [
        [piece_id, *rest]
        for piece_id, piece in enumerate(pieces)
        if word.startswith(piece)
        for rest in segmentations(word[len(piece) :], pieces)
    ]


def test_forward_backward_matches_brute_force():
    vocabulary = Vocabulary([" a", "ab", "aba", "ba", "aa", "é", "bé", "abab"])
    words = [word.encode() for word in (" ababa", "a", "aaaaaaa", "xabéyab", "b")]
    counts = np.array([2, 1, 3, 1, 5])
    probs = np.random.default_rng(1).random((len(vocabulary.pieces), 2))
    likelihoods = []
    expected_counts = np.zeros(len(probs))
    for word, count in zip(words, counts):
        paths = segmentations(word, vocabulary.pieces)
        likelihoods.append(sum(prod(probs[path]) for path in paths))
        for path in paths:
            np.add.at(
                expected_counts, path, count * prod(probs[path, 0]) / likelihoods[-1][0]
            )
    lattice = Lattice(words, vocabulary)
    assert np.exp(lattice.log_likelihoods(np.log(probs))) == pytest.approx(
        np.array(likelihoods)
    )
    assert lattice.expected_counts(np.log(probs[:, 0]), counts) == pytest.approx(
        expected_counts
    )


@pytest.fixture(scope="module")
def model(spark, piece_model):
    rows = [
        (generate_text(seed, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(30)
    ]
    rows += [(None, "dd"), ("unlabelled", None), ("123", "ee")]
    labelled_df = spark.createDataFrame(rows, "text string, lang string")
    return fit_language_model(labelled_df, piece_model, documents_per_language=15)


def test_predicts_language_from_full_text(spark, model):
    texts = [
        generate_text(99, 10, syllables).upper() for syllables in SYLLABLES.values()
    ]
    texts.append(
        f"{generate_text(1, 5_000, SYLLABLES['aa'])} {generate_text(2, 15_000, SYLLABLES['bb'])}"
    )
    rows = collect_sorted_by_id(
        identify_language(make_documents_df(spark, texts), model)
    )
    assert [row["lang_pred"] for row in rows] == ["aa", "bb", "cc", "bb"]
    assert model.languages == ["aa", "bb", "cc", "ee"]
    filtered_df = filter_by_language(
        make_documents_df(spark, [*texts, None, "12"]), model, languages=["bb", "und"]
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(1,), (3,)]


def test_filters_out_unseen_languages(spark, model):
    docs = make_documents_df(
        spark,
        ["これは日本語の文章です", "With just a few quick words of plain English"],
    )
    assert all(
        row["score"] < 0.01
        for row in collect_sorted_by_id(identify_language(docs, model))
    )
    assert filter_by_language(docs, model).isEmpty()


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    texts = [*EDGE_CASE_TEXTS, "😀 ½ — ٣"]
    for row, text in zip(
        collect_sorted_by_id(identify_language(make_documents_df(spark, texts), model)),
        texts,
        strict=True,
    ):
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in model.languages and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)


def test_tie_predicts_first_language_and_is_filtered_out(spark, piece_model):
    docs = make_documents_df(spark, ["same words"] * 2).withColumn(
        "lang", F.expr("if(doc_id = 0, 'z', 'y')")
    )
    tied_model = fit_language_model(docs, piece_model, iterations=1)
    predictions = collect_sorted_tuples(
        identify_language(docs, tied_model), "lang_pred", "score"
    )
    assert predictions == [("y", pytest.approx(0.5))] * 2
    assert filter_by_language(docs, tied_model).isEmpty()


def test_held_out_accuracy_on_sample(spark, sample_dir, sample_docs):
    rows = zip(
        collect_sorted_by_id(queries.document_languages(spark, sample_dir)),
        sample_docs,
        strict=True,
    )
    match_counts = Counter(
        row["lang_pred"] == doc["lang"] for row, doc in rows if row["held_out"]
    )
    assert (
        0.25 < match_counts.total() / len(sample_docs) < 0.42
        and match_counts[True] > 0.98 * match_counts.total()
    )
