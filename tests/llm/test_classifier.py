from __future__ import annotations

import numpy as np
import pytest

from meterline.llm import classifier, queries
from meterline.llm.classifier import fit_neighbour_model, score_quality
from meterline.llm.tables import read_table
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def shouting(seed: int) -> str:
    return generate_text(seed, 50).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(seed, 50) if seed % 2 else shouting(seed) for seed in range(80)
    ]
    # Flip every seventh label so that neighbour votes are rarely unanimous.
    labels = [(seed, (seed + (seed % 7 == 0)) % 2) for seed in range(300)]
    docs_df = make_documents_df(spark, texts)
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    return fit_neighbour_model(
        docs_df, labels_df, max_examples=60, dimensions=12, neighbours=7
    )


def test_blockwise_scores_match_brute_force_knn(model, monkeypatch):
    assert model.examples.shape == (60, 12)
    texts = make_text_batch(
        [
            *map(shouting, range(100, 110)),
            *(generate_text(seed, 9) for seed in range(110, 121)),
        ]
    )
    expected = []
    for vector in model.embed(texts):
        similarities = [
            vector @ example / np.linalg.norm(example) for example in model.examples
        ]
        weights, labels = zip(*sorted(zip(similarities, model.labels))[-7:])
        expected.append(
            np.average(labels, weights=np.power(weights, classifier.VOTE_POWER))
        )
    monkeypatch.setattr(classifier, "_BLOCK_CELLS", 250)
    assert model.score(texts) == pytest.approx(expected)
    assert np.mean(expected[:10]) < 0.3 and np.mean(expected[10:]) > 0.7


def test_null_and_blank_texts_get_neutral_score(spark, model):
    scores = [
        row["score"]
        for row in collect_sorted_by_id(
            score_quality(make_documents_df(spark, EDGE_CASE_TEXTS), model)
        )
    ]
    assert scores[:3] == [0.5] * 3 and scores[3] == scores[4]
    assert 0 <= min(scores) <= max(scores) <= 1


def test_tied_neighbours_all_vote_and_invalid_examples_are_ignored(spark):
    docs_df = make_documents_df(
        spark, [*["same text"] * 6, None], [0, 0, 1, 2, 3, None, 4]
    )
    labels = [
        (0, 1),
        (1, 0),
        (2, 1),
        (2, 0),
        (2, 0),
        (2, 0),
        (3, None),
        (None, 1),
        (4, 1),
    ]
    tied_model = fit_neighbour_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), neighbours=1
    )
    assert tied_model.score(make_text_batch(["same text"])) == pytest.approx(
        [(1 + 0 + 0.25) / 3]
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    (_, false_positive_rate), (_, recall) = collect_sorted_tuples(
        labelled_df.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate < 0.1 and recall > 0.95
