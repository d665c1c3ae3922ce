"""Test each operator with empty input, null IDs, duplicate rows and column name collisions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterline.llm import (
    classifier,
    decontamination,
    extraction,
    language,
    packing,
    pii,
    repetition,
    sharding,
    simhash,
    token_counts,
)
from meterline.llm.tables import PIECE_MODEL, WORD_MODEL, get_tokenizer_path
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    items,
    with_clashing_columns,
)


def identify(docs):
    labelled_df = docs.withColumn("lang", F.when(F.col("doc_id") > 3, "aa"))
    model = language.fit_language_model(
        labelled_df, get_tokenizer_path(PIECE_MODEL), iterations=1
    )
    return language.identify_language(docs, model)


def score(docs):
    labels_df = with_clashing_columns(
        docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    )
    return classifier.score_quality(
        docs, classifier.fit_neighbour_model(docs, labels_df)
    )


def search(docs):
    benchmark_df = with_clashing_columns(items(docs.sparkSession, ["one"]))
    return decontamination.find_contamination(docs, benchmark_df)


def pack(docs):
    pieces_df = packing.tokenize_examples(
        docs, get_tokenizer_path(WORD_MODEL), 2
    ).filter("start = 0")
    return packing.pack_pieces(with_clashing_columns(pieces_df))


# Operators under test, each keyed by one of its output columns.
OPERATORS = {
    "slot": lambda docs: sharding.plan_shards(docs, 40, F.length("text")),
    "n_hit": search,
    "lang_pred": identify,
    "text": lambda docs: extraction.extract_main_text(
        docs.withColumn("html", F.col("text"))
    ),
    "score": score,
    "sequence_id": pack,
    "n_tokens": lambda docs: token_counts.count_tokens(
        docs, get_tokenizer_path(PIECE_MODEL)
    ),
    "fingerprint": simhash.near_duplicate_groups,
    "kept": repetition.judge_repetition,
    "replacements": lambda docs: pii.pseudonymise_pii(docs, "made-up key"),
}


@pytest.mark.parametrize("made", OPERATORS)
def test_operator_handles_edge_case_rows_and_empty_input(spark, made):
    docs = make_documents_df(
        spark, EDGE_CASE_TEXTS * 2, [None, 1, None, *range(3, len(EDGE_CASE_TEXTS))] * 2
    )
    result = OPERATORS[made](with_clashing_columns(docs)).toArrow()
    assert result.num_rows == 2 * len(EDGE_CASE_TEXTS) and result[made].null_count == 0
    assert len({name.lower() for name in result.column_names}) == result.num_columns
    for name in set(CLASHING_NAMES) & set(result.column_names):
        passed_through = [value == "extra" for value in result[name].to_pylist()]
        assert (
            not any(passed_through) if name == made else len(set(passed_through)) == 1
        )

    empty_result = OPERATORS[made](
        with_clashing_columns(make_documents_df(spark, []))
    ).toArrow()
    assert (
        empty_result.num_rows == 0 and empty_result.schema.types == result.schema.types
    )
