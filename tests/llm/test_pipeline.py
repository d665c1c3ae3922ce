"""Test the corpus pipeline end to end. All documents and the PII in them are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    items,
    generate_text,
    with_clashing_columns,
)

LONG = generate_text(1, 5000)
PASSAGE = generate_text(2, 25)
ADDRESS = "jo.bloggs@example.org"
TEXTS = {
    0: LONG,
    1: generate_text(3, 80),
    2: f"{generate_text(4, 60)} {ADDRESS} Mr. Quillfeatherstone",
    3: f"{generate_text(5, 60)}\n{PASSAGE.upper()}",
    4: LONG,
    5: f"{LONG} kalo",
    6: "12 345 !!!",
    7: "",
    8: None,
}


def write_documents(spark, data_dir, texts: dict) -> str:
    docs = make_documents_df(spark, [*texts.values()] * 2, [*texts] * 2).withColumns(
        {
            "lang": F.when(F.col("doc_id") != 1, "aa"),
            "source": F.lit(None).cast("string"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    with_clashing_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    items(spark, [PASSAGE]).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_outputs_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_documents(spark, tmp_path, TEXTS)
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [
        sorted([0, 1, 2, 3, 4, 5] * 2),
        [0, 1, 2, 3],
        [0, 1, 2],
        [0, 1, 2],
    ]
    for (name, stage), ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert (
            docs.schema == input_df.schema
            and [row["doc_id"] for row in collect_sorted_by_id(docs)] == ids
        )

    *clean_rows, pii_row = collect_sorted_by_id(docs)
    assert clean_rows == collect_sorted_by_id(input_df.distinct())[:2]
    assert ADDRESS not in pii_row["text"] and "Quill" not in pii_row["text"]
    assert pii_row["text"].startswith(generate_text(4, 60)) and pii_row[
        "n_chars"
    ] == len(pii_row["text"])


@pytest.mark.parametrize(("texts", "ids"), [(TEXTS, [0, 1, 2]), ({}, [])])
def test_pipeline_packs_all_tokens_of_retained_documents(spark, tmp_path, texts, ids):
    pieces_df = corpus_pipeline.run(spark, write_documents(spark, tmp_path, texts))
    completeness_df = pieces_df.groupBy("doc_id").agg(
        F.sum("length") == F.max("doc_tokens")
    )
    assert collect_sorted_tuples(completeness_df) == [(doc_id, True) for doc_id in ids]
