"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and consumes
the previous stage's full output. All stages except the last preserve the document schema. The
first stage drops documents with null or empty text, and the second drops duplicate rows. All
five stages accept an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.decontamination import drop_contaminated
from meterline.llm.language import fit_language_model, filter_by_language
from meterline.llm.pii import pseudonymise_pii
from meterline.llm.queries import packing_plan
from meterline.llm.simhash import drop_near_duplicates
from meterline.llm.tables import PIECE_MODEL, read_table, get_tokenizer_path
from meterline.session import get_secret_key
from meterline.storage import Workspace


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages."""
    return filter_by_language(
        docs, fit_language_model(docs, get_tokenizer_path(PIECE_MODEL))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise PII and recompute ``n_chars`` from the new text."""
    pseudonymised_df = pseudonymise_pii(docs, get_secret_key(spark), spans_col=None)
    return pseudonymised_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token a position in a sequence, returning one row per document chunk."""
    return packing_plan(docs)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", disguise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result to shared storage."""
    workspace = Workspace(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.keep(stage(spark, docs, sf_dir), replacing=docs)
    return docs
