"""Builders for small corpora. All texts are synthetic, and many are deliberately malformed."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one",
    "  Two\tWORDS  ",
    "12 345 !!! ...",
    "Ünï çödé 漢字かな 😀 e\N{COMBINING ACUTE ACCENT} İß\N{NO-BREAK SPACE}ΟΔΟΣ",
    "a\x00b\x1cc\r\nd\n\n\nd\nd",
    "<s>x</s> <|endoftext|> <|ENDOFTEXT|>it's ▁ ▁▁a▁ b",
    "x" * 30_000,
    "the same five words again " * 4_000,
]
# Output and intermediate column names used by the operators, plus two names that need quoting.
CLASHING_NAMES = [
    *"id doc code count digest draw found group label lane lang leader piece rewritten".split(),
    *"spans text_hash word slot n_hit lang_pred sequence_id n_tokens fingerprint kept".split(),
    *("replacements", "SCORE", "N_Words", "start", "length", "offset", "a.b", "c`d"),
]

quick_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)
_FRAGMENTS = [*"aAbé漢 \n\r\t.,'▁1", "  ", "the", " the", "'s", "<|endoftext|>"]
text_batches = st.lists(
    st.one_of(
        st.text(), st.lists(st.sampled_from(_FRAGMENTS), max_size=40).map("".join)
    ),
    min_size=1,
    max_size=6,
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne ru sa ti vo"
) -> str:
    rng, parts = Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_text_batch(texts: Iterable[str]) -> pa.LargeStringArray:
    """Return the texts as a slice of a larger Arrow array, as the operators receive them."""
    return pa.array(["before", *texts, "after"], pa.large_string())[1:-1]


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    text_array = pa.array(list(texts), pa.string())
    doc_ids = pa.array(range(len(text_array)) if ids is None else list(ids), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "text": text_array})
    ).coalesce(2)


def items(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    return make_documents_df(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_cols))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])
