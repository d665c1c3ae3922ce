from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from meterline.llm import queries, sharding
from meterline.llm.sharding import place, plan_shards, write_shards
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


def compute_shard_skew(plan: pd.DataFrame) -> list[float]:
    """Return (max - min) / mean of the per-shard byte, token and row totals."""
    shard_totals = plan.groupby("shard").agg(
        {"size": "sum", "tokens": "sum", "slot": "count"}
    )
    return ((shard_totals.max() - shard_totals.min()) / shard_totals.mean()).tolist()


def has_contiguous_slots(plan: pd.DataFrame) -> bool:
    return all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in plan.groupby("shard").slot
    )


def test_placement_maximizes_dot_product_with_residual_capacity():
    residual = np.array([[0.5, 0.9, 0.1], [0.5, 0.1, 0.9]])
    assert place(np.array([[0, 0.1, 0.3], [0, 0.4, 0.1]]), residual).tolist() == [1, 0]
    assert residual.round(9).tolist() == [[0.5, 0.5, 0], [0.5, 0, 0.6]]


def test_balances_bytes_tokens_and_rows_and_splits_hot_key(spark):
    rng = Random(1)
    texts = [f"{n} {'x' * int(rng.lognormvariate(4, 1))}" for n in range(3_500)]
    texts += (
        ["a heavy group"] * 150 + texts[:350] + ["a third of all rows " * 4] * 2_000
    )
    docs = make_documents_df(spark, texts)
    tokens = F.pmod(F.hash("text"), F.lit(100))
    plan = (
        plan_shards(docs, 6, tokens).toPandas().sort_values("doc_id", ignore_index=True)
    )
    assert len(plan) == len(texts) and has_contiguous_slots(plan)
    assert all(
        skew < max_skew
        for skew, max_skew in zip(compute_shard_skew(plan), (0.01, 0.05, 0.05))
    )
    shards_per_text = plan.groupby(pd.Series(texts)).shard.nunique()
    assert shards_per_text.pop(texts[-1]) == 6 and set(shards_per_text) == {1}

    repartitioned_plan = plan_shards(
        docs.orderBy(F.desc("doc_id")).repartition(5), 6, tokens
    ).toPandas()
    assert repartitioned_plan.sort_values("doc_id", ignore_index=True).equals(plan)


def test_bucket_size_is_bounded_for_hot_key_with_null_ids(spark, monkeypatch):
    original_pack_lane = sharding._pack_lane

    def pack_with_row_limit(bucket, *args):
        if len(bucket) > 700:
            raise MemoryError(f"a lane has {len(bucket)} rows")
        return original_pack_lane(bucket, *args)

    monkeypatch.setattr(sharding, "_pack_lane", pack_with_row_limit)
    texts = [f"text {n // 4}" for n in range(4_000)] + [
        "a third of all rows " * 4
    ] * 2_000
    docs = make_documents_df(spark, texts, [*range(4_000), *[None] * 2_000])
    plan = plan_shards(docs, 2, F.length("text")).toPandas()
    assert (
        len(plan) == len(texts)
        and has_contiguous_slots(plan)
        and max(compute_shard_skew(plan)) < 0.02
    )
    assert set(plan.groupby(plan.doc_id // 4).shard.nunique()) == {1}


def test_writes_edge_case_texts_in_slot_order(spark, tmp_path):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
        "slot", F.lit("replaced")
    )
    plan = plan_shards(docs, 3, F.length("text"))
    encoded = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert collect_sorted_tuples(plan, "doc_id", "size", "text_crc32") == [
        (doc_id, len(data) + 16, zlib.crc32(data))
        for doc_id, data in enumerate(encoded)
    ]
    write_shards(docs, plan, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        actual = pd.concat(map(pd.read_parquet, files))
        expected = collect_sorted_tuples(
            plan.where(F.col("shard") == shard), "slot", "doc_id"
        )
        assert list(zip(actual.slot, actual.doc_id)) == expected
        assert actual.text.tolist() == [
            EDGE_CASE_TEXTS[doc_id] for doc_id in actual.doc_id
        ]


def test_balances_shards_and_colocates_duplicates_on_sample(
    spark, sample_dir, sample_docs
):
    plan = queries.balanced_shards(spark, sample_dir).toPandas()
    assert sorted(plan.doc_id) == [doc["doc_id"] for doc in sample_docs]
    assert set(plan.shard) == set(range(40)) and has_contiguous_slots(plan)
    assert (
        compute_shard_skew(plan)[0] < 0.05
        and plan.groupby("text_crc32").shard.nunique().max() == 1
    )
