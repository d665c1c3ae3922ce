from __future__ import annotations

import re
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from meterline.llm import decontamination, queries
from meterline.llm.decontamination import (
    NgramIndex,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from meterline.plans.statements import get_query_sql
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_batch,
    collect_sorted_by_id,
    make_documents_df,
    items,
)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xFF]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str | None, benchmark: list[tuple], ngram_size: int
) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark:
        item_words = split_words(item_text)
        width = min(len(item_words), ngram_size)
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("broadcast_text_bytes", [10**6, 300])
def test_find_contamination_matches_brute_force(spark, broadcast_text_bytes):
    rng = Random(1)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice("abcDÉé7") + rng.choice([" ", ", ", "\n"])
            for _ in range(n_words)
        )

    benchmark = [(item_id, random_text(rng.randint(2, 12))) for item_id in range(5, 15)]
    benchmark += [
        benchmark[0],
        (5, "ONE"),
        (None, "two words"),
        (20, None),
        (21, ""),
        (22, "?!"),
    ]
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng.randint(0, 60)) for _ in range(150))]
    ids, passages = zip(*benchmark)
    result_df = find_contamination(
        make_documents_df(spark, texts),
        items(spark, passages, ids),
        4,
        "text",
        broadcast_text_bytes,
    )
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"])
        for row in collect_sorted_by_id(result_df)
    ] == [brute_force_contamination(text, benchmark, 4) for text in texts]


def test_hits_are_verified_when_all_hashes_collide(monkeypatch):
    original_window_hashes = decontamination.window_hashes
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda *args: np.zeros_like(original_window_hashes(*args)),
    )
    index = NgramIndex(
        pa.table({"item_id": [1, 2, 3], "text": ["a b", "b c", "a b"]}), 2
    )
    _, hits, _, ids = index.scan(make_text_batch(["b a c", "c a b", "b", "c"]))
    assert hits.tolist() == [0, 2, 0, 0] and ids.to_pylist() == [[], ["1", "3"], [], []]


def test_removes_contaminated_spans_or_documents(spark):
    docs = make_documents_df(spark, ["Éh: To be, or NOT… so to be or!", "to be", None])
    benchmark_df = items(spark, ["to be or not…"])
    cleaned_df = remove_contaminated_spans(docs, benchmark_df, 3)
    assert collect_sorted_tuples(cleaned_df) == [
        (0, "Éh:  so !"),
        (1, "to be"),
        (2, None),
    ]
    assert collect_sorted_tuples(drop_contaminated(docs, benchmark_df, 3)) == [
        (1, "to be"),
        (2, None),
    ]
    assert drop_contaminated(docs, items(spark, [])).count() == 3


def test_benchmark_overlap_matches_duckdb_on_sample(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(get_query_sql(queries.benchmark_overlap)).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)
