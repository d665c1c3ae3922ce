from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from meterline.llm import queries
from meterline.llm.pigeonhole import (
    allocate_thresholds,
    group_bits,
    find_spanning_edges,
)
from meterline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
)


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def brute_force_clusters(fingerprints: list[int], max_distance: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return reference_connected_components(
        len(fingerprints), np.argwhere(np.triu(adjacency)).tolist()
    )


def test_thresholds_minimize_cost_without_losing_recall():
    costs = [
        np.random.default_rng(seed).random((50, 6)).cumsum(axis=1) for seed in range(3)
    ]
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for i, thresholds in enumerate(zip(*allocate_thresholds(costs, 4))):
        total_costs = {
            allocation: sum(cost[i, t + 1] for cost, t in zip(costs, allocation))
            for allocation in valid_allocations
        }
        assert thresholds == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(1).integers(0, 2, (2000, 64))
    bits[:, ::4] = bits[:, [0]]
    groups = group_bits(bits.T @ bits / len(bits), 3)
    assert sorted(sum(groups, ())) == list(range(64)) and list(map(len, groups)) == [
        22,
        21,
        21,
    ]
    assert set(range(0, 64, 4)) < set(groups[0])


@pytest.mark.parametrize(
    ("distance", "partitions", "block_codes"),
    [(4, 3, 8192), (4, 3, 64), (3, 2, 300), (1, 5, 100)],
)
def test_spanning_edges_are_sparse_and_match_brute_force_components(
    spark, distance, partitions, block_codes
):
    rng = Random(distance)
    codes = [0, 2**64 - 1, 2**63]
    for _ in range(900):
        flipped_bits = rng.sample(
            range(64), rng.choice([1, distance, distance, distance + 1, 30])
        )
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    codes += [rng.getrandbits(20) << 30 for _ in range(300)]
    codes = list({*codes, *(codes[50] ^ variant << 9 for variant in range(600))})
    signed_codes = np.array(codes, np.uint64).view(np.int64)
    codes_df = spark.createDataFrame(pa.table({"code": signed_codes})).coalesce(2)
    edge_rows = (
        find_spanning_edges(codes_df, distance, partitions, block_codes)
        .distinct()
        .collect()
    )
    index_by_code = {code: i for i, code in enumerate(signed_codes.tolist())}
    edges = [(index_by_code[src], index_by_code[dst]) for src, dst in edge_rows]
    assert reference_connected_components(len(codes), edges) == brute_force_clusters(
        codes, distance
    )
    assert len(edges) < 12 * len(codes)


def test_simhash_groups_match_brute_force_on_sample(spark, sample_dir, sample_docs):
    fingerprints = [plain_fingerprint(doc["text"]) for doc in sample_docs]
    assert collect_sorted_tuples(queries.simhash_groups(spark, sample_dir)) == [
        (doc["doc_id"], f"{fingerprint:016x}", sample_docs[root]["doc_id"])
        for doc, fingerprint, root in zip(
            sample_docs, fingerprints, brute_force_clusters(fingerprints, 4)
        )
    ]


def test_edge_case_fingerprints_and_components_match_reference(spark):
    fingerprints = list(map(plain_fingerprint, EDGE_CASE_TEXTS))
    rows = collect_sorted_by_id(
        near_duplicate_groups(make_documents_df(spark, EDGE_CASE_TEXTS))
    )
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert [row["component_id"] for row in rows] == brute_force_clusters(
        fingerprints, 4
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark, broadcast_rows):
    long_text = generate_text(1, 3000)
    second_text = generate_text(2, 50)
    third_text = generate_text(3, 50)
    rows = [
        (None, long_text),
        (7, long_text.upper()),
        (5, f"{long_text} more"),
        (5, second_text),
        (5, second_text),
    ]
    rows += [(None, third_text), (None, third_text), (9, None), (8, "")]
    ids, texts = zip(*rows)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, texts, ids), broadcast_rows=broadcast_rows
    )
    assert sorted(collect_sorted_tuples(deduplicated_df), key=rows.index) == [
        rows[2],
        rows[3],
        rows[5],
        rows[8],
    ]
