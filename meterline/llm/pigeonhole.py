"""Hamming-distance similarity join on 64-bit codes, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold >= -1, summing to distance - m + 1.
For any such allocation, two codes within the distance meet the threshold of at least one partition
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Each code can therefore use the
thresholds that minimise its expected candidate count without missing any match.

Each partition's index is bucketed into cells by its leading bits. A code is shuffled only to the
cells within its threshold, where the remaining bits are probed and candidates are verified.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import bounded_slices, broadcast, expand_ranges

# Number of codes a task indexes at a time. Larger cells are split into blocks of about this size.
BLOCK_CODES = 8192

# These two cap the size of the collected and broadcast statistics, regardless of input size.
_HISTOGRAM_BITS = 11
_MAX_CELL_BITS = 18
# At this many codes, a three-way split of the bits leaves hundreds of codes per partition value.
_CROWDED_CODES = 1 << 29
# Cost of one probe, relative to verifying one candidate.
_PROBE_COST = 2.0
# Chunk size for processing probes and candidates.
_RUN = 1 << 20
# Sentinel budget that marks an index row, as opposed to a probe row.
_INDEXED = -1


@dataclass(frozen=True)
class BitField:
    """A subset of a code's bits read as an integer, least significant bit first."""

    bits: tuple[int, ...]

    def of(self, codes: np.ndarray) -> np.ndarray:
        values = np.zeros(len(codes), np.int64)
        for position, bit in enumerate(self.bits):
            values |= (codes >> bit & 1) << position
        return values

    def flips(self, distance: int) -> np.ndarray:
        """Return all XOR masks that flip exactly ``distance`` bits of the field."""
        subsets = combinations(range(len(self.bits)), distance)
        return np.array(
            [sum(1 << bit for bit in subset) for subset in subsets], np.int64
        )


@dataclass(frozen=True)
class Partition:
    """A bit partition: ``cell`` routes a code to a task, where ``key`` is looked up."""

    cell: BitField
    key: BitField
    # Number of blocks per cell; 0 for an empty cell.
    blocks: np.ndarray
    # Per small bit field: the fraction of all codes at each Hamming distance from each value.
    rings: list[tuple[BitField, np.ndarray]]

    def costs(self, codes: np.ndarray, code_count: int) -> np.ndarray:
        """Estimate each code's candidate plus probe cost for the thresholds -1, 0, 1, ..."""
        probs = np.zeros((len(codes), self.rings[0][1].shape[1]))
        probs[:, 0] = 1
        distances = range(probs.shape[1])
        for field, histogram in self.rings:
            pmf = histogram[field.of(codes)]
            probs = np.stack(
                [(probs[:, : d + 1] * pmf[:, d::-1]).sum(1) for d in distances], 1
            )
        width = len(self.cell.bits) + len(self.key.bits)
        probes = np.array([math.comb(width, distance) for distance in distances])
        return np.pad(
            np.cumsum(code_count * probs + _PROBE_COST * probes, 1), [(0, 0), (1, 0)]
        )


def find_spanning_edges(
    codes: DataFrame,
    max_distance: int,
    num_partitions: int | None = None,
    block_size: int = BLOCK_CODES,
) -> DataFrame:
    """Return edges (``node``, ``other``) with the connectivity of all pairs within the distance.

    ``codes`` has one long column ``code`` of distinct values and is scanned four times. A task
    emits at most one edge per input code, so near-duplicate clusters never expand to all pairs.
    Lowering ``num_partitions`` means more probes and fewer candidates, with the same connectivity.
    It defaults to three, or two once false positives would cost more than the extra probes.
    """
    code_count = codes.count()
    num_partitions = num_partitions or (3 if code_count < _CROWDED_CODES else 2)
    if max_distance < 0 or not 2 <= num_partitions <= 16:
        raise ValueError(
            "the distance may not be negative, and there must be 2 to 16 partitions"
        )
    partitions = _plan_partitions(
        codes, code_count, max_distance, num_partitions, block_size
    )
    partitions_bc = broadcast(codes.sparkSession, partitions)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_codes = batch["code"].to_numpy()
            costs = [
                partition.costs(batch_codes, code_count)
                for partition in partitions_bc.value
            ]
            thresholds = allocate_thresholds(costs, max_distance)
            for i, partition in enumerate(partitions_bc.value):
                yield from _iter_index_and_probe_batches(
                    batch_codes, thresholds[i], partition, i
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for address, budget, run_codes in _iter_runs(batches):
            if block is None or address != block.address:
                if block is not None:
                    yield block.inner_links()
                block = _IndexBlock(
                    address,
                    partitions_bc.value[_decode_partition(address)].key,
                    max_distance,
                )
            if budget == _INDEXED:
                block.add(run_codes)
            else:
                yield from block.search(run_codes, budget)
        if block is not None:
            yield block.inner_links()

    routed_df = codes.mapInArrow(route, "address long, budget byte, code long")
    sorted_df = routed_df.repartition("address").sortWithinPartitions(
        "address", "budget", "code"
    )
    return sorted_df.mapInArrow(search, "node long, other long")


def _plan_partitions(
    codes: DataFrame,
    code_count: int,
    max_distance: int,
    num_partitions: int,
    block_size: int,
) -> list[Partition]:
    """Group the bits into partitions and compute each partition's statistics over all codes."""
    pair_counts = _sum_over_batches(codes, _count_bit_pairs, 64 * 64).reshape(64, 64)
    groups = group_bits(pair_counts / max(code_count, 1), num_partitions)
    cell_bits = min((8 * code_count // block_size).bit_length(), _MAX_CELL_BITS)
    cells = [BitField(bits[:cell_bits]) for bits in groups]
    subfields = [
        [
            BitField(bits[i : i + _HISTOGRAM_BITS])
            for i in range(0, len(bits), _HISTOGRAM_BITS)
        ]
        for bits in groups
    ]
    counts = _compute_histograms(
        codes, [*cells, *(field for fields in subfields for field in fields)]
    )

    def build_distance_histogram(field: BitField) -> np.ndarray:
        probs = counts[field] / max(code_count, 1)
        values = np.arange(len(counts[field]))[:, None]
        masks_by_distance = map(field.flips, range(max_distance + 1))
        return np.stack(
            [probs[values ^ masks].sum(axis=1) for masks in masks_by_distance], axis=1
        )

    return [
        Partition(
            cell,
            key=BitField(bits[cell_bits:]),
            blocks=-(-counts[cell] // block_size),
            rings=[(field, build_distance_histogram(field)) for field in fields],
        )
        for bits, cell, fields in zip(groups, cells, subfields)
    ]


def _count_bit_pairs(codes: np.ndarray) -> np.ndarray:
    bits = (codes[:, None] >> np.arange(64) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64).ravel()


def _compute_histograms(
    codes: DataFrame, fields: list[BitField]
) -> dict[BitField, np.ndarray]:
    sizes = [1 << len(field.bits) for field in fields]

    def count_values(batch: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.bincount(f.of(batch), minlength=n) for f, n in zip(fields, sizes)]
        )

    return dict(
        zip(
            fields,
            np.split(
                _sum_over_batches(codes, count_values, sum(sizes)), np.cumsum(sizes)
            ),
        )
    )


def _sum_over_batches(
    codes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of codes and return the element-wise sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count_fn(batch["code"].to_numpy())
        yield pa.record_batch({"at": np.flatnonzero(total), "n": total[total != 0]})

    partial_sums = codes.mapInArrow(sum_partition, "at long, n long")
    sums = partial_sums.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(size, np.int64)
    result[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return result


def group_bits(cooccurrence: np.ndarray, num_partitions: int) -> list[tuple[int, ...]]:
    """Split the bits into groups of near-equal size, keeping correlated bits together.

    ``cooccurrence`` is the fraction of codes with each pair of bits set. Concentrating the skew in
    a few partitions keeps the others selective, so threshold allocation can avoid the skewed ones.
    """
    mean = np.diag(cooccurrence)
    std = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(mean, mean)) / np.outer(std, std)
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(len(mean))), []
    for remaining in range(num_partitions, 0, -1):
        group = []
        for _ in range(math.ceil(len(unassigned) / remaining)):
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        # Put the least correlated bits first, since they distribute codes most evenly over cells.
        groups.append(tuple(reversed(group)))
    return groups


def allocate_thresholds(costs: list[np.ndarray], max_distance: int) -> list[np.ndarray]:
    """Find the per-partition thresholds that minimise each code's cost, by dynamic programming.

    Column t + 1 of a partition's costs corresponds to threshold t. With that offset, the
    allocations across partitions must sum to ``max_distance + 1`` units.
    """
    units = range(max_distance + 2)
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [cost[:, : total + 1] + min_costs[:, total::-1] for total in units]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining, allocations = np.full(len(min_costs), max_distance + 1), []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(len(remaining)), remaining])
        remaining = remaining - allocations[-1]
    return [allocation - 1 for allocation in (remaining, *reversed(allocations))]


def _encode_address(
    partition_id: int, cells: np.ndarray, blocks: np.ndarray
) -> np.ndarray:
    return (blocks << _MAX_CELL_BITS | cells) << 4 | partition_id


def _decode_partition(address: int) -> int:
    return address & 15


def _iter_index_and_probe_batches(
    codes: np.ndarray, thresholds: np.ndarray, partition: Partition, partition_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield one index row per code, plus one probe row for each block it must search."""

    def build_batch(
        batch_codes: np.ndarray, cells: np.ndarray, blocks: np.ndarray, budgets
    ) -> pa.RecordBatch:
        budgets = np.full(len(batch_codes), budgets, np.int8)
        address = _encode_address(partition_id, cells, blocks)
        return pa.record_batch(
            {"address": address, "budget": budgets, "code": batch_codes}
        )

    index_cells = partition.cell.of(codes)
    hashes = (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 33).view(
        np.int64
    )
    yield build_batch(
        codes, index_cells, hashes * partition.blocks[index_cells] >> 31, _INDEXED
    )
    for distance in range(thresholds.max(initial=-1) + 1):
        query_idx = np.flatnonzero(thresholds >= distance)
        for mask in partition.cell.flips(distance):
            cells = index_cells[query_idx] ^ mask
            sizes = partition.blocks[cells]
            for chunk in bounded_slices(sizes, _RUN):
                range_idx, blocks = expand_ranges(
                    np.zeros_like(sizes[chunk]), sizes[chunk]
                )
                idx = query_idx[chunk][range_idx]
                yield build_batch(
                    codes[idx],
                    cells[chunk][range_idx],
                    blocks,
                    thresholds[idx] - distance,
                )


def _iter_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (address, budget, codes) for each run of rows with the same address and budget."""
    for batch in batches:
        addresses, budgets, codes = (column.to_numpy() for column in batch.columns)
        starts = np.flatnonzero(
            np.diff(addresses, prepend=-1) | np.diff(budgets, prepend=0)
        )
        for start, run_codes in zip(starts, np.split(codes, starts[1:])):
            yield int(addresses[start]), int(budgets[start]), run_codes


class _IndexBlock:
    """An index over one block of a cell, sorted by key, that query codes are streamed against.

    Each query code gets an edge to one of its matches. Its other matches are merged with that one
    in a union-find forest over the block, which is emitted as edges at the end.
    """

    def __init__(self, address: int, key: BitField, max_distance: int):
        self.address = address
        self._key, self._max_distance = key, max_distance
        self._codes = self._keys = self._roots = np.empty(0, np.int64)

    def add(self, codes: np.ndarray) -> None:
        codes = np.append(self._codes, codes)
        keys = self._key.of(codes)
        order = np.argsort(keys, kind="stable")
        self._codes, self._keys, self._roots = (
            codes[order],
            keys[order],
            np.arange(len(codes)),
        )

    def search(self, codes: np.ndarray, budget: int) -> Iterator[pa.RecordBatch]:
        masks = np.concatenate(
            [self._key.flips(distance) for distance in range(budget + 1)]
        )
        for chunk in bounded_slices(np.full(len(codes), len(masks)), _RUN):
            queries = codes[chunk]
            anchors = np.full(len(queries), -1)
            for query_idx, match_idx in self._matches(queries, masks):
                unanchored = anchors[query_idx] < 0
                anchors[query_idx[unanchored]] = match_idx[unanchored]
                self._unite(anchors[query_idx], match_idx)
            found = anchors >= 0
            yield pa.record_batch(
                {"node": queries[found], "other": self._codes[anchors[found]]}
            )

    def inner_links(self) -> pa.RecordBatch:
        non_root = self._roots != np.arange(len(self._roots))
        roots = self._codes[self._roots[non_root]]
        return pa.record_batch({"node": self._codes[non_root], "other": roots})

    def _matches(
        self, codes: np.ndarray, masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield verified (query, block) index pairs in which the query code is the larger."""
        probes = (self._key.of(codes)[:, None] ^ masks).ravel()
        starts = np.searchsorted(self._keys, probes)
        hits = np.flatnonzero(self._keys.take(starts, mode="clip") == probes)
        starts = starts[hits]
        stops = np.searchsorted(self._keys, probes[hits], "right")
        for chunk in bounded_slices(stops - starts, _RUN):
            range_idx, candidates = expand_ranges(starts[chunk], stops[chunk])
            query_idx = (hits[chunk] // len(masks))[range_idx]
            left = codes[query_idx]
            right = self._codes[candidates]
            distances = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (distances <= self._max_distance) & (left > right)
            yield query_idx[is_match], candidates[is_match]

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        roots = self._roots
        while len(left):
            left, right = roots[left], roots[right]
            disjoint = left != right
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != (parents := roots[roots])).any():
                roots[:] = parents
