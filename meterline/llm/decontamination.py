"""Detect and remove evaluation benchmark passages in training documents.

Texts are tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. The hashes of the benchmark's word n-grams are broadcast. Every document n-gram is
looked up by hash, and each candidate match is then verified word by word.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import (
    BatchTextUDF,
    broadcast,
    columns_except,
    expand_ranges,
    group_values_by_row,
)
from meterline.llm.words import SPAN_TYPE, WordSpans, build_byte_mask, segment_sums
from meterline.storage import Workspace

NGRAM_WORDS = 10
# Target amount of benchmark text per broadcast. Its index is about eight times as large.
BROADCAST_TEXT_BYTES = 16 << 20
CONTAMINATION_COLUMNS = ("n_words", "n_hit", "spans", "item_ids")

_WORD_BYTES = build_byte_mask(rb"[0-9a-z\x80-\xFF]")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ITEM_BYTES = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    text_col: str = "text",
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``ngram_size`` consecutive words of an item, or the whole item if it is shorter.
    The new columns, which replace any of the same name, are ``n_words``, ``n_hit`` (words covered
    by a matching n-gram), ``spans`` (contiguous runs of those words) and ``item_ids`` (the items
    with a matching n-gram, as sorted strings).

    A benchmark of up to ``broadcast_text_bytes`` needs one scan and no shuffle. A larger one is
    broadcast in shards of about that size, with one scan per shard; the result is the same.

    Texts are never truncated, and null or empty texts have no words. Duplicate documents each get
    a result, regardless of their other columns. Item ids are deduplicated; an item with a null id
    still matches but is not listed. An empty benchmark matches nothing.
    """
    scanned = _match_benchmark(
        docs, benchmark, ngram_size, text_col, broadcast_text_bytes
    )
    doc_cols = [
        name for name in docs.columns if name.lower() not in CONTAMINATION_COLUMNS
    ]
    return scanned.select(
        *(F.col("doc")[name].alias(name) for name in doc_cols), *CONTAMINATION_COLUMNS
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the documents in which ``find_contamination`` finds no matches, unchanged."""
    scanned = _match_benchmark(
        docs, benchmark, ngram_size, text_col, BROADCAST_TEXT_BYTES
    )
    return scanned.filter("n_hit = 0").select("doc.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return all documents with the ``find_contamination`` spans removed. Null texts stay null."""
    scanned = _match_benchmark(
        docs, benchmark, ngram_size, text_col, BROADCAST_TEXT_BYTES
    )
    text = F.col("doc")[text_col]
    clean_segments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.length(text)),
        lambda start, end: F.substring(text, start + 1, end - start),
    )
    cleaned = F.when(F.col("n_hit") > 0, F.array_join(clean_segments, "")).otherwise(
        text
    )
    columns = {name: F.col("doc")[name] for name in docs.columns} | {text_col: cleaned}
    return scanned.select(*(column.alias(name) for name, column in columns.items()))


def _match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int,
    text_col: str,
    shard_bytes: int,
) -> DataFrame:
    """Return each input row as a ``doc`` struct, along with its ``CONTAMINATION_COLUMNS``."""
    if ngram_size < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    df = docs.select(
        F.struct(*columns_except(docs)).alias("doc"), F.col(text_col).alias("text")
    )
    *prior_shards, last_shard = _parts(benchmark, shard_bytes)
    last_scan_udf = _build_scan_udf(
        broadcast(spark, NgramIndex(last_shard.toArrow(), ngram_size))
    )
    if not prior_shards:
        return last_scan_udf.add_to(df, "text")

    workspace = Workspace(spark)
    df = df.withColumn("digest", F.sha2("text", 256))
    shard_matches = []
    for shard in prior_shards:
        index_bc = broadcast(spark, NgramIndex(shard.toArrow(), ngram_size))
        scanned = _build_scan_udf(index_bc).add_to(df, "text").filter("n_hit > 0")
        shard_matches.append(
            workspace.keep(scanned.select("digest", "spans", "item_ids").distinct())
        )
        index_bc.destroy()
    by_digest = reduce(DataFrame.union, shard_matches).groupBy("digest")
    prior_matches = by_digest.agg(
        F.flatten(F.collect_list("spans")).alias("earlier_spans"),
        F.flatten(F.collect_list("item_ids")).alias("earlier_ids"),
    )
    df = df.join(workspace.keep(prior_matches), "digest", "left")
    scanned = last_scan_udf.add_to(df, "text", "earlier_spans")
    all_ids = F.array_union("item_ids", F.coalesce("earlier_ids", F.array()))
    return scanned.withColumn("item_ids", F.sort_array(all_ids))


def _parts(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into shards of about ``shard_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    items = items.filter("text != ''").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    return [items.filter(shard_id == i) for i in range(num_shards)]


def _build_scan_udf(index_bc: Broadcast) -> BatchTextUDF:
    return BatchTextUDF(
        lambda *columns: index_bc.value.scan(*columns),
        n_words=pa.int64(),
        n_hit=pa.int64(),
        spans=pa.list_(SPAN_TYPE),
        item_ids=pa.list_(pa.string()),
    )


class NgramIndex:
    """N-gram index over benchmark items. Word ids start at 1; 0 means out of vocabulary."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = _normalised_words(
            items["text"].cast(pa.large_string()).combine_chunks()
        )
        codes, vocab = words.coded()
        self._numbers = {
            word: word_id for word_id, word in enumerate(vocab.to_pylist(), 1)
        }

        ids = items["item_id"].cast(pa.string()).combine_chunks()
        self._item_ids = ids.drop_null().unique().sort()
        text_idx = words.owners()
        item_idx = pc.index_in(ids, self._item_ids).fill_null(-1).to_numpy()[text_idx]
        widths = np.minimum(words.per_text(), ngram_size)[text_idx]
        in_bounds = np.arange(len(codes)) + widths <= words.first_of_text[text_idx + 1]
        word_ids = codes.astype(np.uint32) + 1
        self._sets = [
            _NgramSet(
                word_ids,
                np.flatnonzero(in_bounds & (widths == width)),
                int(width),
                item_idx,
            )
            for width in np.unique(widths)
        ]

    def scan(
        self, texts: pa.LargeStringArray, prior_spans: pa.ListArray | None = None
    ) -> tuple:
        """Return the ``CONTAMINATION_COLUMNS`` for each text, merging in any ``prior_spans``."""
        words = _normalised_words(texts)
        codes, vocab = words.coded()
        vocab_words = vocab.to_numpy(zero_copy_only=False)
        word_ids = np.array(
            [self._numbers.get(word, 0) for word in vocab_words], np.uint32
        )[codes]
        text_idx = words.owners()
        text_ends = words.first_of_text[text_idx + 1]

        empty = np.empty(0, np.int64)
        starts = [empty]
        ends = [empty]
        text_item_pairs = [empty]
        for ngram_set in self._sets:
            positions, ngram_idx = ngram_set.occurrences(word_ids, text_ends)
            starts.append(positions)
            ends.append(positions + ngram_set.width)
            text_item_pairs.append(ngram_set.mentions(text_idx[positions], ngram_idx))
        if prior_spans is not None:
            span_counts = pc.list_value_length(prior_spans).fill_null(0).to_numpy()
            text_offsets = np.repeat(words.first_of_text[:-1], span_counts)
            starts.append(
                text_offsets + prior_spans.flatten().field("first_word").to_numpy()
            )
            ends.append(
                text_offsets + prior_spans.flatten().field("end_word").to_numpy()
            )

        is_hit, spans = words.union(np.concatenate(starts), np.concatenate(ends))
        hit_text_idx, item_idx = _unpack_pairs(
            np.unique(np.concatenate(text_item_pairs))
        )
        item_ids = group_values_by_row(
            hit_text_idx, self._item_ids.take(item_idx), len(texts)
        )
        return (
            words.per_text(),
            segment_sums(is_hit, words.first_of_text),
            spans,
            item_ids,
        )


class _NgramSet:
    """Hash set of fixed-width n-grams that also stores each n-gram's word ids and source items."""

    def __init__(
        self, numbers: np.ndarray, starts: np.ndarray, width: int, item_idx: np.ndarray
    ):
        self.width = width
        self._numbers = numbers
        hashes = window_hashes(numbers, width)[starts]
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        is_new = np.append(True, ~self._equal(numbers, starts[1:], starts[:-1]))
        self._hashes = hashes[is_new]
        self._starts = starts[is_new]
        self._items = item_idx[starts]
        self._item_offsets = np.append(np.flatnonzero(is_new), len(starts))
        # Prefilter: a sparse table of hash prefixes rejects most n-grams without a binary search.
        prefix_bits = len(self._hashes).bit_length() + 3
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[self._hashes >> self._shift] = True

    def occurrences(
        self, numbers: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start position and n-gram index of every match."""
        hashes = window_hashes(numbers, self.width)
        positions = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        positions = positions[positions + self.width <= text_ends[positions]]
        candidate_idx, ngram_idx = expand_ranges(
            np.searchsorted(self._hashes, hashes[positions], "left"),
            np.searchsorted(self._hashes, hashes[positions], "right"),
        )
        is_match = self._equal(
            numbers, positions[candidate_idx], self._starts[ngram_idx]
        )
        return positions[candidate_idx][is_match], ngram_idx[is_match]

    def mentions(self, text_idx: np.ndarray, ngram_idx: np.ndarray) -> np.ndarray:
        """Return packed (text, item) index pairs for the n-grams matched in each text."""
        text_idx, ngram_idx = _unpack_pairs(np.unique(_pack_pair(text_idx, ngram_idx)))
        pair_idx, positions = expand_ranges(
            self._item_offsets[ngram_idx], self._item_offsets[ngram_idx + 1]
        )
        item_idx = self._items[positions]
        return _pack_pair(text_idx[pair_idx], item_idx)[item_idx >= 0]

    def _equal(
        self, numbers: np.ndarray, positions: np.ndarray, ngram_starts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(positions), bool)
        for offset in range(self.width):
            is_equal &= (
                numbers[positions + offset] == self._numbers[ngram_starts + offset]
            )
        return is_equal


def window_hashes(numbers: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of every sliding window of ``width`` numbers."""
    hashes = np.zeros(max(len(numbers) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += numbers[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _normalised_words(texts: pa.LargeStringArray) -> WordSpans:
    return WordSpans.of(pc.ascii_lower(texts), _WORD_BYTES)


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF
