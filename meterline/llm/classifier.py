"""A k-nearest-neighbours classifier for document quality.

Each text is represented as a vector of hashed terms: words, word shapes and word repetitions.
Latent semantic analysis (a truncated SVD of the labelled TF-IDF vectors) reduces that vector to a
dense embedding. The labelled embeddings are broadcast, and each document's exact cosine similarity
to all of them is computed, one block of documents at a time.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import BatchTextUDF, broadcast, sizes_to_offsets
from meterline.llm.words import WordSpans, split_bytes, get_utf8_buffers

# Default score for a text that is not similar to any labelled example.
NEUTRAL_SCORE = 0.5
# Votes are weighted by cosine to this power, so one close example counts as several distant ones.
VOTE_POWER = 4

_WORD_TERMS = 512
_SHAPE_TERMS = 509
_ECHO_TERMS = 3
_TERMS = _WORD_TERMS + _SHAPE_TERMS + _ECHO_TERMS
# Number of similarity matrix entries computed per block.
_BLOCK_CELLS = 1 << 20


@dataclass(frozen=True)
class NeighbourModel:
    """The latent-space projection and the unit-length embeddings of the labelled examples."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.LargeStringArray) -> np.ndarray:
        return _normalise_rows(compute_term_weights(texts) @ self.projection)

    def score(self, texts: pa.LargeStringArray) -> np.ndarray:
        scores = np.full(len(texts), NEUTRAL_SCORE)
        if len(self.examples):
            vectors = self.embed(texts)
            block_size = max(1, _BLOCK_CELLS // len(self.examples))
            for start in range(0, len(texts), block_size):
                scores[start : start + block_size] = self._vote(
                    vectors[start : start + block_size]
                )
        # Round because the last digits of a matrix product depend on the block shape.
        return scores.round(9)

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.examples.T
        kth = max(len(self.examples) - self.neighbours, 0)
        threshold = np.partition(similarities, kth, axis=1)[:, [kth]]
        flat_idx = np.flatnonzero(similarities > np.maximum(threshold - 1e-12, 1e-9))
        row_idx, neighbour_idx = np.divmod(flat_idx, len(self.examples))
        weights = similarities.flat[flat_idx] ** VOTE_POWER
        total = np.bincount(row_idx, weights, len(vectors))
        positive = np.bincount(
            row_idx, weights * self.labels[neighbour_idx], len(vectors)
        )
        return np.divide(
            positive, total, out=np.full(len(vectors), NEUTRAL_SCORE), where=total > 0
        )


def fit_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 9,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> NeighbourModel:
    """Fit the latent space on the documents labelled 0 or 1 in ``labels``.

    At most ``max_examples`` documents are sampled by id hash, which bounds the data collected and
    broadcast. Null ids, null labels and texts with no words are ignored. Multiple labels for the
    same id are averaged, and duplicate rows count once.
    """
    doc_id = F.col(id_col).alias("id")
    labelled = (
        labels.groupBy(doc_id)
        .agg(F.avg(label_col).cast("double").alias("label"))
        .dropna()
    )
    texts = docs.select(doc_id, F.col(text_col).alias("text"))
    matched = labelled.join(texts, "id", "left_semi")
    sampled = matched.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    terms_udf = BatchTextUDF(
        lambda batch: [[row.tobytes() for row in compute_term_weights(batch)]],
        terms=pa.binary(),
    )
    df = (
        terms_udf.add_to(texts.join(F.broadcast(sampled), "id"), "text")
        .drop("text")
        .distinct()
    )
    sample = df.orderBy("id", "terms").limit(max_examples).collect()

    terms = np.frombuffer(b"".join(row.terms for row in sample), np.float32).reshape(
        -1, _TERMS
    )
    has_words = terms.any(axis=1)
    terms = terms[has_words]
    targets = np.array([row.label for row in sample])[has_words]
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    tfidf = _normalise_rows(terms * idf)
    # The right singular vectors are the eigenvectors of this small Gram matrix.
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
    return NeighbourModel(
        projection, _normalise_rows(terms @ projection), targets, neighbours
    )


def score_quality(
    docs: DataFrame, model: NeighbourModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column: the similarity-weighted mean label of the nearest neighbours.

    The score depends only on the full text. All examples tied with the k-th neighbour are included.
    A text scores 0.5 if it is null, has no words, or has no positive cosine similarity (e.g. when
    the model has no examples). No shuffle is needed: duplicate rows are preserved, other columns
    may contain nulls, and an existing ``score`` is replaced.
    """
    model_bc = broadcast(docs.sparkSession, model)
    score_udf = BatchTextUDF(
        lambda texts: [model_bc.value.score(texts)], score=pa.float64()
    )
    return score_udf.add_to(docs, text_col)


def compute_term_weights(texts: pa.LargeStringArray) -> np.ndarray:
    """Return the square roots of the term counts, one row per text."""
    words = WordSpans.of(texts)
    codes, vocab = words.coded()
    shapes = _to_word_shapes(vocab).dictionary_encode()
    shape_terms = _hash_to_buckets(shapes.dictionary, _SHAPE_TERMS)[
        shapes.indices.to_numpy()
    ]
    row_offsets = words.owners() * _TERMS
    flat_idx = [
        row_offsets + _hash_to_buckets(vocab, _WORD_TERMS)[codes],
        row_offsets + _WORD_TERMS + shape_terms[codes],
    ]
    for lag in range(1, _ECHO_TERMS + 1):
        is_repeat = (codes[lag:] == codes[:-lag]) & (
            row_offsets[lag:] == row_offsets[:-lag]
        )
        flat_idx.append(row_offsets[lag:][is_repeat] + _TERMS - lag)
    counts = np.bincount(np.concatenate(flat_idx), minlength=len(texts) * _TERMS)
    return np.sqrt(counts, dtype=np.float32).reshape(len(texts), _TERMS)


def _to_word_shapes(words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    """Collapse runs of capitals, other letters, digits and punctuation: "Web2!!" becomes "Xx0!"."""
    char_classes = np.arange(256, dtype=np.uint8)
    char_classes[ord("A") : ord("Z") + 1] = ord("X")
    char_classes[ord("a") : ord("z") + 1] = char_classes[0x80:] = ord("x")
    char_classes[ord("0") : ord("9") + 1] = ord("0")
    data, offsets = get_utf8_buffers(words)
    data = char_classes[data]
    is_run_start = np.ones(len(data), bool)
    is_run_start[1:] = data[1:] != data[:-1]
    is_run_start[offsets[:-1]] = True
    return split_bytes(data[is_run_start], sizes_to_offsets(is_run_start)[offsets])


def _hash_to_buckets(terms: pa.LargeBinaryArray, num_buckets: int) -> np.ndarray:
    hashes = map(zlib.crc32, terms.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.int64, len(terms)) % num_buckets


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 1e-9, norms, np.inf)
