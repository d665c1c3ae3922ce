"""Language identification using unigram models marginalised over all segmentations.

Each language has its own distribution over the pieces of a fixed, public vocabulary. A text's
likelihood under a language is the sum over all segmentations into those pieces, computed with the
forward algorithm. Pieces never cross word boundaries, so the likelihood factorises over words and
each distinct word is scored once. Only letters are scored, after lowercasing, and long runs are
split into words of at most 256 letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterline.llm.batches import (
    BatchTextUDF,
    WordCache,
    bounded_slices,
    broadcast,
    columns_except,
)
from meterline.llm.lattice import Lattice, Vocabulary
from meterline.llm.token_counts import get_text_pieces
from meterline.llm.words import WordSpans, build_byte_mask, segment_sums
from meterline.storage import Workspace

UNDETERMINED = "und"
# Limits model size, since the model has one parameter per language and piece.
MAX_LANGUAGES = 500

_LETTER_CANDIDATE_BYTES = build_byte_mask(rb"[a-z\x80-\xFF]")
_MAX_RUN_LETTERS = 256
_LETTERS = rf"\p{{L}}[\p{{L}}\p{{M}}]{{0,{_MAX_RUN_LETTERS - 1}}}"
_LETTER_RUN = regex.compile(_LETTERS)
# Fraction of each language's probability mass distributed uniformly over all pieces.
_SMOOTHING = 1e-3
# Approximate number of input bytes per lattice.
_LATTICE_BYTES = 1 << 16


@dataclass
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    ``log_probs`` has one row per piece and one column per entry in the sorted ``languages``. An
    extra final column holds a uniform distribution that represents unknown languages.
    """

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    _memo: WordCache = field(default_factory=WordCache, repr=False)

    def predict(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its posterior probability for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.languages:
            return labels, scores
        words = WordSpans.of(pc.ascii_lower(texts), _LETTER_CANDIDATE_BYTES)
        codes, distinct_words = words.coded()
        packed_scores = b"".join(self._memo.look_up(distinct_words, self._score_words))
        word_scores = np.frombuffer(packed_scores).reshape(
            len(distinct_words), len(self.log_priors)
        )

        text_indices = words.owners()
        log_likelihoods = [
            np.bincount(text_indices, column[codes], len(texts))
            for column in word_scores.T
        ]
        has_letter = (
            segment_sums((word_scores[:, 0] < 0)[codes], words.first_of_text) > 0
        )
        log_joint = np.stack(log_likelihoods, axis=1)[has_letter] + self.log_priors
        labels[has_letter] = np.array(self.languages, object)[
            log_joint[:, :-1].argmax(axis=1)
        ]
        odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        scores[has_letter] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        return labels, scores.round(9)

    def _score_words(self, words: list[str]) -> list[bytes]:
        """Return each word's per-language log likelihoods as bytes (zeros if it has no letters)."""
        runs_per_word = [_spellings(word) for word in words]
        runs = list(chain.from_iterable(runs_per_word))
        word_indices = np.repeat(np.arange(len(words)), list(map(len, runs_per_word)))
        scores = np.zeros((len(words), len(self.log_priors)))
        for chunk, lattice in _iter_lattices(runs, self.vocabulary):
            np.add.at(
                scores, word_indices[chunk], lattice.log_likelihoods(self.log_probs)
            )
        return scores.view(f"V{scores.strides[0]}").ravel().tolist()


def _spellings(word: str) -> list[bytes]:
    """Split a word into lowercase letter runs, each prefixed with a space to mark a word start."""
    if word.isascii() and len(word) <= _MAX_RUN_LETTERS:
        return [f" {word}".encode()]
    return [f" {run.lower()}".encode() for run in _LETTER_RUN.findall(word)]


def _iter_lattices(
    runs: list[bytes], vocabulary: Vocabulary
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in bounded_slices(np.fromiter(map(len, runs), np.int64), _LATTICE_BYTES):
        yield chunk, Lattice(runs[chunk], vocabulary)


def fit_language_model(
    labelled_df: DataFrame,
    vocabulary_path: str,
    documents_per_language: int = 2000,
    iterations: int = 3,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit per-language piece probabilities using expectation maximisation (EM).

    ``vocabulary_path`` points to a SentencePiece model; only its piece strings are used. Languages
    with more than ``documents_per_language`` rows are downsampled to roughly that many using a hash
    of the full row. Priors are computed before sampling. Rows with a null text or language are
    ignored; if no rows remain, the model has no languages.
    """
    vocabulary = Vocabulary(
        get_text_pieces(SentencePieceProcessor(model_file=vocabulary_path))
    )
    train_df = labelled_df.select(
        F.col(lang_col).cast("string").alias("lang"),
        F.col(text_col).alias("text"),
        F.xxhash64(
            *(column.cast("string") for column in columns_except(labelled_df))
        ).alias("draw"),
    ).dropna()
    doc_counts = dict(
        train_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} different values")
    languages = sorted(doc_counts)
    log_priors = np.log([*map(doc_counts.get, languages), 1]) - np.log(
        sum(doc_counts.values()) + 1
    )
    uniform = np.full((len(vocabulary.pieces), 1), -np.log(len(vocabulary.pieces)))
    log_probs = uniform.repeat(len(languages), axis=1)

    if languages:
        language_idx = F.array_position(F.lit(languages), F.col("lang")) - 1
        doc_count = F.lit([doc_counts[language] for language in languages])[
            language_idx
        ]
        runs = F.regexp_extract_all(F.make_valid_utf8("text"), F.lit(_LETTERS), 0)
        sample_df = train_df.filter(F.pmod("draw", doc_count) < documents_per_language)
        words_df = sample_df.select(
            language_idx.alias("language"), F.explode(runs).alias("word")
        )
        word_counts_df = Workspace(train_df.sparkSession).keep(
            words_df.groupBy("language", "word").count()
        )
        for _ in range(iterations):
            log_probs = _run_em_step(log_probs, vocabulary, word_counts_df)
    return LanguageModel(
        vocabulary, languages, log_priors, np.hstack([log_probs, uniform])
    )


def _run_em_step(
    log_probs: np.ndarray, vocabulary: Vocabulary, word_counts_df: DataFrame
) -> np.ndarray:
    """Run one EM iteration: compute expected piece counts on the executors, then normalise them."""
    spark = word_counts_df.sparkSession
    broadcast_model = broadcast(spark, (vocabulary, log_probs))

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocab, current_log_probs = broadcast_model.value
        piece_counts = np.zeros_like(current_log_probs)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language))
                words = [
                    f" {word.lower()}".encode()
                    for word in language_batch["word"].to_pylist()
                ]
                counts = language_batch["count"].to_numpy()
                for chunk, lattice in _iter_lattices(words, vocab):
                    piece_counts[:, language] += lattice.expected_counts(
                        current_log_probs[:, language], counts[chunk]
                    )
        nonzero_indices = np.flatnonzero(piece_counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": piece_counts.flat[nonzero_indices]}
        )

    partial_counts_df = word_counts_df.mapInArrow(
        compute_expected_counts, "cell long, uses double"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    broadcast_model.destroy()
    piece_counts = np.zeros_like(log_probs)
    piece_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    probs = piece_counts / np.maximum(piece_counts.sum(axis=0), 1)
    return np.log((1 - _SMOOTHING) * probs + _SMOOTHING / len(piece_counts))


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, using only each row's full text.

    Text unlike any trained language gets the closest match with a score near 0. Null text and text
    without letters get ``und`` and 0, as do all rows if the model has no languages. Ties are broken
    alphabetically. Duplicate rows are preserved, other columns may contain nulls, existing output
    columns are overwritten, and empty input returns an empty DataFrame. Does not shuffle.
    """
    return _build_predict_udf(docs, model).add_to(docs, text_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: list[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Keep documents classified as one of ``languages`` with a score of at least ``min_score``.

    Matching rows are returned unchanged. Defaults to all trained languages. Documents that
    ``identify_language`` labels ``und`` are always dropped.
    """
    allowed_languages = [
        name for name in languages or model.languages if name != UNDETERMINED
    ]
    prediction = _build_predict_udf(docs, model)(text_col)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _build_predict_udf(docs: DataFrame, model: LanguageModel) -> BatchTextUDF:
    broadcast_model = broadcast(docs.sparkSession, model)
    return BatchTextUDF(
        lambda texts: broadcast_model.value.predict(texts),
        lang_pred=pa.string(),
        score=pa.float64(),
    )
