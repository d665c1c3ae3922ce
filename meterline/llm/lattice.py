"""Subword segmentation lattices and the forward-backward algorithm."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np

from meterline.llm.batches import sizes_to_offsets


class Vocabulary:
    """Byte-level trie of subword pieces. Includes every single byte, so any word can be segmented."""

    def __init__(self, pieces: Sequence[str]):
        single_bytes = {bytes([byte]) for byte in range(256)}
        self.pieces = sorted(single_bytes.union(piece.encode() for piece in pieces))
        prefixes = sorted(
            {piece[:n] for piece in self.pieces for n in range(len(piece) + 1)}
        )
        node_ids = {prefix: idx for idx, prefix in enumerate(prefixes)}
        transitions = np.array(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._children = np.argsort(transitions) + 1
        self._steps = np.append(np.sort(transitions), np.iinfo(np.int64).max)
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def matches(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the starts, ends and ids of all pieces that match within a word, shortest first."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for length in count(1):
            transitions = nodes << 8 | data[starts + length - 1]
            indices = np.searchsorted(self._steps, transitions)
            has_transition = self._steps[indices] == transitions
            starts = starts[has_transition]
            nodes = self._children[indices[has_transition]]
            piece_ids = self._piece_at[nodes]
            is_terminal = piece_ids >= 0
            yield starts[is_terminal], starts[is_terminal] + length, piece_ids[
                is_terminal
            ]
            can_extend = starts + length < word_ends[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            if not len(starts):
                return


class Lattice:
    """Concatenated segmentation lattices for a batch of non-empty words.

    A position that no piece crosses is a boundary in every segmentation, so the sum over
    segmentations factorises over the spans between such boundaries. All spans are processed
    together, one byte per step. ``log_probs`` has one row per piece and one column per model.
    """

    def __init__(self, words: Sequence[bytes], vocabulary: Vocabulary):
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self._word_offsets = sizes_to_offsets(sizes)
        matches = vocabulary.matches(data, np.repeat(self._word_offsets[1:], sizes))
        self._starts, self._ends, self._pieces = map(np.concatenate, zip(*matches))

        self._positions = len(data) + 1
        start_counts = np.bincount(self._starts + 1, minlength=self._positions)
        crossing_counts = np.cumsum(
            start_counts - np.bincount(self._ends, minlength=self._positions)
        )
        self._joints = np.flatnonzero(crossing_counts == 0)
        self._stretch = (np.cumsum(crossing_counts == 0) - 1)[self._starts]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalised over all segmentations."""
        span_scores = self._forward(log_probs)[self._joints[1:]]
        return np.add.reduceat(
            span_scores, np.searchsorted(self._joints, self._word_offsets[:-1])
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under a single model, weighted by word frequency."""
        model = log_probs[:, None]
        span_starts = self._joints[self._stretch]
        span_ends = self._joints[self._stretch + 1]
        forward = self._forward(model)[:, 0]
        backward = self._sweep(model, self._ends, self._starts, span_ends)[:, 0]
        log_alpha = np.where(self._starts == span_starts, 0, forward[self._starts])
        log_beta = np.where(self._ends == span_ends, 0, backward[self._ends])
        posteriors = np.exp(
            log_alpha + log_probs[self._pieces] + log_beta - forward[span_ends]
        )
        word_indices = np.searchsorted(self._word_offsets, self._starts, "right") - 1
        return np.bincount(
            self._pieces, posteriors * word_counts[word_indices], len(log_probs)
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(
            log_probs, self._starts, self._ends, self._joints[self._stretch]
        )

    def _sweep(
        self,
        log_probs: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of all path scores to each position from its span's origin."""
        distances = np.abs(targets - origins)
        order = np.argsort(distances * self._positions + targets, kind="stable")
        # Paths start from an extra sentinel row at the end, which stays 0.
        sources = np.where(sources == origins, self._positions, sources)[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        group_offsets = np.flatnonzero(np.diff(targets, prepend=-1, append=-1))
        step_offsets = np.flatnonzero(
            np.diff(distances[order][group_offsets[:-1]], prepend=-1, append=-1)
        )

        log_sums = np.zeros((self._positions + 1, log_probs.shape[1]))
        for start, end in pairwise(step_offsets.tolist()):
            edges = slice(group_offsets[start], group_offsets[end])
            path_scores = log_sums.take(sources[edges], axis=0) + log_probs.take(
                piece_ids[edges], axis=0
            )
            group_starts = group_offsets[start:end]
            log_sums[targets[group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts - edges.start
            )
        return log_sums
