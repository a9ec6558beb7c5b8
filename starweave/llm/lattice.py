"""Subword segmentation lattices and the forward-backward algorithm over them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from starweave.llm.batches import sizes_to_bounds, flatten_text_bytes, concat_ranges

# Force a piece boundary after this many bytes without whitespace. This caps the number of NumPy
# steps per batch without dropping any bytes.
RUN_BYTES = 1024

_MAX_PIECE_BYTES = 63


class Vocabulary:
    """A trie of UTF-8 subword pieces, including every single byte. A space marks a word start."""

    def __init__(self, pieces: Iterable[str]):
        encoded = {piece.encode() for piece in pieces}
        encoded = {piece for piece in encoded if 0 < len(piece) <= _MAX_PIECE_BYTES}
        self.pieces = sorted(encoded | {bytes([byte]) for byte in range(256)})
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        self._levels, parents = [], {b"": 0}
        for size in range(1, max(map(len, self.pieces)) + 1):
            prefixes = sorted(
                {piece[:size] for piece in self.pieces if len(piece) >= size}
            )
            transitions = np.array(
                [parents[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes]
            )
            self._levels.append(
                (transitions, np.array([piece_to_id.get(p, -1) for p in prefixes]))
            )
            parents = {prefix: node for node, prefix in enumerate(prefixes)}

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> Vocabulary:
        """Load lowercased SentencePiece pieces, excluding byte, control and unknown tokens."""
        model = SentencePieceProcessor(model_file=model_file)
        return cls(
            model.id_to_piece(n).replace("▁", " ").lower()
            for n in range(len(model))
            if not (model.is_byte(n) or model.is_control(n) or model.is_unknown(n))
        )

    def matches(
        self, data: np.ndarray, max_sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield offsets, sizes and IDs of pieces in ``data``, up to ``max_sizes`` per offset."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        for size, (transitions, piece_ids) in enumerate(self._levels, 1):
            in_bounds = max_sizes[starts] >= size
            starts = starts[in_bounds]
            lookup_keys = nodes[in_bounds] << 8 | data[starts + size - 1]
            nodes = np.searchsorted(transitions[:-1], lookup_keys)
            exists = transitions[nodes] == lookup_keys
            starts, nodes = starts[exists], nodes[exists]
            is_piece = piece_ids[nodes] >= 0
            yield starts[is_piece], np.full(is_piece.sum(), size), piece_ids[
                nodes[is_piece]
            ]
            if not len(starts):
                return


class Lattice:
    """A segmentation graph for a batch of words: a node per byte boundary and an edge per piece.

    Attributes:
        pieces: the piece ID of each edge.
        words: the index of the word that each edge belongs to.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, bounds = flatten_text_bytes(pc.binary_join_element_wise("", words, " "))
        runs_per_word = -(-np.diff(bounds) // RUN_BYTES)
        run_bounds = np.append(
            concat_ranges(bounds[:-1], runs_per_word, RUN_BYTES), len(data)
        )
        runs = np.arange(len(run_bounds) - 1)
        byte_to_run = np.repeat(runs, np.diff(run_bounds))
        max_sizes = run_bounds[byte_to_run + 1] - np.arange(len(data))
        starts, sizes, piece_ids = map(
            np.concatenate, zip(*vocabulary.matches(data, max_sizes))
        )

        # Edges with the same offset and size share no nodes, so they form one vectorized step.
        step_keys = ((starts - run_bounds[byte_to_run[starts]]) << 6 | sizes).astype(
            np.uint16
        )
        order = np.argsort(step_keys, kind="stable")
        step_bounds = np.flatnonzero(np.diff(step_keys[order])) + 1
        self._steps = [
            slice(*span) for span in pairwise([0, *step_bounds.tolist(), len(order)])
        ]
        self._runs = byte_to_run[starts[order]]
        self._sources = starts[order] + self._runs
        self._targets = self._sources + sizes[order]
        self._entries = run_bounds[:-1] + runs
        self._exits = run_bounds[1:] + runs
        self._first_runs = sizes_to_bounds(runs_per_word)[:-1]
        self.pieces = piece_ids[order]
        self.words = np.repeat(np.arange(len(words)), runs_per_word)[self._runs]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word, marginalized over all its segmentations.

        ``weights`` holds log probabilities, with one row per edge and one column per model.
        """
        return np.add.reduceat(self._forward(weights)[self._exits], self._first_runs)

    def posteriors(self, weights: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each edge is part of its word's segmentation."""
        alpha = self._forward(weights)
        beta = self._sweep(
            weights, self._exits, self._targets, self._sources, self._steps[::-1]
        )
        log_joint = alpha[self._sources] + weights + beta[self._targets]
        return np.exp(log_joint - alpha[self._exits][self._runs])

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            weights, self._entries, self._sources, self._targets, self._steps
        )

    def _sweep(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: list[slice],
    ) -> np.ndarray:
        log_sums = np.full((self._exits[-1] + 1, *weights.shape[1:]), -np.inf)
        log_sums[start_nodes] = 0
        for step in steps:
            incoming = log_sums.take(sources[step], axis=0) + weights[step]
            log_sums[targets[step]] = np.logaddexp(
                log_sums.take(targets[step], axis=0), incoming
            )
        return log_sums
