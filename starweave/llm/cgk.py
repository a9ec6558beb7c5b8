"""Locality-sensitive hashing (LSH) of sequences under edit distance.

The embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence: each
step emits the current symbol, and a random bit that depends on the step and symbol decides whether
to advance. Two walks misaligned by an insertion soon realign and then stay aligned, so a small
edit distance becomes a small Hamming distance. Sampling a few positions of the output gives a
locality-sensitive hash for that distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Symbol emitted past the end of a sequence. All real symbols are larger.
PADDING = 0

_TRIALS = 1000
_REPETITIONS_PER_BATCH = 16
_MAX_REPETITIONS = 4096


@dataclass(frozen=True)
class CgkEmbedding:
    """Independent repetitions of CGK embedding and sampling, with one row per step of the walk.

    Attributes:
        coins: random multipliers; the walk advances if ``symbol * coin`` has its top bit set.
        weights: hash weights of the emitted symbols; zero for steps that are not sampled.
    """

    coins: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls, size: int, samples: int, repetitions: int, rng: np.random.Generator
    ) -> CgkEmbedding:
        """Generate walks over ``size`` symbols, sampled once in each of ``samples`` equal segments."""
        shape = (2 * size, repetitions)
        weights = np.zeros(shape, np.uint64)
        for segment in np.array_split(np.arange(2 * size), min(samples, 2 * size)):
            sampled = rng.choice(segment, repetitions), np.arange(repetitions)
            weights[sampled] = (
                rng.integers(1 << 64, size=repetitions, dtype=np.uint64) | 1
            )
        return cls(rng.integers(1 << 32, size=shape, dtype=np.uint32) | 1, weights)

    @classmethod
    def for_recall(
        cls,
        size: int,
        length: int,
        max_edits: int,
        samples: int,
        recall: float,
        seed: int,
    ) -> CgkEmbedding:
        """Build an embedding with enough repetitions to reach ``recall`` on the hardest matches.

        The theoretical bound is too loose to derive the repetition count, so it is calibrated on
        random sequences of ``length`` symbols and copies with ``max_edits`` edits applied.
        """
        rng = np.random.default_rng([seed, size])
        originals = rng.integers(
            1, 1 << 16, (_TRIALS, length + max_edits), dtype=np.uint32
        )
        missed = np.stack(
            [originals, _apply_random_edits(originals, length, max_edits, rng)]
        )[:, :, :size]
        embeddings = []
        while not embeddings or missed.shape[1] > (1 - recall) * _TRIALS:
            if len(embeddings) * _REPETITIONS_PER_BATCH >= _MAX_REPETITIONS:
                raise ValueError(
                    "this recall is out of reach: allow fewer edits or samples"
                )
            embeddings.append(
                embedding := cls.draw(size, samples, _REPETITIONS_PER_BATCH, rng)
            )
            missed = missed[
                :, (embedding.keys(missed[0]) != embedding.keys(missed[1])).all(axis=0)
            ]
        return cls(
            np.hstack([x.coins for x in embeddings]),
            np.hstack([x.weights for x in embeddings]),
        )

    @property
    def repetitions(self) -> int:
        """The number of hash keys per sequence."""
        return self.coins.shape[1]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash each row of ``windows``, returning an array of shape ``(repetitions, len(windows))``."""
        padded = np.pad(
            windows.astype(np.uint32), ((0, 0), (0, 1)), constant_values=PADDING
        )
        positions = np.tile(
            np.arange(len(padded)) * padded.shape[1], (self.repetitions, 1)
        )
        keys = np.zeros(positions.shape, np.uint64)
        for coins, weights in zip(self.coins, self.weights):
            symbols = padded.take(positions)
            sampled = np.flatnonzero(weights)
            keys[sampled] += symbols[sampled] * weights[sampled, None]
            positions += (symbols * coins[:, None]) >> 31
        return keys


def substring_edit_distance(pattern: np.ndarray, text: np.ndarray) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    offsets = np.arange(len(text) + 1)
    costs = np.zeros_like(offsets)
    for symbol in pattern:
        costs[1:] = np.minimum(costs[1:] + 1, costs[:-1] + (text != symbol))
        costs[0] += 1
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return int(costs.min())


def _apply_random_edits(
    rows: np.ndarray, length: int, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``n_edits`` insertions, substitutions or deletions to each row's first ``length`` symbols."""
    columns = np.arange(rows.shape[1])
    for _ in range(n_edits):
        position = rng.integers(length, size=(len(rows), 1))
        shift = rng.integers(-1, 2, size=(len(rows), 1))
        source_indices = np.clip(
            columns + shift * (columns >= position), 0, columns[-1]
        )
        new_symbols = rng.integers(1, 1 << 16, (len(rows), 1), dtype=np.uint32)
        is_new = (columns == position) & (shift <= 0)
        rows = np.where(
            is_new, new_symbols, np.take_along_axis(rows, source_indices, axis=1)
        )
    return rows
