"""Tokenization and word-shape feature extraction for tokens and their neighbours.

A token is a run of letters, a run of digits, or any other single non-whitespace character. Its
*kind* is its case pattern (``Xx``), ``d`` for digits, or the character itself. Its *shape* combines
its kind and length. A *word* is a whitespace-delimited sequence of tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starweave.llm.batches import sizes_to_bounds, find_run_indices, concat_ranges
from starweave.llm.crf import SequenceBatch

FEATURE_BITS = 18

_SPACE, _NEWLINE, _UPPER, _LOWER, _DIGIT, _SYMBOL = b" \nXxd*"
# Token lengths are capped at these values when computing shapes.
_MAX_LETTERS, _MAX_DIGITS = 5, 20


def _character_class(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isdigit():
        return _DIGIT
    if character.isspace():
        return _NEWLINE if character == "\n" else _SPACE
    return ord(character) if character.isascii() else _SYMBOL


_CLASSES = np.array(
    [_character_class(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


class Tokens(NamedTuple):
    """Each token's text index and offsets within that text, plus token features grouped by line."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    batch: SequenceBatch


def tokenize(texts: Sequence[str]) -> Tokens:
    """Tokenize ``texts``, treating each line as a separate sequence."""
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    classes = _CLASSES.take(code_points, mode="clip")
    is_letter = (classes == _UPPER) | (classes == _LOWER)
    is_digit = classes == _DIGIT
    is_non_space = (classes != _SPACE) & (classes != _NEWLINE)
    is_boundary = ~((is_letter[1:] & is_letter[:-1]) | (is_digit[1:] & is_digit[:-1]))
    starts = np.flatnonzero(is_boundary & is_non_space[1:]) + 1
    ends = np.flatnonzero(is_boundary & is_non_space[:-1]) + 1

    line_sizes = np.diff(np.searchsorted(starts, np.flatnonzero(classes == _NEWLINE)))
    line_sizes = line_sizes[line_sizes > 0]
    sizes = (ends - starts).astype(np.uint32)
    is_word_start = ~is_non_space[starts - 1]
    kinds = _hash(classes[starts], classes[ends - 1], is_word_start)
    shapes = _hash(
        kinds, np.minimum(sizes, np.where(is_digit[starts], _MAX_DIGITS, _MAX_LETTERS))
    )
    # Identify cue words such as titles by length and first and last two letters, ignoring case.
    letter_positions = (
        starts,
        np.minimum(starts + 1, ends - 1),
        np.maximum(ends - 2, starts),
        ends - 1,
    )
    cues = np.where(
        is_letter[starts],
        _hash(sizes, *(code_points[pos] | 32 for pos in letter_positions)),
        kinds,
    )

    text_bounds = sizes_to_bounds([len(text) + 1 for text in texts]) + 1
    rows = find_run_indices(starts, text_bounds)
    features = _extract_features(
        kinds, shapes, cues, _word_shapes(shapes, is_word_start), line_sizes
    )
    offsets = text_bounds[rows]
    return Tokens(
        rows, starts - offsets, ends - offsets, SequenceBatch(features, line_sizes)
    )


def _word_shapes(shapes: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
    """For each token, hash all the shapes in its word together with its position in the word."""
    word_starts = np.flatnonzero(is_word_start)
    sizes = np.diff(word_starts, append=len(shapes))
    positions = concat_ranges(np.zeros_like(sizes), sizes)
    word_hashes = np.add.reduceat(
        _hash(shapes, positions), word_starts, dtype=np.uint32
    )
    return _hash(np.repeat(word_hashes, sizes), positions)


def _extract_features(
    kinds: np.ndarray,
    shapes: np.ndarray,
    cues: np.ndarray,
    word_shapes: np.ndarray,
    line_sizes: np.ndarray,
) -> np.ndarray:
    """Return one row of hashed features per template. Context is zero-padded at line boundaries."""
    padding = 3
    positions = concat_ranges(
        sizes_to_bounds(line_sizes + padding)[:-1] + padding, line_sizes
    )

    def get_context(values: np.ndarray, radius: int) -> dict[int, np.ndarray]:
        padded = np.zeros(len(values) + padding * (len(line_sizes) + 1), np.uint32)
        padded[positions] = values
        return {n: padded.take(positions + n) for n in range(-radius, radius + 1)}

    kind_at = get_context(kinds, padding)
    shape_at = get_context(shapes, 2)
    cue_at = get_context(cues, 2)
    templates = [
        (word_shapes,),
        *((shape_at[n],) for n in (-1, 0, 1)),
        *((cue_at[n], kinds) for n in (-2, -1, 0, 1, 2)),
        (shape_at[-2], shape_at[-1], shapes),
        (shapes, shape_at[1], shape_at[2]),
        (kind_at[-1], kinds, kind_at[1]),
        (kind_at[-3], kind_at[-2], kind_at[-1], kinds),
        (kinds, kind_at[1], kind_at[2], kind_at[3]),
    ]
    return np.stack(
        [_hash(*x, seed=i) >> (32 - FEATURE_BITS) for i, x in enumerate(templates)]
    )


def _hash(*columns: np.ndarray, seed: int = 0) -> np.ndarray:
    hashes = np.full(len(columns[0]), 0x01000193 * (seed + 1), np.uint32)
    for column in columns:
        hashes ^= column.astype(np.uint32, copy=False)
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
    return hashes
