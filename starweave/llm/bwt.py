"""Column-wise construction of a multi-string Burrows-Wheeler transform (BWT) and LCP array.

Each iteration prepends one symbol to every string's longest processed suffix and inserts the new
suffix at its rank (Bauer, Cox, Rosone and Sciortino, 2012). Ranks come from the BWT, and longest
common prefix (LCP) values are derived from the previous ones, so suffixes are never compared directly.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, fields

import numpy as np

from starweave.llm.batches import doubling_steps


@dataclass
class BwtBuilder:
    """A partial BWT with one row per processed suffix, in sorted order with empty suffixes first.

    Attributes:
        lengths: full string lengths, in descending order.
        unread: unprocessed columns, from last to first.
        symbols: the symbol preceding each suffix; not yet known for the rows in ``fronts``.
        common: the LCP length of each suffix and the suffix in the previous row.
        fronts: the row of the longest suffix of each started string.
    """

    lengths: np.ndarray
    unread: np.ndarray
    symbols: np.ndarray
    common: np.ndarray
    fronts: np.ndarray

    @classmethod
    def begin(cls, strings: np.ndarray, lengths: np.ndarray) -> BwtBuilder:
        """Create the initial state. ``strings`` has one row per string; padding is ignored."""
        columns = np.arange(strings.shape[1])[::-1]
        unread = strings.T[::-1][columns[:, None] < lengths]
        lcp = np.zeros(0, np.min_scalar_type(lengths[0]))
        return cls(lengths, unread, unread[:0], lcp, np.zeros(0, np.int64))

    @classmethod
    def from_bytes(cls, state: bytes) -> BwtBuilder:
        """Deserialize a builder from the output of :meth:`to_bytes`."""
        stream = io.BytesIO(state)
        return cls(*(np.load(stream) for _ in fields(cls)))

    def to_bytes(self) -> bytes:
        """Serialize all arrays in field order."""
        stream = io.BytesIO()
        for array in vars(self).values():
            np.save(stream, array)
        return stream.getvalue()

    def advance(self, down_to: int = 0) -> None:
        """Process the unread columns from right to left, down to and including ``down_to``."""
        column_sizes = np.cumsum(np.bincount(self.lengths)[:0:-1])[::-1]
        n_unread = np.searchsorted(
            np.cumsum(column_sizes), len(self.unread), side="right"
        )
        for column_size in column_sizes[down_to:n_unread][::-1]:
            column, self.unread = np.split(self.unread, [column_size])
            self._prepend(column)

    def longest_repeats(self) -> np.ndarray:
        """Return, at ``[i, p]``, the length of the longest repeat starting at ``p`` in string ``i``.

        All columns must have been processed.
        """
        max_lcp = np.maximum(self.common, np.roll(self.common, -1))
        order = self._by_symbol()
        lf_mapping = np.zeros(len(max_lcp), np.int64)
        lf_mapping[order[~self._is_front()[order]]] = np.arange(
            len(self.lengths), len(max_lcp)
        )

        repeats = np.zeros((len(self.lengths), self.lengths[0]), max_lcp.dtype)
        rows = np.arange(len(self.lengths))
        for suffix_length in range(1, self.lengths[0] + 1):
            string_ids = np.flatnonzero(self.lengths >= suffix_length)
            rows = lf_mapping[rows[string_ids]]
            repeats[string_ids, self.lengths[string_ids] - suffix_length] = max_lcp[
                rows
            ]
        return repeats

    def _prepend(self, column: np.ndarray) -> None:
        """Prepend ``column[i]`` to string ``i``. Any extra symbols start new strings."""
        n_strings = len(column)
        self._begin_strings(n_strings)
        self.symbols[self.fronts] = column
        order = self._by_symbol()
        is_new = self._is_front().take(order)
        new_ranks = np.flatnonzero(is_new)

        is_old = np.concatenate([np.ones(n_strings, bool), ~is_new])
        symbols, lcp = (
            np.zeros(len(is_old), old.dtype) for old in (self.symbols, self.common)
        )
        symbols[is_old], lcp[is_old] = self.symbols, self.common
        changed = np.flatnonzero(is_new[1:] | is_new[:-1]) + 1
        lcp[n_strings + changed] = self._shared(order[changed - 1], order[changed])

        lf_mapping = np.empty_like(order)
        lf_mapping[order[new_ranks]] = n_strings + new_ranks
        self.symbols, self.common, self.fronts = symbols, lcp, lf_mapping[self.fronts]

    def _begin_strings(self, n_strings: int) -> None:
        n_started = len(self.fronts)
        if n_strings > n_started:
            zeros = np.zeros(n_strings - n_started, np.uint8)
            self.symbols = np.concatenate(
                [self.symbols[:n_started], zeros, self.symbols[n_started:]]
            )
            self.common = np.concatenate([zeros, self.common])
            self.fronts = np.concatenate(
                [self.fronts + len(zeros), np.arange(n_started, n_strings)]
            )

    def _by_symbol(self) -> np.ndarray:
        """Return row indices stably sorted by symbol, which is the order of the extended suffixes."""
        keys = self.symbols.astype(np.int64) << 32 | np.arange(len(self.symbols))
        return np.sort(keys) & 0xFFFFFFFF

    def _is_front(self) -> np.ndarray:
        is_front = np.zeros(len(self.symbols), bool)
        is_front[self.fronts] = True
        return is_front

    def _shared(self, prev_rows: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes after prepending their BWT symbols."""
        same_symbol = self.symbols[prev_rows] == self.symbols[rows]
        lcp = self.common[rows]
        nonadjacent = np.flatnonzero(same_symbol & (rows > prev_rows + 1))
        nonadjacent = nonadjacent[np.argsort(prev_rows[nonadjacent])]
        bounds = np.column_stack(
            [prev_rows[nonadjacent] + 1, rows[nonadjacent]]
        ).ravel()
        lcp[nonadjacent] = np.minimum(
            lcp[nonadjacent], np.minimum.reduceat(self.common, bounds)[::2]
        )
        return (lcp + 1) * same_symbol


def rank_byte_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Return the dense lexicographic rank of the ``width``-byte n-gram at each position."""
    values, limit = data.astype(np.uint64), 256
    for step in doubling_steps(width):
        if limit > 1 << 32:
            distinct, ranks = np.unique(values, return_inverse=True)
            values = ranks.astype(np.uint64)
            limit = len(distinct)
        values = values[:-step] * limit + values[step:]
        limit = limit * limit
    distinct, ranks = np.unique(values, return_inverse=True)
    return ranks.astype(np.min_scalar_type(len(distinct)))
