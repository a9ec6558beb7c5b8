"""Dictionary encoding and caching, so expensive functions run once per distinct word."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starweave.llm.batches import sizes_to_bounds

MAX_CACHE_BYTES = 48 << 20

_WORDS_PER_CHUNK = 1 << 15


class EncodedWords(NamedTuple):
    """Text ``i`` consists of the words ``distinct[codes[bounds[i] : bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace. Empty texts and leading or trailing whitespace yield empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    return EncodedWords(
        words.dictionary.cast(pa.string()),
        words.indices.to_numpy(),
        sizes_to_bounds(word_lists.value_lengths().to_numpy()),
    )


class WordCache:
    """A cache of one function's per-word results, limited to :data:`MAX_CACHE_BYTES`.

    Entries are never evicted, because frequent words tend to appear early. The function is not
    stored: it is a method of the cache's owner, and the reference cycle would delay freeing both.
    """

    def __init__(self):
        self._words: list[pa.Array] = []
        self._values: list[pa.Array] = []

    def values(
        self, compute: Callable[[pa.Array], pa.Array], distinct: pa.Array
    ) -> pa.Array:
        """Return ``compute(distinct)``, evaluating it only for cache misses."""
        # Arrow builds a hash table from the second argument, so pass the smaller array there.
        match_indices = pc.index_in(
            pa.chunked_array(self._words, pa.string()), distinct
        )
        hits = match_indices.drop_null().to_numpy()
        chunks = []
        if len(hits):
            chunks += (
                pa.chunked_array(self._values).filter(match_indices.is_valid()).chunks
            )
        misses = np.delete(np.arange(len(distinct)), hits)
        if len(misses):
            chunks.append(compute(new_words := distinct.take(misses)))
            self._remember(new_words, chunks[-1])
        return pa.concat_arrays(chunks).take(np.argsort(np.concatenate([hits, misses])))

    def _remember(self, words: pa.Array, values: pa.Array) -> None:
        """Cache the entries if they fit. Only small chunks are merged, to avoid doubling memory."""
        if (
            sum(chunk.nbytes for chunk in (*self._words, *self._values, words, values))
            > MAX_CACHE_BYTES
        ):
            return
        for chunks, chunk in ((self._words, words), (self._values, values)):
            is_small = chunks and len(chunks[-1]) < _WORDS_PER_CHUNK
            chunks.append(
                pa.concat_arrays([chunks.pop(), chunk]) if is_small else chunk
            )


def encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array], cache: WordCache
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word and return the concatenated values along with each text's bounds."""
    words = split_words(texts)
    encoded = cache.values(encode, words.distinct).take(words.codes)
    return encoded.values.to_numpy(), encoded.offsets.to_numpy()[words.bounds].astype(
        np.int64
    )
