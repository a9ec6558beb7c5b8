"""Benchmark decontamination: find documents with an exact or fuzzy match of a benchmark item.

Items and item-sized document windows are hashed with :mod:`starweave.llm.cgk`, and collisions are
verified by exact word edit distance. A window starts at every word and is skipped only if it shares
too few n-grams with the items to be within the allowed edits of any of them. Overlapping excerpts
can be indexed in the same way to detect documents that quote only part of an item.

The benchmark is processed in blocks of bounded size. Each block's index is broadcast and the corpus
is scanned against it, so finding leaks does not shuffle document text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import (
    sizes_to_bounds,
    find_run_indices,
    apply_text_udf,
    concat_ranges,
    records,
    broadcast_with_code,
    rolling_hashes,
    rolling_min,
)
from starweave.llm.cgk import PADDING, CgkEmbedding, substring_edit_distance
from starweave.llm.corpus import doc_key, store, unique_column_name, join_annotations
from starweave.llm.words import WordCache, encode_by_word
from starweave.sources.scratch import frees_intermediates

# Approximate amount of benchmark text to index and broadcast at a time.
BLOCK_BYTES = 4 << 20

_UNKNOWN_WORD = PADDING + 1
# Minimum number of n-gram hash slots per word in a block.
_SLOTS_PER_WORD = 10
_KEYS_PER_BATCH = 1 << 16
_WORDS_PER_BATCH = 1 << 17
_SLICE_BYTES = 4 << 20
_SIZE_BUCKET_RATIO = 1.2


@dataclass(frozen=True)
class MatchConfig:
    """Matching criteria for leak detection. Words are lowercased runs of letters and digits.

    Args:
        edit_rate: the fraction of an item's words that may be inserted, deleted or substituted.
        recall: target recall for leaks at the maximum edit distance. Closer matches have higher
            recall, and exact matches are always found.
        min_words: shorter items are skipped because they can match by chance.
        max_words: longer items are split into equal passages; matching any one matches the item.
        excerpt_words: also match excerpts of this length, applying ``edit_rate`` per excerpt.
            At the default rate, 16 detects any quote of 13 consecutive words.
        samples: embedding positions sampled per hash. Higher values give fewer false positive
            candidates on a large benchmark, but need more repetitions.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    max_words: int = 64
    excerpt_words: int | None = None
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate < 0.5 and 1 <= self.min_words <= self.max_words // 2
        ):
            raise ValueError(
                "edit_rate must be below 0.5, and min_words at most half of max_words"
            )
        if self.excerpt_words not in (
            None,
            *range(self.min_words, self.max_words // 2 + 1),
        ):
            raise ValueError(
                "excerpt_words must be between min_words and half of max_words"
            )

    def edits(self, n_words: int) -> int:
        """Return the maximum number of edits allowed in a passage of ``n_words`` words."""
        return int(n_words * self.edit_rate + 1e-9)

    def excerpts(self, n_words: int) -> list[slice]:
        """Return excerpt slices, spaced so an unaligned quote is within the allowed edits of one."""
        size = self.excerpt_words
        if size is None or n_words <= size:
            return []
        starts = [*range(0, n_words - size, self.edits(size) + 1), n_words - size]
        return [slice(start, start + size) for start in starts]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``leaks`` column with the ``item_id`` and word ``edits`` of each match, sorted by item.

    ``benchmark`` must have ``item_id`` and ``text``. Null and empty texts on either side never match.
    Duplicate items count once, and duplicate rows get the same leaks. When only an excerpt is
    quoted, the omitted words count as edits.
    """
    annotated = join_annotations(
        docs, _find_leaks_by_document(docs, benchmark, matching), "leaks"
    )
    return annotated.withColumn("leaks", F.coalesce("leaks", F.array()))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a leak."""
    leaks_col = unique_column_name(docs, "leaks")
    annotated = join_annotations(
        docs, _find_leaks_by_document(docs, benchmark, matching), leaks_col
    )
    return annotated.filter(F.col(leaks_col).isNull()).drop(leaks_col)


@frees_intermediates
def _find_leaks_by_document(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    items = benchmark.select("item_id", F.col("text").cast("string")).filter(
        "text != ''"
    )
    n_blocks = (
        items.selectExpr("sum(octet_length(text))").first()[0] or 0
    ) // BLOCK_BYTES + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    blocks = (items.filter(block_id == n).distinct() for n in range(n_blocks))
    return store(
        reduce(DataFrame.union, (_scan(docs, block, matching) for block in blocks))
        .groupBy("doc", "item_id")
        .agg(F.min("edits").alias("edits"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("item_id", "edits"))).alias("leaks"))
    )


def _scan(docs: DataFrame, block: DataFrame, matching: MatchConfig) -> DataFrame:
    """Scan the corpus against one benchmark block, returning ``doc, item_id, edits`` per match."""
    broadcast_index = broadcast_with_code(
        docs.sparkSession, _BenchmarkIndex(block.toArrow(), matching)
    )
    id_type = block.schema["item_id"].dataType.simpleString()
    leaks = apply_text_udf(
        lambda texts: broadcast_index.value.leaks(texts),
        f"array<struct<item_id: {id_type}, edits: long>>",
        slice_bytes=_SLICE_BYTES,
    )
    matches = store(
        docs.select(doc_key(), leaks.alias("leaks")).select("doc", F.inline("leaks"))
    )
    broadcast_index.destroy()
    return matches


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into words and per-text offsets. Scripts without spaces split per character."""
    texts = pc.utf8_lower(pc.utf8_normalize(texts, "NFKC"))
    texts = pc.replace_substring_regex(
        texts, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
    )
    tokens = pc.split_pattern_regex(texts, r"[^\pL\pN\pM]+")
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        sizes_to_bounds(is_word)[tokens.offsets.to_numpy()],
    )


class _BenchmarkIndex:
    """Items encoded as word ids, with a :class:`_PassageHashTable` per size bucket and for excerpts."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self._matching = matching
        words, bounds = _words(items["text"].combine_chunks())
        self._vocabulary = words.unique().sort()
        self._passages, item_rows, by_size, excerpts = [], [], defaultdict(list), []
        for row, item in enumerate(np.split(self._numbers(words), bounds[1:-1])):
            if len(item) < matching.min_words:
                continue
            passage_ids = []
            for passage in np.array_split(item, -(-len(item) // matching.max_words)):
                by_size[np.log(len(passage)) // np.log(_SIZE_BUCKET_RATIO)].append(
                    (len(item_rows), passage)
                )
                passage_ids += [len(item_rows)] * len(passage)
                self._passages.append(passage)
                item_rows.append(row)
            excerpts += [
                (passage_ids[x.start], item[x]) for x in matching.excerpts(len(item))
            ]
        self._item_ids = (
            items["item_id"].combine_chunks().take(np.array(item_rows, np.int64))
        )
        self._tables = [
            _PassageHashTable(bucket, matching)
            for bucket in (*by_size.values(), excerpts)
            if bucket
        ]
        self._slot_bits = (_SLOTS_PER_WORD * (len(words) + 1)).bit_length()
        self._tables_with_gram = np.zeros(1 << self._slot_bits, np.uint16)
        for table_id, table in enumerate(self._tables):
            _, slots = self._grams(table.sought.ravel(), table.gram_words)
            self._tables_with_gram[slots] |= _table_bit(table_id)
        self._memo = WordCache()

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the ``item_id`` and ``edits`` of the passages found in each text."""
        word_ids, bounds = encode_by_word(texts, self._encode, self._memo)
        # Pad each text with unknown words so its windows are independent of adjacent texts.
        gap = 2 * self._matching.max_words
        sizes = np.diff(bounds)
        starts = bounds + gap * np.arange(1, len(bounds) + 1)
        padded_ids = np.full(starts[-1], _UNKNOWN_WORD, np.uint32)
        padded_ids[concat_ranges(starts[:-1], sizes)] = word_ids

        matches: dict[tuple[int, int], int] = {}
        for row, passage_id, pattern, start, end in self._candidates(
            padded_ids, starts - gap // 2
        ):
            if (row, passage_id) in matches:
                continue
            text = word_ids[bounds[row] : bounds[row + 1]]
            edits = substring_edit_distance(
                pattern, text[max(start - starts[row], 0) : end - starts[row]]
            )
            if edits <= self._matching.edits(len(pattern)):
                passage = self._passages[passage_id]
                is_full_passage = len(pattern) == len(passage)
                matches[row, passage_id] = (
                    edits if is_full_passage else substring_edit_distance(passage, text)
                )
        entries = sorted((*key, edits) for key, edits in matches.items())
        rows, passage_ids, edits = np.array(entries, np.int64).reshape(-1, 3).T
        return records(
            rows, len(texts), item_id=self._item_ids.take(passage_ids), edits=edits
        )

    def _candidates(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield ``row, passage_id, pattern, start, end`` for each candidate passage or excerpt match."""
        shared_ngrams = {
            n: self._shared_grams(words, n)
            for n in {x.gram_words for x in self._tables}
        }
        for table_id, table in enumerate(self._tables):
            positions, table_masks = shared_ngrams[table.gram_words]
            entries, window_starts = table.collisions(
                words, positions[table_masks & _table_bit(table_id) > 0]
            )
            hits = {
                "row": find_run_indices(window_starts, bounds),
                "entry": entries,
                "at": window_starts,
            }
            grouped_hits = pa.table(hits).group_by(["row", "entry"], use_threads=False)
            for row, entry, first, last in zip(
                *grouped_hits.aggregate([("at", "min"), ("at", "max")])
                .to_pydict()
                .values()
            ):
                if 0 <= row < len(bounds) - 1:
                    pattern = table.sought[entry, : table.sizes[entry]]
                    span = first - table.reach, last + 2 * table.reach
                    yield row, table.passages[entry], pattern, *span

    def _shared_grams(
        self, words: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of n-grams that may be in a table, and bitmasks of those tables."""
        positions, slots = self._grams(words, ngram_size)
        table_masks = self._tables_with_gram.take(slots)
        return positions[table_masks > 0], table_masks[table_masks > 0]

    def _grams(
        self, words: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hash slots of n-grams with only in-vocabulary words."""
        positions = np.flatnonzero(rolling_min(words, ngram_size) > _UNKNOWN_WORD)
        hashes = rolling_hashes(words, ngram_size)[positions]
        return positions, (hashes >> (64 - self._slot_bits)).astype(np.intp)

    def _encode(self, texts: pa.Array) -> pa.Array:
        words, bounds = _words(texts)
        return pa.ListArray.from_arrays(bounds.astype(np.int32), self._numbers(words))

    def _numbers(self, words: pa.Array) -> np.ndarray:
        vocab_indices = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        return (vocab_indices + _UNKNOWN_WORD + 1).astype(np.uint32)


class _PassageHashTable:
    """An LSH table of word sequences close enough in length to share a window size.

    Each entry is a padded row of ``sought``; ``passages`` maps it to its passage id.
    """

    def __init__(self, entries: list[tuple[int, np.ndarray]], matching: MatchConfig):
        passage_ids, sequences = zip(*entries)
        self.passages = np.array(passage_ids)
        self.sizes = np.array([*map(len, sequences)])
        sizes = np.unique(self.sizes).tolist()
        self._size, max_size = sizes[0], sizes[-1]
        self._edits = matching.edits(max_size)
        self.reach = max_size + self._edits
        self.sought = np.full((len(entries), max_size + 1), PADDING, np.uint32)
        self.sought[np.arange(max_size + 1) < self.sizes[:, None]] = np.concatenate(
            sequences
        )

        def min_shared_ngrams(n: int) -> int:
            """Return a lower bound on the n-grams a match preserves; each edit breaks at most ``n``."""
            return min(size + 1 - n * (matching.edits(size) + 1) for size in sizes)

        self.gram_words = (
            3 if min_shared_ngrams(3) > 1 else 2 if min_shared_ngrams(2) > 0 else 1
        )
        self._least_grams = min_shared_ngrams(self.gram_words)

        calibration_args = (
            max_size,
            self._edits,
            matching.samples,
            matching.recall,
            matching.seed,
        )
        self._walks = CgkEmbedding.for_recall(self._size, *calibration_args)
        keys = self._walks.keys(self.sought[:, : self._size])
        order = np.argsort(keys, axis=None)
        self._keys = keys.take(order)
        self._owners = (order % len(entries)).astype(np.int32)

    def collisions(self, words: np.ndarray, ngram_starts: np.ndarray) -> np.ndarray:
        """Return two rows, entry ids and window starts, for pairs that share a hash and most words.

        ``ngram_starts`` holds the positions of n-grams that may be in an entry, in ascending order.
        """
        starts = self._crowded_windows(ngram_starts)
        results = [np.zeros((2, 0), np.int64)]
        starts = starts[(starts >= self._edits) & (starts <= len(words) - self.reach)]
        for batch_starts in _iter_chunks(
            starts, _KEYS_PER_BATCH // self._walks.repetitions
        ):
            keys = self._walks.keys(
                words[batch_starts[:, None] + np.arange(self._size)]
            ).ravel()
            key_offsets = np.searchsorted(self._keys[:-1], keys)
            hits = np.flatnonzero(self._keys[key_offsets] == keys)
            counts = (
                np.searchsorted(self._keys, keys[hits], side="right")
                - key_offsets[hits]
            )
            entry_ids = self._owners[concat_ranges(key_offsets[hits], counts)].astype(
                np.int64
            )
            pairs = np.unique(
                entry_ids * len(words)
                + np.repeat(batch_starts[hits % len(batch_starts)], counts)
            )
            for batch_pairs in _iter_chunks(pairs, _WORDS_PER_BATCH // self.reach):
                candidates = np.stack(np.divmod(batch_pairs, len(words)))
                results.append(candidates[:, self._lacks_few_words(words, *candidates)])
        return np.hstack(results)

    def _crowded_windows(self, ngram_starts: np.ndarray) -> np.ndarray:
        """Return the starts of windows with enough of these n-grams within ``reach`` words."""
        last_ngram_starts = ngram_starts[self._least_grams - 1 :]
        max_starts = ngram_starts[: len(last_ngram_starts)]
        min_starts = np.maximum(
            last_ngram_starts + self.gram_words - self.reach,
            np.append(0, max_starts + 1)[:-1],
        )
        return concat_ranges(min_starts, np.maximum(max_starts + 1 - min_starts, 0))

    def _lacks_few_words(
        self, words: np.ndarray, entry_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Check the edit limit, counting one edit per entry word not found in or near the window."""
        patterns = self.sought[entry_ids].T.copy()
        is_missing = patterns != PADDING
        for offset in range(-self._edits, self.reach):
            is_missing &= patterns != words[starts + offset]
        return is_missing.sum(axis=0) <= self._edits


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[n : n + size] for n in range(0, len(values), size))


def _table_bit(table_id: int) -> np.uint16:
    """Return a table's bit in the n-gram filter. Sharing a bit only causes extra windows to be hashed."""
    return np.uint16(1 << table_id % 16)
