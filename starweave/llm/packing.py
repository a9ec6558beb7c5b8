"""Pack examples into training sequences using multi-dimensional bin packing.

Each sequence is a bin with three capacities: tokens, segments, and loss tokens (tokens that
contribute to the loss). Bins are filled with the dot-product heuristic (Panigrahy, Talwar, Uyeda
and Wieder, 2011): among the examples that fit, pick the one whose demand vector has the largest
dot product with the remaining capacity. This favours examples with long prompts when a sequence
is low on loss-token capacity, and vice versa.

Examples are hash-partitioned into pools of bounded size, each tokenized and packed by one task.
This single shuffle mixes the sources and makes the result independent of the input partitioning.
Skewed ids are the exception: their rows are salted first to spread duplicates across pools.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starweave.llm.batches import release_memory, broadcast_with_code, iter_slices
from starweave.llm.corpus import store
from starweave.llm.words import WordCache, encode_by_word
from starweave.operators.skew import lookup
from starweave.sources.scratch import frees_intermediates

# Approximate pool size, in bytes of text or in examples, whichever limit is reached first.
POOL_BYTES = 8 << 20
POOL_EXAMPLES = 4096

# Maximum number of duplicate rows that can hash to the same pool without being salted.
_COPIES_PER_GROUP = 16
_ENCODE_SLICE_BYTES = 4 << 20
_PIECE_COLUMNS = ("start", "length", "loss_tokens", "sequence_id", "offset")


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence.

    Args:
        min_cut: if no example fits a gap of at least this many tokens, split an example and fill
            the gap with its prefix. If unset, only examples too large for any sequence are split.
    """

    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096
    min_cut: int | None = None

    def __post_init__(self) -> None:
        if min(x for x in vars(self).values() if x is not None) < 1:
            raise ValueError("every limit must be at least 1")


class Encoding:
    """A tokenizer loaded from a ``tokenizers`` file, and the end token id for every example.

    Set ``by_word`` if the tokenizer drops whitespace and never merges across it. Each distinct
    word is then tokenized only once, which is several times faster.
    """

    def __init__(self, file: str, end_id: int, by_word: bool = False):
        self.end_id = end_id
        self._tokenizer = Tokenizer.from_file(file)
        self._memo = WordCache() if by_word else None

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, without special tokens."""
        for batch_slice in iter_slices(texts, _ENCODE_SLICE_BYTES):
            if self._memo:
                ids, offsets = encode_by_word(
                    texts[batch_slice], self._tokenize, self._memo
                )
                yield from np.split(ids, offsets[1:-1])
            else:
                yield from (
                    ids.values.to_numpy() for ids in self._tokenize(texts[batch_slice])
                )
            release_memory()

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        ids, offsets = array("I"), array("i", [0])
        for text in texts.to_pylist():
            ids.fromlist(self._tokenizer.encode(text, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


@frees_intermediates
def pack(
    examples: DataFrame,
    encoding: Encoding,
    limits: SequenceLimits = SequenceLimits(),
    prompt: Column | None = None,
) -> DataFrame:
    """Split examples into pieces and assign them to sequences, using each token exactly once.

    An example consists of the token ids of ``prompt`` (if given), those of ``text``, and the end
    id. All tokens except the prompt contribute to the loss. Nulls are treated as empty strings, so
    every row has at least one token. Rows are not deduplicated. Ties go to the smaller ``doc_id``.

    Returns:
        One row per piece: ``doc_id``, the example's ``doc_tokens``, the piece's ``start`` within
        the example, its ``length``, the number of trailing ``loss_tokens``, its ``sequence_id``,
        its ``offset`` in that sequence, and its ``ids`` as little-endian uint32 values.
    """
    examples_df = examples.select(
        F.col("doc_id"),
        F.coalesce(F.lit(None) if prompt is None else prompt, F.lit("")).alias(
            "prompt"
        ),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    n_rows, n_bytes = examples_df.selectExpr(
        "count(*)", "sum(octet_length(prompt || text))"
    ).first()
    n_pools = max(n_rows // POOL_EXAMPLES, (n_bytes or 0) // POOL_BYTES) + 1
    examples_df = _with_copy_numbers(examples_df)
    encoding_bc = broadcast_with_code(examples.sparkSession, encoding)

    def pack_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "prompt", "text")]
        )
        prompt_ids, text_ids = (
            [*encoding_bc.value.ids(pool[x].combine_chunks())]
            for x in ("prompt", "text")
        )
        end_token = np.array([encoding_bc.value.end_id], np.uint32)
        ids = [
            np.concatenate([*parts, end_token], dtype="<u4")
            for parts in zip(prompt_ids, text_ids)
        ]
        lengths = np.array([*map(len, ids)])
        placements = [*place(lengths, np.array([*map(len, prompt_ids)]), limits)]
        example_indices, *piece_values = np.array(placements).T
        pieces = {
            "doc_id": pool["doc_id"].take(example_indices),
            "doc_tokens": lengths[example_indices],
        }
        pieces |= dict(zip(_PIECE_COLUMNS, piece_values))
        pieces["sequence_id"] = pieces["sequence_id"] * n_pools + key[0].as_py()
        pieces["ids"] = [
            ids[idx][start : start + n].tobytes() for idx, start, n, *_ in placements
        ]
        return pa.table(pieces)

    id_type = examples_df.schema["doc_id"].dataType.simpleString()
    numeric_fields = ", ".join(
        f"{name} long" for name in ("doc_tokens", *_PIECE_COLUMNS)
    )
    return (
        examples_df.withColumn(
            "pool", F.pmod(F.xxhash64(*examples_df.columns), F.lit(n_pools)).cast("int")
        )
        .repartitionById(n_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, f"doc_id {id_type}, {numeric_fields}, ids binary")
    )


def _with_copy_numbers(df: DataFrame) -> DataFrame:
    """Salt the rows of skewed ids with a ``copy`` column. Null ids are treated as a single id.

    Duplicates are numbered within their input partition, so no task handles more than it read.
    """
    keyed_df = df.withColumn("key", F.xxhash64("doc_id"))
    hot_keys_df = store(
        keyed_df.groupBy("key").count().filter(F.col("count") > _COPIES_PER_GROUP)
    )
    if hot_keys_df.isEmpty():
        return df
    keyed_df = keyed_df.withColumn("part", F.spark_partition_id())
    skewed_df, unskewed_df = (
        lookup(keyed_df, {"key": hot_keys_df}, how)
        for how in ("left_semi", "left_anti")
    )
    duplicate_window = Window.partitionBy("part", F.xxhash64(*df.columns)).orderBy(
        *df.columns
    )
    salted_df = skewed_df.withColumn(
        "copy", F.struct("part", F.row_number().over(duplicate_window))
    )
    return unskewed_df.unionByName(salted_df, allowMissingColumns=True).drop(
        "key", "part"
    )


def place(
    lengths: np.ndarray, prompt_lengths: np.ndarray, limits: SequenceLimits
) -> Iterator[tuple[int, ...]]:
    """Pack a pool, yielding ``example, start, length, loss_tokens, sequence, offset`` per piece."""
    consumed = np.zeros(len(lengths), np.int64)

    def measure_next_piece(
        idx: int | slice, token_budget: int, loss_budget: int
    ) -> tuple:
        """Return the token and loss-token counts of the longest next piece within both budgets."""
        remaining_prompt = np.maximum(prompt_lengths[idx] - consumed[idx], 0)
        length = np.minimum(
            np.minimum(lengths[idx] - consumed[idx], token_budget),
            remaining_prompt + loss_budget,
        )
        return length, np.maximum(length - remaining_prompt, 0)

    demands = np.array(
        measure_next_piece(slice(None), limits.tokens, limits.loss_tokens)
    )
    sequence_id = 0
    while demands[0].any():
        token_budget, loss_budget = limits.tokens, limits.loss_tokens
        for segment_budget in range(limits.segments, 0, -1):
            tokens, loss_tokens = demands
            fits = (
                (tokens > 0) & (tokens <= token_budget) & (loss_tokens <= loss_budget)
            )
            if limits.min_cut and token_budget >= limits.min_cut and not fits.any():
                tokens, loss_tokens = measure_next_piece(
                    slice(None), token_budget, loss_budget
                )
                fits = tokens >= limits.min_cut
            if not fits.any():
                break
            dot_products = (
                tokens * (token_budget / limits.tokens**2)
                + loss_tokens * (loss_budget / limits.loss_tokens**2)
                + segment_budget / limits.segments**2
            )
            best_idx = int((dot_products * fits).argmax())
            length, loss_length = int(tokens[best_idx]), int(loss_tokens[best_idx])
            yield best_idx, int(
                consumed[best_idx]
            ), length, loss_length, sequence_id, limits.tokens - token_budget
            token_budget, loss_budget = token_budget - length, loss_budget - loss_length
            consumed[best_idx] += length
            demands[:, best_idx] = measure_next_piece(
                best_idx, limits.tokens, limits.loss_tokens
            )
        sequence_id += 1


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Assemble the output of :func:`pack` into ``sequence_id, n_tokens, segments, input_ids``.

    ``input_ids`` is padded to the token limit, unless its length is already a power of two.
    ``segments`` gives the trainer the attention boundaries and the tokens to compute loss on.
    """
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "start").alias(
        "segment"
    )
    parts = F.sort_array(F.collect_list(F.struct(segment, "ids"))).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        limits.tokens
    )
    input_ids = F.rpad(
        concatenated_ids,
        (4 * padded_length).cast("int"),
        F.lit(pad_id.to_bytes(4, "little")),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts)
        .withColumns({"segments": F.col("parts.segment"), "input_ids": input_ids})
        .drop("parts")
    )
