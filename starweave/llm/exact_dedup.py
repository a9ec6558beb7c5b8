"""Exact deduplication using content-defined chunking.

Each text is split at boundaries chosen by a rolling hash, and its recipe is the ordered list of its
chunk ids. A chunk id is a fingerprint and a variant number: chunks that share a fingerprint are
compared byte by byte and get different variants if they differ, so equal recipes guarantee equal
texts. Chunks with provably unique fingerprints are filtered out first, and documents are never
shuffled whole.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.batches import flatten_text_bytes, apply_text_udf, rolling_hashes
from starweave.llm.corpus import (
    doc_key,
    selective_join,
    find_duplicate_keys,
    prefilter_by_keys,
    store,
)
from starweave.operators.skew import lookup
from starweave.sources.scratch import frees_intermediates

_HASHED_BYTES = 16
_SLICE_BYTES = 1 << 17


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of about ``average`` bytes, ranging from 1/4 to 8 times that size."""

    average: int = 1024
    fold_case: bool = True
    fingerprint_bits: int = 63

    def chunks(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Yield the chunks of each text, lowercasing ASCII letters if ``fold_case`` is set."""
        data, bounds = flatten_text_bytes(
            pc.ascii_lower(texts) if self.fold_case else texts
        )
        cut_points = [*self._possible_cuts(data), len(data)]
        min_size = max(self.average // 4, _HASHED_BYTES)
        max_size = self.average * 8
        for start, end in pairwise(bounds.tolist()):
            chunks = []
            while start < end:
                chunk_end = min(
                    cut_points[bisect_left(cut_points, min(start + min_size, end))],
                    start + max_size,
                    end,
                )
                chunks.append(data[start:chunk_end].tobytes())
                start = chunk_end
            yield chunks

    def outlines(self, texts: pa.Array) -> pa.Array:
        """Return each text's chunk fingerprints and the SHA-256 of its concatenated chunks."""
        rows = [
            (
                [*map(self._fingerprint, chunks)],
                hashlib.sha256(b"".join(chunks)).hexdigest(),
            )
            for chunks in self.chunks(texts)
        ]
        fields = {"fingerprints": pa.list_(pa.int64()), "text_sha256": pa.string()}
        return pa.array(rows, pa.struct(fields))

    def contents(self, texts: pa.Array) -> pa.Array:
        """Return the fingerprint and bytes of every chunk in each text."""
        rows = [
            [(self._fingerprint(c), c) for c in chunks] for chunks in self.chunks(texts)
        ]
        return pa.array(
            rows, pa.list_(pa.struct({"fingerprint": pa.int64(), "data": pa.binary()}))
        )

    def _possible_cuts(self, data: np.ndarray) -> Iterator[int]:
        for offset in range(_HASHED_BYTES, len(data), _SLICE_BYTES):
            segment = data[offset - _HASHED_BYTES : offset + _SLICE_BYTES - 1]
            is_cut_point = (
                rolling_hashes(segment, _HASHED_BYTES) < (1 << 64) // self.average
            )
            yield from (offset + np.flatnonzero(is_cut_point)).tolist()

    def _fingerprint(self, chunk: bytes) -> int:
        return xxhash.xxh3_64_intdigest(chunk) >> (64 - self.fingerprint_bits)


@frees_intermediates
def group_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group duplicates, returning ``doc_id, keep_id, group_size, kept, text_sha256, recipe`` per row.

    The document with the largest id in each group is kept. Null and empty texts form one group.
    Duplicate rows each count towards ``group_size`` and get the same result. A row with a null id
    is kept only if every id in its group is null. ``text_sha256`` identifies the normalised text
    for external systems and is not used in the comparison.
    """
    recipes = store(chunk_recipes(docs, chunker))
    groups = recipes.groupBy("recipe").agg(
        F.expr("max(doc_id) AS last"), F.expr("count(*) AS n")
    )
    return lookup(
        recipes, {"recipe": store(groups.filter("n > 1"))}, "left"
    ).selectExpr(
        "doc_id",
        "coalesce(last, doc_id) AS keep_id",
        "coalesce(n, 1L) AS group_size",
        "doc_id <=> coalesce(last, doc_id) AS kept",
        "text_sha256",
        "recipe",
    )


@frees_intermediates
def chunk_recipes(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return ``doc_id, text_sha256, recipe``; a recipe lists each chunk's ``fingerprint, variant``."""
    hashes_col = apply_text_udf(
        chunker.outlines,
        "fingerprints array<long>, text_sha256 string",
        slice_bytes=_SLICE_BYTES,
    )
    doc_hashes = store(
        docs.select(doc_key(), hashes_col.alias("outline")).select("doc", "outline.*")
    )
    fingerprints = doc_hashes.select(F.explode("fingerprints").alias("fingerprint"))

    chunks_col = apply_text_udf(
        chunker.contents,
        "array<struct<fingerprint: long, data: binary>>",
        slice_bytes=_SLICE_BYTES,
    )
    # Copy the key into the array before exploding, or Spark would rehash the text for every chunk.
    keyed_chunks = F.arrays_zip(
        F.array_repeat("doc", F.size("chunks")).alias("doc"), "chunks"
    )
    chunks = (
        docs.select(doc_key(), chunks_col.alias("chunks"))
        .select(F.posexplode(keyed_chunks).alias("position", "keyed"))
        .select("keyed.doc", "position", "keyed.chunks.*")
    )
    candidates = prefilter_by_keys(
        chunks, find_duplicate_keys(fingerprints, "fingerprint"), "fingerprint"
    )

    chunk_id_expr = "struct(fingerprint, coalesce(variants[position], 0) AS variant)"
    return doc_hashes.join(
        _find_fingerprint_collisions(store(candidates)), "doc", "left"
    ).selectExpr(
        "doc.doc_id",
        "text_sha256",
        f"transform(fingerprints, (fingerprint, position) -> {chunk_id_expr}) AS recipe",
    )


def _find_fingerprint_collisions(chunks: DataFrame) -> DataFrame:
    """Return ``doc, variants``, mapping the position of each colliding chunk to its variant number."""
    distinct_chunks = chunks.select("fingerprint", "data").distinct()
    collisions = store(
        selective_join(
            chunks, find_duplicate_keys(distinct_chunks, "fingerprint"), "fingerprint"
        )
    )
    variant = F.row_number().over(Window.partitionBy("fingerprint").orderBy("data")) - 1
    variants = (
        collisions.select("fingerprint", "data")
        .distinct()
        .select("data", variant.alias("n"))
    )
    return store(
        lookup(collisions, {"data": store(variants)})
        .groupBy("doc")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("position", "n"))).alias(
                "variants"
            )
        )
    )
