"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.batches import apply_text_udf
from starweave.llm.corpus import doc_key, store, unique_column_name, join_annotations
from starweave.llm.hamming_join import NODE_SIZE, hamming_links
from starweave.operators.graph import label_components
from starweave.operators.skew import lookup
from starweave.sources.scratch import frees_intermediates

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLES_PER_BATCH = 60_000


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text``: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank texts have fingerprint zero.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


@frees_intermediates
def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    node_size: int = NODE_SIZE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is
    the smallest id in the connected component. Null and blank texts are clustered like any other.
    """
    clustered_df = _assign_clusters(docs, shingle_words, max_distance, node_size)
    return clustered_df.selectExpr(
        "doc.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


@frees_intermediates
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    node_size: int = NODE_SIZE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`group_near_duplicates` cluster."""
    clustered_df = _assign_clusters(docs, shingle_words, max_distance, node_size)
    doc_counts_df = clustered_df.groupBy("doc", F.expr("doc = leader AS stays")).count()
    annotations_df = store(doc_counts_df.filter("NOT stays OR count > 1").drop("count"))
    keep_col = unique_column_name(docs, "stays")
    annotated_df = join_annotations(docs, annotations_df, keep_col)
    unique_df = annotated_df.filter(F.col(keep_col).isNull()).drop(keep_col)
    if annotations_df.filter("stays").isEmpty():
        return unique_df
    canonical_copies_df = annotated_df.filter(F.col(keep_col)).withColumn(
        keep_col, doc_key()
    )
    return unique_df.union(
        canonical_copies_df.dropDuplicates([keep_col]).drop(keep_col)
    )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int, node_size: int
) -> DataFrame:
    """Return ``doc, fingerprint, leader``, where ``leader`` is the cluster's canonical document.

    Fingerprints are deduplicated before the similarity search.
    """
    hashed_df = store(
        docs.select(doc_key(), simhash(shingle_words).alias("fingerprint"))
    )
    # Documents with null ids sort last.
    first_doc = F.min(F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc")).alias(
        "first"
    )
    distinct_df = store(hashed_df.groupBy("fingerprint").agg(first_doc))

    edges = hamming_links(distinct_df, max_distance, node_size)
    components_df = label_components(
        distinct_df.selectExpr("fingerprint AS node"), edges
    )
    labelled_df = store(
        components_df.toDF("fingerprint", "label").join(distinct_df, "fingerprint")
    )
    canonical_df = store(
        labelled_df.groupBy("label").agg(F.min("first")["doc"].alias("leader"))
    )
    assignments_df = store(
        lookup(labelled_df, {"label": canonical_df}).select("fingerprint", "leader")
    )
    return lookup(hashed_df, {"fingerprint": assignments_df})


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
        )
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        ):
            bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
            n_shingles += len(hash_batch)
        fingerprint_bits[row] = 2 * bit_counts > n_shingles
    return pa.array(np.packbits(fingerprint_bits).view("<i8"))
