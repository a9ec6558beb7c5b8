"""Item-to-item similarity of businesses by shared fans ("people who liked this also liked").

Only *light* users, whose like count is within a limit, generate candidate pairs. The *heavy* users
above that limit are stored as one bitset per business, and the size of the bitset intersection is
added to each candidate's count. Pairs that share only heavy users are found by comparing bitsets in
tiles of bounded size, with each task emitting only the top matches per business. No user is
dropped, so the result is exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.limits import PAIRING_LIMIT, task_count
from starweave.operators.ordering import with_distributed_row_number, top_k_per_group
from starweave.operators.overlap import alias_for_pair_join, join_prefixes, index_likes
from starweave.operators.skew import lookup
from starweave.sides import Side
from starweave.sources.scratch import materialize

_SIMILARITY_DECIMALS = 9

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def businesses_with_shared_fans(
    ratings: DataFrame, k: int, min_shared: int = 3
) -> DataFrame:
    """Find each business's top ``k`` neighbours by cosine similarity of their fan sets.

    Returns ``business_id, pos, other_id, n_shared, similarity``.
    """
    likes, dictionaries = index_likes(ratings)
    limit = PAIRING_LIMIT.of(ratings.sparkSession)
    n_heavy_users = dictionaries[Side.USER].filter(F.col("n_ratings") > limit).count()
    is_heavy = F.col("user_no") < n_heavy_users
    words = materialize(
        likes.filter(is_heavy)
        .groupBy("business_no", F.expr("user_no DIV 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, user_no % 64)) AS bits"))
    )
    businesses = _build_business_profiles(
        dictionaries[Side.BUSINESS], words, min_shared
    )

    pairs = materialize(
        _generate_candidate_pairs(likes.filter(~is_heavy), businesses, min_shared)
    )
    if n_heavy_users:
        pairs = _complete_counts(pairs, words).filter(F.col("n_shared") >= min_shared)
    pairs = pairs.selectExpr(
        "inline(array(struct(a, b), struct(b AS a, a AS b)))", "n_shared"
    )
    if n_heavy_users >= min_shared:
        pairs = pairs.unionByName(
            _top_k_by_heavy_fans(words, businesses, k, min_shared)
        )
        pairs = pairs.groupBy("a", "b").agg(F.max("n_shared").alias("n_shared"))

    enriched = lookup(
        materialize(pairs),
        alias_for_pair_join(businesses, "business_no", "id", "n_likers"),
    )
    similarity = F.expr("n_shared / sqrt(double(a_n_likers) * b_n_likers)")
    top_k = top_k_per_group(
        enriched.withColumn("similarity", similarity),
        ["a"],
        _similarity_sort_order(),
        k,
    )
    return top_k.selectExpr(
        "a_id business_id", "pos", "b_id other_id", "n_shared", "similarity"
    )


def _similarity_sort_order() -> list[Column | str]:
    return [F.round("similarity", _SIMILARITY_DECIMALS).desc(), "b_id"]


def _build_business_profiles(
    dictionary: DataFrame, words: DataFrame, min_shared: int
) -> DataFrame:
    """Return businesses with at least ``min_shared`` fans, with a summary of their heavy fans.

    ``n_heavy`` is the heavy fan count and ``mask`` is the bitwise OR of all bitset words.
    """
    masks = words.groupBy("business_no").agg(
        F.bit_or("bits").alias("mask"), F.sum(F.bit_count("bits")).alias("n_heavy")
    )
    eligible = dictionary.filter(F.col("n_ratings") >= min_shared).selectExpr(
        "id_no AS business_no", "id", "n_ratings AS n_likers"
    )
    return materialize(eligible.join(masks, "business_no", "left").fillna(0))


def _generate_candidate_pairs(
    light_likes: DataFrame, businesses: DataFrame, min_shared: int
) -> DataFrame:
    """Return pairs ``a, b`` that could reach ``min_shared`` once heavy fans are included.

    ``n_shared`` counts light fans only. Each pair appears once, with ``a`` as the business with
    fewer heavy fans.
    """
    enriched = lookup(light_likes, {"business_no": businesses.drop("id", "n_likers")})
    a, b = (
        enriched.selectExpr(
            "user_no", f"business_no {x}", f"mask {x}_mask", f"n_heavy {x}_heavy"
        )
        for x in "ab"
    )
    heavy_upper_bound = F.expr(
        "max(if((a_mask & b_mask) = 0, 0, a_heavy)) AS most_heavy"
    )
    return (
        join_prefixes(a, b, "user_no", "a")
        .filter("a_heavy < b_heavy OR a_heavy = b_heavy AND a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_shared"), heavy_upper_bound)
        .filter(f"n_shared + most_heavy >= {min_shared}")
        .drop("most_heavy")
    )


def _complete_counts(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Add shared heavy fans to ``n_shared``, looking up only the bitset words present in ``a``."""
    with_a_bits = lookup(pairs, {"a": words.toDF("a", "word", "a_bits")}, "left")
    with_both_bits = with_a_bits.join(
        words.toDF("b", "word", "b_bits"), ["b", "word"], "left"
    )
    n_heavy = "coalesce(sum(bit_count(a_bits & b_bits)), 0)"
    return with_both_bits.groupBy("a", "b").agg(
        F.expr(f"max(n_shared) + {n_heavy} AS n_shared")
    )


def _top_k_by_heavy_fans(
    words: DataFrame, businesses: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Return ``a, b, n_shared`` for each business's top ``k``, counting only shared heavy fans.

    Light fans can only increase similarity, so no other pair without shared light fans can reach
    the top ``k``. Businesses of the same ``kind`` have identical heavy fans and fan counts. They
    therefore have the same neighbours, and only their lowest ids can appear as neighbours.
    """
    bitsets = words.groupBy("business_no").agg(
        F.expr("sort_array(collect_list((word, bits))) fans")
    )
    members = businesses.filter(F.col("n_heavy") >= min_shared).join(
        bitsets, "business_no"
    )
    members = materialize(
        members.selectExpr("business_no", "id", "struct(fans, n_likers) AS kind")
    )
    candidates = materialize(top_k_per_group(members, ["kind"], ["id"], k + 1))

    compare = partial(_compare_tiles, keep=k + 1, min_shared=min_shared)
    scored_pairs = _build_tiles(candidates, min_shared).mapInArrow(
        compare, "a int, b int, b_id string, n_shared bigint, similarity double"
    )
    representatives = candidates.filter("pos = 1").selectExpr(
        "business_no AS a", "kind"
    )
    neighbours = top_k_per_group(
        scored_pairs, ["a"], _similarity_sort_order(), k + 1
    ).join(representatives, "a")
    pairs = lookup(
        members, {"kind": materialize(neighbours.select("kind", "b", "n_shared"))}
    )
    return pairs.selectExpr("business_no AS a", "b", "n_shared").filter("a != b")


def _build_tiles(members: DataFrame, min_shared: int) -> DataFrame:
    """Return ``a_block, b_block``: size-limited business blocks that share enough heavy fans."""
    block_size = PAIRING_LIMIT.of(members.sparkSession)
    assigned = with_distributed_row_number(members, [], ["kind", "id"]).selectExpr(
        f"(place - 1) DIV {block_size} AS block",
        "id",
        "business_no",
        "kind.n_likers",
        "kind.fans",
    )
    sorted_members = F.sort_array(
        F.collect_list(F.struct(*assigned.drop("block").columns))
    )
    blocks = materialize(assigned.groupBy("block").agg(sorted_members.alias("members")))
    block_words = assigned.selectExpr("block", "inline(fans)").groupBy("block", "word")
    block_words = materialize(block_words.agg(F.bit_or("bits").alias("bits")))
    joined = join_prefixes(
        *(block_words.toDF(side, "word", f"{side}_bits") for side in "ab"), "word", "a"
    )
    pairs = joined.groupBy("a", "b").agg(F.expr("sum(bit_count(a_bits & b_bits)) AS n"))
    return (
        pairs.filter(F.col("n") >= min_shared)
        .join(blocks.toDF("b", "b_block"), "b")
        .repartition(task_count(blocks), "a")
        .join(blocks.toDF("a", "a_block"), "a")
        .select("a_block", "b_block")
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], keep: int, min_shared: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top matches of each ``a`` per tile. Blocks are sorted by id, which breaks ties."""
    for tile in (tile for batch in batches for tile in zip(*batch.columns)):
        (_, a, a_n_likers, a_fans), (b_ids, b, b_n_likers, b_fans) = (
            x.values.flatten() for x in tile
        )
        n_shared = _count_shared_bits(a_fans, b_fans)
        similarity = n_shared / np.sqrt(
            np.outer(a_n_likers.cast(pa.float64()), b_n_likers)
        )
        scores = np.where(
            n_shared >= min_shared, similarity.round(_SIMILARITY_DECIMALS), -1.0
        )
        for _ in range(keep):
            rows = np.flatnonzero(scores.max(axis=1) >= 0)
            indices = rows, (columns := scores.argmax(axis=1)[rows])
            scores[indices] = -1
            pair_keys = {
                "a": a.take(rows),
                "b": b.take(columns),
                "b_id": b_ids.take(columns),
            }
            metrics = {"n_shared": n_shared[indices], "similarity": similarity[indices]}
            yield pa.record_batch(pair_keys | metrics)


def _count_shared_bits(a_sets: pa.ListArray, b_sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for two arrays of sparse bitsets."""
    (a_rows, a_words, a_bits), (b_rows, b_words, b_bits) = (
        map(np.asarray, (sets.value_parent_indices(), *sets.flatten().flatten()))
        for sets in (a_sets, b_sets)
    )
    n_shared = np.zeros((len(a_sets), len(b_sets)), np.int64)
    for word in np.intersect1d(a_words, b_words):
        in_a, in_b = a_words == word, b_words == word
        shared_bits = (a_bits[in_a, None] & b_bits[in_b]).view(np.uint64)
        n_shared[np.ix_(a_rows[in_a], b_rows[in_b])] += np.bitwise_count(shared_bits)
    return n_shared
