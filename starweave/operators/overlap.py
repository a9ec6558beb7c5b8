"""Shared helpers for exact set-similarity joins over likes.

Both joins use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006; Xiao et al., 2008). The
elements of each set are sorted by ascending frequency, and two sets that meet the overlap threshold
must share an element in their *prefixes*, which hold the rarest elements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.ratings import is_liked
from starweave.limits import PAIRING_LIMIT, task_count
from starweave.operators.indexing import (
    build_dictionary,
    split_dictionary,
    with_id_indices,
)
from starweave.operators.skew import Salting
from starweave.sides import Side
from starweave.sources.scratch import materialize


def index_likes(ratings: DataFrame) -> tuple[DataFrame, dict[Side, DataFrame]]:
    """Encode distinct likes as ``user_no, business_no``, indexed by descending like count."""
    likes = materialize(
        ratings.filter(is_liked()).select("user_id", "business_id").distinct()
    )
    dictionaries = split_dictionary(build_dictionary(likes))
    indexed_likes = with_id_indices(likes, dictionaries).select(
        "user_no", "business_no"
    )
    return materialize(indexed_likes), dictionaries


def alias_for_pair_join(df: DataFrame, key: str, *columns: str) -> dict[str, DataFrame]:
    """Return a projection of ``df`` for each side of a pair ``a, b``, with prefixed columns."""
    return {
        alias: df.selectExpr(
            f"{key} AS {alias}", *[f"{c} AS {alias}_{c}" for c in columns]
        )
        for alias in "ab"
    }


def join_prefixes(
    left: DataFrame, right: DataFrame, join_key: str, left_id_col: str
) -> DataFrame:
    """Join prefixes on a shared element, salting the elements that occur in many prefixes."""
    salting = Salting(left, [join_key], PAIRING_LIMIT.of(left.sparkSession))
    n_partitions = task_count(left)
    left = salting.spread(left, by=F.xxhash64(left_id_col)).repartition(
        n_partitions, *salting.keys
    )
    right = salting.replicate(right).repartition(n_partitions, *salting.keys)
    return left.join(right.hint("merge"), salting.keys)
