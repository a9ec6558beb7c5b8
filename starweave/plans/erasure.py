"""Erase the ratings of users with closed accounts, along with all derived data.

Each version in the output directory contains ``ratings``, ``dictionary``, the model's ``user`` and
``business`` vectors, and ``lists``. They are committed atomically, so readers never see the new
ratings with the old model.
"""

from __future__ import annotations

import logging
from contextlib import ExitStack
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.functions.ratings import unpivot_sides
from starweave.operators.factorization import fit
from starweave.operators.indexing import index_new_ids
from starweave.operators.model import FactorModel, Settings
from starweave.operators.recommendations import recommend
from starweave.operators.skew import lookup_reading_once
from starweave.sides import Side
from starweave.sources.fingerprints import files_fingerprint
from starweave.sources.scratch import (
    frees_intermediates,
    materialize_with_metrics,
    resolve_output_dir,
)
from starweave.sources.store import Draft, VersionedStore, Version
from starweave.sources.tables import read_ratings, read_table, table_path

logger = logging.getLogger(__name__)

# Initialize each user's vector from a hash of their id, so no earlier model state carries over.
RETRAINING_SETTINGS = Settings(start="digest")


@frees_intermediates
def erase_departed_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase users without an account from stored ratings, dictionaries, model and recommendations.

    The first run in ``out_dir`` commits an initial version with all users, replaces it with one
    retrained without the erased users, and deletes the initial version. Ids keep their indices, so
    gaps are not filled. Later runs write a new version if reviews or accounts have changed.

    A run never deletes another run's output. It lists those directories in a warning and under
    ``awaiting_purge`` in the stored report. Erasure is only complete once you have deleted them.

    Returns each remaining id with its index, ``n_kept`` and ``n_erased`` rating counts and vector,
    plus the recommended ``business_ids`` for each user.
    """
    store = VersionedStore(spark, resolve_output_dir(spark, out_dir))
    fingerprint = files_fingerprint(
        spark, *(table_path(data_dir, x) for x in ("reviews", "reviewers"))
    )
    current, existing_dirs = store.latest(), store.folders()
    if not current or current.facts.get("inputs") != fingerprint:
        ratings = read_ratings(spark, data_dir).drop("reviewed_at", "delivered_on")
        with ExitStack() as cleanup:
            if not current:
                initial_draft = store.draft("everyone")
                cleanup.callback(initial_draft.withdraw)
                current = _commit_retained_ratings(
                    initial_draft, ratings.withColumn("is_kept", F.lit(True))
                )
                ratings = current.table("ratings")
            accounts = read_table(spark, data_dir, "reviewers")
            accounts = {"user_id": accounts.selectExpr("user_id", "true AS is_kept")}
            flagged_ratings = lookup_reading_once(ratings, accounts, "left").fillna(
                False, "is_kept"
            )
            facts = {"inputs": fingerprint, "awaiting_purge": existing_dirs}
            current = _commit_retained_ratings(
                store.draft("erased"), flagged_ratings, current, **facts
            )

    logger.info("erased: %s", current.facts["erased"])
    if stale_dirs := [path for path in existing_dirs if path != current.folder]:
        logger.warning(
            "erased ratings may remain until you delete: %s", ", ".join(stale_dirs)
        )
    top_k_lists = current.table("lists").withColumn("side", F.lit(Side.USER.value))
    vectors = FactorModel.load(current).vectors().select("side", "id", "vector")
    ids_with_vectors = current.table("dictionary").join(vectors, ["side", "id"])
    return ids_with_vectors.join(top_k_lists, ["side", "id"], "left")


def _commit_retained_ratings(
    draft: Draft,
    flagged_ratings: DataFrame,
    before: Version | None = None,
    **facts: Any,
) -> Version:
    """Commit the ratings flagged ``is_kept`` and their derived data, preserving existing indices."""
    is_erased = F.col("n_ratings") == 0
    counts, erased_counts = materialize_with_metrics(
        flagged_ratings.select(unpivot_sides("id"), "is_kept")
        .groupBy("side", "id")
        .agg(
            F.expr("count_if(is_kept) AS n_ratings"),
            F.expr("count_if(NOT is_kept) AS n_erased"),
        ),
        ratings=F.expr(
            f"coalesce(sum(if(side = '{Side.USER.value}', n_erased, 0)), 0)"
        ),
        users=F.count_if(is_erased & (F.col("side") == Side.USER.value)),
        businesses=F.count_if(is_erased & (F.col("side") == Side.BUSINESS.value)),
    )
    retained_ids = counts.filter(~is_erased)
    if before:
        previous_indices = before.table("dictionary").selectExpr(
            "side", "id", "id_no AS old_no"
        )
        retained_ids = retained_ids.join(previous_indices, ["side", "id"], "left")
    else:
        retained_ids = retained_ids.withColumn("old_no", F.lit(None).cast("int"))
    new_ids = retained_ids.filter("old_no IS NULL").withColumn("is_new", F.lit(True))
    indexed_ids, index_metadata = index_new_ids(new_ids, before.facts if before else {})
    dictionary = retained_ids.join(
        indexed_ids.select("side", "id", "id_no"), ["side", "id"], "left"
    )
    dictionary = dictionary.selectExpr(
        "side",
        "id",
        "coalesce(old_no, id_no) AS id_no",
        "n_ratings AS n_kept",
        "n_erased",
    )

    model = fit(
        draft.write("ratings", flagged_ratings.filter("is_kept").drop("is_kept")),
        RETRAINING_SETTINGS,
        draft,
    )
    top_k_lists = recommend(model).selectExpr("id", "matches.id AS business_ids")
    draft.write_all({"dictionary": dictionary, "lists": top_k_lists})
    return model.commit(draft, erased=erased_counts, **index_metadata, **facts)
