"""Test recommendation lists against brute-force scoring of all candidates."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from starweave.operators.factorization import fit
from starweave.operators.segments import cluster_users
from starweave.plans import serving, similarity
from starweave.sources.changelog import UpsertTable
from starweave.sources.store import VersionedStore
from starweave.sources.tables import read_ratings
from tests import checks
from tests.runs import parametrize_runs
from tests.sites import read_rows


def get_recommendation_lists(rows, side="user", name="recommendations"):
    assert all(row[name] is None for row in rows if row.side != side)
    return checks.get_values_by_id(rows, side, name).items()


@parametrize_runs(serving.recommend_all_users)
def test_all_user_and_requested_user_recommendations_share_one_model(spark, run):
    users, businesses = checks.assert_fitted(
        run.rows, checks.read_valid_ratings(run.site)
    )
    for user, recs in get_recommendation_lists(run.rows):
        checks.assert_top_k_scores(recs, users[user], businesses)
    published = VersionedStore(spark, f"{run.out_dir}/recommendations").latest()
    assert published.table("lists").count() == len(users)

    result_rows = serving.recommend_requested_users(
        spark, run.site, run.out_dir
    ).collect()
    requested_ids = {
        request["user_id"] for request in read_rows(run.site, "rec_requests")
    }
    served_users, catalogue = checks.extract_vectors(result_rows)
    assert (served_users.keys(), catalogue.keys()) == (
        requested_ids & users.keys(),
        businesses.keys(),
    )
    for user, recs in get_recommendation_lists(result_rows):
        checks.assert_top_k_scores(recs, users[user], businesses)
    assert len(VersionedStore(spark, f"{run.out_dir}/model").versions()) == 1


@parametrize_runs(serving.recommend_unseen)
def test_unseen_recommendations_exclude_rated_businesses(run):
    ratings = checks.read_valid_ratings(run.site)
    users, businesses = checks.assert_fitted(run.rows, ratings)
    ratings_by_user = checks.group_by_key(ratings, "user_id")
    for user, recs in get_recommendation_lists(run.rows):
        unrated_ids = businesses.keys() - {
            rating["business_id"] for rating in ratings_by_user[user]
        }
        checks.assert_top_k_scores(
            recs, users[user], {key: businesses[key] for key in unrated_ids}
        )


@parametrize_runs(serving.recommend_in_home_city)
def test_home_city_recommendations_contain_only_open_local_businesses(run):
    ratings = checks.read_valid_ratings(run.site)
    business_rows = read_rows(run.site, "businesses")
    users, businesses = checks.assert_fitted(run.rows, ratings)
    cities = {
        row["business_id"]: (row["city"] or "").strip(" ").lower()
        for row in business_rows
    }
    open_ids = {
        row["business_id"] for row in business_rows if row["is_open"] == 1
    } & businesses.keys()
    home_cities = checks.get_values_by_id(run.rows, "user", "home_city")
    ratings_by_user = checks.group_by_key(ratings, "user_id")

    for user, recs in get_recommendation_lists(run.rows):
        city_counts = Counter(
            filter(
                None, (cities.get(row["business_id"]) for row in ratings_by_user[user])
            )
        )
        assert home_cities[user] == min(
            city_counts, key=lambda city: (-city_counts[city], city), default=None
        )
        candidates = {
            key: businesses[key] for key in open_ids if cities[key] == home_cities[user]
        }
        checks.assert_top_k_scores(recs, users[user], candidates)


@parametrize_runs(serving.recommend_from_friends)
def test_cold_start_recommendations_use_mean_friend_vector(spark, run):
    users, businesses = checks.extract_vectors(
        fit(read_ratings(spark, run.site)).vectors().collect()
    )
    cold_start_users = (
        x for x in read_rows(run.site, "reviewers") if x["user_id"] not in users
    )
    friends_by_user = {
        x["user_id"]: users.keys() & set(x["friends"] or []) for x in cold_start_users
    }
    assert run.rows
    assert sorted(row.user_id for row in run.rows) == sorted(
        filter(friends_by_user.get, friends_by_user)
    )
    for user, n_friends, recs in run.rows:
        assert n_friends == len(friends_by_user[user])
        mean_vector = np.mean(
            [users[friend] for friend in friends_by_user[user]], axis=0
        )
        checks.assert_top_k_scores(recs, mean_vector, businesses)


@parametrize_runs(serving.explain_recommendations)
def test_explanation_reports_largest_score_contribution(spark, run):
    users, businesses = checks.extract_vectors(
        fit(read_ratings(spark, run.site)).vectors().collect()
    )
    ratings_by_user = checks.group_by_key(
        checks.read_valid_ratings(run.site), "user_id"
    )
    assert sorted(row[:2] for row in run.rows) == sorted(product(users, (1, 2, 3)))
    for row in run.rows:
        user_ratings = ratings_by_user[row.user_id]
        rated_vectors = np.array(
            [businesses[rating["business_id"]] for rating in user_ratings]
        )
        normal_matrix = rated_vectors.T @ rated_vectors + 0.01 * len(
            user_ratings
        ) * np.eye(3)
        weights = rated_vectors @ np.linalg.solve(
            normal_matrix, businesses[row.business_id]
        )
        contributions = Counter()
        for rating, weight in zip(user_ratings, weights):
            contributions[rating["business_id"]] += rating["stars"] * weight
        reason_stars = [
            rating["stars"]
            for rating in user_ratings
            if rating["business_id"] == row.reason_id
        ]
        assert row.business_id not in contributions
        assert row.score == pytest.approx(contributions.total(), abs=1e-3)
        assert row.contribution == pytest.approx(max(contributions.values()), abs=1e-3)
        assert row.contribution == pytest.approx(contributions[row.reason_id], abs=1e-3)
        assert row.reason_stars == pytest.approx(np.mean(reason_stars))


@parametrize_runs(serving.recommend_audiences)
def test_audiences_contain_top_scoring_users(run):
    users, businesses = checks.assert_fitted(
        run.rows, checks.read_valid_ratings(run.site)
    )
    for business, audience in get_recommendation_lists(
        run.rows, "business", "audience"
    ):
        checks.assert_top_k_scores(audience, businesses[business], users)


@parametrize_runs(similarity.similar_businesses_by_factors)
def test_similar_businesses_have_highest_cosine_similarity(run):
    _, businesses = checks.assert_fitted(run.rows, checks.read_valid_ratings(run.site))
    unit_vectors = {
        key: vector / np.linalg.norm(vector) for key, vector in businesses.items()
    }
    for business, neighbours in get_recommendation_lists(
        run.rows, "business", "neighbours"
    ):
        candidates = {
            key: vector for key, vector in unit_vectors.items() if key != business
        }
        checks.assert_top_k_scores(neighbours, unit_vectors[business], candidates)


@parametrize_runs(serving.approx_top_recommendations)
def test_approximate_recommendations_have_exact_scores_and_high_recall(run):
    users, businesses = checks.assert_fitted(
        run.rows, checks.read_valid_ratings(run.site)
    )
    business_matrix = np.array(list(businesses.values()))
    hits = []
    for user, recs in get_recommendation_lists(run.rows):
        assert len(recs) == 3
        checks.assert_top_k_scores(
            recs, users[user], {key: businesses[key] for key, _ in recs}
        )
        hits += [
            score >= np.sort(business_matrix @ users[user])[-3] - 1e-4
            for _, score in recs
        ]
    assert np.mean(hits) >= 0.95


@parametrize_runs(serving.catalogue_exposure)
def test_exposure_counts_recommendations_per_business(run):
    users, businesses = checks.assert_fitted(
        run.rows, checks.read_valid_ratings(run.site)
    )
    exposure_counts = checks.get_values_by_id(run.rows, "business", "n_listed")
    n_listed = np.array([exposure_counts[business] for business in businesses])
    scores = np.array(list(users.values())) @ np.array(list(businesses.values())).T
    fourth_best, third_best = np.sort(scores)[:, -4:-2].T[:, :, None]
    assert np.all((scores > fourth_best + 1e-4).sum(axis=0) <= n_listed)
    assert np.all((scores > third_best - 1e-4).sum(axis=0) >= n_listed)
    assert n_listed.sum() == 3 * len(users)
    reach = {
        business: count / len(users) for business, count in exposure_counts.items()
    }
    assert checks.get_values_by_id(run.rows, "business", "reach") == pytest.approx(
        reach
    )


@parametrize_runs(serving.refresh_recommendation_table, on=["odd"])
def test_refresh_upserts_only_changed_lists_and_is_idempotent(spark, run):
    ratings = checks.read_valid_ratings(run.site)
    users, businesses = checks.assert_fitted(run.rows, ratings)
    old_ratings = checks.before_cutoff(ratings)
    old_users, old_businesses = checks.assert_fitted(
        run.rows, old_ratings, "old_vector"
    )
    for row in (row for row in run.rows if row.side == "user"):
        checks.assert_top_k_ids(row.new_list, users[row.id], businesses)
        if row.id in old_users:
            checks.assert_top_k_ids(row.old_list, old_users[row.id], old_businesses)
            assert row.outcome == (
                "unchanged" if row.old_list == row.new_list else "updated"
            )
        else:
            assert (row.old_list, row.outcome) == (None, "inserted")

    rerun_rows = serving.refresh_recommendation_table(
        spark, run.site, run.out_dir
    ).collect()
    checks.assert_same_rows(rerun_rows, run.rows)
    table = UpsertTable(
        spark, f"{run.out_dir}/lists", "id string, list array<string>", ["id"]
    )
    assert dict(table.read().collect()) == checks.get_values_by_id(
        run.rows, "user", "new_list"
    )
    n_changed = sum(row.outcome in ("inserted", "updated") for row in run.rows)
    assert table.changes().count() == len(old_users) + n_changed


@parametrize_runs(similarity.segment_users_by_taste)
def test_user_segments_are_near_kmeans_convergence(run):
    def compute_centroids_and_cost(segments):
        centroids = np.array(
            [unit_vectors[segments == segment].mean(axis=0) for segment in range(8)]
        )
        return centroids, np.sum((unit_vectors - centroids[segments]) ** 2)

    users, _ = checks.assert_fitted(run.rows, checks.read_valid_ratings(run.site))
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in users.values()]
    )
    segments, centres = (
        [x for _, x in get_recommendation_lists(run.rows, name=n)]
        for n in ("segment", "centre")
    )
    centroids, cost = compute_centroids_and_cost(np.array(segments))
    np.testing.assert_allclose(centres, centroids[segments], atol=1e-5)
    nearest_segments = np.linalg.norm(unit_vectors[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    assert compute_centroids_and_cost(nearest_segments)[1] > 0.99 * cost


def test_segment_count_does_not_exceed_distinct_normalized_vectors(spark):
    vectors = [(1, [1.0, 0.0]), (2, [3.0, 0.0]), (3, [0.0, 0.0])]
    rows = cluster_users(
        spark.createDataFrame(vectors, ["id", "vector"]), 2, 8, 0
    ).collect()
    assert {row.segment for row in rows} == {0, 1}
    assert {row.id: row.centre for row in rows} == {1: [1, 0], 2: [1, 0], 3: [0, 0]}
