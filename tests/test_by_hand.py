"""Test jobs on a minimal dataset against hand-computed expected values."""

from datetime import date, datetime
from itertools import count
from math import sqrt

import pytest

from starweave.concurrency import run_concurrently
from starweave.plans import (
    evaluation,
    experiments,
    preparation,
    serving,
    similarity,
    structure,
)
from tests import checks, sites

# Reviews from 2022, with IDs that hash into the training split.
TRAIN = [("ann", "inn", 5.0), ("bob", "inn", 3.0), ("bob", "pub", 2.0)]
# Reviews from 2023, with IDs that hash into the test split. Only the first two can be scored.
TEST = [
    ("ann", "pub", 3.0),
    ("ann", "inn", 1.0),
    ("cy", "inn", 4.0),
    ("ann", "spa", 5.0),
]

# At rank 1, a business factor is its mean rating / 1.01; ann's is fit to one training rating.
INN, PUB = 4 / 1.01, 2 / 1.01
ANN_FACTOR = 5 * INN / (INN**2 + 0.01)
AT_INN = ANN_FACTOR * INN
AT_PUB = ANN_FACTOR * PUB
RANK_ONE_RMSE = sqrt(((AT_INN - 1) ** 2 + (3 - AT_PUB) ** 2) / 2)

ID_INDICES = {"ann": 0, "bob": 1, "cy": 2, "inn": 0, "pub": 1, "spa": 2}
EXPECTED = {
    preparation.index_ratings: [
        (*x, ID_INDICES[x[0]], ID_INDICES[x[1]]) for x in TRAIN + TEST
    ],
    preparation.numbered_names: [
        ("user", 0, "ann", "Ann"),
        ("user", 2, "cy", None),
        ("business", 0, "inn", "The Inn"),
    ],
    preparation.liked_sets: [
        ("ann", ["inn", "pub", "spa"], ["inn", "pub", "spa"], 3, 3),
        ("bob", ["inn", "pub"], ["inn"], 2, 1),
        ("cy", ["inn"], ["inn"], 1, 1),
    ],
    structure.rating_matrix_profile: [
        ("user", 1, 1, 1, 1, 1, 4.0),
        ("user", 2, 1, 2, 2, 2, 2.5),
        ("user", 4, 1, 4, 3, 4, 3.5),
        ("business", 1, 1, 1, 1, 1, 5.0),
        ("business", 2, 1, 2, 2, 2, 2.5),
        ("business", 4, 1, 4, 3, 4, 3.25),
    ],
    evaluation.cold_start_report: [
        ("scored", 2, 1, 2, 2.0),
        ("cold_user", 1, 1, 1, 4.0),
        ("cold_business", 1, 1, 1, 5.0),
        ("cold_both", 0, 0, 0, None),
    ],
    evaluation.held_out_errors: [
        ("overall_mean", 2, sqrt(((1 / 3) ** 2 + (7 / 3) ** 2) / 2), 4 / 3),
        ("user_mean", 2, sqrt((2**2 + 4**2) / 2), 3.0),
        ("business_mean", 2, sqrt((1**2 + 3**2) / 2), 2.0),
        ("rank_one", 2, RANK_ONE_RMSE, (AT_INN - 1 + 3 - AT_PUB) / 2),
    ],
    evaluation.error_by_activity: [
        ("user", 1, 2, 2.0, (AT_INN + AT_PUB) / 2, RANK_ONE_RMSE, 0),
        ("business", 1, 1, 3.0, AT_PUB, 3 - AT_PUB, 0),
        ("business", 2, 1, 1.0, AT_INN, AT_INN - 1, 0),
    ],
    evaluation.held_out_rankings: [("ann", 2, ["inn", "pub"], ["pub"], 1)],
    experiments.rolling_backtest: [
        (2022, 0, 3, 0, None),
        (2023, 3, 4, 2, RANK_ONE_RMSE),
    ],
    serving.recommend_popular_named: [
        ("cy", 1, None, "pub", None, 1),
        ("cy", 2, None, "spa", None, 1),
        ("dee", 1, "Dee", "inn", "The Inn", 3),
        ("dee", 2, "Dee", "pub", None, 1),
        ("dee", 3, "Dee", "spa", None, 1),
    ],
}


def make_split_reviews(ratings, year, is_train):
    ids = (f"r{n}" for n in count() if (checks.md5(f"r{n}") < "cccc") == is_train)
    dates = {"reviewed_at": datetime(year, 6, 1), "delivered_on": date(year, 6, 2)}
    return [
        row | dates | {"review_id": review_id}
        for row, review_id in zip(sites.make_reviews(ratings), ids)
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = sites.write_dataset(
        tmp_path_factory.mktemp("by_hand"),
        reviews=make_split_reviews(TRAIN, 2022, True)
        + make_split_reviews(TEST, 2023, False),
        reviewers=[
            {"user_id": "cy"},
            *({"user_id": x, "name": x.title()} for x in ("ann", "dee")),
        ],
        businesses=[{"business_id": "inn", "name": "The Inn"}, {"business_id": "zoo"}],
    )
    tasks = (lambda job=job: job(spark, data_dir).collect() for job in EXPECTED)
    return dict(zip(EXPECTED, run_concurrently(spark, *tasks)))


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_hand_computed_rows(results, job):
    checks.assert_same_rows(results[job], EXPECTED[job])


def test_similar_users_require_five_likes_and_jaccard_of_at_least_half(spark, tmp_path):
    likes = {"a": range(6), "b": range(2, 8), "c": range(4, 9), "too few": range(4)}
    ratings = [(user, f"b{n}", 5.0) for user, liked in likes.items() for n in liked]
    data_dir = sites.write_dataset(
        tmp_path, reviews=sites.make_reviews([*ratings * 2, ("a", "b9", 2.0)])
    )
    actual = similarity.approx_similar_users(spark, data_dir).collect()
    checks.assert_same_rows(actual, [("a", "b", 4, 4 / 8), ("b", "c", 4, 4 / 7)])
