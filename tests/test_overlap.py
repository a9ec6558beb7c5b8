"""Test shared-fan counts when several heavy users like much of the catalogue."""

import random

import pytest

from starweave.limits import PAIRING_LIMIT
from starweave.operators import shared_fans
from starweave.plans import similarity, similarity_sql
from tests import checks, sites


@pytest.mark.parametrize("n_bots, share_liked", [(2, 0.8), (4, 0.8), (4, 1.0)])
def test_heavy_users_are_counted_exactly_without_pair_explosion(
    spark, settings, tmp_path, monkeypatch, n_bots, share_liked
):
    rng = random.Random(3)
    business_ids = [f"b{i}" for i in range(1500)]
    likes = [
        (f"bot{n}", x)
        for n in range(n_bots)
        for x in business_ids
        if rng.random() < share_liked
    ]
    likes += [
        (f"u{n}", x)
        for n in range(300)
        for x in rng.sample(business_ids[: 5 * n + 5], 5)
    ]
    likes += [(f"fan{n}", x) for n in range(450) for x in business_ids[:2]]
    data_dir = sites.write_dataset(
        tmp_path, reviews=sites.make_reviews((*like, 5.0) for like in likes)
    )

    complete_counts = shared_fans._complete_counts
    candidate_counts = []

    def spy_complete_counts(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return complete_counts(candidates_df, *args)

    monkeypatch.setattr(shared_fans, "_complete_counts", spy_complete_counts)
    settings({PAIRING_LIMIT.setting: "50"})
    _, expected = checks.run_sql(data_dir, similarity_sql.BUSINESSES_WITH_SHARED_FANS)
    checks.assert_same_rows(
        similarity.similar_businesses_by_likes(spark, data_dir).collect(), expected
    )
    assert candidate_counts[0] < 20 * len(business_ids)


def test_materialized_rows_scale_linearly_with_catalogue_despite_heavy_users(
    spark, settings, tmp_path, written
):
    settings({PAIRING_LIMIT.setting: "50"})
    rng, row_counts = random.Random(4), []
    for size in (400, 800):
        bot_samples = (rng.sample(range(size), size // 2) for _ in range(20))
        likes = [
            (f"bot{n}", f"b{x}") for n, sample in enumerate(bot_samples) for x in sample
        ]
        likes += [
            (f"keen{n}", f"b{x}")
            for n in range(size // 6)
            for x in range(5 * n, 5 * n + 55)
        ]
        likes += [
            (f"u{n}", f"b{x}") for n in range(size) for x in rng.sample(range(size), 3)
        ]
        reviews = sites.make_reviews((*like, 5.0) for like in likes)
        data_dir = sites.write_dataset(tmp_path / str(size), reviews=reviews)
        actual = similarity.similar_businesses_by_likes(spark, data_dir).collect()
        _, expected = checks.run_sql(
            data_dir, similarity_sql.BUSINESSES_WITH_SHARED_FANS
        )
        checks.assert_same_rows(actual, expected)
        row_counts.append(sum(table.n_rows for table in written))
        written.clear()
    assert row_counts[1] < 2.2 * row_counts[0]
