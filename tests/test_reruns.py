"""Test that stateful jobs process new input on a rerun and write nothing if there is none."""

import random
from datetime import date

import pytest

from starweave.operators.indexing import StoredDictionary
from starweave.operators.model import FactorModel
from starweave.plans import nightly, preparation, serving, training
from starweave.sources.changelog import UpsertTable
from starweave.sources.store import VersionedStore
from tests import checks, sites


def make_review(name, stars=4.0):
    return {
        "review_id": name,
        "user_id": name,
        "business_id": f"of {name}",
        "stars": stars,
    }


class IncrementalDataset:
    """A small dataset that accepts new input files, with an output directory shared by all runs."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.data = folder / "data"
        self.out = folder / "out"
        rng = random.Random(0)
        ratings = [(f"u{n % 9}", f"b{rng.randrange(6)}", 4.0) for n in range(60)]
        lines = sites.make_line_rows([make_review("first")])
        sites.write_dataset(
            self.data, reviews=sites.make_reviews(ratings), review_lines=lines
        )

    def run(self, job):
        return job(self.spark, str(self.data), str(self.out)).collect()

    def run_twice(self, job):
        """Return the job's rows, asserting that a rerun matches them and writes no new files."""
        rows = self.run(job)
        output_paths = sorted(self.out.rglob("*"))
        checks.assert_same_rows(self.run(job), rows)
        assert sorted(self.out.rglob("*")) == output_paths
        return rows

    def land_review(self, name):
        row = make_review(name) | {"delivered_on": date(2024, 12, 31)}
        sites.write_rows(
            self.data / "reviews.parquet" / f"{name}.parquet", "reviews", [row]
        )

    def replace_export(self, *records):
        path = self.data / "review_lines.parquet" / "part-0.parquet"
        sites.write_rows(path, "review_lines", sites.make_line_rows(records))


@pytest.fixture
def site(spark, tmp_path):
    return IncrementalDataset(spark, tmp_path)


def test_rerun_assigns_next_indices_to_new_ids(spark, site):
    before = site.run(preparation.extend_id_index)
    site.land_review("landed")
    after = site.run_twice(preparation.extend_id_index)
    added = [("user", "landed", 9, True), ("business", "of landed", 6, True)]
    checks.assert_same_rows(after, before + added)
    assert StoredDictionary(spark, str(site.out)).read().count() == len(after)


def test_rerun_upserts_recommendations_for_new_ratings(spark, site):
    site.run(serving.refresh_recommendation_table)
    site.land_review("landed")
    rows = site.run_twice(serving.refresh_recommendation_table)
    checks.assert_fitted(rows, checks.read_valid_ratings(str(site.data)))
    assert checks.get_values_by_id(rows, "user", "outcome")["landed"] == "inserted"
    table = UpsertTable(
        spark, f"{site.out}/lists", "id string, list array<string>", ["id"]
    )
    assert dict(table.read().collect()) == checks.get_values_by_id(
        rows, "user", "new_list"
    )


def test_rerun_trains_to_convergence_with_new_ratings(spark, site):
    site.run(training.fit_factors_until_converged)
    site.land_review("landed")
    rows = site.run_twice(training.fit_factors_until_converged)
    checks.assert_fitted(rows, checks.read_valid_ratings(str(site.data)))
    assert FactorModel.load(
        VersionedStore(spark, str(site.out)).latest()
    ).vectors().count() == len(rows)


def test_rerun_publishes_second_export_on_same_night(spark, site):
    site.run(nightly.nightly_retrain_and_publish)
    site.replace_export(make_review("second"))
    rows = site.run_twice(nightly.nightly_retrain_and_publish)
    assert {"first", "second"} <= {row.user_id for row in rows}
    published_df = (
        VersionedStore(spark, f"{site.out}/serving").latest().table("business")
    )
    assert {"of first", "of second"} <= {row.id for row in published_df.collect()}
