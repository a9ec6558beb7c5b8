"""Test the size estimates and graph connectivity of the rating matrix."""

import pytest

from starweave.operators.dense_core import find_k_core
from starweave.operators.graph import connected_components
from starweave.plans import structure
from tests import checks
from tests.runs import parametrize_runs

EDGE_SCHEMA = "user_id string, business_id string"


@parametrize_runs(structure.approx_matrix_size)
def test_monthly_estimates_are_close_to_exact_counts(run):
    ratings = [
        x | {"month": x["delivered_on"].replace(day=1)}
        for x in checks.read_valid_ratings(run.site)
    ]
    assert sorted(row.month_start for row in run.rows) == sorted(
        checks.count_by_key(ratings, "month")
    )
    for row in run.rows:
        pairs = [
            (x["user_id"], x["business_id"])
            for x in ratings
            if x["month"] <= row.month_start
        ]
        distinct_counts = [len(set(values)) for values in (*zip(*pairs), pairs)]
        assert row.n_ratings == len(pairs)
        assert row[2:] == pytest.approx(distinct_counts, rel=0.03)


def test_connected_components_handles_long_chains(spark):
    edges = [
        (f"{chain}{n}", f"{chain}{n + offset:04d}")
        for chain, length in (("a", 700), ("b", 40))
        for n in range(length)
        for offset in (0, 1)
    ]
    vertices = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
    assert len(vertices) == 2 * 740 + 2
    assert {(row.id[0], *row[2:]) for row in vertices} == {
        ("a", "a0000", 700, 701),
        ("b", "b0000", 40, 41),
    }


@pytest.mark.parametrize("length", [7, 1000])
def test_low_degree_pruning_cascades_and_preserves_k_core(spark, caplog, length):
    caplog.set_level("INFO", "starweave")
    core_edges = [
        (f"u{user}", f"b{business}") for user in range(3) for business in range(3)
    ]
    non_core_edges = [
        (f"v{n}", f"c{n + offset}") for n in range(length) for offset in range(3)
    ]
    edges_df = spark.createDataFrame(
        [*core_edges, *core_edges, *non_core_edges, ("u0", "c0")], EDGE_SCHEMA
    )
    assert sorted(row[1:] for row in find_k_core(edges_df).collect()) == [
        (f"{side}{n}", 3) for side in "bu" for n in range(3)
    ]
    assert 1 < sum("dense core, pass" in line for line in caplog.messages) <= 8
