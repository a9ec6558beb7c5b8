"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from starweave.llm import jobs
from starweave.llm.corpus import store
from starweave.llm.hamming_join import hamming_links
from starweave.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.corpora import (
    create_documents_df,
    has_its_extras,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    read_sample_texts,
)
from tests.runs import parametrize_runs


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_close_pairs(fingerprints, max_distance):
    return (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    )


def reference_simhash_dedup(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_close_pairs(set(fingerprints), 4)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            x
            for (x, _), other in zip(rows, fingerprints)
            if other in components[fingerprint] and x is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


def make_near_duplicates():
    long_text = generate_text(1, 70_000)
    rows = [
        (n, f"{generate_text(0, 400)} {generate_text(n, n % 9)}") for n in range(10, 40)
    ]
    return [
        *rows,
        (1, long_text),
        (2, f"{long_text.upper()} more"),
        (3, "One two"),
        (4, "É"),
        (5, "é"),
    ]


@pytest.mark.parametrize(
    "distance, node_size", [(4, 1000), (4, 60), (0, 1000), (7, 1000)]
)
def test_hamming_links_match_brute_force_components(spark, distance, node_size):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(fingerprints))
    table = pa.table({"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)})
    edges = hamming_links(
        store(spark.createDataFrame(table)), distance, node_size
    ).collect()
    actual = find_connected_components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    )
    assert actual == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_dense_cluster_yields_spanning_forests_instead_of_all_pairs(spark):
    cluster_df = spark.range(4096).selectExpr("shiftleft(id, 14) AS fingerprint")
    assert hamming_links(store(cluster_df), 4).count() == 2 * 4095


def test_groups_near_duplicates_and_edge_cases(spark, either_path):
    rows = make_near_duplicates() + make_edge_case_rows()
    actual = group_near_duplicates(create_documents_df(spark, rows)).collect()
    assert_same_rows(
        ((x, fingerprint % 2**64, group) for x, fingerprint, group in actual),
        reference_simhash_dedup(rows),
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = [*make_near_duplicates(), (None, "one  TWO"), *make_edge_case_rows()]
    docs = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    expected = {
        row
        for row, (x, _, group) in zip(rows, reference_simhash_dedup(rows))
        if x == group
    }
    actual = deduped_df.collect()
    assert_same_rows((row[:2] for row in actual), expected)
    assert deduped_df.columns == docs.columns and all(map(has_its_extras, actual))


@parametrize_runs(jobs.find_near_duplicates, on=["sample"])
def test_job_matches_brute_force_reference(run):
    expected = reference_simhash_dedup([*read_sample_texts(run.site).items()])
    assert_same_rows(
        run.rows,
        (
            (doc_id, f"{fingerprint:016x}", group)
            for doc_id, fingerprint, group in expected
        ),
    )
