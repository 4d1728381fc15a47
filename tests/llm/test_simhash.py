"""Tests for SimHash fingerprints, the Hamming trie join and near-duplicate grouping."""

import random

import pytest

from lexmill.llm import hamming_trie, jobs
from lexmill.llm.simhash import drop_near_duplicates, simhash_groups
from tests.brute_force.graph import connected_components
from tests.llm import brute_force as brute
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows

NEAR_DUPLICATES = [
    (100 + i, f"{generate_prose(7, 3000)} ending {i}") for i in range(12)
]


def generate_fingerprint_chains(rng):
    """Generate chains that flip 1-5 bits per step, giving Hamming distances above and below 3."""
    fingerprints = {0, 7, 2**63, 2**64 - 1}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 25)):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value)
    return [value - 2**64 * (value >> 63) for value in fingerprints]


def assert_join_matches_brute_force(spark, fingerprints, max_distance):
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    links = hamming_trie.hamming_links(df, max_distance).collect()
    close_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert sorted(connected_components(links)) == sorted(
        connected_components(close_pairs)
    )
    return len(links), len(close_pairs)


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_trie_join_components_match_brute_force(spark, max_distance):
    assert_join_matches_brute_force(
        spark, generate_fingerprint_chains(random.Random(0)), max_distance
    )


def test_dense_subtree_is_split_without_emitting_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hamming_trie, "FINGERPRINTS_PER_WALK", 400)
    monkeypatch.setattr(hamming_trie, "PAIRS_PER_STEP", 100)
    dense_cluster = [high << 52 | low << 20 for high in range(32) for low in range(32)]
    fingerprints = list(
        {*dense_cluster, *generate_fingerprint_chains(random.Random(1))}
    )
    n_links, n_close_pairs = assert_join_matches_brute_force(spark, fingerprints, 3)
    assert n_links < n_close_pairs / 4


def test_rejects_out_of_range_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        hamming_trie.hamming_links(spark.range(1).toDF("fingerprint"), 64)


def test_groups_match_brute_force_on_sample_documents(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    schema = "doc_id bigint, fingerprint string, component_id bigint, group_size bigint"
    assert_rows_equal(
        jobs.near_duplicate_groups(spark, sample_dir),
        brute.simhash_groups(rows),
        schema,
    )


def test_groups_match_brute_force_on_edge_case_rows(spark, as_if_large):
    rows = EDGE_CASE_ROWS + NEAR_DUPLICATES
    assert_rows_equal(
        simhash_groups(add_conflicting_columns(make_documents(spark, rows))),
        brute.simhash_groups(rows),
    )


def test_dedup_keeps_one_complete_row_per_group(spark):
    deduplicated_rows = drop_near_duplicates(
        add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS + NEAR_DUPLICATES))
    ).collect()
    assert_columns_preserved(deduplicated_rows)
    expected = [-(2**63), 1, 3, 6, 7, 8, 9, 9, 100, 2**63 - 1, None]
    assert sorted((row.doc_id for row in deduplicated_rows), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(make_documents(spark, [])).isEmpty()
