"""Tests for SpotSigs signatures, Jaccard similarity and near-duplicate classes."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence

from lexmill.llm.spotsigs import (
    signatures_to_hex,
    length_partition,
    pruned_jaccard,
    spot_signatures,
    spotsig_classes,
)
from tests.llm import brute_force as brute
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal


def test_signature_jaccard_similarity_matches_brute_force(spark):
    text = "Home. The quick brown fox is jumping over a very lazy old dog"
    pairs = [
        (text, text.upper().replace(" ", ", ") + " | Imprint | Contact"),
        (text, "Der Hund ist müde, und die Katze ist"),
        (LONG_TEXT, LONG_TEXT[:-2000]),
        ("one two three four five six seven", "one two three four five six eight"),
        ("the of the", "the"),
        (None, " ?! "),
        ("", "word"),
    ]
    a, b = spot_signatures("a"), spot_signatures("b")
    similarity_df = spark.createDataFrame(pairs, "a string, b string").select(
        F.size(a), pruned_jaccard(a, b), signatures_to_hex(a) == signatures_to_hex(b)
    )
    signatures = [[*map(brute.spot_signatures, pair)] for pair in pairs]
    assert_rows_equal(
        similarity_df, [(len(x), brute.jaccard(x, y), x == y) for x, y in signatures]
    )
    assert (
        signatures[0][0]
        == signatures[0][1]
        >= {("the", "quick", "brown", "fox", "jumping")}
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_compatible_lengths_map_to_same_or_adjacent_partitions(spark, threshold):
    sizes_df = spark.range(1, 600).select("id", length_partition(col("id"), threshold))
    partition_by_size = dict(sizes_df.collect())
    for size in range(1, 300):
        assert partition_by_size[int(size / threshold)] - partition_by_size[size] <= 1


def test_jaccard_prunes_pairs_by_set_size(spark):
    similarity_df = spark.range(3, 6).select(
        "id", pruned_jaccard(sequence(lit(1), "id"), lit([1, 2, 3, 4, 5]), 0.8)
    )
    assert_rows_equal(similarity_df, [(3, None), (4, 0.8), (5, 1.0)])


def test_classes_match_brute_force(spark):
    rng, rows = random.Random(0), list(EDGE_CASE_ROWS)
    for cluster in range(8):
        words = generate_prose(2000 + cluster, 120).split()
        for _ in range(10):
            words = words[: len(words) - rng.randrange(6)]
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = "changed"
            rows.append((100 + len(rows), " ".join(words)))
    signatures = [brute.spot_signatures(row[1]) for row in rows]
    groups = brute.groups(signatures, lambda a, b: brute.jaccard(a, b) >= 0.8)
    assert_rows_equal(
        spotsig_classes(add_conflicting_columns(make_documents(spark, rows))),
        [
            (row[0], brute.min_doc_id(rows, group), len(group))
            for row, group in zip(rows, groups)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert spotsig_classes(make_documents(spark, [])).isEmpty()
