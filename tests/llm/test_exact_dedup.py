"""Tests for exact deduplication and the Bloom filters that let most rows skip its shuffle."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, xxhash64

from lexmill.llm import bloom, jobs, jobs_sql
from lexmill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.brute_force import lower_ascii
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    add_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal


def expected_report(rows):
    distinct_docs = {(doc_id, lower_ascii(text)) for doc_id, text, *_ in rows}
    for doc_id, text in distinct_docs:
        ids = [other_id for other_id, other_text in distinct_docs if other_text == text]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(ids), doc_id == keep_id, sha256(
            text.encode()
        ).hexdigest()


def test_duplicate_report_matches_sql(spark, data_dir):
    report = jobs.exact_duplicate_report(spark, data_dir)
    assert_matches_sql(report, jobs_sql.EXACT_DUPLICATE_REPORT, data_dir)


@pytest.mark.parametrize("filter_bytes", [1, bloom.MAX_FILTER_BYTES])
def test_handles_edge_cases_and_skew_at_any_filter_size(
    spark, as_if_large, filter_bytes
):
    rows = EDGE_CASE_ROWS + [
        (100 + i, "Hot" if i % 3 == 0 else f"cold {i}") for i in range(900)
    ]
    report = find_exact_duplicates(
        add_conflicting_columns(make_documents(spark, rows)),
        max_filter_bytes=filter_bytes,
    )
    assert_rows_equal(report, expected_report(rows))


def test_keeps_one_row_per_text_with_all_columns(spark):
    deduplicated = drop_exact_duplicates(
        add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    ).collect()
    assert_columns_preserved(deduplicated)
    expected = [
        doc_id
        for doc_id, _, _, is_kept, _ in expected_report(EDGE_CASE_ROWS)
        if is_kept
    ]
    assert sorted((row.doc_id for row in deduplicated), key=str) == sorted(
        expected, key=str
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    values = spark.range(100_000).union(spark.range(0, 100_000, 50))
    candidates = values.filter(
        bloom.build_duplicate_filter(values.select(xxhash64("id")))(xxhash64("id"))
    )
    counts = dict(candidates.groupBy(col("id") % 50 == 0).count().collect())
    assert counts[True] == 4000
    assert counts.get(False, 0) < 1500


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
