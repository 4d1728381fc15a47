"""Tests for byte-balanced sharding."""

import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from lexmill.llm import jobs
from lexmill.llm.sharding import assign_shards, write_shards
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows


def assign_shards_sequentially(sizes, n_shards):
    """Yield ``(shard, slot, byte_offset)`` for each size in a single sequential pass."""
    total = sum(sizes)
    offset = 0
    row_counts = [0] * n_shards
    for size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * total)
        yield shard, row_counts[shard], offset
        row_counts[shard] += 1
        offset += size


def test_manifest_matches_sequential_assignment_and_is_balanced(spark, data_dir):
    rows = read_rows(data_dir, "documents")
    texts = sorted((row["doc_id"], (row["text"] or "").encode()) for row in rows)
    sizes = [len(text) + 1 for _, text in texts]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", shard, slot, None, offset)
        for (doc_id, text), (shard, slot, offset) in zip(
            texts, assign_shards_sequentially(sizes, 16)
        )
    ]
    assert_rows_equal(
        jobs.shard_manifest(spark, data_dir),
        expected,
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int, byte_offset bigint",
    )
    for shard in range(16):
        shard_bytes = sum(row[1] for row in expected if row[4] == shard)
        assert abs(shard_bytes - sum(sizes) / 16) <= max(sizes)


@pytest.mark.parametrize("n_shards", [1, 4, 100])
def test_assigns_slot_to_every_edge_case_row(spark, n_shards):
    rows = assign_shards(
        add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)), n_shards
    ).collect()
    assert_columns_preserved(rows, "size", "shard", "slot")
    rows.sort(key=lambda row: row.byte_offset)
    ids = sorted(doc_id for doc_id, *_ in EDGE_CASE_ROWS if doc_id is not None)
    assert [row.doc_id for row in rows] == [None, None, *ids]
    sizes = [len((row.text or "").encode()) + 1 for row in rows]
    assignments = [(row.shard, row.slot, row.byte_offset) for row in rows]
    assert assignments == list(assign_shards_sequentially(sizes, n_shards))


def test_hot_key_is_spread_across_partitions(spark):
    docs = make_documents(spark, [(i, f"text {i}", "hot") for i in range(2000)])
    sharded_df = assign_shards(docs, 2, order_by="source").select(
        "slot", spark_partition_id()
    )
    partition_ids = [partition_id for _, partition_id in sharded_df.collect()]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_written_shards_are_sorted_by_doc_id(spark, tmp_path):
    ids = random.Random(0).sample(range(300), 300)
    write_shards(
        make_documents(spark, [(i, "nine char") for i in ids]), tmp_path / "out", 3
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        stored_ids = [
            i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert stored_ids == list(range(100 * shard, 100 * shard + 100))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 4).isEmpty()
