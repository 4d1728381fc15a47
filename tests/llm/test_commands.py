"""Tests for the corpus jobs CLI."""

import pytest

from lexmill import cli
from lexmill.llm.__main__ import main
from tests.llm.samples import generate_prose
from tests.support.compare import assert_rows_equal
from tests.support.tables import write_rows


@pytest.fixture
def saved_result(spark, tmp_path, monkeypatch):
    """Return a function that runs a command on two pairs of duplicate texts and reads its output."""
    monkeypatch.setattr(cli, "get_session", lambda _: spark)
    rows = [
        (doc_id, generate_prose(doc_id % 2, 40), None, None, None)
        for doc_id in range(4)
    ]
    write_rows(tmp_path / "documents.parquet", "documents", rows)

    def run(*command):
        main([*command, str(tmp_path), "--save", str(tmp_path / "result")])
        return spark.read.parquet(str(tmp_path / "result"))

    return run


def test_options_are_passed_to_job(saved_result):
    shards = saved_result("shard-manifest", "--n-shards", "2").select(
        "doc_id", "shard", "slot"
    )
    assert_rows_equal(shards, [(0, 0, 0), (1, 0, 1), (2, 1, 0), (3, 1, 1)])


def test_duplicates_share_fingerprint_class(saved_result):
    assert_rows_equal(
        saved_result("fingerprint-classes"),
        [(0, 0, 2), (1, 1, 2), (2, 0, 2), (3, 1, 2)],
    )
