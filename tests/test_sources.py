"""Tests for readers, writers, scratch storage and atomic loads."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from lexmill.sources import scratch, sinks
from lexmill.sources.filesystem import Location, get_size_in_bytes
from lexmill.sources.ledger import TableLayout, Ledger
from lexmill.sources.tables import read_table
from tests.support.compare import assert_rows_equal
from tests.support.tables import append_rows

SPECIAL_CHAR_FILENAMES = [
    "a b.txt",
    "a+b.txt",
    "a%20b.txt",
    "100%.txt",
    "[x] (3).txt",
    "é{1}.txt",
]


@pytest.fixture
def folder(tmp_path):
    folder = tmp_path / "some [files]"
    (folder / "day=1").mkdir(parents=True)
    (folder / "day=1" / "nested.txt").write_text("nested")
    (folder / "empty.txt").touch()
    for name in SPECIAL_CHAR_FILENAMES:
        (folder / name).write_bytes(b"one\r\ntwo")
    return folder


def test_read_table_avoids_per_file_lookups(spark, tmp_path, monkeypatch):
    for i in range(20):
        append_rows(tmp_path, "gazetteer", [(str(i), "O")])
    init_calls, original_init = [], Location.__init__
    monkeypatch.setattr(
        Location, "__init__", lambda *args: init_calls.append(original_init(*args))
    )
    assert read_table(spark, tmp_path, "gazetteer").count() == 20
    assert len(init_calls) == 1


def create_failing_df(spark):
    return spark.range(8).filter(assert_true(col("id") < 7).isNull())


def test_table_and_quarantine_are_written_atomically(spark, tmp_path):
    with pytest.raises(PySparkException):
        sinks.write_with_quarantine(
            spark.range(3), create_failing_df(spark), tmp_path / "out"
        )
    assert not (tmp_path / "out").exists()
    accepted_df = sinks.write_with_quarantine(
        spark.range(3), spark.range(0), tmp_path / "out"
    )
    assert accepted_df.count() == 3


class TestLedger:
    def put(self, ledger, load_id, *rows):
        with ledger.load(load_id) as load:
            df = ledger.spark.createDataFrame(list(rows), "k string, v int")
            load.write("t", df, TableLayout(["k"], partition_by=["k"]))

    def test_read_returns_latest_record_per_key(self, spark, tmp_path):
        ledger = Ledger(spark, tmp_path / "a [ledger]")
        self.put(ledger, "one", ("a", 1), ("b", 1), (None, 1))
        snapshot_df = ledger.read("t")
        for load_id in range(2, 5):
            self.put(ledger, load_id, ("a", load_id), (None, load_id))
        self.put(ledger, None)
        assert_rows_equal(ledger.read("t"), [("a", 4), ("b", 1), (None, 4)])
        assert_rows_equal(snapshot_df, [("a", 1), ("b", 1), (None, 1)])
        assert [
            ledger.has_applied(candidate_id) for candidate_id in ("one", "two", 4, 5)
        ] == [True, False] * 2

    def test_compacting_recent_loads_preserves_rows_and_first_load_files(
        self, spark, tmp_path
    ):
        ledger = Ledger(spark, tmp_path)
        self.put(ledger, 0, ("a", 0), ("b", 0))
        first_load_files = set(ledger.read("t").inputFiles())
        for load_id in range(1, 7):
            self.put(ledger, load_id, ("a", load_id), (str(load_id), load_id))
            if load_id % 2 == 0:
                ledger.fold_recent()
        df = ledger.read("t")
        assert_rows_equal(df, [("a", 6), ("b", 0), *[(str(n), n) for n in range(1, 7)]])
        assert first_load_files <= set(df.inputFiles())
        assert len({Path(file).parents[1] for file in df.inputFiles()}) <= 3

    def test_failed_load_is_not_committed(self, spark, tmp_path):
        ledger = Ledger(spark, tmp_path)
        self.put(ledger, "one", ("a", 1))
        with pytest.raises(PySparkException), ledger.load("two") as load:
            load.replace("t", ledger.read("t").withColumn("v", lit(2)))
            load.write("other", create_failing_df(spark))
        assert not ledger.has_applied("two") and not ledger.has_table("other")
        assert_rows_equal(ledger.read("t"), [("a", 1)])

    def test_second_concurrent_commit_fails(self, spark, tmp_path):
        ledger = Ledger(spark, tmp_path)
        with pytest.raises(FileExistsError), ledger.load("slow"):
            self.put(ledger, "quick", ("a", 1))
        assert ledger.has_applied("quick") and not ledger.has_applied("slow")

    def test_full_refresh_clears_tables_and_load_history(self, spark, tmp_path):
        ledger = Ledger(spark, tmp_path)
        self.put(ledger, "one", ("a", 1))
        with ledger.load(afresh=True) as load:
            load.write("other", spark.range(1))
        assert not ledger.has_applied("one") and not ledger.has_table("t")


class TestScratch:
    def file_of(self, df):
        return Path(urlparse(df.inputFiles()[0]).path)

    def test_tables_remain_in_checkpoint_dir_until_scope_exits(self, spark):
        unscoped_df = scratch.materialize(spark.range(5))
        with scratch.scratch_scope(spark):
            scoped_file = self.file_of(scratch.materialize(unscoped_df))
            assert scoped_file.exists()
        assert not scoped_file.exists()
        assert self.file_of(unscoped_df).is_relative_to(
            urlparse(scratch.get_checkpoint_folder(spark)).path
        )
        assert unscoped_df.count() == 5

    def test_materialize_step_deletes_intermediate_tables(self, spark):
        intermediate_files = []

        def run_step():
            intermediate_df = scratch.materialize(spark.range(5))
            intermediate_files.append(self.file_of(intermediate_df))
            return intermediate_df.filter("id > 2")

        assert_rows_equal(scratch.materialize_step(spark, run_step), [(3,), (4,)])
        assert not intermediate_files[0].exists()

    def test_checkpoint_dir_is_required_on_cluster(self):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
            scratch.get_checkpoint_folder(
                SimpleNamespace(conf={}, sparkContext=spark_context)
            )

    def test_materialized_table_size_equals_file_size(self, spark):
        materialized_df = scratch.materialize(spark.range(5, numPartitions=1))
        assert (
            get_size_in_bytes(materialized_df.filter("id > 3"))
            == self.file_of(materialized_df).stat().st_size
        )

    def test_only_scratch_tables_are_released(self, spark, tmp_path):
        scratch_df = scratch.materialize(spark.range(5))
        scratch_file = self.file_of(scratch_df)
        external_df = sinks.write_table(spark.range(5), tmp_path / "table")
        scratch.release(scratch_df.filter("id > 3"), external_df)
        assert scratch_file.exists() and external_df.count() == 5
        scratch.release(scratch_df)
        assert not scratch_file.exists()
