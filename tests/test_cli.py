"""Tests for the command-line interface."""

from datetime import date

import pytest

from lexmill import cli
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_text_output


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda _: spark)


def test_parses_arguments_using_job_parameter_types():
    command = "ngram-index-merge in --n 2 --new-from 2030-01-02"
    args = cli.build_parser().parse_args(command.split())
    assert (args.n, args.min_count, args.new_from) == (2, 3, date(2030, 1, 2))


def test_rejects_invalid_choice():
    with pytest.raises(SystemExit):
        cli.main("build-payload-report in out --on-error shrug".split())


def test_runs_job_end_to_end(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "f.txt").write_text("a b a b")
    paths = [str(tmp_path / name) for name in ("in", "out", "table")]
    cli.main(["build-ngram-index", "2", "2", *paths[:2], "--save", paths[2]])
    assert read_text_output(tmp_path / "out") == ["a b\t2\tf.txt"]
    assert_rows_equal(spark.read.parquet(paths[2]), [("a b", 2, ["f.txt"])])
