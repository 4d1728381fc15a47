"""Tests for secret scanning. All credentials here are fake."""

from hashlib import sha256

from lexmill.llm import jobs
from lexmill.llm.secret_scan import find_secrets
from tests.llm.brute_force import find_secrets_by_pattern
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows, write_rows

FAKE_HEX_SECRET = sha256(b"made up").hexdigest()[:32]
FAKE_ACCESS_KEY = "AKIAQ7MADEUP4TEST"
FAKE_OPAQUE_TOKEN = "Zq8MadeUp3ForThisTest5Kw0x"
EDGE_CASE_TEXTS = [
    f'😀é token = "{FAKE_HEX_SECRET}" and {FAKE_HEX_SECRET[:-1]} and F{FAKE_HEX_SECRET}0',
    "token=secret:abcdefghij Api_Key' :  'abcdefgh PASSWD=1234567 apikey:password=abcdefgh",
    f"AKIA{FAKE_ACCESS_KEY} {FAKE_ACCESS_KEY[:15]} {FAKE_ACCESS_KEY[:16]}x {FAKE_ACCESS_KEY.lower()}",
    "ſecret=abcdefgh toKen=abcdefgh token\t=abcdefgh",
    f"{LONG_TEXT} secret={FAKE_OPAQUE_TOKEN} " + f"{FAKE_HEX_SECRET} token=x " * 2000,
    f"only {FAKE_OPAQUE_TOKEN[::-1]} here",
]


def assert_report(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "documents"):
        spans = find_secrets_by_pattern(row["text"])
        kinds = [span.split(":")[0] for span in spans]
        counts = map(kinds.count, ("assign", "access", "hex"))
        expected.append(
            (row["doc_id"], *counts, sha256(",".join(spans).encode()).hexdigest())
        )
    report = jobs.secret_report(spark, data_dir)
    assert_rows_equal(
        report.select(report.columns[:5]),
        expected,
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string",
    )
    return report


def test_report_matches_brute_force_on_sample_documents(spark, sample_dir):
    assert_report(spark, sample_dir)


def test_matches_are_leftmost_with_code_point_offsets(spark, tmp_path):
    rows = [
        (i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, None, ""])
    ]
    write_rows(tmp_path / "documents.parquet", "documents", rows)
    expected = [
        (doc_id, ",".join(find_secrets_by_pattern(text))) for doc_id, text, *_ in rows
    ]
    expected[0] = (0, "assign:3:44,hex:12:44,opaque:86:120,hex:87:120")
    expected[5] = (5, "opaque:5:31")
    assert_rows_equal(
        assert_report(spark, tmp_path).select("doc_id", "spans"), expected
    )


def test_rows_with_null_or_duplicate_ids_are_reported_separately(spark, tmp_path):
    records = [
        (None, FAKE_HEX_SECRET, None),
        (None, f"a {FAKE_ACCESS_KEY}", "a"),
        (None, None, None),
    ]
    records += [
        (1, FAKE_HEX_SECRET, "a"),
        (1, FAKE_HEX_SECRET, "a"),
        (1, FAKE_HEX_SECRET, "b"),
        (1, "token=abcdefgh", "a"),
        (1, "", "a"),
    ]
    rows = [(doc_id, text, None, source, None) for doc_id, text, source in records]
    write_rows(tmp_path / "documents.parquet", "documents", rows)
    assert_report(spark, tmp_path)


def test_ownership_distinguishes_examples_from_live_secrets(spark, as_if_large):
    rows = [
        (i, f"{FAKE_ACCESS_KEY} {FAKE_OPAQUE_TOKEN[::-1]}", f"owner{i % 3}")
        for i in range(30)
    ]
    rows += [
        (100 + i, f"{FAKE_OPAQUE_TOKEN} {FAKE_OPAQUE_TOKEN}", "owner0")
        for i in range(12)
    ]
    rows += [(200 + i, FAKE_HEX_SECRET, f"owner{i}") for i in range(2)]
    rows += [(300 + i, "token=k3y9made1up", f"owner{i % 2}") for i in range(10)]
    rows += [
        (400, "password: changeme2024", "owner0"),
        (401, "password: m4deUpF0rTests", None),
    ]
    findings_df = find_secrets(
        make_documents(spark, rows), owner="source", repository="doc_id"
    )
    assert_rows_equal(
        findings_df.groupBy("kind", "n_owners", "n_repositories", "verdict").count(),
        [
            ("access", 3, 30, "example", 30),
            ("opaque", 1, 12, "live", 24),
            ("hex", 2, 2, "shared", 2),
            ("assign", 2, 10, "example", 10),
            ("assign", 1, 1, "weak", 1),
            ("assign", 1, 1, "live", 1),
        ],
    )


def test_handles_edge_case_rows(spark):
    rows = (
        EDGE_CASE_ROWS
        + [(None, f"a {FAKE_HEX_SECRET} token=abcdefgh", None)] * 2
        + [(None, FAKE_HEX_SECRET, None)]
    )
    findings_df = find_secrets(
        add_conflicting_columns(make_documents(spark, rows)),
        owner="source",
        repository="lang",
    )
    assert_rows_equal(
        findings_df.select("doc_id", "kind", "start", "value_start", "end", "n_owners"),
        [
            (None, "hex", 2, 2, 34, 1),
            (None, "assign", 35, 41, 49, 1),
            (None, "hex", 0, 0, 32, 1),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(
        make_documents(spark, []), owner="source", repository="doc_id"
    ).isEmpty()
