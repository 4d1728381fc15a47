"""Tests for format-preserving pseudonymization. All personal data here is synthetic."""

import re
from datetime import date

import pytest

from lexmill.llm import jobs
from lexmill.llm.feistel import KeyedCyclicPermutation
from lexmill.llm.pseudonyms import pseudonymize, depseudonymize
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows

TEST_KEY = b"a key made up for these tests"
VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "+1 (212) 555-0147": "phone",
    "212.555.0147": "phone",
    "+44 20 7946 0958": "international_phone",
    "192.0.2.17": "ipv4",
    "2000-02-29": "date",
    "29.02.2000": "date",
    "02/29/2000": "date",
    "Nora.Ames7@mail.example.com": "email",
    "nora.ames7@mail.example.com": "email",
}
INVALID_IDENTIFIERS = """
    4111111111111112 DE88370400440532013000 666-05-1120 078-00-1120 256.1.1.1 01.2.3.4 1.2.3.4.5
    1900-02-29 2021-13-01 x4111111111111111 4111111111111111f 3.4111111111111111 nobody@localhost
    4.0 1234567890 ٢٠٠٠-٠٢-٢٩
""".split()


def get_format_mask(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


def extract_digits(text):
    return re.sub("[^0-9]", "", text)


def is_valid_card_number(sixteen_digits):
    digits = [int(digit) for digit in sixteen_digits]
    checksum = sum(digits[1::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[::2]
    )
    return 2 <= digits[0] <= 6 and checksum % 10 == 0


@pytest.fixture(scope="module")
def rewritten(spark):
    """Pseudonymize a sentence per identifier across partitions and return rows by identifier."""
    values = [*VALID_IDENTIFIERS, *INVALID_IDENTIFIERS]
    docs = make_documents(
        spark, [(i, f"😀 Is {value}.") for i, value in enumerate(values)]
    )
    return {
        values[row.doc_id]: row
        for row in pseudonymize(docs.repartition(4), TEST_KEY).collect()
    }


@pytest.fixture(scope="module")
def alias(rewritten):
    return {value: row.text[5:-1] for value, row in rewritten.items()}


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_is_invertible_with_no_fixed_points(size):
    permutation = KeyedCyclicPermutation(TEST_KEY, "test", size)
    outputs = [permutation.step(value, 1) for value in range(size)]
    assert sorted(outputs) == list(range(size))
    assert all(
        output != value == permutation.step(output, -1)
        for value, output in enumerate(outputs)
    )


def test_pseudonyms_differ_by_key_and_purpose():
    key_purpose_pairs = [
        (TEST_KEY, "card"),
        (TEST_KEY, "phone"),
        (TEST_KEY + b"!", "card"),
    ]
    assert (
        len(
            {
                KeyedCyclicPermutation(*pair, 10**12).step(5, 1)
                for pair in key_purpose_pairs
            }
        )
        == 3
    )


def test_valid_identifiers_are_replaced_preserving_format(rewritten, alias):
    for value, kind in VALID_IDENTIFIERS.items():
        assert rewritten[value].pseudonyms == [(kind, 5, 5 + len(value))]
        assert alias[value] != value and get_format_mask(
            alias[value]
        ) == get_format_mask(value)


def test_invalid_identifiers_are_unchanged(rewritten, alias):
    assert [
        (alias[value], rewritten[value].pseudonyms) for value in INVALID_IDENTIFIERS
    ] == [(value, []) for value in INVALID_IDENTIFIERS]


def test_pseudonyms_have_valid_checksums(alias):
    assert is_valid_card_number(alias["4111111111111111"])
    iban_digits = extract_digits(alias["DE89 3704 0044 0532 0130 00"])
    assert int(f"{iban_digits[2:]}1314{iban_digits[:2]}") % 97 == 1


def test_pseudonyms_are_consistent_across_formats(alias):
    assert extract_digits(alias["4111-1111-1111-1111"]) == alias["4111111111111111"]
    assert extract_digits(alias["+1 (212) 555-0147"]) == "1" + extract_digits(
        alias["212.555.0147"]
    )
    assert (
        alias["Nora.Ames7@mail.example.com"].lower()
        == alias["nora.ames7@mail.example.com"]
    )
    day = date.fromisoformat(alias["2000-02-29"])
    assert (alias["29.02.2000"], alias["02/29/2000"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_edge_case_rows_round_trip_with_same_key(spark):
    rows = (
        EDGE_CASE_ROWS + [(0, f"{LONG_TEXT} {', '.join(VALID_IDENTIFIERS)}", None)] * 2
    )
    pseudonymized_df = pseudonymize(
        add_conflicting_columns(make_documents(spark, rows)), TEST_KEY
    )
    assert_columns_preserved(actual := pseudonymized_df.collect())
    assert (
        sorted(len(row.pseudonyms) for row in actual)
        == [0] * len(EDGE_CASE_ROWS) + [len(VALID_IDENTIFIERS)] * 2
    )
    assert_rows_equal(
        depseudonymize(pseudonymized_df, TEST_KEY).select("doc_id", "text", "source"),
        rows,
    )


def test_job_replaces_pii_and_preserves_other_text(spark, sample_dir):
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+(?:\.\d+){3}\b"
    )
    original_texts = {
        row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")
    }
    rows = jobs.pseudonymized_texts(spark, sample_dir).collect()
    assert len(rows) == len(original_texts) and any(row.n_pseudonyms for row in rows)
    for row in rows:
        matches = re.findall(pii_pattern, original_texts[row.doc_id])
        values = [
            value
            for value in matches
            if not value.isdigit() or is_valid_card_number(value)
        ]
        assert row.n_pseudonyms == len(values) and not any(
            value in row.text for value in values
        )
        assert re.split(pii_pattern, row.text) == re.split(
            pii_pattern, original_texts[row.doc_id]
        )


def test_empty_input_returns_no_rows_and_short_key_is_rejected(spark):
    assert pseudonymize(make_documents(spark, []), TEST_KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_documents(spark, []), b"short")
