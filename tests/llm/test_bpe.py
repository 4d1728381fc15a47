"""Tests for byte-level BPE, using the ``tokenizers`` library as the reference."""

import json
import os
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from lexmill.llm import jobs
from lexmill.llm.bpe import Vocabulary, decode_ids, encode_texts
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows

EDGE_CASE_TEXTS = [
    "<|endoftext|>a <|endoftext|> b<|endoftext|><|endoftext|",
    "it's I'LL we'd 'x  \n\n y \x1c\x1f\x85\xa0᠎​ 　﻿ z   ",
    "\x00 ٣½Ⅷ 1234567 é 日本語 👩‍👩‍👧",
    "a" * 50_001,
    " " * 3000 + "=" * 3000,
]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], jobs.DEFAULT_VOCABULARY).read_text()


@pytest.fixture(scope="module")
def vocabulary(definition):
    return Vocabulary.from_json(definition)


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None)
@given(piece=st.text("ab the-é0", max_size=40))
def test_merges_apply_by_rank_then_left_to_right(vocabulary, library, piece):
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    byte_level_text = "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(piece))
    assert vocabulary.merge_bytes(piece.encode()) == [
        t.id for t in library.model.tokenize(byte_level_text)
    ]


def test_token_report_matches_library(spark, data_dir, library):
    expected = []
    for row in read_rows(data_dir, "documents"):
        ids = encode_with_library(library, row["text"])
        results = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        digests = [sha256(result.encode()).hexdigest() for result in results]
        expected.append((row["doc_id"], len(ids), *digests))
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert_rows_equal(jobs.token_report(spark, data_dir), expected, schema)


def test_edge_cases_match_library_and_round_trip(spark, vocabulary, library):
    input_rows = EDGE_CASE_ROWS + list(enumerate(EDGE_CASE_TEXTS))
    encoded = encode_texts(
        add_conflicting_columns(make_documents(spark, input_rows)), vocabulary
    )
    rows = decode_ids(encoded, vocabulary).collect()
    assert_columns_preserved(rows, "token_ids")
    assert len(rows) == len(input_rows)
    for row in rows:
        assert row.token_ids == encode_with_library(library, row.text)
        assert row.decoded == (row.text or "")


def test_character_classes_match_library(spark, vocabulary, library):
    """A contraction is one token after a letter or a number, but is split after a mark."""
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "'s".join(characters[start : start + 64]) + "'s"
        for start in range(0, len(characters), 64)
    ]
    rows = encode_texts(make_documents(spark, enumerate(texts)), vocabulary).collect()
    assert len(rows) == len(texts)
    assert [
        row.doc_id
        for row in rows
        if row.token_ids != encode_with_library(library, row.text)
    ] == []


def test_decodes_truncated_and_invalid_ids_like_library(spark, vocabulary, library):
    truncated_ids = encode_with_library(library, "a😀")[:-1]
    rows = [(truncated_ids,), ([64, None, -1, 10**6, 65],), (None,), ([],)]
    decoded = decode_ids(
        spark.createDataFrame(rows, "token_ids array<int>"), vocabulary
    )
    assert_rows_equal(
        decoded.select("decoded"),
        [(library.decode(truncated_ids),), ("ab",), ("",), ("",)],
    )


def test_rejects_unsupported_tokenizer(definition):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(
            json.dumps(json.loads(definition) | {"normalizer": {"type": "NFC"}})
        )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_texts(make_documents(spark, []), vocabulary).collect() == []
