"""Replace PII in text with keyed, format-preserving pseudonyms.

Card numbers, IBANs, Social Security numbers, phone numbers, IPv4 addresses, dates from 1900 to 2099
and email addresses are validated and then permuted with a Feistel network. A pseudonym depends only
on the key and the value, so equal values remain linkable across documents, tasks and runs without a
lookup table or a shuffle. Each pseudonym is itself valid, including its checksum, and always
differs from the original value.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, when

from lexmill.llm.batches import Converter, convert_column
from lexmill.llm.columns import unique_column_name
from lexmill.llm.feistel import KeyedCyclicPermutation
from lexmill.llm.personal_formats import CANDIDATE_PATTERN, FORMATS, PREFILTER_PATTERN

MIN_KEY_BYTES = 16
MAX_CACHED_VALUES = 1 << 16
RESULT_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)


def _make_rewriter(key: bytes, steps: int) -> Converter:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    result_type = pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})

    @lru_cache(MAX_CACHED_VALUES)
    def get_replacement(kind: str, value: str) -> str | None:
        _, permute_value = FORMATS[kind]
        return permute_value(
            value,
            lambda number, size: KeyedCyclicPermutation(key, kind, size).step(
                number, steps
            ),
        )

    def rewrite(text: str) -> tuple[str, list]:
        parts, spans, copy_pos, search_pos = [], [], 0, 0
        while match := CANDIDATE_PATTERN.search(text, search_pos):
            search_pos = match.start() + 1
            if replacement := get_replacement(match.lastgroup, match[0]):
                parts += [text[copy_pos : match.start()], replacement]
                spans.append((match.lastgroup, *match.span()))
                copy_pos = search_pos = match.end()
        return "".join([*parts, text[copy_pos:]]), spans

    return lambda texts: pa.array(
        [rewrite(t) if t else None for t in texts.to_pylist()], result_type
    )


def _rewrite_texts(docs: DataFrame, key: bytes, steps: int, text: str) -> DataFrame:
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes")
    # Prefilter in the JVM so that texts that cannot match any format are never sent to Python.
    candidate_text = when(col(text).rlike(PREFILTER_PATTERN), col(text).cast("string"))
    result_col = unique_column_name(docs, "found")
    output_cols = {
        text: coalesce(col(result_col)["text"], text),
        "pseudonyms": coalesce(col(result_col)["spans"], array()),
    }
    rewritten = convert_column(
        candidate_text, lambda: _make_rewriter(key, steps), RESULT_SCHEMA
    )
    return (
        docs.withColumn(result_col, rewritten).withColumns(output_cols).drop(result_col)
    )


def pseudonymize(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Replace PII throughout each text and add ``pseudonyms``, the ``(kind, start, end)`` spans.

    Offsets are 0-based, end-exclusive code point positions. Lengths are preserved, so they apply to
    both the original and the rewritten text. Values that fail validation, null or empty texts and
    all other columns are unchanged. Duplicate rows are rewritten identically, and empty input
    produces empty output.
    """
    return _rewrite_texts(docs, key, 1, text)


def depseudonymize(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _rewrite_texts(docs, key, -1, text)
