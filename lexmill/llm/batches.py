"""Process text in small chunks so that Python worker memory does not grow with input size."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

PIECE_BYTES = 1 << 20
WHITE_SPACE = re.compile(rb"\s")

Converter = Callable[[pa.Array], pa.Array]


def _split_batch(values: pa.Array) -> Iterator[pa.Array]:
    if values.nbytes <= PIECE_BYTES or len(values) == 1:
        yield values
    else:
        yield from _split_batch(values[: len(values) // 2])
        yield from _split_batch(values[len(values) // 2 :])


def convert_column(
    values: Column, start: Callable[[], Converter], result_type: str
) -> Column:
    """Convert a column in Arrow chunks of about 1 MB. ``start`` creates one converter per task."""

    @arrow_udf(result_type)
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        convert = start()
        for batch in batches:
            yield from map(convert, _split_batch(batch))

    return convert_batches(values)


def token_blocks(
    text: bytes, tokenize: Callable[[bytes], list[bytes]], n: int
) -> Iterator[list[bytes]]:
    """Yield all tokens of a text in overlapping blocks, so that each n-gram is in exactly one.

    A text with fewer than ``n`` tokens yields a single block. Tokens must not contain whitespace.
    """
    start, buffer, has_yielded = 0, [], False
    while start < len(text):
        boundary = WHITE_SPACE.search(text, start + PIECE_BYTES)
        end = boundary.end() if boundary else len(text)
        buffer = buffer + tokenize(text[start:end])
        start = end
        if len(buffer) >= n:
            yield buffer
            buffer = buffer[len(buffer) - n + 1 :]
            has_yielded = True
    if not has_yielded:
        yield buffer
