"""Split text into lines, tokens, n-grams and search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
)

# Only spaces, tabs, line breaks and form feeds delimit tokens; other whitespace is part of a token.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
LINE_BREAK_PATTERN = r"[\r\n]"
WORD_PATTERN = r"[\p{L}\p{N}]+"
CONTROL_CHARS_PATTERN = r"[\x00-\x1F]+"


def split_lines(text: Column | str) -> Column:
    """Split text into lines, treating consecutive line breaks as one delimiter."""
    return split(text, f"{LINE_BREAK_PATTERN}+")


def whitespace_tokens(text: Column | str) -> Column:
    """Tokenize text on whitespace, preserving case, punctuation and Unicode form."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def ngram_at(tokens: Column | str, start: Column, n: Column | int) -> Column:
    """Return ``n`` tokens from the zero-based index ``start``, joined by single spaces."""
    return array_join(F.slice(tokens, start + 1, n), " ")


def words(text: Column | str) -> Column:
    """Extract runs of Unicode letters and numbers, preserving case."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def extract_terms(text: Column | str) -> Column:
    """Extract the search terms of a document or query: its lowercased words, in order."""
    return words(lower(text))


def strip_control_chars(text: Column | str) -> Column:
    """Remove characters below U+0020. Words separated only by a line break are merged."""
    return regexp_replace(text, CONTROL_CHARS_PATTERN, "")
