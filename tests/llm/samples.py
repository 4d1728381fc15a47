"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit

from tests.support.tables import get_arrow_schema

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Names of the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    _both _copy _digest _doc _file _found _key _metadata _name _number _offset _order _place _RANGE
    _runs _salt _slot _turn at block count doc fingerprint id kept key label owner position rank
    score shard size slot token_ids odd.name
""".split()


def generate_prose(seed, n_words):
    """Generate text that mixes stop words with rare words, deterministically for a given seed."""
    rng = random.Random(seed)
    stop_words = ["the", "of", "a", "is", "and"]
    return " ".join(
        rng.choice(stop_words) if rng.random() < 0.3 else f"w{rng.randrange(5000):x}"
        for _ in range(n_words)
    )


LONG_TEXT = "\n".join(generate_prose(line, 600) for line in range(400))

# (doc_id, text, source) rows covering nulls in each column, ties, duplicates and a text over 1 MB.
EDGE_CASE_ROWS = [
    (1, generate_prose(1000, 40), "a"),
    (2, generate_prose(1000, 40).upper(), "b"),
    (3, None, "a"),
    (4, "", None),
    (5, " \t\r\n", "b"),
    (6, "Éa ÉA éa 😀 İ K\x0bone\xa0two", "a"),
    (7, "éa éa éa 😀 İ K\x0bone\xa0two", "a"),
    (8, generate_prose(1001, 30), "b"),
    (8, generate_prose(1001, 30), "b"),
    (9, generate_prose(1002, 30), "a"),
    (9, generate_prose(1003, 30), None),
    (None, generate_prose(1002, 30), "b"),
    (None, generate_prose(1004, 30), None),
    (-(2**63), "two words", "a"),
    (2**63 - 1, LONG_TEXT, "a"),
]


def make_documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    padded_rows = [
        (doc_id, text, None, *(source or [None]), None)
        for doc_id, text, *source in rows
    ]
    records = [dict(zip(COLUMNS, row)) for row in padded_rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, get_arrow_schema("documents"))
    )


def add_conflicting_columns(docs):
    """Add each of ``CONFLICTING_COLUMNS``, with the column name as its value."""
    return docs.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_columns_preserved(rows, *overwritten_columns):
    """Assert that the conflicting columns are unchanged, except for ``overwritten_columns``."""
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name not in overwritten_columns
    ]
    assert rows and all(row[name] == name for row in rows for name in preserved_columns)
