"""Helpers for generating synthetic lines of random words."""

import random


def generate_random_lines(n_lines, vocab_size, opening=()):
    """Return ``(source, tokens)`` lines of the shared prefix ``opening`` plus 20 random words."""
    rng = random.Random(0)
    vocab = [f"w{i}" for i in range(vocab_size)]
    return [
        (f"s{i % 7}", (*opening, *rng.choices(vocab, k=20))) for i in range(n_lines)
    ]


def make_texts_df(spark, lines):
    """Build a ``(source, text)`` DataFrame from tokenized lines."""
    rows = [(source, " ".join(tokens)) for source, tokens in lines]
    return spark.createDataFrame(rows, "source string, text string")


def sources_by_ngram(lines, n, min_count):
    """Map each n-gram that occurs at least ``min_count`` times to the source of each occurrence."""
    ngram_sources = {}
    for source, tokens in lines:
        for start in range(len(tokens) - n + 1):
            ngram_sources.setdefault(" ".join(tokens[start : start + n]), []).append(
                source
            )
    return {
        ngram: sources
        for ngram, sources in ngram_sources.items()
        if len(sources) >= min_count
    }
