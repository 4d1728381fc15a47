"""An NBSVM text quality classifier using n-gram features from the full text.

Tokens are case-sensitive runs of either alphanumeric characters or punctuation. Features are binary
indicators for token unigrams, token bigrams and word-shape bigrams. Shape features let the model
detect all-caps text and repeated words even for unseen tokens. Scores depend only on the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64
from xxhash import xxh3_64_intdigest

from lexmill.llm import nbsvm
from lexmill.llm.batches import Converter, convert_column, token_blocks
from lexmill.llm.columns import text_or_empty
from lexmill.llm.nbsvm import N_FEATURES, Model
from lexmill.operators.validation import require_positive
from lexmill.sources.scratch import materialize, release

TOKEN_PATTERN = re.compile(rb"[A-Za-z0-9\x80-\xff]+|[^\sA-Za-z0-9\x80-\xff]+")

# A token's shape is its first byte, mapping digits to "0", A-Z to "A" and other letters to "a".
WORD_SHAPE_TABLE = bytes.maketrans(
    (digits + ascii_uppercase + ascii_lowercase).encode() + bytes(range(0x80, 0x100)),
    b"0" * 10 + b"A" * 26 + b"a" * (26 + 0x80),
)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MODEL_SCHEMA = "ratios binary, weights binary, bias double, slope double, shift double"


def ngram_indicators(text: bytes) -> np.ndarray:
    """Return the sorted, distinct feature indices of a UTF-8 encoded text."""
    features = np.empty(0, np.int32)
    for tokens in token_blocks(text, TOKEN_PATTERN.findall, 2):
        unigrams = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
        shape_bytes = bytes(map(itemgetter(0), tokens)).translate(WORD_SHAPE_TABLE)
        shapes = np.frombuffer(shape_bytes, np.uint8).astype(np.uint64)
        bigrams = unigrams[:-1] * HASH_MULTIPLIER + unigrams[1:]
        shape_bigrams = (shapes[:-1] * 256 + shapes[1:]) * 2 + (
            unigrams[:-1] == unigrams[1:]
        )
        hashes = np.concatenate([unigrams, bigrams, shape_bigrams]) * HASH_MULTIPLIER
        indices = (hashes // np.uint64(2**64 // N_FEATURES)).astype(np.int32)
        features = np.sort(np.concatenate([features, indices]))
        features = np.concatenate(
            [features[:1], features[1:][features[1:] != features[:-1]]]
        )
    return features


def _extract_indicators(texts: pa.Array) -> pa.Array:
    return pa.array([*map(ngram_indicators, texts.to_pylist())], pa.list_(pa.int32()))


def _fit_model(
    batches: Iterator[pa.RecordBatch], cost: float
) -> Iterator[pa.RecordBatch]:
    """Yield the fitted model as one row. Runs in one task, as coordinate descent is sequential."""
    rows = [row for batch in batches for row in zip(*batch.columns)]
    rows.sort(key=lambda row: row[0].as_py())
    is_positive = np.array([label.as_py() == 1 for _, label, _ in rows], bool)
    model = nbsvm.fit(
        [features.values.to_numpy() for *_, features in rows], is_positive, cost
    )
    serialized = {"ratios": model.ratios.tobytes(), "weights": model.weights.tobytes()}
    yield pa.RecordBatch.from_pylist([vars(model) | serialized])


def _to_utf8_bytes(text: Column | str) -> Column:
    return text_or_empty(text).cast("binary")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 4.0,
    max_examples: int = 10_000,
    max_indicators: int = 16_000_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> Model:
    """Train a quality classifier on the documents labeled 0 or 1 in ``labels``.

    The model is fitted on a sample of untruncated texts, selected in order of id hash. The sample
    is limited to ``max_examples`` documents and ``max_indicators`` features in total, which bounds
    the training task's memory at 8 bytes per feature.

    Null ids, other label values and ids with conflicting labels are ignored. Documents are
    deduplicated by id, keeping the lexicographically greatest text. With fewer than two classes,
    all texts get the same score.
    """
    require_positive(max_examples=max_examples, max_indicators=max_indicators)
    if cost <= 0:
        raise ValueError(f"cost must be positive, not {cost}")
    id_labels = labels.select(
        col(doc_id).alias("id"), col(label).cast("double").alias("label")
    )
    sample = (
        id_labels.filter(col("id").isNotNull() & col("label").isin(0, 1))
        .join(docs.select(col(doc_id).alias("id")), "id", "left_semi")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .orderBy(xxhash64("id"))
        .limit(max_examples)
    )
    features = convert_column(
        _to_utf8_bytes("text"), lambda: _extract_indicators, "array<int>"
    )
    examples = materialize(
        docs.select(col(doc_id).alias("id"), col(text).alias("text"))
        .join(broadcast(sample), "id")
        .groupBy(xxhash64("id").alias("order"), "label")
        .agg(F.max("text").alias("text"))
        .select("order", "label", features.alias("features"))
    )
    sizes = sorted(examples.select("order", F.size("features")).collect())
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_indicators, "right"
    )
    within_budget = (
        col("order") < sizes[cutoff][0] if cutoff < len(sizes) else lit(True)
    )
    (model_row,) = (
        examples.filter(within_budget)
        .coalesce(1)
        .mapInArrow(lambda batches: _fit_model(batches, cost), MODEL_SCHEMA)
        .collect()
    )
    release(examples)
    return Model(
        *[np.frombuffer(buffer, np.float32) for buffer in model_row[:2]], *model_row[2:]
    )


def score_quality(
    docs: DataFrame, model: Model, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Texts are scored without truncation or a shuffle. Null, empty and whitespace-only texts have no
    features and all get the same score. All rows are preserved, and empty input produces empty
    output.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def make_scorer() -> Converter:
        local_model = Model(**broadcast_params.value)
        return lambda texts: pa.array(
            local_model.probabilities([*map(ngram_indicators, texts.to_pylist())]),
            pa.float64(),
        )

    scored = docs.withColumn(
        "score", convert_column(_to_utf8_bytes(text), make_scorer, "double")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
