"""Detect credentials and use ownership counts to distinguish live secrets from copied examples.

A value shared by many owners is an example from documentation or a template, while a random-looking
value with a single owner is likely real. Each candidate is hashed, and distinct repositories and
owners are counted per hash across the corpus. Values are never stored or shuffled in plaintext.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    when,
    zip_with,
)

from lexmill.llm.columns import document_key
from lexmill.operators.skew import skew_join
from lexmill.operators.validation import require_positive
from lexmill.sources.scratch import materialize


class Detector(NamedTuple):
    """A regex for one kind of secret.

    ``group`` captures the value and must end the match. ``least`` is the minimum value length.
    """

    kind: str
    pattern: str
    group: int
    least: int


# The last kind has no distinctive format, so it is reported only if ownership suggests it is live.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    Detector("hex", "[0-9a-f]{32,}", 0, 32),
    Detector("opaque", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}", 0, 24),
)
DETECTOR_KINDS = [detector.kind for detector in DETECTORS]
OPAQUE_KIND = DETECTOR_KINDS[-1]

# Substrings that indicate a placeholder value.
PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx|12345678"
)
MIN_DISTINCT_CHARS = 6


def _looks_random(value: Column, kind: str) -> Column:
    required_classes = {"access": [], OPAQUE_KIND: ["[0-9]", "[a-z]", "[A-Z]"]}.get(
        kind, ["[0-9]", "[A-Za-z]"]
    )
    has_diverse_chars = size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARS
    for char_class in required_classes:
        has_diverse_chars = value.rlike(char_class) & has_diverse_chars
    return has_diverse_chars & ~value.rlike(PLACEHOLDER_PATTERN)


def _extract_matches(text: Column, detector: Detector) -> Column:
    """Return one metadata struct per match. The running sum of ``advance`` is the end offset."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = regexp_extract(match, detector.pattern, detector.group)
        return struct(
            lit(DETECTOR_KINDS.index(detector.kind)).alias("detector"),
            (length(gap) + length(match)).alias("advance"),
            length(match).alias("length"),
            length(value).alias("value_length"),
            sha2(value, 256).alias("value_sha256"),
            _looks_random(value, detector.kind).alias("looks_random"),
        )

    matches = regexp_extract_all(text, lit(detector.pattern), 0)
    match_structs = zip_with(matches, split(text, detector.pattern), build_match_struct)
    return when(text.rlike(detector.pattern), match_structs).otherwise(array())


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return candidate matches and their offsets from ``(doc, owner, repository, text)`` rows."""
    key_cols = ["doc", "owner", "repository"]
    matches = concat(
        *[_extract_matches(col("text"), detector) for detector in DETECTORS]
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy(*key_cols, "detector").orderBy("number")
    )
    min_length = get(lit([detector.least for detector in DETECTORS]), "detector")
    is_opaque = col("detector") == DETECTOR_KINDS.index(OPAQUE_KIND)
    start_window = Window.partitionBy(*key_cols).orderBy("start", "detector")
    return (
        docs.select(*key_cols, posexplode(matches).alias("number", "match"))
        .select(*key_cols, "number", "match.*")
        .filter(col("length").isNotNull())
        .distinct()
        .repartition(*key_cols)
        .withColumn("end", end_offset)
        .withColumn("start", col("end") - col("length"))
        .filter(
            (col("value_length") >= min_length) & (~is_opaque | col("looks_random"))
        )
        .withColumn(
            "claimed",
            F.max(when(is_opaque, 0).otherwise(col("end"))).over(start_window),
        )
        .filter(~is_opaque | (col("claimed") < col("end")))
    )


def _count_ownership(candidates: DataFrame) -> DataFrame:
    """Count occurrences, repositories and owners per value, in stages to avoid skew on hot keys."""
    occurrences = F.sum("n_occurrences").alias("n_occurrences")
    return (
        candidates.groupBy("value_sha256", "owner", "repository")
        .agg(count("*").alias("n_occurrences"))
        .groupBy("value_sha256", "owner")
        .agg(occurrences, count("*").alias("n_repositories"))
        .groupBy("value_sha256")
        .agg(
            occurrences,
            F.sum("n_repositories").alias("n_repositories"),
            count("*").alias("n_owners"),
        )
    )


def find_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    example_owners: int = 3,
    example_repositories: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per finding, with its offsets, value hash, ownership and ``verdict``.

    - ``example``: the value has at least ``example_owners`` owners, or has multiple owners and
      appears in at least ``example_repositories`` repositories.
    - ``shared``: it has multiple owners but is below those thresholds.
    - ``live``: it has one owner, in any number of repositories, and looks random.
    - ``weak``: it has one owner and looks like a word or a placeholder.

    Matches of the same kind are leftmost and non-overlapping. ``opaque`` matches are reported only
    if they are live and not contained in another finding. ``start`` and ``end`` are 0-based,
    end-exclusive code point offsets of the full match; the value begins at ``value_start``.

    Texts are scanned without truncation; null and empty texts produce no findings. Null owners
    count as one owner, and an owner's null repositories count as one repository. Null ids are
    passed through, and duplicate rows are reported once. ``text_hash``, the text's ``xxhash64``,
    distinguishes texts that share an id. Other columns are ignored, and empty input produces empty
    output.
    """
    require_positive(
        example_owners=example_owners, example_repositories=example_repositories
    )
    keyed_docs = docs.select(
        document_key(doc_id, text).alias("doc"),
        col(owner).cast("string").alias("owner"),
        col(repository).cast("string").alias("repository"),
        col(text).alias("text"),
    )
    candidates = materialize(_find_candidates(keyed_docs))
    with_counts = skew_join(
        candidates,
        materialize(_count_ownership(candidates)),
        ["value_sha256"],
        weight="n_occurrences",
    )
    is_shared = col("n_owners") > 1
    is_widespread = col("n_repositories") >= example_repositories
    verdict = (
        when(
            (col("n_owners") >= example_owners) | (is_shared & is_widespread), "example"
        )
        .when(is_shared, "shared")
        .when(col("looks_random"), "live")
        .otherwise("weak")
    )
    return with_counts.select(
        col("doc.id").alias("doc_id"),
        "doc.text_hash",
        "owner",
        "repository",
        get(lit(DETECTOR_KINDS), "detector").alias("kind"),
        "start",
        (col("end") - col("value_length")).alias("value_start"),
        "end",
        "value_sha256",
        "n_repositories",
        "n_owners",
        verdict.alias("verdict"),
    ).filter((col("kind") != OPAQUE_KIND) | (col("verdict") == "live"))
