"""SCD Type 2 history that upserts discard: each distinct case version and its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, when

from lexmill.functions.arrays import fingerprint
from lexmill.operators.ranking import add_running_totals
from lexmill.sources.scratch import materialize

COMPARED_FIELDS = ("austlii", "catchphrases", "name", "sentences")


def version_history(originals: DataFrame, updates: DataFrame) -> DataFrame:
    """Build ``(id, version, file_id, valid_from, valid_to, changed_fields)`` from cleaned cases.

    For each id, the original comes first, then its updates ordered by ``modified_at`` and
    ``file_id``. A version identical to the previous one is dropped. Only fingerprints of the texts
    are shuffled, and adjacent versions are self-joined on their sequence number, so a heavily
    revised case does not cause task skew.
    """
    versions = (
        _fingerprint_fields(originals, False)
        .union(_fingerprint_fields(updates, True))
        .distinct()
    )
    all_versions = _number_versions(
        materialize(versions), ["is_update", "valid_from", "file_id"], "place"
    )

    previous_versions = all_versions.select("id", col("place") + 1, "prints").toDF(
        "id", "place", "before"
    )
    changed_fields = [
        when(col("prints")[field] != col("before")[field], field)
        for field in COMPARED_FIELDS
    ]
    changes = (
        all_versions.join(previous_versions, ["id", "place"], "left")
        .filter(~col("prints").eqNullSafe(col("before")))
        .withColumn("changed_fields", concat_ws(",", *changed_fields))
        .select("id", "place", "file_id", "valid_from", "changed_fields")
    )
    history = _number_versions(changes, ["place"], "version")

    next_versions = history.select("id", col("version") - 1, "valid_from").toDF(
        "id", "version", "valid_to"
    )
    return history.join(next_versions, ["id", "version"], "left").select(
        "id",
        col("version").cast("int"),
        "file_id",
        "valid_from",
        "valid_to",
        "changed_fields",
    )


def _fingerprint_fields(cases: DataFrame, is_update: bool) -> DataFrame:
    return cases.select(
        "id",
        lit(is_update).alias("is_update"),
        col("modified_at").alias("valid_from"),
        "file_id",
        struct(*[fingerprint(field).alias(field) for field in COMPARED_FIELDS]).alias(
            "prints"
        ),
    )


def _number_versions(
    versions: DataFrame, order_by: list[str], output_col: str
) -> DataFrame:
    numbered = add_running_totals(versions, ["id"], order_by, {output_col: lit(1)})
    return materialize(numbered.select(*versions.columns, output_col))
