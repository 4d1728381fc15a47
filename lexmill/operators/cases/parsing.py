"""Parse and clean case files: filter by name, validate, deduplicate by id, flatten text fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    format_string,
    lit,
    posexplode,
    struct,
    when,
)

from lexmill.functions.arrays import select_once
from lexmill.functions.case_fields import (
    ENTITY_FIELDS,
    EXPORT_FIELDS,
    document_id,
    flatten_catchphrases,
    flatten_sentences,
    format_entity_list,
    is_case_file,
    json_line,
)
from lexmill.functions.case_xml import PART_PATHS, decode_xml, parse_case
from lexmill.functions.text import strip_control_chars
from lexmill.operators.ranking import first_per_group
from lexmill.operators.skew import skew_join
from lexmill.operators.validation import OnError, validate_rows
from lexmill.sources.scratch import materialize


def _raw_column_name(files: DataFrame) -> str:
    return "content" if "content" in files.columns else "raw_bytes"


def filter_case_files(files: DataFrame) -> DataFrame:
    """Keep the files whose name identifies them as case files and add their ``id``."""
    file_name = col("file_name")
    return files.filter(is_case_file(file_name)).withColumn(
        "id", document_id(file_name)
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file's text (``content``) or bytes (``raw_bytes``) into a ``parts`` column.

    The raw input is retained only for malformed files, whose ``parts`` is null. Binary input also
    gets an ``encoding`` column.
    """
    raw_col = _raw_column_name(files)
    if raw_col == "content":
        parsed = files.select("*", select_once(parts=parse_case(col(raw_col))))
    else:
        decoded = decode_xml(col(raw_col))
        parsed = files.select("*", select_once(_decoded=decoded)).select(
            *files.columns,
            "_decoded.encoding",
            select_once(parts=parse_case(col("_decoded.text"))),
        )
    return parsed.withColumn(raw_col, when(~is_well_formed(), col(raw_col)))


def is_well_formed() -> Column:
    """Return a predicate that is true when a parsed file is well-formed XML."""
    return col("parts").isNotNull()


def filter_well_formed(parsed: DataFrame, on_error: OnError = "drop") -> DataFrame:
    """Keep the well-formed parsed files, handling malformed ones according to ``on_error``."""
    error_message = format_string("case file %s is not well-formed XML", "file_name")
    return validate_rows(parsed, is_well_formed(), error_message, on_error).drop(
        _raw_column_name(parsed)
    )


def filter_malformed(parsed: DataFrame) -> DataFrame:
    """Return the malformed files with their raw input."""
    return parsed.filter(~is_well_formed()).drop("parts")


def deduplicate_files(files: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Parse and deduplicate case files by id, keeping the well-formed one whose name sorts last."""
    valid_files = filter_well_formed(parse_files(filter_case_files(files)), on_error)
    return first_per_group(valid_files, ["id"], [desc("file_name"), desc("file_id")])


def with_text_fields(parsed: DataFrame) -> DataFrame:
    """Replace ``parts`` with the cleaned text fields. Missing parts become empty strings."""
    parts = col("parts")
    fields = {
        "name": array_join(parts["name"], ""),
        "austlii": strip_control_chars(array_join(parts["AustLII"], "")),
        "catchphrases": flatten_catchphrases(parts["catchphrase"]),
        "sentences": flatten_sentences(parts["sentence"]),
    }
    return parsed.withColumns(fields).drop("parts")


def clean_cases(files: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Return one row per case id with its text fields and the columns of its source file."""
    return with_text_fields(deduplicate_files(files, on_error))


def materialize_clean_cases(files: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Like ``clean_cases``, but materialized for repeated reads and without shuffling text by id.

    The files are parsed once into a scratch table. The few superseded duplicates are identified
    from its key columns alone and removed with an anti join.
    """
    parsed = filter_well_formed(parse_files(filter_case_files(files)), on_error)
    valid_files = materialize(with_text_fields(parsed))
    file_keys = valid_files.select("id", "file_name", "file_id")
    deduplicated = first_per_group(
        file_keys, ["id"], [desc("file_name"), desc("file_id")]
    )
    superseded = materialize(
        file_keys.select("file_id").join(deduplicated, "file_id", "left_anti")
    )
    return valid_files.join(superseded, "file_id", "left_anti")


def explode_cleaned_elements(parsed: DataFrame, part: str) -> DataFrame:
    """Explode a part into one row per element, with 1-based ``<part>_no`` and cleaned ``text``."""
    other_cols = [name for name in parsed.columns if name != "parts"]
    elements = parsed.select(
        *other_cols, posexplode(col("parts")[part]).alias("_index", "_text")
    )
    return elements.select(
        *other_cols,
        (col("_index") + 1).alias(f"{part}_no"),
        strip_control_chars("_text").alias("text"),
    )


def shred_files(files: DataFrame) -> DataFrame:
    """Flatten the parts of well-formed case files into ``(file_id, element, position, text)``."""
    valid_files = filter_well_formed(parse_files(filter_case_files(files)))
    return (
        valid_files.select("file_id", "parts.*")
        .unpivot("file_id", list(PART_PATHS), "element", "texts")
        .select("file_id", "element", posexplode("texts").alias("position", "text"))
        .withColumn("position", col("position") + 1)
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Parse case files for validation only: ``parts`` is true if well-formed, otherwise null."""
    return parse_files(filter_case_files(files)).withColumn(
        "parts", when(is_well_formed(), True)
    )


def audit_files(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Classify every file as stored, superseded, malformed or skipped.

    ``parsed`` is the materialized result of ``validate_files``.
    """
    duplicate_ids = (
        filter_well_formed(parsed)
        .groupBy("id")
        .agg(
            count("*").alias("n_files"),
            F.max(struct("file_name", "file_id"))["file_id"].alias("winner"),
        )
        .filter(col("n_files") > 1)
    )
    is_superseded = is_well_formed() & (col("winner") != col("file_id"))
    status = (
        when(is_superseded, "superseded")
        .when(is_well_formed(), "stored")
        .otherwise("malformed")
    )
    classified = skew_join(parsed, materialize(duplicate_ids), ["id"], "left").select(
        "file_id",
        "file_name",
        "id",
        status.alias("status"),
        when(is_superseded, col("winner")).alias("replaced_by"),
    )
    skipped = files.filter(~is_case_file(col("file_name"))).select(
        "file_id", "file_name", lit("skipped").alias("status")
    )
    return classified.unionByName(skipped, allowMissingColumns=True)


def as_json_documents(cases: DataFrame) -> DataFrame:
    """Serialize each case as a one-line JSON ``document``, with entity lists as ``"[a,b]"``."""
    formatted = cases.withColumns(
        {field: format_entity_list(field) for field in ENTITY_FIELDS}
    )
    return formatted.select(
        "id", *ENTITY_FIELDS, json_line(*EXPORT_FIELDS).alias("document")
    )
