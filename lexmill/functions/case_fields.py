"""The eight fields of a stored case and the expressions that derive them from its source file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    concat,
    left,
    length,
    lit,
    replace,
    struct,
    to_json,
)

from lexmill.functions.text import strip_control_chars, extract_terms

TEXT_FIELDS = ("id", "name", "austlii", "catchphrases", "sentences")
ENTITY_FIELDS = ("person", "location", "organization")
CASE_FIELDS = TEXT_FIELDS + ENTITY_FIELDS

# Fields used for named-entity extraction.
TAGGED_FIELDS = ("catchphrases", "sentences")

# Key order in an exported document.
EXPORT_FIELDS = ("id", "austlii", "name", "catchphrases", "sentences", *ENTITY_FIELDS)


def is_case_file(file_name: Column) -> Column:
    """Check whether a file is treated as a case: its name contains lowercase ``xml`` anywhere."""
    return file_name.contains("xml")


def document_id(file_name: Column) -> Column:
    """Return the file name without its last four characters, regardless of the extension."""
    return left(file_name, length(file_name) - 4)


def flatten_catchphrases(catchphrases: Column) -> Column:
    """Concatenate catchphrases, each followed by a space, and strip control characters."""
    return strip_control_chars(array_join(array_append(catchphrases, ""), " "))


def flatten_sentences(sentences: Column) -> Column:
    """Concatenate sentences with no separator and strip control characters."""
    return strip_control_chars(array_join(sentences, ""))


def catchphrase_label(catchphrase: Column | str) -> Column:
    """Normalize a cleaned catchphrase to a lowercase subject label without punctuation."""
    return array_join(extract_terms(catchphrase), " ")


def format_entity_list(entities: Column | str) -> Column:
    """Format an array as the string ``[a,b]``."""
    return concat(lit("["), array_join(entities, ","), lit("]"))


def json_line(*fields: str) -> Column:
    """Serialize fields as single-line JSON, escaping Unicode separators a reader may split on."""
    line = to_json(struct(*fields))
    for separator in "\x85\u2028\u2029":
        line = replace(line, lit(separator), lit(f"\\u{ord(separator):04x}"))
    return line


def field_text(field: str) -> Column:
    """Return the searchable text of a field. Entity lists are joined with commas."""
    return array_join(field, ",") if field in ENTITY_FIELDS else col(field)
