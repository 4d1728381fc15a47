"""Parse JSON responses from a named-entity tagger and map its tags to entity classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    replace,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from lexmill.functions.arrays import bind_once

# Entity classes, in order of precedence for tags that match more than one.
ENTITY_KINDS = ("PERSON", "LOCATION", "ORGANIZATION")
OUTSIDE_TAG = "O"

TOKEN_TYPE = "struct<originalText: string, ner: string>"
SENTENCES_TYPE = f"array<struct<tokens: array<{TOKEN_TYPE}>>>"
_ENVELOPE_SCHEMA = (
    f"answers array<struct<sentences: {SENTENCES_TYPE}, seal: string>>, misfit string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def _is_envelope_intact(items: Column, sentinel: Column) -> Column:
    intact = (
        (size(items) == 3) & (get(items, 0) == sentinel) & (get(items, 2) == sentinel)
    )
    return intact.eqNullSafe(True)


def _parse_sentences_lenient(body: Column) -> Column:
    """Parse sentences from valid JSON that does not match the schema; malformed items become null.

    A variant cannot hold an object with duplicate keys, so such bodies are parsed level by level.
    """

    def parse_array(parent: Column, field: str) -> Column:
        return from_json(parent, f"{field} array<string>")[field]

    def parse_sentence(raw: Column) -> Column:
        tokens = transform(
            parse_array(raw, "tokens"), lambda token: from_json(token, TOKEN_TYPE)
        )
        return struct(tokens.alias("tokens"))

    from_variant = try_variant_get(try_parse_json(body), "$.sentences", SENTENCES_TYPE)
    return coalesce(
        from_variant, transform(parse_array(body, "sentences"), parse_sentence)
    )


def parse_tagger_response(body: Column) -> Column:
    """Parse a response into a struct of ``is_json`` and ``sentences`` (null without that array).

    Spark's JSON readers stop after the first value and so ignore trailing garbage. To detect it,
    the body is parsed as the only array element between two sentinels, which contain its hash so
    that it cannot forge them. Parsing with a schema is fast but cannot distinguish a syntax error
    from a schema mismatch, so the few bodies that fail get a second, syntax-only check.
    """
    digest = xxhash64(body).cast("string")
    sentinel = concat(lit('{"seal":"'), digest, lit('"}'))
    wrapped = concat(lit("["), sentinel, lit(","), body, lit(","), sentinel, lit("]"))

    def build_result(is_json: Column, sentences: Column) -> Column:
        return struct(
            is_json.alias("is_json"), when(is_json, sentences).alias("sentences")
        )

    def unwrap_envelope(parsed: Column) -> Column:
        items = parsed["answers"]
        strict = build_result(
            _is_envelope_intact(items["seal"], digest), get(items, 1)["sentences"]
        )
        is_valid = _is_envelope_intact(
            from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), sentinel
        )
        lenient = bind_once(
            is_valid,
            lambda is_json: build_result(is_json, _parse_sentences_lenient(body)),
        )
        return when(parsed["misfit"].isNull(), strict).otherwise(lenient)

    envelope = concat(lit('{"answers":'), wrapped, lit("}"))
    return bind_once(
        from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS), unwrap_envelope
    )


def token_text(token: Column) -> Column:
    """Return a token's text with double quotes removed, or an empty string if it is missing."""
    return coalesce(replace(token["originalText"], lit('"')), lit(""))


def token_tag(token: Column) -> Column:
    """Return a token's raw NER tag, or an empty string if it is missing."""
    return coalesce(token["ner"], lit(""))


def entity_kind(tag: Column) -> Column:
    """Return the first of ``ENTITY_KINDS`` contained in a tag (e.g. ``B-PERSON``), else ``O``."""
    return coalesce(
        *[when(tag.contains(kind), kind) for kind in ENTITY_KINDS], lit(OUTSIDE_TAG)
    )
