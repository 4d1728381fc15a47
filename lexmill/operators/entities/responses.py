"""Entity extraction from the stored responses of a tagging service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lag,
    length,
    posexplode,
    sort_array,
    struct,
    when,
)

from lexmill.functions.annotations import (
    entity_kind,
    parse_tagger_response,
    token_tag,
    token_text,
)
from lexmill.functions.arrays import select_once
from lexmill.operators.entities.lists import (
    filter_entity_tokens,
    texts_to_tag,
    with_entity_lists,
)
from lexmill.operators.skew import skew_join
from lexmill.sources.pruning import prune_by_values
from lexmill.sources.scratch import materialize


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``is_json`` and the parsed ``sentences``. ``body`` is retained only for invalid JSON."""
    parsed = responses.select(
        "*", select_once(_answer=parse_tagger_response(col("body")))
    )
    parsed = parsed.select(*responses.columns, "_answer.*")
    return parsed.withColumn("body", when(~col("is_json"), col("body")))


def is_usable() -> Column:
    """Check whether a parsed response is an object with a (possibly empty) ``sentences`` array."""
    return col("sentences").isNotNull()


def filter_invalid_json(parsed: DataFrame) -> DataFrame:
    """Return the responses whose body is null or invalid JSON, in their original schema."""
    return parsed.filter(~col("is_json")).drop("is_json", "sentences")


def explode_tagged_sentences(parsed: DataFrame) -> DataFrame:
    """Return one row per sentence, with its 1-based ``sentence_no`` and token ``items``."""
    sentence_cols = posexplode("sentences.tokens").alias("sentence_no", "items")
    sentences = parsed.select("response_id", "file_id", "field", sentence_cols)
    return sentences.withColumn("sentence_no", col("sentence_no") + 1)


def explode_tagged_tokens(parsed: DataFrame) -> DataFrame:
    """Return one row per token, with its 1-based positions, ``tag`` and ``kind``."""
    item = col("item")
    items = explode_tagged_sentences(parsed).select(
        "*", posexplode("items").alias("index", "item")
    )
    return items.select(
        "response_id",
        "sentence_no",
        (col("index") + 1).alias("token_no"),
        "file_id",
        "field",
        token_text(item).alias("token"),
        token_tag(item).alias("tag"),
        entity_kind(token_tag(item)).alias("kind"),
    )


def response_tokens(responses: DataFrame) -> DataFrame:
    """Parse raw responses and return their tagged tokens."""
    return explode_tagged_tokens(parse_responses(responses))


def enrich_from_responses(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Add entity lists to cases, using all responses that match their ``file_id``."""
    return with_entity_lists(cases, response_tokens(responses))


def enrich_delivery(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Apply ``enrich_from_responses`` to a small batch of stored cases.

    Their file ids are pushed down to the response scan, so only matching responses are parsed.
    """
    file_ids = materialize(cases.select("file_id"))
    matched_responses = skew_join(
        prune_by_values(responses, "file_id", file_ids),
        file_ids,
        ["file_id"],
        "left_semi",
    )
    return enrich_from_responses(cases, matched_responses)


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return the response count, file count and first response id per field and ``status``."""
    status = (
        when(is_usable(), "usable")
        .when(col("is_json"), "no_sentences")
        .when(col("body") != "", "not_json")
        .otherwise("empty")
    )
    return (
        parse_responses(responses)
        .groupBy("field", status.alias("status"))
        .agg(
            count("*").alias("n_responses"),
            count_distinct("file_id").alias("n_files"),
            F.min("response_id").alias("first_response_id"),
        )
    )


def find_untagged_fields(cases: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``text`` and attempt count of each case field with no usable response yet."""
    attempts = (
        parse_responses(responses)
        .groupBy("file_id", "field")
        .agg(
            count("*").alias("attempts"),
            F.max("responded_at").alias("last_attempt_at"),
            bool_or(is_usable()).alias("done"),
        )
    )
    return (
        texts_to_tag(cases, "id", "file_id")
        .join(attempts, ["file_id", "field"], "left")
        .fillna({"attempts": 0, "done": False})
        .filter(~col("done"))
        .withColumn("n_chars", length("text").cast("bigint"))
        .select(
            "id", "field", "file_id", "n_chars", "attempts", "last_attempt_at", "text"
        )
    )


def extract_full_names(tokens: DataFrame) -> DataFrame:
    """Merge consecutive tokens of one kind into names and return ``(kind, full_name, n_files)``.

    A tag prefixed with ``B-`` starts a new name. Each window partition is a single sentence.
    """
    sentence_keys = ["response_id", "sentence_no"]
    sentence_window = Window.partitionBy(*sentence_keys).orderBy("token_no")
    is_continuation = (
        (lag("token_no").over(sentence_window) == col("token_no") - 1)
        & (lag("kind").over(sentence_window) == col("kind"))
        & ~col("tag").startswith("B-")
    )
    ordered_tokens = sort_array(collect_list(struct("token_no", "token")))["token"]
    return (
        filter_entity_tokens(tokens)
        .withColumn("begins", ~is_continuation.eqNullSafe(True))
        .withColumn("mention", count_if("begins").over(sentence_window))
        .groupBy(*sentence_keys, "mention", "file_id", "kind")
        .agg(array_join(array_remove(ordered_tokens, ""), " ").alias("full_name"))
        .filter(col("full_name") != "")
        .groupBy("kind", "full_name")
        .agg(count_distinct("file_id").alias("n_files"))
    )
