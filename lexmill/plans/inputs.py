"""Shared job inputs: cleaned tables from the data directory, with invalid rows dropped."""

from __future__ import annotations

from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from lexmill.operators.cases import parsing
from lexmill.operators.cases.collection import Collection
from lexmill.operators.entities import responses
from lexmill.operators.entities.lists import with_empty_lists
from lexmill.operators.entities.models import EntityModel
from lexmill.operators.entities.weights import model_from_weights
from lexmill.operators.learning.token_tagger import TokenTagger
from lexmill.operators.logs.requests import parse_valid_requests
from lexmill.sources.filesystem import require_existing_path
from lexmill.sources.scratch import resolve_output_path
from lexmill.sources.tables import read_parquet, read_table


def read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the request log, dropping invalid lines."""
    return parse_valid_requests(
        read_table(spark, data_dir, "request_log"), on_error="drop"
    )


def read_tagged_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tagged tokens from all tagger responses."""
    return responses.response_tokens(read_table(spark, data_dir, "tagger_responses"))


def read_parsed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the case files, deduplicated by case ID."""
    return parsing.deduplicate_files(
        read_table(spark, data_dir, "case_files"), on_error="drop"
    )


def read_clean_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed cases and add their text fields."""
    return parsing.with_text_fields(read_parsed_cases(spark, data_dir))


def read_enriched_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned cases and enrich them with entities from the tagger responses."""
    tagger_responses = read_table(spark, data_dir, "tagger_responses")
    return responses.enrich_from_responses(
        read_clean_cases(spark, data_dir), tagger_responses
    )


def build_enriched_collection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> Collection:
    """Write and index a new collection of enriched cases."""
    collection = Collection(spark, resolve_output_path(spark, output))
    tagger_responses = read_table(spark, data_dir, "tagger_responses")
    enrich = partial(responses.enrich_from_responses, responses=tagger_responses)
    return collection.replace(
        read_table(spark, data_dir, "case_files"), enrich, on_error="drop"
    )


def untagged_collection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> Collection:
    """Write and index a new collection of cases with empty entity lists."""
    collection = Collection(spark, resolve_output_path(spark, output))
    files = read_table(spark, data_dir, "case_files")
    return collection.replace(files, with_empty_lists, on_error="drop")


def entity_model(spark: SparkSession, model: str | EntityModel) -> EntityModel:
    """Load a saved tagger or weights table if ``model`` is a path; otherwise return it as is."""
    if not isinstance(model, (str, PathLike)):
        return model
    model_path = require_existing_path(spark, model)
    if model_path.is_folder() and (model_path / "stages").exists():
        return TokenTagger.load(str(model_path))
    return model_from_weights(read_parquet(spark, model, "entity_model"))
