"""Tests for physical plan structure and for running every job on empty tables."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from lexmill import cli
from lexmill.operators.cases.collection import Collection
from lexmill.operators.corpus import ngrams
from lexmill.operators.corpus.store import NgramStore
from lexmill.operators.entities.responses import enrich_delivery
from lexmill.operators.logs import distribution, statistics
from lexmill.operators.search.index import build_postings
from lexmill.plans import cases, entities, inputs, search
from lexmill.sources.tables import SCHEMAS, read_table
from tests.support.tables import write_rows

RESPONSE_PARSER_EXPR = "from_json(StructField(answers"


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture(scope="module")
def collection(spark, awkward_dir, tmp_path_factory):
    collection_dir = tmp_path_factory.mktemp("collection")
    cases.index_documents(spark, awkward_dir, output=collection_dir)
    return collection_dir


def count_plan_nodes(plan, node_name):
    """Count the nodes in a formatted plan whose name starts with ``node_name``."""
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_ngram_index_reads_two_columns_and_shuffles_once(spark, awkward_dir, plan_of):
    plan = plan_of(
        ngrams.build_index_entries(read_table(spark, awkward_dir, "corpus_lines"), 5, 3)
    )
    assert "ReadSchema: struct<source:string,text:string>" in plan
    assert count_plan_nodes(plan, "Exchange") == plan.count("regexp_extract_all") == 1
    assert "partial_count" in plan and "Python" not in plan


def test_payload_report_uses_one_scan_and_one_aggregation(spark, awkward_dir, plan_of):
    plan = plan_of(
        statistics.build_url_report(inputs.read_valid_requests(spark, awkward_dir))
    )
    assert "ReadSchema: struct<line:string>" in plan
    assert (
        count_plan_nodes(plan, "Scan")
        == count_plan_nodes(plan, "Exchange")
        == plan.count("split(")
        == 1
    )
    assert count_plan_nodes(plan, "HashAggregate") == 2 and "Join" not in plan


def test_top_k_applies_partial_limit_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(
        distribution.get_top_endpoints(
            inputs.read_valid_requests(spark, awkward_dir), 5
        )
    )
    assert "row_number(), 5, Partial" in plan


def test_xml_and_json_are_parsed_once_and_file_filter_is_pushed_down(
    spark, awkward_dir, plan_of
):
    plan = plan_of(inputs.read_enriched_cases(spark, awkward_dir))
    assert (
        count_plan_nodes(plan, "ArrowEvalPython")
        == plan.count(RESPONSE_PARSER_EXPR)
        == 1
    )
    assert "StringContains(file_name,xml)" in plan
    assert (
        plan_of(entities.entity_full_names(spark, awkward_dir)).count(
            RESPONSE_PARSER_EXPR
        )
        == 1
    )


def test_build_postings_does_not_shuffle(spark, collection, plan_of):
    assert (
        count_plan_nodes(
            plan_of(build_postings(Collection(spark, collection).cases())), "Exchange"
        )
        == 0
    )


def test_query_terms_are_pushed_down_to_index_scan(spark, collection, plan_of):
    assert "In(term, [" in plan_of(
        search.search_collection(spark, collection, "oak kiln")
    )


@pytest.mark.parametrize(
    "job",
    [
        search.search_top_k,
        search.search_fuzzy,
        search.suggest_spellings,
        search.suggest_terms,
    ],
)
def test_matched_dictionary_terms_are_pushed_down_to_postings_scan(
    spark, awkward_dir, collection, plan_of, job
):
    plan = plan_of(job(spark, awkward_dir, collection=collection))
    (pushed_filters,) = re.findall(
        r"Location: .*/postings/.*\n(?:Partition.*\n)?PushedFilters: (.*)", plan
    )
    assert "In(term, [" in pushed_filters


def test_enrich_delivery_pushes_down_file_id_filter(spark, awkward_dir, plan_of):
    responses_df = read_table(spark, awkward_dir, "tagger_responses")
    assert "In(file_id, [" in plan_of(
        enrich_delivery(spark.range(2).toDF("file_id"), responses_df)
    )


def test_load_change_report_pushes_down_ngram_filter(spark, tmp_path, plan_of):
    store = NgramStore(spark, tmp_path, 2)
    store.add("only", spark.createDataFrame([("s", "a b c")], ["source", "text"]))
    assert "In(ngram, [" in plan_of(store.changes("only", 1))


DATA_FOLDER_JOBS = {
    name: job
    for name, job in cli.discover_jobs().items()
    if "data_dir" in inspect.signature(job).parameters
    and "stages" not in job.__module__
}
EMPTY_INPUT_ROW_COUNTS = {"approx-distinct-ngrams": 5, "index-field-stats": 8}


@pytest.fixture(scope="module")
def runs_on_empty_tables(spark, tmp_path_factory):
    """Return a completed future per job. Jobs run concurrently, as they may in one application."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, [])

    def run_job(job):
        return job(spark, data_dir).collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_job, job) for name, job in DATA_FOLDER_JOBS.items()
        }


@pytest.mark.parametrize("name", DATA_FOLDER_JOBS)
def test_job_handles_empty_tables(runs_on_empty_tables, name):
    assert len(runs_on_empty_tables[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
