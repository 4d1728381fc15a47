"""Tests for the individual stages of the three main jobs."""

import pytest

from lexmill.plans import stages, stages_sql
from tests.brute_force import cases as brute
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_jobs_with_sql,
)
from tests.support.tables import read_rows

LIST_FIELDS = brute.FIELDS[5:]


def format_list_fields(case):
    return [f"[{','.join(case[field])}]" for field in LIST_FIELDS]


# Maps each stage to a function that builds the expected rows for one case, excluding the id column.
EXPECTED_ROW_BUILDERS = {
    "cleaned_sentences": lambda case: enumerate(
        map(brute.clean, case["parts"]["sentence"]), 1
    ),
    "catchphrase_texts": lambda case: [[case["catchphrases"]]],
    "sentence_texts": lambda case: [[case["sentences"]]],
    "entity_lists": lambda case: [[case[field] for field in LIST_FIELDS]],
    "formatted_entity_lists": lambda case: [format_list_fields(case)],
    "analyzed_fields": lambda case: [
        (field, brute.terms(case[field])) for field in brute.FIELDS
    ],
    "untagged_collection": lambda case: [(*brute.row(case)[1:5], [], [], [])],
    "written_documents": lambda case: [
        (
            case["austlii"],
            case["name"],
            case["catchphrases"],
            case["sentences"],
            *format_list_fields(case),
        )
    ],
}


@pytest.mark.parametrize("stage", get_jobs_with_sql(stages, stages_sql))
def test_stage_matches_reference_sql(spark, data_dir, stage):
    result = getattr(stages, stage)(spark, data_dir)
    assert_matches_sql(result, getattr(stages_sql, stage.upper()), data_dir)


@pytest.mark.parametrize("stage", EXPECTED_ROW_BUILDERS)
def test_stage_matches_brute_force(spark, data_dir, stage):
    cases = brute.collection(data_dir)
    expected = [
        (case_id, *row)
        for case_id, case in cases.items()
        for row in EXPECTED_ROW_BUILDERS[stage](case)
    ]
    assert_rows_equal(getattr(stages, stage)(spark, data_dir), expected)


@pytest.mark.parametrize(
    "stage", [stages.sorted_ngram_entries, stages.sorted_payload_statistics]
)
def test_sorted_stages_are_in_code_point_order(spark, data_dir, stage):
    keys = [row[0] for row in stage(spark, data_dir).collect()]
    assert keys == sorted(keys)


def test_raw_parts_are_extracted_from_every_well_formed_file(spark, data_dir):
    case_versions = brute.versions(data_dir, "case_files")
    expected = [(case["file_id"], *case["parts"].values()) for case in case_versions]
    assert_rows_equal(stages.raw_case_parts(spark, data_dir), expected)


def test_gazetteer_tags_per_field(spark, data_dir):
    rows = read_rows(data_dir, "gazetteer")
    gazetteer_entries = {
        (row["token"], row["tag"]) for row in rows if row["tag"] is not None
    }
    expected = []
    for case_id, case in brute.collection(data_dir).items():
        for field in ("catchphrases", "sentences"):
            words = set(brute.words(case[field]))
            expected += [
                (case_id, field, token, tag)
                for token, tag in gazetteer_entries
                if token in words
            ]
    assert_rows_equal(stages.gazetteer_tags(spark, data_dir), expected)
