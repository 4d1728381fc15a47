"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lexmill.llm.ordering import with_stored_position
from lexmill.sources.scratch import materialize
from tests.llm.samples import (
    COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.tables import write_rows

SHARED_PASSAGE = generate_prose(3000, 60)
CLEAN_ROWS = [
    (100 + i, generate_prose(4000 + i, 50), "hot" if i < 120 else "b")
    for i in range(150)
]
# Synthetic text, deliberately corrupted.
LOW_QUALITY_ROWS = [
    (300 + i, generate_prose(5000 + i, 50).replace(" ", "### "), "b") for i in range(30)
]
DUPLICATE_ROWS = [
    (400, f"{generate_prose(6000, 40)}\n{SHARED_PASSAGE}", "a"),
    (401, f"{SHARED_PASSAGE}\n{generate_prose(6001, 40)}", "a"),
    (402, CLEAN_ROWS[0][1], "a"),
    (403, f"{generate_prose(6002, 4000)} one", "a"),
    (404, f"{generate_prose(6002, 4000)} other", "a"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Create a data directory with no documents, labelling every other clean or low-quality row."""
    folder = tmp_path_factory.mktemp("corpus")
    labels = [
        (row[0], int(row in CLEAN_ROWS)) for row in (CLEAN_ROWS + LOW_QUALITY_ROWS)[::2]
    ]
    pq.write_table(
        pa.table([*zip(*labels)], ["doc_id", "quality"]), folder / "labels.parquet"
    )
    write_rows(folder / "documents.parquet", "documents", [])
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run each stage with extra input columns and return its output rows in storage order."""
    docs = make_documents(
        spark, CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + EDGE_CASE_ROWS
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, add_conflicting_columns(docs), folder))
        files = sorted(docs.inputFiles())
        results[name] = [
            row for file in files for row in pq.read_table(file).to_pylist()
        ]
    return results


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_intermediate_stages_return_document_columns(results):
    assert [list(rows[0]) for rows in results.values()][:-1] == [COLUMNS] * 4


def test_quality_filter_drops_low_quality_and_keeps_clean_documents(results):
    id_counts = ids(results["quality_classifier"])
    assert all(id_counts[row[0]] for row in CLEAN_ROWS + DUPLICATE_ROWS) and not any(
        id_counts[row[0]] for row in LOW_QUALITY_ROWS
    )


def test_line_dedup_keeps_first_occurrence_of_passages_and_texts(results):
    texts = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in results["line_dedup"]
    }
    assert (
        texts[401] == (generate_prose(6001, 40), len(generate_prose(6001, 40)))
        and 402 not in texts
    )
    assert all(
        texts[doc_id][0] == text
        for doc_id, text, _ in [*CLEAN_ROWS, DUPLICATE_ROWS[0], *DUPLICATE_ROWS[3:]]
    )
    assert texts[2**63 - 1][0] == LONG_TEXT


def test_simhash_dedup_removes_near_and_exact_duplicates(results):
    id_counts = ids(results["simhash_near_dedup"])
    assert (id_counts[403], id_counts[404], id_counts[8]) == (1, 0, 1) and all(
        id_counts[row[0]] for row in CLEAN_ROWS
    )


def test_dominant_source_is_downsampled_and_evenly_interleaved(results):
    input_rows = results["simhash_near_dedup"]
    mix = results["source_mixing"]
    assert ids(mix) < ids(input_rows) and len(mix) >= 0.79 * len(input_rows)
    is_hot = [row["source"] == "hot" for row in mix]
    share = sum(is_hot) / len(is_hot)
    assert share < 120 / len(input_rows)
    assert all(abs(sum(is_hot[:n]) - n * share) < 2 for n in range(len(is_hot)))


def test_bpe_encoding_round_trips_and_preserves_mix_order(results):
    encoded = sorted(results["bpe_encoding"], key=lambda row: row["position"])
    positions = [(row["position"], row["doc_id"]) for row in encoded]
    assert positions == [
        (i, row["doc_id"]) for i, row in enumerate(results["source_mixing"])
    ]
    assert all(row["decodes_to_text"] for row in encoded)
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in encoded)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.keep_good_documents, []),
        (corpus_pipeline.delete_copied_lines, [None]),
        (corpus_pipeline.keep_one_of_near_duplicates, [2, 4, 5, 8, None]),
        (corpus_pipeline.encode_documents, []),
    ],
)
def test_stage_handles_unlabelled_edge_case_rows(spark, folder, stage, dropped):
    output_rows = stage(
        spark, add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)), folder
    ).collect()
    assert ids(output_rows) + Counter(dropped) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )


def test_mixing_edge_case_rows_treats_null_as_a_source(spark, folder):
    mix = corpus_pipeline.mix_sources(
        spark, add_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)), folder
    )
    source_counts = Counter(row.source for row in mix.collect())
    assert source_counts[None] == 3 and source_counts.total() >= 0.79 * len(
        EDGE_CASE_ROWS
    )


def test_stored_positions_are_contiguous_across_files_and_null_without_files(spark):
    materialized_df = materialize(spark.range(50, numPartitions=7))
    assert_rows_equal(
        with_stored_position(materialized_df), [(i, i) for i in range(50)]
    )
    assert_rows_equal(with_stored_position(spark.range(1)), [(0, None)])


def test_pipeline_handles_empty_corpus(spark, folder):
    assert corpus_pipeline.run(spark, folder).collect() == []
