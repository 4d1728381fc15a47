"""Tests for tagger-based and gazetteer-based entity extraction and the co-occurrence graph."""

from collections import Counter, defaultdict

import pytest

from lexmill.functions.annotations import parse_tagger_response
from lexmill.plans import entities, entities_sql
from tests.brute_force import cases as brute
from tests.brute_force import graph
from tests.support.awkward import make_tagger_response
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_jobs_with_sql,
    run_sql,
)
from tests.support.tables import read_rows


@pytest.mark.parametrize("job", get_jobs_with_sql(entities, entities_sql))
def test_job_matches_reference_sql(spark, data_dir, job):
    result = getattr(entities, job)(spark, data_dir)
    assert_matches_sql(result, getattr(entities_sql, job.upper()), data_dir)


def test_invalid_json_responses_are_quarantined(spark, awkward_dir, tmp_path):
    entities.explode_annotations(spark, awkward_dir, output=tmp_path / "out")
    sql = "FROM tagger_responses WHERE body IS NULL OR NOT json_valid(body)"
    assert_matches_sql(spark.read.parquet(str(tmp_path / "out")), sql, awkward_dir)


def test_tokens_are_parsed_only_from_fully_valid_json(spark):
    # These responses are synthetic, and most are deliberately malformed.
    valid_body = make_tagger_response([("Ames", "PERSON")])
    token = '{"originalText":"Ames"}'
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        '],"answers":[{},{}',
        ',{"seal":"1"}]}',
        ",",
        "]",
    ]
    expected = [(valid_body + suffix, False, None) for suffix in suffixes]
    expected += [
        (valid_body, True, "Ames"),
        (f'{{"x":1,"x":2,"sentences":[5,{{"tokens":[{token}]}}]}}', True, "Ames"),
        (f'{{"sentences":[5,{{"tokens":[{token}]}}],"x":}}', False, None),
        ("[1]", True, None),
    ]
    bodies_df = spark.createDataFrame([row[:1] for row in expected], "body string")
    parsed_df = bodies_df.select(
        "body", parse_tagger_response(bodies_df.body).alias("answer")
    )
    last_token_expr = "try_element_at(answer.sentences, -1).tokens[0].originalText"
    assert_rows_equal(
        parsed_df.selectExpr("body", "answer.is_json", last_token_expr), expected
    )


def test_learned_gazetteer_is_written_with_gazetteer_schema(
    spark, awkward_dir, tmp_path
):
    entities.learn_gazetteer(spark, awkward_dir, output=tmp_path / "out")
    _, expected = run_sql(
        f"SELECT token, kind FROM ({entities_sql.LEARN_GAZETTEER})", awkward_dir
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")), expected, "token string, tag string"
    )


def test_backlog_lists_fields_without_valid_response(spark, data_dir, tmp_path):
    responses_by_field = defaultdict(list)
    for response in read_rows(data_dir, "tagger_responses"):
        responses_by_field[response["file_id"], response["field"]].append(response)
    expected, expected_texts = [], []
    for case_id, case in brute.collection(data_dir).items():
        for field in ("catchphrases", "sentences"):
            attempts = responses_by_field[case["file_id"], field]
            if case[field] and all(
                brute.parse_response_sentences(attempt["body"]) is None
                for attempt in attempts
            ):
                last_attempt_at = max(
                    (attempt["responded_at"] for attempt in attempts), default=None
                )
                expected.append(
                    (
                        case_id,
                        field,
                        case["file_id"],
                        len(case[field]),
                        len(attempts),
                        last_attempt_at,
                    )
                )
                expected_texts.append((case_id, case[field]))
    assert_rows_equal(
        entities.tagging_backlog(spark, data_dir, output=tmp_path / "out"),
        expected,
        "id string, field string, file_id bigint, n_chars bigint, attempts bigint, "
        "last_attempt_at timestamp_ntz",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select("id", "text"), expected_texts
    )


def test_gazetteer_tags_token_with_every_matching_entity_type(spark, data_dir):
    tagged_cases = brute.with_gazetteer_entities(
        data_dir, brute.collection(data_dir).values()
    )
    expected = [(case["id"], *brute.row(case)[5:]) for case in tagged_cases]
    assert_rows_equal(
        entities.tag_entities_gazetteer(spark, data_dir),
        expected,
        "id string, person array<string>, location array<string>, organization array<string>",
    )


def test_entity_directory_assigns_equal_rank_to_ties(spark, data_dir):
    expected = []
    for kind in brute.ENTITY_KINDS:
        case_ids_by_entity = defaultdict(list)
        for case_id, case in brute.collection(data_dir).items():
            for entity in case[kind.lower()]:
                case_ids_by_entity[entity].append(case_id)
        histogram = Counter(map(len, case_ids_by_entity.values()))
        for entity, case_ids in case_ids_by_entity.items():
            n_ranked_higher = sum(
                count for n_cases, count in histogram.items() if n_cases > len(case_ids)
            )
            expected.append(
                (kind, entity, len(case_ids), min(case_ids), 1 + n_ranked_higher)
            )
    schema = "kind string, entity string, n_cases bigint, first_id string, rank bigint"
    assert_rows_equal(entities.entity_directory(spark, data_dir), expected, schema)


def assert_cooccurrence(spark, data_dir):
    case_counts, edges = graph.build_entity_network(data_dir)
    total_cases = len(brute.collection(data_dir))
    assert_rows_equal(
        entities.entity_cooccurrence(spark, data_dir),
        [
            (
                a,
                b,
                n_shared,
                case_counts[a],
                case_counts[b],
                n_shared * total_cases / (case_counts[a] * case_counts[b]),
            )
            for (a, b), n_shared in edges.items()
        ],
        "entity_a string, entity_b string, n_cases bigint, cases_a bigint, cases_b bigint, "
        "lift double",
    )


def test_cooccurrence(spark, data_dir):
    assert_cooccurrence(spark, data_dir)


def test_cooccurrence_in_cases_that_span_many_tiles(spark, awkward_dir, as_if_large):
    assert_cooccurrence(spark, awkward_dir)


def test_entity_rank_matches_reference_pagerank_within_tolerance(spark, data_dir):
    expected = graph.pagerank(graph.build_entity_network(data_dir)[1])
    schema = "entity string, n_links bigint, score double"
    assert_rows_equal(
        entities.entity_rank(spark, data_dir), expected, schema, tolerance=1e-3
    )


def test_entity_groups_are_connected_components_of_strong_edges(spark, data_dir):
    case_counts, edges = graph.build_entity_network(data_dir)
    strong_edges = [
        (a, b)
        for (a, b), n_shared in edges.items()
        if 2 * n_shared >= max(case_counts[a], case_counts[b])
    ]
    schema = "entity string, group_id string, group_size bigint"
    assert_rows_equal(
        entities.entity_groups(spark, data_dir),
        graph.connected_components(strong_edges),
        schema,
    )


def test_communities_cover_all_nodes_with_modularity_near_greedy_baseline(
    spark, data_dir
):
    _, edges = graph.build_entity_network(data_dir)
    rows = entities.entity_communities(spark, data_dir).collect()
    assert sorted(row.entity for row in rows) == sorted(
        {node for pair in edges for node in pair}
    )
    sizes = Counter(row.community_id for row in rows)
    assert all(row.community_size == sizes[row.community_id] for row in rows)
    modularity = graph.modularity(edges, {row.entity: row.community_id for row in rows})
    assert modularity >= 0.9 * graph.modularity(edges, graph.greedy_communities(edges))
