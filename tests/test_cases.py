"""Tests for the jobs that clean, store, update and analyze cases."""

import json
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.errors import PySparkException

from lexmill.operators.cases import catchphrases
from lexmill.operators.cases.collection import Collection
from lexmill.operators.entities.lists import with_empty_lists
from lexmill.plans import cases, search
from lexmill.sources.tables import SCHEMAS, table_path
from tests.brute_force import cases as brute
from tests.brute_force import search as brute_search
from tests.support.awkward import make_tagger_response, timestamp_at, make_case_xml
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows, read_text_output, write_rows


def assert_collection_matches(collection, expected):
    """Assert that the collection holds exactly the expected cases, postings and field statistics."""
    assert_rows_equal(collection.cases(), map(brute.row, expected), brute.CASE_SCHEMA)
    index = collection.index()
    postings = [(*key, tf) for key, tf in brute.count_terms(expected).items()]
    assert_rows_equal(index.postings.select("field", "term", "id", "tf"), postings)
    doc_freqs = Counter(row[:2] for row in postings)
    assert_rows_equal(
        index.dictionary["field", "term", "df"],
        [(*key, freq) for key, freq in doc_freqs.items()],
    )
    stats = []
    for field in brute.FIELDS:
        lengths = [n for case in expected if (n := len(brute.terms(case[field])))]
        mean = sum(lengths) / len(lengths) if lengths else None
        stats.append((field, len(lengths), sum(lengths), mean))
    assert_rows_equal(index.field_stats, stats)


def test_index_documents_builds_collection_and_index(spark, data_dir, tmp_path):
    cases_df = cases.index_documents(spark, data_dir, output=tmp_path)
    expected = brute.collection(data_dir).values()
    assert_rows_equal(cases_df, map(brute.row, expected), brute.CASE_SCHEMA)
    assert_collection_matches(Collection(spark, tmp_path), expected)


def test_upsert_reports_action_per_case(spark, data_dir):
    existing = brute.collection(data_dir)
    updates = brute.get_latest_updates(data_dir)
    actions = dict.fromkeys(existing, "kept")
    actions |= {
        case_id: "replaced" if case_id in existing else "inserted"
        for case_id in updates
    }
    assert_rows_equal(
        cases.upsert_documents(spark, data_dir),
        [
            (*brute.row(case, "file_id"), actions[case_id])
            for case_id, case in (existing | updates).items()
        ],
        f"{brute.CASE_SCHEMA}, file_id bigint, action string",
    )


def test_refresh_index_returns_changed_postings(spark, data_dir):
    existing = brute.collection(data_dir)
    old_tf = brute.count_terms(existing.values())
    new_tf = brute.count_terms((existing | brute.get_latest_updates(data_dir)).values())
    assert_rows_equal(
        cases.refresh_index(spark, data_dir),
        [
            (*key, old_tf[key], new_tf[key])
            for key in old_tf | new_tf
            if old_tf[key] != new_tf[key]
        ],
        "field string, term string, id string, old_tf bigint, new_tf bigint",
    )


def test_updates_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    collection_dir = tmp_path / "collection"
    responses_path = table_path(awkward_dir, "tagger_responses")
    cases.index_documents(spark, awkward_dir, output=collection_dir)
    updates = read_rows(awkward_dir, "case_updates")
    for batch_id, batch in enumerate([updates[25:], updates[:30], updates[10:]]):
        write_rows(tmp_path / f"{batch_id}.parquet", "case_updates", batch)
        cases.update_collection(
            spark,
            tmp_path / f"{batch_id}.parquet",
            collection_dir,
            responses=responses_path,
        )
        if batch_id == 0:
            Collection(spark, collection_dir).compact()
    expected = brute.collection(awkward_dir) | brute.get_latest_updates(awkward_dir)
    assert_collection_matches(Collection(spark, collection_dir), expected.values())
    malformed = {
        (file["file_id"], file["content"])
        for file in updates
        if "xml" in file["file_name"] and not brute.parse_case_elements(file["content"])
    }
    assert_rows_equal(
        Collection(spark, collection_dir).rejected().select("file_id", "content"),
        malformed,
    )


class TestFolderToCollection:
    @pytest.fixture
    def folder(self, tmp_path):
        folder = tmp_path / "in"
        (folder / "year=2020").mkdir(parents=True)
        (folder / "year=2020" / "nested.xml").write_text(make_case_xml("Nested"))
        (folder / "notes.txt").write_text("not a case")
        sentences = ["Nora Ames sued Borel in Perth.", " The appeal was\nlost."]
        (folder / "c1.xml").write_text(make_case_xml("Ames v Borel", [], sentences))
        latin1_xml = '<?xml version="1.0" encoding="ISO-8859-1"?>' + make_case_xml(
            "Zoë", [], ["Borel left Perth.", "Borel paid."]
        )
        (folder / "c 2.xml").write_bytes(latin1_xml.encode("latin-1"))
        return folder

    def test_ingested_files_are_searchable(self, spark, folder, tmp_path):
        gazetteer_path = tmp_path / "names.parquet"
        collection_dir = tmp_path / "collection"
        write_rows(
            gazetteer_path,
            "gazetteer",
            [("Ames", "PERSON"), ("Nora", "PERSON"), ("paid", "MISC")],
        )
        cases_df = cases.build_collection(
            spark, folder, collection_dir, gazetteer=gazetteer_path
        )
        assert_rows_equal(
            cases_df.select("id", "name", "person"),
            [("c1", "Ames v Borel", ["Ames", "Nora"]), ("c 2", "Zoë", [])],
        )
        ranked_df = search.search_collection(
            spark, collection_dir, "BOREL", fields="sentences"
        )
        assert ranked_df.collect() == [(1, "c 2", 0.272597), (2, "c1", 0.163241)]

    def test_overwrites_collection_only_on_success(self, spark, folder, tmp_path):
        collection_dir = tmp_path / "collection"
        cases.build_collection(spark, folder / "year=2020", collection_dir)
        (folder / "empty.xml").touch()
        with pytest.raises(FileNotFoundError):
            cases.build_collection(spark, tmp_path / "missing", collection_dir)
        with pytest.raises(PySparkException, match="empty.xml is not well-formed"):
            cases.build_collection(spark, folder, collection_dir)
        assert_rows_equal(
            Collection(spark, collection_dir).cases().select("id"), [("nested",)]
        )

        cases.build_collection(spark, folder, collection_dir, on_error="drop")
        indexed_ids_df = (
            Collection(spark, collection_dir).index().postings.select("id").distinct()
        )
        assert_rows_equal(indexed_ids_df, [("c1",), ("c 2",)])
        parquet_df = spark.read.parquet(str(collection_dir / "cases")).drop("load")
        assert_rows_equal(
            parquet_df,
            Collection(spark, collection_dir).cases().collect(),
            brute.CASE_SCHEMA,
        )
        assert len(list(collection_dir.glob("_retired/cases/*"))) == 1

    def test_tagger_responses_must_be_keyed_by_file_name(
        self, spark, folder, awkward_dir, tmp_path
    ):
        by_id_path = table_path(awkward_dir, "tagger_responses")
        by_name_path = str(tmp_path / "answers")
        with pytest.raises(ValueError, match="file_name"):
            cases.build_collection(
                spark, folder, tmp_path / "out", responses=by_id_path
            )
        rows = [
            ("c 2.xml", 1, "sentences", make_tagger_response([("Borel", "PERSON")]))
        ]
        responses_df = spark.createDataFrame(
            rows, ["file_name", "response_id", "field", "body"]
        )
        responses_df.write.parquet(by_name_path)
        cases_df = cases.build_collection(
            spark, folder, tmp_path / "out", responses=by_name_path
        )
        assert_rows_equal(
            cases_df.select("id", "person"), [("c1", []), ("c 2", ["Borel"])]
        )

    def test_later_delivery_upserts_cases_idempotently(self, spark, folder, tmp_path):
        updates_dir = tmp_path / "later"
        collection_dir = tmp_path / "collection"
        updates_dir.mkdir()
        for name in ("c1.xml", "c1_xml", "c3.xml"):
            (updates_dir / name).write_text(make_case_xml(name))
        (updates_dir / "c 2.xml").write_text("<cut")
        for delivery_dir in (folder, updates_dir, updates_dir):
            options = {"input_format": "files", "delivery": delivery_dir.name}
            cases.update_collection(spark, delivery_dir, collection_dir, **options)
        assert_rows_equal(
            Collection(spark, collection_dir).versioned_cases()[
                "id", "name", "delivery", "n_writes"
            ],
            [
                ("c1", "c1_xml", "later", 2),
                ("c 2", "Zoë", "in", 1),
                ("c3", "c3.xml", "later", 1),
            ],
        )
        receipts_df = cases.delivery_receipts(spark, collection_dir).filter(
            "delivery = 'later'"
        )
        assert dict(receipts_df.select("file_name", "status").collect()) == {
            "c1.xml": "superseded",
            "c1_xml": "stored",
            "c 2.xml": "malformed",
            "c3.xml": "stored",
        }
        assert_rows_equal(
            search.search_collection(spark, collection_dir, "borel").select("id"),
            [("c 2",)],
        )


def test_indexing_with_tagger_applies_entity_model(spark, data_dir, tmp_path):
    cases.index_documents_with_tagger(spark, data_dir, output=tmp_path)
    expected = brute.with_model_entities(data_dir, brute.collection(data_dir).values())
    assert_collection_matches(Collection(spark, tmp_path), list(expected))


def test_delete_removes_cases_from_collection_and_index(spark, data_dir, tmp_path):
    searches = read_rows(data_dir, "saved_searches")
    request_ids = {
        row["search_id"] for row in searches if row["search_fields"] == ["person"]
    }
    deleted_ids = {
        case_id
        for search_id, case_id, _ in brute_search.search_terms(data_dir)
        if search_id in request_ids
    }
    before = brute.collection(data_dir).values()
    after = [case for case in before if case["id"] not in deleted_ids]
    old_doc_freqs, new_doc_freqs = (
        Counter(key[:2] for key in brute.count_terms(snapshot))
        for snapshot in (before, after)
    )
    field_lengths = {
        field: [len(brute.terms(case[field])) for case in after]
        for field in brute.FIELDS
    }
    totals = {
        field: (sum(map(bool, lengths)), sum(lengths))
        for field, lengths in field_lengths.items()
    }
    assert_rows_equal(
        cases.delete_documents(spark, data_dir, output=tmp_path),
        [
            (*key, old_doc_freqs[key], new_doc_freqs[key], *totals[key[0]])
            for key in old_doc_freqs - new_doc_freqs
        ],
        "field string, term string, old_df bigint, new_df bigint, "
        "n_docs bigint, total_terms bigint",
    )
    assert_collection_matches(Collection(spark, tmp_path), after)


def test_failed_upsert_leaves_cases_unchanged_and_can_be_retried(spark, tmp_path):
    def create_update_df(day, name):
        row = (day, "a.xml", timestamp_at(day), timestamp_at(day), make_case_xml(name))
        return spark.createDataFrame([row], SCHEMAS["case_updates"])

    def failing_tagger(_):
        raise ConnectionError

    collection = Collection(spark, tmp_path)
    collection.upsert(create_update_df(1, "old"), with_empty_lists, "first")
    with pytest.raises(ConnectionError):
        collection.upsert(create_update_df(2, "new"), failing_tagger, "second")
    assert_rows_equal(collection.cases().select("name"), [("old",)])
    collection.upsert(create_update_df(2, "new"), with_empty_lists, "second")
    assert_rows_equal(
        collection.index().postings.filter("field = 'name'").select("term"), [("new",)]
    )


def test_json_export_round_trips(spark, data_dir, tmp_path):
    exported_df = cases.export_documents_json(spark, data_dir, output=tmp_path / "out")
    assert exported_df.columns == [
        "id",
        "person",
        "location",
        "organization",
        "document",
    ]
    rows = exported_df.collect()
    expected = brute.collection(data_dir)
    assert sorted(row.id for row in rows) == sorted(expected)
    assert sorted(read_text_output(tmp_path / "out")) == sorted(
        row.document for row in rows
    )
    for row in rows:
        case = expected[row.id]
        text_fields = [
            (key, case[key])
            for key in ("id", "austlii", "name", "catchphrases", "sentences")
        ]
        entity_fields = [
            (key, f"[{','.join(case[key])}]") for key in exported_df.columns[1:4]
        ]
        assert row.document.splitlines() == [row.document]
        assert list(json.loads(row.document).items()) == text_fields + entity_fields
        assert [(key, row[key]) for key, _ in entity_fields] == entity_fields


def test_audit_accounts_for_every_file(spark, data_dir, tmp_path):
    stored_file_ids = {
        case_id: case["file_id"] for case_id, case in brute.collection(data_dir).items()
    }
    expected, malformed = [], []
    for file in read_rows(data_dir, "case_files"):
        file_id, name = file["file_id"], file["file_name"]
        if "xml" not in name:
            outcome = (None, "skipped", None)
        elif not brute.parse_case_elements(file["content"]):
            outcome = (name[:-4], "malformed", None)
            malformed.append((file_id, file["content"]))
        elif stored_file_ids[name[:-4]] != file_id:
            outcome = (name[:-4], "superseded", stored_file_ids[name[:-4]])
        else:
            outcome = (name[:-4], "stored", None)
        expected.append((file_id, name, *outcome))
    assert_rows_equal(
        cases.case_file_audit(spark, data_dir, output=tmp_path / "out"),
        expected,
        "file_id bigint, file_name string, id string, status string, replaced_by bigint",
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select("file_id", "content"),
        malformed,
    )


def test_xml_shredding_preserves_document_order(spark, data_dir):
    expected = [
        (case["file_id"], element, position, text)
        for case in brute.versions(data_dir, "case_files")
        for element, texts in case["parts"].items()
        for position, text in enumerate(texts, 1)
    ]
    schema = "file_id bigint, element string, position int, text string"
    assert_rows_equal(cases.shred_case_xml(spark, data_dir), expected, schema)


def test_archive_files_are_decoded_with_declared_encoding(spark, data_dir, tmp_path):
    expected, rejected = [], []
    for file in read_rows(data_dir, "case_archive"):
        encoding, text = brute.decode(file["raw_bytes"] or b"")
        if elements := brute.parse_case_elements(text):
            texts = "".join(elements["name"]), brute.clean(
                "".join(elements["sentence"])
            )
            expected.append((file["archive_id"], "ok", encoding, *texts))
        else:
            expected.append((file["archive_id"], "rejected", None, None, None))
            rejected.append((file["archive_id"], file["raw_bytes"]))
    assert_rows_equal(
        cases.decode_case_archive(spark, data_dir, output=tmp_path / "out"),
        expected,
        "archive_id bigint, status string, encoding string, name string, sentences string",
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_rows_equal(quarantine_df.select("archive_id", "raw_bytes"), rejected)


def test_archive_decoding_accepts_only_valid_charsets(spark, tmp_path):
    def make_xml_with_encoding(encoding):
        return f'<?xml version="1.0" encoding="{encoding}"?>' + make_case_xml(r"a\x41")

    ok = ("ok", "UTF-16", r"a\x41")
    rejected = ("rejected", None, None)
    files = [
        (make_xml_with_encoding("UTF-16").encode("utf-16-le"), ok),
        (make_xml_with_encoding("utf-16").encode("utf-16-be"), ok),
        (make_xml_with_encoding("UTF-8").encode("utf-16-le"), rejected),
        (make_case_xml("undeclared").encode("utf-16-le"), rejected),
        *[
            (make_xml_with_encoding(codec).encode(), rejected)
            for codec in ("unicode_escape", "idna", "charmap")
        ],
    ]
    rows = [
        (archive_id, f"{archive_id}.xml", raw_bytes)
        for archive_id, (raw_bytes, _) in enumerate(files)
    ]
    write_rows(tmp_path / "case_archive.parquet", "case_archive", rows)
    assert_rows_equal(
        cases.decode_case_archive(spark, tmp_path).drop("sentences"),
        [(archive_id, *outcome) for archive_id, (_, outcome) in enumerate(files)],
    )


def assert_version_history(spark, data_dir):
    tracked_fields = ("austlii", "catchphrases", "name", "sentences")
    histories = defaultdict(list)
    for case in [
        *brute.collection(data_dir).values(),
        *brute.read_sorted_updates(data_dir),
    ]:
        history = histories[case["id"]]
        changed_fields = [
            field
            for field in tracked_fields
            if history and case[field] != history[-1][0][field]
        ]
        if changed_fields or not history:
            history.append((case, ",".join(changed_fields)))
    expected = []
    for case_id, history in histories.items():
        end_times = [case["modified_at"] for case, _ in history[1:]] + [None]
        for version, ((case, changed_fields), valid_to) in enumerate(
            zip(history, end_times), 1
        ):
            expected.append(
                (
                    case_id,
                    version,
                    case["file_id"],
                    case["modified_at"],
                    valid_to,
                    changed_fields,
                )
            )
    assert_rows_equal(
        cases.case_version_history(spark, data_dir),
        expected,
        "id string, version int, file_id bigint, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz, changed_fields string",
    )


def test_version_history(spark, data_dir):
    assert_version_history(spark, data_dir)


def test_version_history_when_case_spans_partitions(spark, awkward_dir, as_if_large):
    assert_version_history(spark, awkward_dir)


def test_case_ngrams_span_sentence_boundaries(spark, data_dir):
    occurrences = defaultdict(list)
    for case_id, case in brute.collection(data_dir).items():
        tokens = [token for token in case["sentences"].split(" ") if token]
        for start in range(len(tokens) - 4):
            occurrences[" ".join(tokens[start : start + 5])].append(case_id)
    assert_rows_equal(
        cases.case_ngram_index(spark, data_dir),
        [
            (ngram, len(ids), sorted(set(ids)))
            for ngram, ids in occurrences.items()
            if len(ids) >= 3
        ],
        "ngram string, freq bigint, ids array<string>",
    )


def test_catchphrase_directory(spark, data_dir):
    ids = defaultdict(set)
    spellings = defaultdict(Counter)
    for case_id, case in brute.collection(data_dir).items():
        for text in map(brute.clean, case["parts"]["catchphrase"]):
            if label := " ".join(brute.terms(text)):
                ids[label].add(case_id)
                spellings[label][text] += 1
    assert_rows_equal(
        cases.catchphrase_directory(spark, data_dir),
        [
            (
                label,
                len(ids[label]),
                counts.total(),
                max(sorted(counts), key=counts.get),
                min(ids[label]),
            )
            for label, counts in spellings.items()
        ],
        "label string, n_cases bigint, n_uses bigint, spelling string, first_id string",
    )


@pytest.mark.parametrize("block", [2, catchphrases.SENTENCES_PER_BLOCK])
def test_best_matching_sentence_per_catchphrase(spark, data_dir, monkeypatch, block):
    monkeypatch.setattr(catchphrases, "SENTENCES_PER_BLOCK", block)
    expected = []
    for case_id, case in brute.collection(data_dir).items():
        sentence_terms = [
            set(brute.terms(brute.clean(text))) for text in case["parts"]["sentence"]
        ]
        for catchphrase_no, text in enumerate(case["parts"]["catchphrase"], 1):
            if phrase_terms := set(brute.terms(brute.clean(text))):
                overlaps = [0] + [len(phrase_terms & terms) for terms in sentence_terms]
                max_overlap = max(overlaps)
                expected.append(
                    (
                        case_id,
                        catchphrase_no,
                        len(phrase_terms),
                        max_overlap,
                        overlaps.index(max_overlap) or None,
                    )
                )
    assert_rows_equal(
        cases.catchphrase_best_sentence(spark, data_dir),
        expected,
        "id string, catchphrase_no int, n_terms int, matched_terms int, sentence_no int",
    )


def test_catchphrase_frequent_itemsets(spark, data_dir):
    baskets = [
        sorted(set(brute.get_case_labels(case)))
        for case in brute.collection(data_dir).values()
    ]
    total = sum(map(bool, baskets))
    counts = Counter(
        labels
        for basket in baskets
        for size in (2, 3, 4)
        for labels in combinations(basket, size)
    )
    assert_rows_equal(
        cases.catchphrase_itemsets(spark, data_dir),
        [
            ("|".join(labels), len(labels), count, count / total)
            for labels, count in counts.items()
            if count >= max(3, total / 1000)
        ],
        "labels string, size int, n_cases bigint, support double",
    )


def test_approx_related_cases_has_high_recall_and_no_false_positives(spark, data_dir):
    vectors = brute.compute_unit_vectors(brute.collection(data_dir).values())
    expected = {
        (a, b): similarity
        for a, b in combinations(sorted(vectors), 2)
        if (similarity := brute.cosine_similarity(vectors[a], vectors[b])) >= 0.7
    }
    actual = cases.approx_related_cases(spark, data_dir).collect()
    assert (
        len({(row.id_a, row.id_b) for row in actual})
        == len(actual)
        >= 0.9 * len(expected)
    )
    for row in actual:
        assert row.similarity == pytest.approx(expected[row.id_a, row.id_b], rel=1e-9)
