"""Reference search implementations that evaluate each saved search against every case."""

import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from tests.brute_force.cases import (
    FIELDS,
    ENTITY_KINDS,
    clean,
    collection,
    cosine_similarity,
    terms,
    compute_unit_vectors,
)
from tests.support.tables import read_rows


def read_searches(data_dir, *kinds):
    """Yield ``(search_id, kind, query_text, fields)`` for saved searches of the given kinds."""
    for search in read_rows(data_dir, "saved_searches"):
        if search["kind"] in kinds:
            fields = [
                field
                for field in FIELDS
                if field in (search["search_fields"] or FIELDS)
            ]
            yield search["search_id"], search["kind"], search["query_text"], fields


@cache
def analysed(data_dir):
    cases = collection(data_dir).items()
    return {
        case_id: {field: terms(case[field]) for field in FIELDS}
        for case_id, case in cases
    }


def get_field_terms(case, fields):
    return {term for field in fields for term in case.get(field, [])}


def matched(kind, text, case, fields):
    """Return the number of distinct query terms in a case, or 0 if the case does not match."""
    query_terms = set(terms(text))
    matched_terms = query_terms & get_field_terms(case, fields)
    return len(matched_terms) if kind == "any" or matched_terms == query_terms else 0


def round_half_up(value):
    """Round half up to six decimal places, matching SQL rounding."""
    return float(Decimal(repr(value)).quantize(Decimal("0.000001"), ROUND_HALF_UP))


def best(scores, k):
    """Return ``(rank, name, score)`` for the top ``k`` scores, breaking ties by name."""
    ranked = sorted(scores.items(), key=lambda item: (-item[1], item[0]))
    return [(rank, *item) for rank, item in enumerate(ranked[:k], 1)]


@cache
def matches(data_dir):
    """Return ``(search_id, query_text, fields, {id: matched term count})`` for each term search."""
    cases, results = analysed(data_dir), []
    for search_id, kind, text, fields in read_searches(data_dir, "any", "all"):
        counts = {
            case_id: matched(kind, text, case, fields)
            for case_id, case in cases.items()
        }
        results.append(
            (
                search_id,
                text,
                fields,
                {case_id: n for case_id, n in counts.items() if n},
            )
        )
    return results


def search_terms(data_dir):
    for search_id, _, _, hits in matches(data_dir):
        yield from ((search_id, *hit) for hit in hits.items())


def search_top_k(data_dir):
    cases = analysed(data_dir)
    doc_freqs = Counter(
        (f, term) for case in cases.values() for f in FIELDS for term in set(case[f])
    )
    n_docs = Counter(
        field for case in cases.values() for field in FIELDS if case[field]
    )
    total_lengths = Counter(
        field for case in cases.values() for field in FIELDS for _ in case[field]
    )

    def bm25(case, field, term):
        tf = case[field].count(term)
        n = n_docs[field]
        doc_freq = doc_freqs[field, term]
        idf = math.log(1 + (n - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = tf and len(case[field]) * n / total_lengths[field]
        return idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))

    for search_id, text, fields, hits in matches(data_dir):
        field_terms = [(field, term) for field in fields for term in set(terms(text))]
        scores = {
            case_id: round_half_up(
                sum(bm25(cases[case_id], *pair) for pair in field_terms)
            )
            for case_id in hits
        }
        yield from ((search_id, *hit) for hit in best(scores, 10))


def search_query_string(data_dir):
    for search_id, _, text, fields in read_searches(data_dir, "query"):
        clauses = []
        for clause in (text or "").split(" "):
            sign = clause[0] if clause.startswith(("+", "-")) else ""
            name, colon, rest = clause[len(sign) :].partition(":")
            if query_terms := set(terms(rest if colon else name)):
                clauses.append((sign, [name] if colon else fields, query_terms))
        n_required = [sign for sign, _, _ in clauses].count("+")
        for case_id, case in analysed(data_dir).items():
            hits = [
                sign
                for sign, query_fields, query_terms in clauses
                if query_terms & get_field_terms(case, query_fields)
            ]
            if hits and "-" not in hits and hits.count("+") == n_required:
                yield search_id, case_id, len(hits)


def _iter_selected_fields(data_dir, kind):
    for search_id, _, text, fields in read_searches(data_dir, kind):
        if query_terms := terms(text):
            for case_id, case in analysed(data_dir).items():
                yield from (
                    ((search_id, case_id, field), query_terms, case[field])
                    for field in fields
                )


def search_phrase(data_dir):
    for key, phrase, tokens in _iter_selected_fields(data_dir, "phrase"):
        if starts := [
            i + 1 for i in range(len(tokens)) if tokens[i : i + len(phrase)] == phrase
        ]:
            yield *key, len(starts), starts[0]


def search_proximity(data_dir):
    for key, query_terms, tokens in _iter_selected_fields(data_dir, "near"):
        starts = [i for i, term in enumerate(tokens) if term in query_terms]
        windows = [
            (span, i + 1, tokens[i : i + span]) for span in range(1, 11) for i in starts
        ]
        matching_spans = [
            (span, start)
            for span, start, window in windows
            if set(query_terms) <= set(window)
        ]
        if matching_spans:
            yield *key, *min(matching_spans)


@cache
def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def search_fuzzy(data_dir):
    for search_id, _, text, fields in read_searches(data_dir, "fuzzy"):
        for case_id, case in analysed(data_dir).items():
            candidates = [
                (distance, term)
                for query_term in terms(text)
                for term in get_field_terms(case, fields)
                if (distance := edit_distance(query_term, term))
                <= (len(query_term) > 2) + (len(query_term) > 5)
            ]
            if candidates:
                yield search_id, case_id, *min(candidates)[::-1]


def suggest_spellings(data_dir):
    cases = analysed(data_dir).values()
    for search_id, _, text, fields in read_searches(
        data_dir, "any", "all", "phrase", "near", "fuzzy"
    ):
        doc_freqs = Counter(
            term for case in cases for term in get_field_terms(case, fields)
        )
        for query_term in set(terms(text)) - doc_freqs.keys():
            candidates = [
                (edit_distance(query_term, term), -n, term)
                for term, n in doc_freqs.items()
            ]
            distance, _, term = min(candidates, default=(3, 0, ""))
            if distance <= (len(query_term) > 2) + (len(query_term) > 5):
                yield search_id, query_term, term, distance, doc_freqs[term]


def suggest_terms(data_dir):
    for search_id, _, text, fields in read_searches(data_dir, "prefix"):
        for prefix in terms(text)[-1:]:
            cases = analysed(data_dir).values()
            doc_freqs = Counter(
                term for case in cases for term in get_field_terms(case, fields)
            )
            completions = {
                term: n for term, n in doc_freqs.items() if term.startswith(prefix)
            }
            yield from ((search_id, *hit) for hit in best(completions, 10))


def search_entity_facets(data_dir):
    cases = collection(data_dir)
    for search_id, _, _, hits in matches(data_dir):
        for kind in ENTITY_KINDS:
            entity_counts = Counter(
                entity for case_id in hits for entity in cases[case_id][kind.lower()]
            )
            yield from (
                (search_id, kind, *facet, len(hits)) for facet in best(entity_counts, 5)
            )


def search_snippets(data_dir):
    cases = collection(data_dir)
    terms_by_search = {
        search_id: set(terms(text)) for search_id, text, _, _ in matches(data_dir)
    }
    for search_id, rank, case_id, _ in search_top_k(data_dir):
        snippet = (None, None, 0)
        for sentence_number, sentence in enumerate(
            map(clean, cases[case_id]["parts"]["sentence"]), 1
        ):
            if (
                count := len(terms_by_search[search_id] & set(terms(sentence)))
            ) > snippet[2]:
                snippet = (sentence_number, sentence, count)
        yield search_id, rank, case_id, *snippet


def search_significant_terms(data_dir):
    cases = analysed(data_dir)
    background_counts = Counter(
        term for case in cases.values() for term in set(case["sentences"])
    )
    for search_id, text, _, hits in matches(data_dir):
        foreground_counts = Counter(
            term for case_id in hits for term in set(cases[case_id]["sentences"])
        )
        scores = {}
        for term in foreground_counts.keys() - terms(text):
            fg_rate = foreground_counts[term] / len(hits)
            bg_rate = background_counts[term] / len(cases)
            if foreground_counts[term] >= 3 and fg_rate > bg_rate:
                scores[term] = round_half_up((fg_rate - bg_rate) * fg_rate / bg_rate)
        for rank, term, score in best(scores, 10):
            yield search_id, rank, term, foreground_counts[term], background_counts[
                term
            ], score


def search_more_like_this(data_dir):
    vectors = compute_unit_vectors(collection(data_dir).values())
    seeds = {case_id for _, rank, case_id, _ in search_top_k(data_dir) if rank == 1}
    for seed in seeds & vectors.keys():
        scores = {
            case_id: round_half_up(cosine_similarity(vectors[seed], vector))
            for case_id, vector in vectors.items()
        }
        similar = {
            case_id: score
            for case_id, score in scores.items()
            if score > 0 and case_id != seed
        }
        yield from ((seed, *hit) for hit in best(similar, 10))
