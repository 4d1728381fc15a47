"""Reference implementation that parses case files one at a time with minidom and the json module."""

import json
import math
from collections import Counter, defaultdict
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import regex

from tests.support.tables import read_rows

ENTITY_KINDS = ("PERSON", "LOCATION", "ORGANIZATION")
TEXT_FIELDS = ("id", "name", "austlii", "catchphrases", "sentences")
FIELDS = (*TEXT_FIELDS, "person", "location", "organization")
CASE_SCHEMA = ", ".join(
    f"{name} {'string' if name in TEXT_FIELDS else 'array<string>'}" for name in FIELDS
)


def words(text):
    return regex.findall(r"[\p{L}\p{N}]+", text or "")


def terms(text):
    return words((",".join(text) if isinstance(text, list) else text or "").lower())


def clean(text):
    return "".join(character for character in text if character >= " ")


def get_entity_kind(tag):
    return next((kind for kind in ENTITY_KINDS if kind in (tag or "")), "O")


def _text(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(_text, node.childNodes))


def parse_case_elements(content):
    """Return a case file's element texts by tag name, or None if the XML is malformed."""
    try:
        root = minidom.parseString(content or "").documentElement
    except ExpatError:
        return None
    texts_by_tag = {}
    for path in ("name", "AustLII", "catchphrases catchphrase", "sentences sentence"):
        nodes = [root]
        for tag in path.split():
            nodes = [
                child
                for node in nodes
                for child in node.childNodes
                if child.nodeName == tag
            ]
        texts_by_tag[tag] = [_text(node) for node in nodes]
    return texts_by_tag


def decode(raw):
    """Return a file's ``(encoding, text)``. The text is None if decoding fails."""
    declaration = regex.match(rb"""<\?xml[^>]* encoding=["'](.*?)["']""", raw)
    if raw[:2] in (b"\xff\xfe", b"\xfe\xff"):
        encoding = "UTF-16"
    else:
        encoding = declaration[1].decode().upper() if declaration else "UTF-8"
    try:
        return encoding, raw.decode(encoding).removeprefix("\ufeff")
    except (LookupError, UnicodeError):
        return encoding, None


def parse_response_sentences(body):
    """Return the ``sentences`` array of a tagger response, or None if it is missing or invalid."""
    try:
        parsed = json.loads(body or "")
    except ValueError:
        return None
    sentences = parsed.get("sentences") if isinstance(parsed, dict) else None
    return sentences if isinstance(sentences, list) else None


@cache
def _read_entities(data_dir):
    entities = defaultdict(set)
    for response in read_rows(data_dir, "tagger_responses"):
        for sentence in parse_response_sentences(response["body"]) or []:
            for token in filter(None, (sentence or {}).get("tokens") or []):
                value = (token.get("originalText") or "").replace('"', "")
                entities[response["file_id"], get_entity_kind(token.get("ner"))].add(
                    value
                )
    return entities


@cache
def versions(data_dir, table):
    """Return one case per distinct, well-formed file in the table whose name contains "xml"."""
    cases = {}
    for file in read_rows(data_dir, table):
        if "xml" in file["file_name"] and (
            elements := parse_case_elements(file["content"])
        ):
            cases[file["file_id"]] = {
                **file,
                "parts": elements,
                "id": file["file_name"][:-4],
                "name": "".join(elements["name"]),
                "austlii": clean("".join(elements["AustLII"])),
                "catchphrases": "".join(
                    clean(text) + " " for text in elements["catchphrase"]
                ),
                "sentences": clean("".join(elements["sentence"])),
                **{
                    k.lower(): sorted(_read_entities(data_dir)[file["file_id"], k])
                    for k in ENTITY_KINDS
                },
            }
    return list(cases.values())


def collection(data_dir):
    """Return the cases keyed by id. For duplicate ids, keep the file whose name sorts last."""
    sorted_cases = sorted(
        versions(data_dir, "case_files"), key=lambda case: case["file_name"]
    )
    return {case["id"]: case for case in sorted_cases}


def with_gazetteer_entities(data_dir, cases):
    """Yield each case with its entities tagged by gazetteer lookup."""
    gazetteer = {
        (row["token"], get_entity_kind(row["tag"]))
        for row in read_rows(data_dir, "gazetteer")
    }
    for case in cases:
        tokens = sorted({*words(case["catchphrases"]), *words(case["sentences"])})
        yield case | {
            kind.lower(): [t for t in tokens if (t, kind) in gazetteer]
            for kind in ENTITY_KINDS
        }


def with_model_entities(data_dir, cases):
    """Yield each case with its entities predicted from the ``entity_model`` feature weights."""
    weights = defaultdict(Counter)
    rows = read_rows(data_dir, "entity_model")
    for feature, value, tag, weight in {tuple(row.values()) for row in rows}:
        weights[feature, value][tag] += weight
    tags = ["O", *sorted(set().union(*weights.values()))]
    token_pattern = r"""[\p{L}\p{M}\p{N}]+(?:['-][\p{L}\p{M}\p{N}]+)*|[^\s"]"""
    for case in cases:
        entities = defaultdict(set)
        for text in (case["catchphrases"], case["sentences"]):
            for sentence in regex.findall(r"[^.!?]*[.!?]*", text):
                padded = ["", *regex.findall(token_pattern, sentence), ""]
                tag = ""
                for prev_word, word, next_word in zip(padded, padded[1:], padded[2:]):
                    word_features = {
                        "word": word,
                        "initial": word[0],
                        "ending": word[-3:],
                    }
                    features = (
                        word_features
                        | {"before": prev_word, "after": next_word, "tag_before": tag}
                    ).items()
                    tag = max(
                        tags,
                        key=lambda candidate: sum(
                            weights[key][candidate] for key in features
                        ),
                    )
                    entities[get_entity_kind(tag)].add(word)
        yield case | {kind.lower(): sorted(entities[kind]) for kind in ENTITY_KINDS}


def read_sorted_updates(data_dir):
    updates = versions(data_dir, "case_updates")
    return sorted(updates, key=lambda case: (case["modified_at"], case["file_id"]))


def get_latest_updates(data_dir):
    return {case["id"]: case for case in read_sorted_updates(data_dir)}


def row(case, *more):
    return tuple(case[name] for name in (*FIELDS, *more))


def count_terms(cases):
    """Return term frequencies keyed by ``(field, term, id)``."""
    return Counter(
        (field, term, case["id"])
        for case in cases
        for field in FIELDS
        for term in terms(case[field])
    )


def get_case_labels(case):
    labels = [" ".join(terms(clean(text))) for text in case["parts"]["catchphrase"]]
    return [label for label in labels if label]


def compute_unit_vectors(cases):
    """Return the L2-normalized TF-IDF vector of each case's sentences, omitting zero vectors."""
    counts_by_case = {case["id"]: Counter(terms(case["sentences"])) for case in cases}
    n_docs = sum(map(bool, counts_by_case.values()))
    doc_freqs = Counter(
        term for term_counts in counts_by_case.values() for term in term_counts
    )
    vectors = {}
    for case_id, term_counts in counts_by_case.items():
        weights = {
            term: tf * math.log(n_docs / doc_freqs[term])
            for term, tf in term_counts.items()
        }
        if norm := math.hypot(*weights.values()):
            vectors[case_id] = {term: weight / norm for term, weight in weights.items()}
    return vectors


def cosine_similarity(left, right):
    return sum(left[term] * right[term] for term in left.keys() & right.keys())
