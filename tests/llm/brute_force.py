"""Reference implementations of the corpus operators, written for clarity rather than speed."""

import re
from collections import Counter
from itertools import combinations

import regex
import xxhash

from lexmill.llm.common_words import ANCHOR_WORDS, STOP_WORDS
from tests.brute_force.graph import connected_components


def groups(items, is_linked):
    """Return, for each item, the indexes in its connected component, including its own."""
    edges = [
        (i, j)
        for i, j in combinations(range(len(items)), 2)
        if is_linked(items[i], items[j])
    ]
    component_ids = {
        node: min_node for node, min_node, _ in connected_components(edges)
    }
    members = {}
    for i in range(len(items)):
        members.setdefault(component_ids.get(i, i), []).append(i)
    return [members[component_ids.get(i, i)] for i in range(len(items))]


def min_doc_id(rows, indexes):
    return min((rows[i][0] for i in indexes if rows[i][0] is not None), default=None)


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def simhash(text, length=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    starts = range(max(len(words) - length + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64(" ".join(words[i : i + length]).encode(), 42) for i in starts
    ]
    bits = "".join(f"{value.intdigest():064b}" for value in hashes)
    return sum(
        1 << 63 - bit for bit in range(64) if 2 * bits[bit::64].count("1") > len(hashes)
    )


def simhash_groups(rows, max_distance=3):
    fingerprints = [simhash(row[1]) for row in rows]
    components = groups(fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance)
    return [
        (row[0], f"{fingerprint:016x}", min_doc_id(rows, component), len(component))
        for row, fingerprint, component in zip(rows, fingerprints, components)
    ]


def spot_signatures(text, length=4):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())

    def build_chain(start):
        content_words = (
            words[i] for i in range(start, len(words)) if words[i] not in STOP_WORDS
        )
        return tuple(word for word, _ in zip(content_words, range(length)))

    signatures = {
        (word, *build_chain(i))
        for i, word in enumerate(words)
        if word in ANCHOR_WORDS and build_chain(i)
    }
    return {build_chain(0)} | (
        signatures or {tuple(words[i : i + length + 1]) for i in range(len(words))}
    )


def jaccard(a, b):
    return len(a & b) / len(a | b)


def remove_duplicate_lines(texts, min_lines=1, min_chars=50):
    """Deduplicate lines across distinct documents, returning ``(text, n_deleted_lines)`` in input order."""
    first_seen, seen_lines, cleaned = {}, set(), []
    line_sets = [
        {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
        for text in texts
    ]
    doc_freqs = Counter(line for lines in line_sets for line in lines)
    min_boilerplate_docs = max(10, sum(map(bool, line_sets)) / 1000)
    for text in texts:
        lines = (text or "").split("\n")
        line_numbers = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        nonblank_lines, to_delete = [
            lines[i].strip(" \t\r") for i in line_numbers
        ], set()
        for start in range(len(nonblank_lines)):
            runs = (
                tuple(nonblank_lines[start:end])
                for end in range(start + min_lines, len(nonblank_lines) + 1)
            )
            shortest_run = next(
                (run for run in runs if sum(map(len, run)) >= min_chars), None
            )
            if shortest_run in first_seen:
                line_matches = [
                    a == b
                    for a, b in zip(nonblank_lines[start:], first_seen[shortest_run])
                ]
                last = start + [*line_matches, False].index(False) - 1
                to_delete.update(range(line_numbers[start], line_numbers[last] + 1))
            elif shortest_run:
                first_seen[shortest_run] = nonblank_lines[start:]
            line = nonblank_lines[start]
            if (
                min_lines == 1
                and line in seen_lines
                and doc_freqs[line] >= min_boilerplate_docs
            ):
                to_delete.add(line_numbers[start])
            seen_lines.add(line)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in to_delete
        )
        cleaned.append((cleaned_text if to_delete else text, len(to_delete)))
    return cleaned


def find_secrets_by_pattern(text):
    """Return ``kind:start:end`` for each match of the three secret patterns, ordered by position."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 8),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile("[0-9a-f]+"), 0, 32),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]
