"""Reference implementations of n-gram counts, Kneser-Ney smoothing and maximal phrase mining."""

import re
from collections import Counter, defaultdict

from tests.support.tables import read_rows


def read_tokenized_lines(data_dir, predicate=lambda row: True):
    return [
        (row["source"], tuple(token for token in re.split("[ \t\f]", line) if token))
        for row in filter(predicate, read_rows(data_dir, "corpus_lines"))
        for line in re.split("[\r\n]", row["text"] or "")
    ]


def count_ngrams(lines, n):
    return Counter(
        " ".join(tokens[i : i + n])
        for _, tokens in lines
        for i in range(len(tokens) - n + 1)
    )


def fit_kneser_ney(lines):
    """Return a function giving the smoothed probability of a trigram's last token given its context."""
    counts = {
        3: Counter(
            {tuple(text.split(" ")): n for text, n in count_ngrams(lines, 3).items()}
        )
    }
    for n in (2, 1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    context_totals = Counter()
    n_successors = Counter()
    for ngram, count in (counts[3] + counts[2]).items():
        context_totals[ngram[:-1]] += count
        n_successors[ngram[:-1]] += 1

    def probability(ngram):
        if len(ngram) == 1:
            return counts[1][ngram] / len(counts[2])
        context = ngram[:-1]
        lower_order_prob = probability(ngram[1:])
        if context not in context_totals:
            return lower_order_prob
        discounted_count = max(counts[len(ngram)][ngram] - 0.75, 0)
        return (
            discounted_count + 0.75 * n_successors[context] * lower_order_prob
        ) / context_totals[context]

    return probability


def find_maximal_phrases(lines, min_count):
    """Extend frequent phrases one token at a time, then drop those contained in a longer one."""
    frequent, n = {}, 2
    positions = [
        (source, tokens, i) for source, tokens in lines for i in range(len(tokens))
    ]
    while positions:
        candidates = defaultdict(list)
        for source, tokens, i in positions:
            if i + n <= len(tokens):
                candidates[tokens[i : i + n]].append((source, tokens, i))
        level = {
            phrase: occurrences
            for phrase, occurrences in candidates.items()
            if len(occurrences) >= min_count
        }
        frequent.update(level)
        positions = [
            position for occurrences in level.values() for position in occurrences
        ]
        n = n + 1
    subphrases = {
        subphrase for phrase in frequent for subphrase in (phrase[1:], phrase[:-1])
    }
    return [
        (
            " ".join(phrase),
            len(phrase),
            len(occurrences),
            len({source for source, _, _ in occurrences}),
        )
        for phrase, occurrences in frequent.items()
        if phrase not in subphrases
    ]
