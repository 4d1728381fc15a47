"""DuckDB reference queries for the corpus jobs with their default settings."""


def lines(table: str = "corpus_lines") -> str:
    """Build a subquery that splits a table's texts into numbered lines with their ``tokens``."""
    return rf"""(
    SELECT * EXCLUDE (line), regexp_extract_all(line, '[^ \t\f]+') AS tokens
    FROM (SELECT * EXCLUDE (text), unnest(text) AS line, generate_subscripts(text, 1) AS line_no
          FROM (SELECT * REPLACE (regexp_split_to_array(text, '[\r\n]+') AS text) FROM {table})))"""


def ngrams_subquery(n: int, table: str = "corpus_lines") -> str:
    """Build a subquery of n-gram occurrences with their 1-based ``start``, tokens ``t`` and text."""
    return f"""(
    SELECT *, {n} AS n, array_to_string(t, ' ') AS ngram
    FROM (SELECT * EXCLUDE (tokens), unnest(range(1, len(tokens) - {n} + 2)) AS start,
                 unnest([tokens[i:i + {n - 1}] for i in range(1, len(tokens) - {n} + 2)]) AS t
          FROM {lines(table)}))"""


def index(n: int, min_count: int, table: str = "corpus_lines") -> str:
    """Build a query for the n-gram index entries with at least ``min_count`` occurrences."""
    return f"""
SELECT ngram, count(*) AS freq, list_sort(list_distinct(list(source))) AS sources
FROM {ngrams_subquery(n, table)} GROUP BY ngram HAVING freq >= {min_count}"""


_UP_TO_FIVE = " UNION ALL ".join(
    f"SELECT n, ngram, source FROM {ngrams_subquery(n)}" for n in range(1, 6)
)

_PLACED_LINES = f"""(
    SELECT *, sum(len(tokens)) OVER (PARTITION BY line_id ORDER BY line_no) - len(tokens) AS skipped
    FROM {lines()})"""

NGRAM_INDEX = index(5, 3)

NGRAM_INDEX_FROM_TABLE = index(3, 3, "documents")

NGRAM_INDEX_MERGE = f"""
SELECT ngram, count(*) FILTER (added_at IS NULL OR added_at < '2025-03-24') AS old_freq,
       count(*) AS freq, count(DISTINCT source) AS n_sources,
       if(old_freq < 3, 'new', 'updated') AS status
FROM {ngrams_subquery(3)} GROUP BY ngram HAVING freq >= 3 AND freq > old_freq"""

NGRAM_SOURCE_COUNTS = f"""
SELECT ngram, source, count(*) AS freq,
       (sum(count(*)) OVER (PARTITION BY ngram))::BIGINT AS total_freq
FROM {ngrams_subquery(2)} GROUP BY ngram, source QUALIFY total_freq >= 3"""

NGRAM_COUNTS_ALL_ORDERS = f"""
SELECT n, ngram, count(*) AS freq, count(DISTINCT source) AS n_sources
FROM ({_UP_TO_FIVE}) GROUP BY n, ngram HAVING freq >= 3"""

NGRAM_COUNT_SPECTRUM = f"""
WITH counts AS (SELECT n, count(*) AS freq FROM ({_UP_TO_FIVE}) GROUP BY n, ngram)
SELECT n, freq, count(*) AS n_ngrams, (sum(count(*)) OVER kept)::BIGINT AS kept_ngrams,
       sum(sum(freq)) OVER kept / sum(sum(freq)) OVER (PARTITION BY n) AS coverage
FROM counts GROUP BY n, freq WINDOW kept AS (PARTITION BY n ORDER BY freq DESC)"""

NGRAM_COLLOCATIONS = f"""
WITH pairs AS (
    SELECT t[1] AS first_token, t[2] AS second_token, count(*) AS freq
    FROM {ngrams_subquery(2)} GROUP BY ALL)
SELECT *, (sum(freq) OVER (PARTITION BY first_token))::BIGINT AS first_freq,
       (sum(freq) OVER (PARTITION BY second_token))::BIGINT AS second_freq,
       log2(freq * sum(freq) OVER () / (first_freq * second_freq)) AS pmi
FROM pairs QUALIFY freq >= 5"""

NGRAM_NEXT_WORDS = f"""
WITH counts AS (
    SELECT t[1] || ' ' || t[2] AS context, t[3] AS next_token, count(*) AS freq
    FROM {ngrams_subquery(3)} GROUP BY ALL)
SELECT context, (row_number() OVER (same ORDER BY freq DESC, next_token))::INT AS rank,
       next_token, freq, freq / sum(freq) OVER same AS share
FROM counts WINDOW same AS (PARTITION BY context) QUALIFY rank <= 3 AND sum(freq) OVER same >= 3"""

NGRAM_CONCORDANCE = rf"""
WITH phrases AS (
    SELECT search_id, regexp_extract_all(query_text, '[^ \t\f\r\n]+') AS phrase, len(phrase) AS n
    FROM saved_searches WHERE kind = 'phrase'),
places AS (
    SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS i FROM {_PLACED_LINES})
SELECT search_id, line_id, (skipped + i)::INT AS position, source,
       coalesce(array_to_string(tokens[greatest(i - 5, 1):i - 1], ' '), '') AS left_context,
       coalesce(array_to_string(tokens[i + n:i + n + 4], ' '), '') AS right_context
FROM places JOIN phrases ON token = phrase[1] WHERE tokens[i:i + n - 1] = phrase"""

NGRAM_TRENDS = f"""
WITH counts AS (
    SELECT date_trunc('week', added_at)::DATE AS week, ngram, count(*) AS freq
    FROM {ngrams_subquery(3)} WHERE added_at IS NOT NULL GROUP BY ALL),
volumes AS (SELECT week, sum(freq) AS volume FROM counts GROUP BY week),
candidates AS (
    SELECT c.*, coalesce(p.freq, 0) AS prev_freq, v.volume, pv.volume AS prev_volume
    FROM counts c JOIN volumes v ON v.week = c.week JOIN volumes pv ON pv.week = c.week - 7
    LEFT JOIN counts p ON p.week = c.week - 7 AND p.ngram = c.ngram WHERE c.freq >= 3)
SELECT week, (row_number() OVER rising)::INT AS rank, ngram, freq, prev_freq,
       ((freq + 1) / volume) / ((prev_freq + 1) / prev_volume) AS growth
FROM candidates
WINDOW rising AS (PARTITION BY week ORDER BY (freq + 1) / (prev_freq + 1) DESC, ngram)
QUALIFY rank <= 20"""

SOURCE_KEYPHRASES = f"""
WITH counts AS (SELECT source, ngram, count(*) AS freq FROM {ngrams_subquery(2)} GROUP BY ALL),
scored AS (
    SELECT *, count(*) OVER (PARTITION BY ngram) AS n_sources,
           round(freq * ln((SELECT count(DISTINCT source) FROM counts) / n_sources), 6) AS score
    FROM counts)
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY score DESC, ngram))::INT AS rank,
       ngram, freq, n_sources, score
FROM scored WHERE freq >= 2 QUALIFY rank <= 10"""

SOURCE_OVERLAP = f"""
WITH sets AS (
    SELECT source, ngram, count(*) OVER (PARTITION BY source) AS size
    FROM {ngrams_subquery(5)} GROUP BY source, ngram)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared_ngrams,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM sets a JOIN sets b ON a.ngram = b.ngram AND a.source < b.source
GROUP BY a.source, b.source, a.size, b.size HAVING overlap >= 0.5"""

SHARED_PASSAGES = f"""
WITH places AS {ngrams_subquery(5)},
hits AS (
    SELECT *, start - row_number() OVER (PARTITION BY line_id, line_no ORDER BY start) AS run
    FROM places
    WHERE ngram IN (SELECT ngram FROM places GROUP BY ngram HAVING count(DISTINCT source) > 1)),
runs AS (
    SELECT line_id, line_no, min(start) AS start, count(*) + 4 AS size
    FROM hits GROUP BY line_id, line_no, run)
SELECT line_id, (skipped + start)::INT AS position, source, size::INT AS n_tokens,
       array_to_string(tokens[start:start + size - 1], ' ') AS passage
FROM runs JOIN {_PLACED_LINES} USING (line_id, line_no)"""

NGRAM_LANGUAGE_MODEL = f"""
WITH trigrams AS (
    SELECT ngram, t[1] AS u, t[2] AS v, t[3] AS w, count(*) AS freq FROM {ngrams_subquery(3)} GROUP BY ALL),
endings AS (
    SELECT v, w, count(*) OVER (PARTITION BY w) / count(*) OVER () AS p1,
           (count(*) - 0.75 + 0.75 * count(*) OVER (PARTITION BY v) * p1)
               / sum(count(*)) OVER (PARTITION BY v) AS p2
    FROM trigrams GROUP BY v, w)
SELECT ngram, freq,
       (freq - 0.75 + 0.75 * count(*) OVER same * p2) / sum(freq) OVER same AS probability
FROM trigrams JOIN endings USING (v, w) WINDOW same AS (PARTITION BY u, v)"""
