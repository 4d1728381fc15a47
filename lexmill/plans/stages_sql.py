"""DuckDB SQL reference queries for the individual stages that do not require an XML parser."""

from lexmill.plans.corpus_sql import NGRAM_INDEX, index, lines, ngrams_subquery
from lexmill.plans.entities_sql import EXPLODE_ANNOTATIONS
from lexmill.plans.payloads_sql import PARSED_LINES, PAYLOAD_STATS, statistics

TOKENIZED_LINES = f"SELECT line_id, source, tokens FROM {lines()}"
LINES_WITH_NGRAMS = f"{TOKENIZED_LINES} WHERE len(tokens) >= 5"
NGRAM_OCCURRENCES = f"SELECT line_id, source, (start - 1)::INT AS start, ngram FROM {ngrams_subquery(3)}"
NGRAM_FREQUENCIES = (
    f"SELECT ngram, count(*) AS freq FROM {ngrams_subquery(3)} GROUP BY ngram"
)
FREQUENT_NGRAMS = f"{NGRAM_FREQUENCIES} HAVING freq >= 3"
NGRAM_SOURCES = f"SELECT ngram, sources FROM ({index(3, 1)})"
SORTED_NGRAM_ENTRIES = f"{NGRAM_INDEX} ORDER BY ngram"
WRITTEN_NGRAM_INDEX = f"""
SELECT concat_ws(chr(9), ngram, freq, array_to_string(sources, ' ')) AS line FROM ({NGRAM_INDEX})"""

_PER_URL = statistics("base_url")

LOG_FIELDS = f"SELECT line_id, base_url, payload FROM {PARSED_LINES}"
PAYLOAD_SIZES = f"SELECT line_id, payload, bytes FROM {PARSED_LINES}"
SMALLEST_PAYLOADS = f"SELECT base_url, min_bytes FROM {_PER_URL}"
LARGEST_PAYLOADS = f"SELECT base_url, max_bytes FROM {_PER_URL}"
PAYLOAD_TOTALS = f"SELECT base_url, total_bytes FROM {_PER_URL}"
REQUEST_COUNTS = f"SELECT base_url, n_lines FROM {_PER_URL}"
PAYLOAD_MEANS = f"SELECT base_url, mean_bytes FROM {_PER_URL}"
PAYLOAD_VARIANCES = f"SELECT base_url, variance FROM {_PER_URL}"
PAYLOADS_BY_METHOD = f"""
WITH groups AS {statistics("base_url, method")}
SELECT base_url, g.min_bytes AS get_min_bytes, g.max_bytes AS get_max_bytes,
       g.mean_bytes AS get_mean_bytes, g.variance AS get_variance,
       p.min_bytes AS post_min_bytes, p.max_bytes AS post_max_bytes,
       p.mean_bytes AS post_mean_bytes, p.variance AS post_variance
FROM groups g JOIN groups p USING (base_url) WHERE g.method = 'GET' AND p.method = 'POST'"""
SORTED_PAYLOAD_STATISTICS = f"""
SELECT base_url, min_bytes, max_bytes, mean_bytes, variance FROM {_PER_URL} ORDER BY base_url"""
FORMATTED_PAYLOAD_STATISTICS = f"""
SELECT base_url, min_bytes || 'B' AS min_bytes, max_bytes || 'B' AS max_bytes,
       mean_bytes || 'B' AS mean_bytes, variance || 'B' AS variance
FROM {_PER_URL}"""
WRITTEN_PAYLOAD_REPORT = f"SELECT report_line AS line FROM ({PAYLOAD_STATS})"

CASE_FILE_NAMES = (
    "SELECT file_id, file_name FROM case_files WHERE contains(file_name, 'xml')"
)
DOCUMENT_IDS = "SELECT file_id, file_name, left(file_name, -4) AS id FROM case_files"
ENTITY_TOKENS = f"SELECT * FROM ({EXPLODE_ANNOTATIONS}) WHERE kind <> 'O'"
FILE_ENTITIES = f"""
WITH tokens AS ({ENTITY_TOKENS})
SELECT file_id, kind, token FROM tokens WHERE field = 'catchphrases'
UNION
SELECT file_id, kind, token FROM tokens WHERE field = 'sentences'"""
