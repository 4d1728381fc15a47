"""DuckDB SQL reference queries for streaming job results after all input has been processed."""

from lexmill.plans.corpus_sql import ngrams_subquery
from lexmill.plans.entities_sql import ANSWERS, EXPLODE_ANNOTATIONS
from lexmill.plans.payloads_sql import PARSE_REQUEST_LOG, REQUESTS, statistics

STREAM_NGRAM_INDEX = f"""
SELECT ngram, count(*) AS freq, count(DISTINCT source) AS n_sources
FROM {ngrams_subquery(3)} GROUP BY ngram HAVING freq >= 3"""

STREAM_PAYLOAD_STATS = f"SELECT * EXCLUDE (total_bytes) FROM {statistics('base_url')}"

_ON_TIME_REQUESTS = f"""(
    SELECT *, date_trunc('hour', logged_at) AS hour_start
    FROM {REQUESTS} WHERE logged_at >= received_at - INTERVAL 1 HOUR)"""

STREAM_PAYLOAD_HOURLY = f"""
SELECT * EXCLUDE (total_bytes) FROM {statistics("base_url, hour_start", _ON_TIME_REQUESTS)}"""

STREAM_LOG_INGEST = f"SELECT DISTINCT * FROM ({PARSE_REQUEST_LOG})"

STREAM_URL_ACTIVITY = f"""
WITH marked AS (
    SELECT *, logged_at > lag(logged_at) OVER along + INTERVAL 30 MINUTE AS after_pause
    FROM {REQUESTS} WHERE logged_at IS NOT NULL
    WINDOW along AS (PARTITION BY base_url ORDER BY logged_at)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY base_url ORDER BY logged_at) AS run
    FROM marked)
SELECT base_url, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS n_lines,
       sum(bytes)::DECIMAL(38, 0) AS total_bytes
FROM numbered GROUP BY base_url, run"""

STREAM_CASE_ENRICHMENT = f"""
WITH files AS (
    SELECT DISTINCT file_id, received_at FROM case_updates WHERE contains(file_name, 'xml')),
usable AS (SELECT * FROM {ANSWERS} WHERE json_type(answer, '$.sentences') = 'ARRAY'),
entities AS (
    SELECT response_id, kind || ':' || token AS entity
    FROM ({EXPLODE_ANNOTATIONS}) WHERE kind <> 'O')
SELECT f.file_id, count(DISTINCT u.response_id) AS n_responses,
       count(DISTINCT field) FILTER (field IN ('catchphrases', 'sentences')) = 2 AS complete,
       count(DISTINCT entity) AS n_entities
FROM files f
LEFT JOIN usable u ON u.file_id = f.file_id
    AND responded_at BETWEEN received_at AND received_at + INTERVAL 1 HOUR
LEFT JOIN entities e ON e.response_id = u.response_id
GROUP BY f.file_id"""
