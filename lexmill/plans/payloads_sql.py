"""DuckDB reference queries for the request log jobs with their default settings.

Variance is computed with the two-pass algorithm, which follows its definition directly.
"""

PARSED_LINES = r"""(
    SELECT *, string_split(line, ',') AS fields, fields[1] AS base_url, fields[2] AS endpoint,
           fields[3] AS method, fields[4] AS payload,
           regexp_full_match(payload, '[+-]?[0-9]+(B|KB|MB)') AS is_size,
           CASE right(payload, 2) WHEN 'KB' THEN 1024 WHEN 'MB' THEN 1048576 ELSE 1 END AS unit,
           try_cast(if(is_size, rtrim(payload, 'KMB'), NULL) AS BIGINT) AS amount,
           try_cast(amount::HUGEINT * unit AS BIGINT) AS bytes, logged_at::DATE AS day
    FROM request_log)"""

REQUESTS = f"(SELECT * FROM {PARSED_LINES} WHERE bytes IS NOT NULL)"

_PATHS = (
    f"(SELECT * REPLACE (split_part(endpoint, '?', 1) AS endpoint) FROM {REQUESTS})"
)


def statistics(keys: str, relation: str = REQUESTS) -> str:
    """Build a subquery for the count, sum, min, max, mean and variance of ``bytes`` by ``keys``."""
    return f"""(
    SELECT {keys}, count(*) AS n_lines, sum(bytes)::DECIMAL(38, 0) AS total_bytes,
           min(bytes) AS min_bytes, max(bytes) AS max_bytes, min(mean)::BIGINT AS mean_bytes,
           (sum(square // n) + sum(square % n) // count(*))::DECIMAL(38, 0) AS variance
    FROM (SELECT *, count(*) OVER same AS n, sum(bytes) OVER same // n AS mean,
                 (bytes - mean) * (bytes - mean) AS square
          FROM {relation} WINDOW same AS (PARTITION BY {keys}))
    GROUP BY {keys})"""


PAYLOAD_STATS = f"""
SELECT base_url, min_bytes, max_bytes, mean_bytes, variance,
       concat('(', base_url, ',', min_bytes, 'B,', max_bytes, 'B,', mean_bytes, 'B,', variance,
              'B)') AS report_line
FROM {statistics("base_url")}"""

PARSE_REQUEST_LOG = (
    f"SELECT line_id, logged_at, base_url, endpoint, method, bytes FROM {REQUESTS}"
)

REQUEST_LOG_AUDIT = f"""
SELECT log_file,
       CASE WHEN line IS NULL OR line = '' THEN 'empty' WHEN len(fields) < 4 THEN 'short'
            WHEN NOT is_size THEN 'bad_size' WHEN bytes IS NULL THEN 'overflow'
            ELSE 'valid' END AS status,
       count(*) AS n_rows, count(*) - count(DISTINCT line_id) AS n_repeats,
       min(line_id) AS first_line_id
FROM {PARSED_LINES} GROUP BY ALL"""

PAYLOAD_DAILY_MERGE = f"SELECT * FROM {statistics('base_url, day')}"

_LEVELS = f"""(
    SELECT level, if(level > 0, base_url, NULL) AS base_url,
           if(level > 1, endpoint, NULL) AS endpoint, if(level > 2, method, NULL) AS method, bytes
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM {_PATHS}))"""

PAYLOAD_ROLLUP = (
    f"SELECT * FROM {statistics('level, base_url, endpoint, method', _LEVELS)}"
)

_OLD = f"(SELECT * FROM {REQUESTS} WHERE logged_at < '2025-03-17')"
_NEW = f"(SELECT * FROM {REQUESTS} WHERE logged_at >= '2025-03-17')"

PAYLOAD_PERIOD_CHANGE = f"""
SELECT base_url, o.n_lines AS old_lines, n.n_lines AS new_lines, o.max_bytes AS old_max,
       n.max_bytes AS new_max, o.mean_bytes AS old_mean, n.mean_bytes AS new_mean,
       o.variance AS old_variance, n.variance AS new_variance,
       n.mean_bytes / nullif(o.mean_bytes, 0) AS mean_ratio
FROM {statistics("base_url", _OLD)} o JOIN {statistics("base_url", _NEW)} n USING (base_url)"""

_TRAILING_WEEKS = f"""(
    SELECT d.base_url, d.day, r.bytes
    FROM (SELECT DISTINCT base_url, day FROM {REQUESTS}) d
    JOIN {REQUESTS} r ON r.base_url = d.base_url AND r.day BETWEEN d.day - 6 AND d.day)"""

PAYLOAD_ROLLING_STATS = f"""
SELECT * EXCLUDE (total_bytes) FROM {statistics("base_url, day", _TRAILING_WEEKS)}"""

PAYLOAD_OUTLIERS = f"""
SELECT line_id, base_url, endpoint, bytes, mean_bytes, variance
FROM {REQUESTS} JOIN {statistics("base_url")} USING (base_url)
WHERE (bytes::HUGEINT - mean_bytes) * (bytes::HUGEINT - mean_bytes) > 9 * variance::HUGEINT"""

PAYLOAD_PERCENTILES = f"""
SELECT base_url, n_lines, sizes[(50 * n_lines + 99) // 100] AS p50_bytes,
       sizes[(95 * n_lines + 99) // 100] AS p95_bytes,
       sizes[(99 * n_lines + 99) // 100] AS p99_bytes
FROM (SELECT base_url, count(*) AS n_lines, list_sort(list(bytes)) AS sizes
      FROM {REQUESTS} GROUP BY base_url)"""

PAYLOAD_HISTOGRAM = f"""
WITH buckets AS (
    SELECT base_url,
           coalesce(list_max([1::BIGINT << i for i in range(63) if 1::BIGINT << i <= bytes]), 0)
               AS bucket_from,
           count(*) AS n_lines, sum(bytes)::DECIMAL(38, 0) AS total_bytes
    FROM {REQUESTS} GROUP BY ALL)
SELECT *, sum(n_lines) OVER (url ORDER BY bucket_from) / sum(n_lines) OVER url AS cumulative_share
FROM buckets WINDOW url AS (PARTITION BY base_url)"""

PAYLOAD_TOP_ENDPOINTS = f"""
SELECT base_url,
       (row_number() OVER (PARTITION BY base_url ORDER BY sum(bytes) DESC, endpoint))::INT AS rank,
       endpoint, count(*) AS n_lines, sum(bytes)::DECIMAL(38, 0) AS total_bytes,
       max(bytes) AS max_bytes, first(line_id ORDER BY bytes DESC, line_id) AS max_line_id
FROM {_PATHS} GROUP BY base_url, endpoint QUALIFY rank <= 5"""

PAYLOAD_TRAFFIC_SHARE = f"""
SELECT base_url, row_number() OVER busiest AS rank, count(*) AS n_lines,
       sum(bytes)::DECIMAL(38, 0) AS total_bytes,
       (sum(sum(bytes)) OVER busiest)::DECIMAL(38, 0) AS running_bytes,
       sum(sum(bytes)) OVER busiest / nullif(sum(sum(bytes)) OVER (), 0) AS running_share
FROM {REQUESTS} GROUP BY base_url WINDOW busiest AS (ORDER BY sum(bytes) DESC, base_url)"""
