"""DuckDB reference queries for the tagger response jobs with their default settings."""

_KIND = """CASE WHEN contains(tag, 'PERSON') THEN 'PERSON'
                WHEN contains(tag, 'LOCATION') THEN 'LOCATION'
                WHEN contains(tag, 'ORGANIZATION') THEN 'ORGANIZATION' ELSE 'O' END"""

ANSWERS = """(
    SELECT * EXCLUDE (body), if(json_valid(body), body, 'null') AS answer FROM tagger_responses)"""

TAGGER_RESPONSE_AUDIT = """
SELECT field,
       CASE WHEN coalesce(body, '') = '' THEN 'empty' WHEN NOT json_valid(body) THEN 'not_json'
            WHEN json_type(body, '$.sentences') = 'ARRAY' THEN 'usable'
            ELSE 'no_sentences' END AS status,
       count(*) AS n_responses, count(DISTINCT file_id) AS n_files,
       min(response_id) AS first_response_id
FROM tagger_responses GROUP BY ALL"""

EXPLODE_ANNOTATIONS = f"""
WITH sentences AS (
    SELECT response_id, file_id, field, unnest(list) AS sentence,
           generate_subscripts(list, 1)::INT AS sentence_no
    FROM (SELECT *, json_extract(answer, '$.sentences[*]') AS list FROM {ANSWERS})),
items AS (
    SELECT response_id, file_id, field, sentence_no, unnest(list) AS item,
           generate_subscripts(list, 1)::INT AS token_no
    FROM (SELECT *, json_extract(sentence, '$.tokens[*]') AS list FROM sentences))
SELECT response_id, sentence_no, token_no, file_id, field,
       replace(coalesce(json_extract_string(item, '$.originalText'), ''), '"', '') AS token,
       coalesce(json_extract_string(item, '$.ner'), '') AS tag, {_KIND} AS kind
FROM items"""

ENTITY_FULL_NAMES = f"""
WITH marked AS (
    SELECT *, kind IS DISTINCT FROM lag(kind) OVER along OR starts_with(tag, 'B-') AS begins
    FROM ({EXPLODE_ANNOTATIONS})
    WINDOW along AS (PARTITION BY response_id, sentence_no ORDER BY token_no)),
numbered AS (
    SELECT *, count_if(begins) OVER (PARTITION BY response_id, sentence_no ORDER BY token_no) AS run
    FROM marked),
mentions AS (
    SELECT file_id, kind, string_agg(token, ' ' ORDER BY token_no) AS full_name
    FROM numbered WHERE kind <> 'O' AND token <> ''
    GROUP BY response_id, sentence_no, run, file_id, kind)
SELECT kind, full_name, count(DISTINCT file_id) AS n_files FROM mentions GROUP BY ALL"""

TAGGER_AGREEMENT = f"""
WITH listed AS (
    SELECT token, {_KIND} AS kind
    FROM (SELECT token, string_agg(tag, ' ') AS tag FROM gazetteer GROUP BY token))
SELECT t.kind AS tagger_kind, coalesce(listed.kind, 'O') AS gazetteer_kind, count(*) AS n_tokens,
       count(DISTINCT token) AS n_distinct,
       count(*) / sum(count(*)) OVER (PARTITION BY t.kind) AS share
FROM ({EXPLODE_ANNOTATIONS}) t LEFT JOIN listed USING (token) GROUP BY t.kind, gazetteer_kind"""

LEARN_GAZETTEER = f"""
WITH tallies AS (
    SELECT token, kind, count(DISTINCT file_id) AS votes
    FROM ({EXPLODE_ANNOTATIONS}) WHERE token <> '' GROUP BY ALL)
SELECT *, votes / sum(votes) OVER (PARTITION BY token) AS confidence,
       NOT EXISTS (SELECT 1 FROM gazetteer g WHERE g.token = tallies.token) AS is_new
FROM tallies QUALIFY kind <> 'O' AND votes >= 2 AND confidence > 0.5"""
