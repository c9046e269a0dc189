"""DuckDB reference SQL for the JSON queries."""

from headword.queries.common_sql import (
    EXTENDED_CTE,
    json_object_sql,
    json_string_sql,
    lemmatized,
    resolve_lang_sql,
    utf16_sort_key_sql,
)
from headword.queries.lemmatizing_sql import FIRST_TERM_COUNTS, NUMBERED_LINES

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so check for them outside string literals.
_IS_OBJECT = r"""json_valid(body) AND regexp_matches(body, '^\s*\{')
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')"""

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

# Deduplicated requests with their validation errors, JSON members and, for the counts route, terms.
VALIDATED_REQUESTS_CTE = f"""
calls AS (SELECT DISTINCT *, CASE WHEN {_IS_OBJECT} THEN body END AS object FROM requests),
members AS (
  SELECT request_id, m.key, min(m.id) AS place, arg_max(m.type, m.id) AS type, last(m.value ORDER BY m.id) AS value
  FROM calls, json_each(object) m GROUP BY request_id, m.key
),
nested AS (
  SELECT request_id, m.key, arg_max(m.type, m.id) AS type, last(m.value ORDER BY m.id) AS value
  FROM (FROM members WHERE key = 'lines' AND type = 'OBJECT') AS holder, json_each(holder.value) m
  GROUP BY request_id, m.key
),
numbers AS (
  SELECT request_id, key AS term,
    CASE WHEN m.type IN {_NUMBER_TYPES} THEN m.value WHEN n.type IN {_NUMBER_TYPES} THEN n.value END AS number
  FROM nested n LEFT JOIN members m USING (request_id, key)
),
terms AS (
  SELECT request_id, term,
    CASE json_type(number) WHEN 'DOUBLE' THEN TRY_CAST(trunc(number::DOUBLE) AS BIGINT)
         ELSE TRY_CAST(number AS BIGINT) END AS freq
  FROM numbers
),
judged AS (
  SELECT * EXCLUDE (object), CASE
    WHEN route NOT IN ('lines', 'counts') THEN 'unknown_route'
    WHEN coalesce(body, '') = '' THEN 'empty'
    WHEN object IS NULL THEN 'malformed'
    WHEN route = 'lines' AND request_id IN (SELECT request_id FROM members WHERE type <> 'VARCHAR') THEN 'bad_value'
    WHEN route = 'counts' AND (
      request_id NOT IN (SELECT request_id FROM members WHERE key = 'lines' AND type = 'OBJECT')
      OR request_id IN (SELECT request_id FROM terms WHERE freq IS NULL)
    ) THEN 'bad_value' END AS error
  FROM calls
),
sent_lines AS (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY place) - 1 AS line_no, lang,
    value ->> '$' AS text
  FROM judged JOIN members USING (request_id) WHERE route = 'lines' AND error IS NULL
),
sent_terms AS (
  SELECT request_id, term, lang, freq FROM judged JOIN terms USING (request_id) WHERE route = 'counts' AND error IS NULL
)"""

REQUEST_ERRORS = (
    f"WITH {VALIDATED_REQUESTS_CTE} SELECT request_id, route, error FROM judged"
)

REQUEST_LINES = f"WITH {VALIDATED_REQUESTS_CTE} FROM sent_lines"

REQUEST_TERMS = f"WITH {VALIDATED_REQUESTS_CTE} FROM sent_terms"

_LINES_OBJECT = json_object_sql(
    "line_no::VARCHAR", json_string_sql("lemmatized"), "line_no"
)
_COUNTS_OBJECT = json_object_sql("lemma", "freq", utf16_sort_key_sql("lemma"))

LINE_BODIES = f"SELECT batch_id, {_LINES_OBJECT} AS body FROM ({NUMBERED_LINES}) GROUP BY batch_id"

TERM_COUNT_BODIES = f"SELECT batch_id, lang, {_COUNTS_OBJECT} AS body FROM ({FIRST_TERM_COUNTS}) GROUP BY ALL"

RESPONSES = f"""
WITH {VALIDATED_REQUESTS_CTE}, {EXTENDED_CTE},
counts AS (
  SELECT request_id, lemmatized AS lemma, first(freq ORDER BY {utf16_sort_key_sql("term")}) AS freq
  FROM {lemmatized("sent_terms", "term", "extended")} GROUP BY request_id, lemmatized
),
responses AS (
  SELECT request_id, {_LINES_OBJECT} AS reply FROM {lemmatized("sent_lines", "text", "extended")} GROUP BY request_id
  UNION ALL
  SELECT request_id, {_COUNTS_OBJECT} FROM counts GROUP BY request_id
),
served AS (
  SELECT request_id, route,
    coalesce(error, CASE WHEN {resolve_lang_sql("lang")} NOT IN (SELECT lang FROM extended) THEN 'no_model' END) AS error
  FROM judged
)
SELECT request_id, route, error, CASE WHEN error IS NULL THEN coalesce(reply, '{{}}') END AS response
FROM served LEFT JOIN responses USING (request_id)
"""

LINE_RESPONSES = (
    f"SELECT request_id, error, response FROM ({RESPONSES}) WHERE route = 'lines'"
)

COUNT_RESPONSES = (
    f"SELECT request_id, error, response FROM ({RESPONSES}) WHERE route = 'counts'"
)
