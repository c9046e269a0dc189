"""DuckDB reference SQL for the final output of the streaming queries."""

from headword.queries.common_sql import (
    ENTRIES_CTE,
    TOKENS_CTE,
    lemmatized,
    utc_date_sql,
)
from headword.queries.requests_sql import VALIDATED_REQUESTS_CTE

STREAMED_TEXTS = f"WITH {ENTRIES_CTE} SELECT text_id, batch_id, lang, lemmatized FROM {lemmatized('texts')}"

LEMMA_TOTALS = f"""
WITH {ENTRIES_CTE}
SELECT lang, lemmatized AS lemma, sum(freq)::BIGINT AS freq, count(*) AS n_rows
FROM {lemmatized("term_counts", "term")} WHERE freq IS NOT NULL GROUP BY lang, lemmatized
"""

DAILY_LEMMA_COUNTS = f"""
WITH {TOKENS_CTE}
SELECT {utc_date_sql("written_at")} AS day, lang, lemma, count(*) AS freq, count(DISTINCT text_id) AS n_texts
FROM words WHERE epoch_us(arrived_at) - epoch_us(written_at) BETWEEN 0 AND 86400000000 GROUP BY ALL
"""

FIRST_OCCURRENCES = f"""
WITH {TOKENS_CTE}
SELECT lang, form, text_id AS first_text_id, {utc_date_sql("arrived_at")} AS first_day
FROM words WHERE NOT known AND lang IN (SELECT lang FROM entries)
QUALIFY row_number() OVER (PARTITION BY lang, form ORDER BY arrived_at, text_id) = 1
"""

HOURLY_HEALTH = f"""
WITH {VALIDATED_REQUESTS_CTE}
SELECT {utc_date_sql("sent_at")} AS day, hour(make_timestamp(epoch_us(sent_at))) AS hour, route,
  coalesce(error, 'accepted') AS outcome, count(*) AS n_requests, sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes
FROM judged GROUP BY ALL
"""
