"""DuckDB reference SQL for the exact corpus queries, and ground truth for the approximate ones."""

from headword.queries.common_sql import (
    TOKENS_CTE,
    resolve_lang_sql,
    tokenize_sql,
    utc_date_sql,
)

TOP_LEMMAS = f"""
WITH {TOKENS_CTE}
SELECT lang, lemma, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, lemma) AS place, count(*) AS freq,
  count(DISTINCT form) AS n_forms, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM words GROUP BY lang, lemma QUALIFY place <= 100
"""

BATCH_LEMMA_COUNTS = f"""
WITH {TOKENS_CTE}
SELECT batch_id, lang, lemma, count(*) AS freq, count(DISTINCT text_id) AS n_texts, count(DISTINCT form) AS n_forms,
  first(form ORDER BY uses DESC, form) AS top_form
FROM (SELECT *, count(*) OVER (PARTITION BY batch_id, lang, form) AS uses FROM words)
GROUP BY batch_id, lang, lemma
"""

RECURRING_NGRAMS = f"""
WITH {TOKENS_CTE},
places AS (
  SELECT *, pos - unnest(range(n)) AS start FROM (SELECT *, unnest([2, 3, 4])::BIGINT AS n FROM words)
),
grams AS (
  SELECT batch_id, lang, n, string_agg(lemma, ' ' ORDER BY pos) AS lemmatized_form,
    string_agg(form, ' ' ORDER BY pos) AS written
  FROM places GROUP BY batch_id, lang, n, text_id, start HAVING count(*) = n
)
SELECT batch_id, lang, n, lemmatized_form, first(written ORDER BY uses DESC, written) AS original_form,
  sum(uses)::BIGINT AS freq
FROM (SELECT *, count(*) AS uses FROM grams GROUP BY ALL)
GROUP BY batch_id, lang, n, lemmatized_form HAVING freq >= 2
"""

NGRAM_OCCURRENCES = f"""
WITH {TOKENS_CTE},
asked AS (
  SELECT DISTINCT batch_id, lang AS code, original_form, {tokenize_sql("original_form")} AS forms
  FROM ngram_counts WHERE lang IS NOT NULL AND len(forms) > 0
),
wanted AS (
  SELECT * REPLACE (coalesce(lemma, form) AS lemma)
  FROM (
    SELECT batch_id, code, {resolve_lang_sql("code")} AS lang, original_form, len(forms) AS n, unnest(forms) AS form,
      generate_subscripts(forms, 1) AS step
    FROM asked
  ) LEFT JOIN entries USING (lang, form)
),
matches AS (
  SELECT batch_id, code, original_form, text_id FROM wanted JOIN tokens USING (batch_id, lang, lemma)
  GROUP BY batch_id, code, original_form, n, text_id, pos - step HAVING count(*) = n
)
SELECT batch_id, code AS lang, original_form, count(text_id) AS n_matches, count(DISTINCT text_id) AS n_texts,
  min(text_id) AS first_text_id
FROM asked LEFT JOIN matches USING (batch_id, code, original_form) GROUP BY ALL
"""

PAIR_COUNTS = f"""
WITH {TOKENS_CTE}
SELECT a.lang, a.lemma AS first_lemma, b.lemma AS second_lemma, count(*) AS freq
FROM words a JOIN words b ON b.text_id = a.text_id AND b.pos = a.pos + 1 GROUP BY ALL
"""

COLLOCATIONS = f"""
SELECT *, log2(
  freq * sum(freq) OVER (PARTITION BY lang)
  / (sum(freq) OVER (PARTITION BY lang, first_lemma) * sum(freq) OVER (PARTITION BY lang, second_lemma))
) AS pmi
FROM ({PAIR_COUNTS}) QUALIFY freq >= 5
"""

POSTINGS = f"""
WITH {TOKENS_CTE}
SELECT lang, lemma, text_id, count(*) AS freq, string_agg(pos, ',' ORDER BY pos) AS positions FROM words GROUP BY ALL
"""

KEYWORDS = f"""
WITH {TOKENS_CTE},
scores AS (
  SELECT text_id, lemma, lang,
    tf * ln(count(DISTINCT text_id) OVER (PARTITION BY lang) / count(*) OVER (PARTITION BY lang, lemma)) AS score
  FROM (SELECT text_id, lemma, lang, count(*) AS tf FROM words GROUP BY ALL)
)
SELECT text_id, lemma, lang, row_number() OVER (PARTITION BY text_id ORDER BY round(score, 9) DESC, lemma) AS place,
  score
FROM scores QUALIFY place <= 5
"""

EXACT_VOCABULARY = f"""
WITH {TOKENS_CTE}
SELECT lang, day, count(*) AS n_tokens, count(DISTINCT form) AS n_forms, count(DISTINCT lemma) AS n_lemmas
FROM (SELECT *, {utc_date_sql("arrived_at")} AS day FROM tokens) GROUP BY GROUPING SETS ((lang, day), (lang))
"""

COOCCURRENCE = f"""
WITH {TOKENS_CTE}
SELECT a.lang, least(a.lemma, b.lemma) AS lemma_a, greatest(a.lemma, b.lemma) AS lemma_b,
  count(DISTINCT a.text_id) AS weight
FROM (SELECT *, pos + unnest([1, 2, 3, 4]) AS near FROM words) a
JOIN words b ON b.text_id = a.text_id AND b.pos = a.near
WHERE a.lemma <> b.lemma GROUP BY ALL HAVING weight >= 2
"""
