"""DuckDB reference SQL for the lemmatization queries."""

from headword.queries.common_sql import (
    ENTRIES_CTE,
    EXTENDED_CTE,
    TOKENS_CTE,
    json_string_sql,
    lemmatized,
    deduplicate_lexicon_sql,
    resolve_lang_sql,
    strip_sql,
    tokenize_sql,
    utf16_sort_key_sql,
)

TEXT_ROWS = "SELECT text_id, lang, text FROM texts"

DOCUMENTS = "SELECT text_id, text AS document FROM texts"

TEXT_TOKENS = f"""
SELECT text_id, generate_subscripts(forms, 1) - 1 AS pos, unnest(forms) AS token
FROM (SELECT text_id, {tokenize_sql("text")} AS forms FROM texts)
"""

TERM_LEMMAS = f"""
WITH {ENTRIES_CTE}
SELECT batch_id, t.lang, term, freq::BIGINT AS freq, coalesce(e.lemma, term) AS lemma, e.lemma IS NOT NULL AS known
FROM term_counts t LEFT JOIN entries e ON e.lang = {resolve_lang_sql("t.lang")} AND e.form = t.term
"""

TOKEN_LEMMAS = (
    f"WITH {TOKENS_CTE} SELECT text_id, pos, form AS token, lemma, known FROM tokens"
)

LEMMA_LISTS = f"""
WITH {TOKENS_CTE},
lists AS (SELECT text_id, string_agg({json_string_sql("lemma")}, ',' ORDER BY pos) AS items FROM tokens GROUP BY text_id)
SELECT text_id, CASE WHEN lang IS NOT NULL AND text IS NOT NULL THEN '[' || coalesce(items, '') || ']' END AS lemmas
FROM texts LEFT JOIN lists USING (text_id)
"""

JOINED_LABELS = f"""
SELECT sentence_id, CASE WHEN tokens IS NOT NULL THEN {strip_sql("coalesce(labels, '')")} END AS lemmatized,
  len(list_filter(tokens, lambda t: t.lemma IS NULL AND t.form IS NOT NULL)) AS n_unlabelled
FROM (
  SELECT *, array_to_string(list_transform(tokens, lambda t: coalesce(t.lemma, t.form)), ' ') AS labels
  FROM annotated_sentences
)
"""

LEMMATIZED_TEXTS = (
    f"WITH {ENTRIES_CTE} SELECT text_id, lang, lemmatized FROM {lemmatized('texts')}"
)

PASSED_THROUGH_TEXTS = f"""
WITH {ENTRIES_CTE}
SELECT text_id, CASE WHEN text IS NULL THEN 'null_text' WHEN lang IS NULL THEN 'null_lang' END AS passed_through,
  lemmatized
FROM {lemmatized("texts")}
"""

TEXTS_AFTER_FETCH = f"""
WITH {ENTRIES_CTE}, {EXTENDED_CTE},
sourced AS (
  SELECT *, CASE
    WHEN lang IS NULL THEN 'skipped'
    WHEN {resolve_lang_sql("lang")} IN (SELECT lang FROM entries) THEN 'stored'
    WHEN {resolve_lang_sql("lang")} IN (SELECT lang FROM extended) THEN 'fetched'
    ELSE 'missing' END AS model_source
  FROM {lemmatized("texts", entries="extended")}
)
SELECT text_id, lang, model_source, CASE WHEN model_source <> 'missing' THEN lemmatized END AS lemmatized FROM sourced
"""

# DuckDB lowercases one character at a time, so special-case the dotted capital I and the final sigma first.
_LOWERED = r"""lower(regexp_replace(
    replace(nfc_normalize(t.form), 'İ', 'i' || chr(775)), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g'))"""

TEXTS_WITH_FALLBACK = f"""
WITH {TOKENS_CTE},
retried AS (
  SELECT text_id, pos, t.lemma, CASE WHEN NOT known THEN coalesce(composed.lemma, lowered.lemma) END AS rescue
  FROM tokens t
  LEFT JOIN entries composed ON composed.lang = t.lang AND composed.form = nfc_normalize(t.form)
  LEFT JOIN entries lowered ON lowered.lang = t.lang AND lowered.form = {_LOWERED}
),
joined AS (
  SELECT text_id, string_agg(coalesce(rescue, lemma), ' ' ORDER BY pos) AS lemmas, count(rescue) AS n_rescued
  FROM retried GROUP BY text_id
)
SELECT text_id,
  CASE WHEN lang IS NULL OR text IS NULL THEN text ELSE {strip_sql("coalesce(lemmas, '')")} END AS lemmatized,
  coalesce(n_rescued, 0) AS n_rescued
FROM texts LEFT JOIN joined USING (text_id)
"""

LEMMATIZED_SENTENCES = f"""
WITH {ENTRIES_CTE},
pieces AS (
  SELECT sentence_id, {resolve_lang_sql("lang")} AS lang, unnest(tokens).form AS form, generate_subscripts(tokens, 1) AS pos
  FROM annotated_sentences
),
joined AS (
  SELECT sentence_id, count(form) AS n_forms, string_agg(coalesce(lemma, form), ' ' ORDER BY pos) AS lemmas
  FROM pieces LEFT JOIN entries USING (lang, form) GROUP BY sentence_id
)
SELECT sentence_id, lang,
  CASE WHEN tokens IS NOT NULL THEN coalesce(n_forms, 0) END AS n_tokens,
  CASE WHEN tokens IS NOT NULL THEN {strip_sql("coalesce(lemmas, '')")} END AS lemmatized
FROM annotated_sentences LEFT JOIN joined USING (sentence_id)
"""

STAGE_COLUMNS = f"""
WITH {TOKENS_CTE},
joined AS (SELECT text_id, string_agg(lemma, chr(9) ORDER BY pos) AS items FROM tokens GROUP BY text_id)
SELECT text_id, text AS document, len({tokenize_sql("text")}) AS n_tokens,
  CASE WHEN text IS NOT NULL THEN coalesce(array_to_string({tokenize_sql("text")}, chr(9)), '') END AS tokens,
  CASE WHEN text IS NOT NULL AND lang IS NOT NULL THEN coalesce(items, '') END AS lemmas
FROM texts LEFT JOIN joined USING (text_id)
"""

CURRENT_ENTRIES = f"""
WITH {ENTRIES_CTE},
latest AS (
  FROM keyed_texts QUALIFY row_number() OVER (PARTITION BY batch_id, line_key ORDER BY sent_at DESC, entry_id DESC) = 1
)
SELECT batch_id, line_key, entry_id, lang, lemmatized FROM {lemmatized("latest")}
"""

KEYED_TEXTS = f"SELECT batch_id, line_key, lang, lemmatized FROM ({CURRENT_ENTRIES})"

NUMBERED_LINES = f"""
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY line_key) - 1 AS line_no, lemmatized
FROM ({CURRENT_ENTRIES})
"""


def _aggregate_by_lemma_sql(table: str, form_col: str, lexicon: str = "lexicon") -> str:
    return f"""(
  WITH entries AS {deduplicate_lexicon_sql(lexicon)},
  summed AS (
    SELECT batch_id, lang, {form_col} AS written, sum(freq)::BIGINT AS freq
    FROM {table} WHERE freq IS NOT NULL AND {form_col} IS NOT NULL GROUP BY ALL
  )
  SELECT batch_id, lang, lemmatized, count(*) AS n_forms, sum(freq)::BIGINT AS total,
    first(written ORDER BY {utf16_sort_key_sql("written")}) AS first_form, first(freq ORDER BY {utf16_sort_key_sql("written")}) AS first_freq
  FROM {lemmatized("summed", "written")} GROUP BY batch_id, lang, lemmatized
)"""


_TERM_GROUPS = _aggregate_by_lemma_sql("term_counts", "term")
_NGRAM_GROUPS = _aggregate_by_lemma_sql("ngram_counts", "original_form")
_NGRAM_KEY = (
    "batch_id, lang, lemmatized AS lemmatized_form, first_form AS original_form"
)

FIRST_TERM_COUNTS = f"SELECT batch_id, lang, lemmatized AS lemma, first_freq AS freq FROM {_TERM_GROUPS}"

SUMMED_TERM_COUNTS = f"SELECT batch_id, lang, lemmatized AS lemma, total AS freq, n_forms AS n_terms FROM {_TERM_GROUPS}"

FIRST_NGRAM_COUNTS = (
    f"SELECT {_NGRAM_KEY}, first_freq * n_forms AS freq FROM {_NGRAM_GROUPS}"
)

SUMMED_NGRAM_COUNTS = f"SELECT {_NGRAM_KEY}, total AS freq FROM {_NGRAM_GROUPS}"

_AS_ENGLISH_TEMPLATE = "(SELECT * REPLACE (0 AS batch_id, 'en' AS lang) FROM {})"

PLAIN_CALLS = f"""
WITH offered AS {deduplicate_lexicon_sql("model_catalog")},
keyed AS (FROM {lemmatized("(SELECT DISTINCT entry_id, 'en' AS lang, text FROM keyed_texts)", entries="offered")})
SELECT 'keyed' AS kind, entry_id AS item_key, lemmatized, NULL AS original_form, NULL AS freq FROM keyed
UNION ALL
SELECT 'lines', row_number() OVER (ORDER BY entry_id) - 1, lemmatized, NULL, NULL FROM keyed
UNION ALL
SELECT 'terms', NULL, lemmatized, NULL, first_freq
FROM {_aggregate_by_lemma_sql(_AS_ENGLISH_TEMPLATE.format("term_counts"), "term", "model_catalog")}
UNION ALL
SELECT 'ngrams', NULL, lemmatized, first_form, first_freq * n_forms
FROM {_aggregate_by_lemma_sql(_AS_ENGLISH_TEMPLATE.format("ngram_counts"), "original_form", "model_catalog")}
"""

MERGE_DRIFT = f"""
SELECT kind, batch_id, count(*) AS n_groups, count(*) FILTER (n_forms > 1) AS n_collided,
  sum(freq)::BIGINT AS merged_total, sum(total)::BIGINT AS true_total, merged_total - true_total AS drift
FROM (
  SELECT 'terms' AS kind, batch_id, n_forms, total, first_freq AS freq FROM {_TERM_GROUPS}
  UNION ALL
  SELECT 'ngrams', batch_id, n_forms, total, first_freq * n_forms FROM {_NGRAM_GROUPS}
)
GROUP BY kind, batch_id
"""
