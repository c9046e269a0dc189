"""DuckDB reference SQL for the dictionary queries."""

from headword.queries.common_sql import (
    ENTRIES_CTE,
    EXTENDED_CTE,
    LABELS_CTE,
    TOKENS_CTE,
    UPGRADED_CTE,
    lemmatized,
    model_name_sql,
    resolve_lang_sql,
    tokenize_sql,
    usable,
)

LANGUAGE_REPORT = f"""
SELECT lang, resolved_lang, {model_name_sql("resolved_lang")} AS model, n_texts,
  coalesce(resolved_lang IN (SELECT lang FROM {usable("lexicon")}), false) AS stored,
  coalesce(resolved_lang IN (SELECT lang FROM {usable("model_catalog")}), false) AS offered
FROM (SELECT lang, {resolve_lang_sql("lang")} AS resolved_lang, count(*) AS n_texts FROM texts GROUP BY lang)
"""

SUGGESTED_LANGUAGES = rf"""
WITH {ENTRIES_CTE},
words AS (
  SELECT *, count(*) OVER (PARTITION BY text_id) AS n_words
  FROM (SELECT text_id, lang AS code, unnest({tokenize_sql("text")}) AS form FROM texts)
  WHERE regexp_matches(form, '\p{{L}}')
),
hits AS (SELECT text_id, code, n_words, lang, count(*) AS n FROM words JOIN entries USING (form) GROUP BY ALL)
SELECT best.text_id, best.code AS lang, best.lang AS suggested_lang, best.n_words, coalesce(own.n, 0) AS n_known,
  best.n AS n_known_suggested
FROM (FROM hits QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY n DESC, lang) = 1) AS best
LEFT JOIN hits own ON own.text_id = best.text_id AND own.lang = {resolve_lang_sql("best.code")}
WHERE best.n >= 3 AND 2 * best.n >= best.n_words AND best.n > 2 * coalesce(own.n, 0)
"""

LOADED_ENTRIES = f"""
WITH {ENTRIES_CTE} SELECT lang, form, {model_name_sql("lang")} AS model, lemma FROM entries WHERE lang IN ('en', 'nb', 'pt')
"""

IMPORTED_ENTRIES = f"WITH {EXTENDED_CTE} SELECT lang, form, {model_name_sql('lang')} AS model, lemma FROM extended"

ENTRY_CHANGES = f"""
WITH {ENTRIES_CTE}, {UPGRADED_CTE}
SELECT lang, form, entries.lemma AS old_lemma, upgraded.lemma AS new_lemma,
  CASE WHEN old_lemma IS NULL THEN 'inserted' WHEN new_lemma IS NULL THEN 'deleted'
       WHEN old_lemma <> new_lemma THEN 'updated' ELSE 'kept' END AS action
FROM entries FULL JOIN upgraded USING (lang, form)
"""

TEXT_CHANGES = f"""
WITH {ENTRIES_CTE}, {UPGRADED_CTE}
SELECT text_id, was.lang, was.lemmatized AS old_lemmatized, now.lemmatized AS new_lemmatized
FROM {lemmatized("texts")} AS was JOIN {lemmatized("texts", entries="upgraded")} AS now USING (text_id)
WHERE was.lemmatized <> now.lemmatized
"""

ENTRY_PROBLEMS = f"""
WITH forms AS (
  SELECT source, lang, model, form, count(*) AS n_rows, count(lemma) AS n_given, count(DISTINCT lemma) AS n_lemmas,
    min(lemma) AS smallest
  FROM (SELECT 'lexicon' AS source, * FROM lexicon UNION ALL SELECT 'model_catalog', * FROM model_catalog)
  GROUP BY ALL
)
SELECT * FROM (
  SELECT f.source, f.lang, f.model, f.form, unnest([
    CASE WHEN f.n_given < f.n_rows THEN 'null_lemma' END,
    CASE WHEN f.n_lemmas < f.n_given THEN 'repeated' END,
    CASE WHEN f.n_lemmas > 1 THEN 'ambiguous' END,
    CASE WHEN f.lang = 'no' OR f.model <> {model_name_sql("f.lang")} THEN 'unused_model' END,
    CASE WHEN {tokenize_sql("f.form")} <> [f.form] THEN 'unreachable' END,
    CASE WHEN onward.smallest <> onward.form THEN 'chained' END
  ]) AS problem, f.n_rows
  FROM forms f LEFT JOIN forms onward
    ON (onward.source, onward.lang, onward.model) = (f.source, f.lang, f.model) AND onward.form = f.smallest
) WHERE problem IS NOT NULL
"""

COVERAGE = f"""
WITH {TOKENS_CTE}
SELECT lang, n_texts, count(form) AS n_tokens, count(*) FILTER (known) AS n_known,
  count(*) FILTER (lemma <> form) AS n_changed, count(DISTINCT form) AS n_forms, count(DISTINCT lemma) AS n_lemmas,
  n_known / nullif(n_tokens, 0) AS coverage
FROM (SELECT lang, count(*) AS n_texts FROM corpus GROUP BY lang) LEFT JOIN tokens USING (lang)
GROUP BY lang, n_texts
"""

TOP_UNKNOWN_FORMS = f"""
WITH {TOKENS_CTE}
SELECT lang, form, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, form) AS place, count(*) AS freq,
  count(DISTINCT text_id) AS n_texts, count(DISTINCT batch_id) AS n_batches
FROM words WHERE NOT known AND lang IN (SELECT lang FROM entries)
GROUP BY lang, form QUALIFY place <= 200
"""

AMBIGUOUS_FORMS = f"""
WITH {TOKENS_CTE},
options AS (FROM (SELECT DISTINCT * FROM {usable("lexicon")}) QUALIFY count(*) OVER (PARTITION BY lang, form) > 1)
SELECT lang, form, options.lemma, options.lemma = tokens.lemma AS chosen, count(*) AS freq,
  count(DISTINCT text_id) AS n_texts
FROM options JOIN tokens USING (lang, form) GROUP BY ALL
"""


def _deletion_variants_sql(table: str) -> str:
    """Build a subquery of each form (``cut`` = 0) and its single-character deletions (``cut`` = 1-based position)."""
    return f"""(
  SELECT *, left(form, greatest(cut - 1, 0)) || substr(form, cut + 1) AS rest
  FROM (
    SELECT *, unnest(range(length(form) + 1)) AS cut
    FROM {table} WHERE length(form) <= (SELECT max(length(form)) + 1 FROM entries)
  )
)"""


NEAREST_KNOWN_FORMS = f"""
WITH {TOKENS_CTE},
strangers AS (SELECT lang, form, count(*) AS freq FROM words WHERE NOT known AND length(form) >= 5 GROUP BY ALL),
targets AS (
  SELECT lang, form, entries.lemma, count(pos) AS uses FROM entries LEFT JOIN tokens USING (lang, form) GROUP BY ALL
),
stranger_cuts AS {_deletion_variants_sql("strangers")},
target_cuts AS {_deletion_variants_sql("targets")},
near AS (
  SELECT DISTINCT lang, s.form, freq, t.form AS known_form, lemma, uses
  FROM stranger_cuts s JOIN target_cuts t USING (lang, rest) WHERE s.cut = t.cut OR s.cut = 0 OR t.cut = 0
)
SELECT lang, form, first(known_form ORDER BY uses DESC, known_form) AS known_form,
  first(lemma ORDER BY uses DESC, known_form) AS lemma, count(*) AS n_candidates, freq
FROM near GROUP BY lang, form, freq
"""

COMPOUNDS = f"""
WITH {TOKENS_CTE},
splits AS (
  SELECT *, substr(form, cut + 1) AS tail
  FROM (
    SELECT *, unnest(range(3, length(form) - 4)) AS cut
    FROM (SELECT lang, form, count(*) AS freq FROM words WHERE NOT known GROUP BY ALL)
  )
)
SELECT s.lang, s.form, left(s.form, cut) AS head, tail, head || lemma AS lemma, freq
FROM splits s JOIN entries e ON e.lang = s.lang AND e.form = tail
QUALIFY row_number() OVER (PARTITION BY s.lang, s.form ORDER BY cut) = 1
"""

ROOTS = f"""
WITH RECURSIVE {TOKENS_CTE},
walks AS (
  SELECT DISTINCT lang, form, [form] AS path, lemma AS next FROM tokens WHERE known
  UNION ALL
  SELECT w.lang, w.form, list_append(path, next), coalesce(e.lemma, next)
  FROM walks w LEFT JOIN entries e ON e.lang = w.lang AND e.form = next WHERE NOT list_contains(path, next)
)
SELECT lang, form, list_min(path[entry:]) AS root, (entry - 1)::BIGINT AS hops, entry < len(path) AS cyclic
FROM (SELECT *, list_position(path, next) AS entry FROM walks WHERE list_contains(path, next))
"""

# The population to sample from, and the form-to-lemma edges that define word families.
CHANGED_TOKENS = f"""
WITH {TOKENS_CTE} SELECT text_id, pos, lang, form AS token, lemma FROM tokens WHERE form <> lemma ORDER BY text_id, pos
"""

WORD_LINKS = f"""
WITH {LABELS_CTE} FROM {usable("lexicon")} UNION FROM {usable("model_catalog")} UNION SELECT lang, form, lemma FROM labels
"""
