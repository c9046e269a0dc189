"""DuckDB reference SQL for the learning queries with exact results, and for the models' evaluation sets."""

from headword.queries.common_sql import (
    LABELS_CTE,
    TOKENS_CTE,
    model_name_sql,
    deduplicate_lexicon_sql,
    resolve_lang_sql,
    usable,
)

TRAINED_ENTRIES = f"""
WITH {LABELS_CTE}
SELECT lang, form, {model_name_sql("lang")} AS model, lemma, count(*) AS support,
  (sum(count(*)) OVER (PARTITION BY lang, form))::BIGINT AS n_tokens
FROM labels WHERE fold = 'train' GROUP BY lang, form, lemma
QUALIFY row_number() OVER (PARTITION BY lang, form ORDER BY count(*) DESC, lemma) = 1
"""

ACCURACY = f"""
WITH {LABELS_CTE},
answers AS (
  SELECT 'lexicon' AS dictionary, lang, form, lemma AS answer FROM {deduplicate_lexicon_sql("lexicon")}
  UNION ALL SELECT 'model_catalog', lang, form, lemma FROM {deduplicate_lexicon_sql("model_catalog")}
  UNION ALL SELECT 'trained', lang, form, lemma FROM ({TRAINED_ENTRIES})
)
SELECT lang, dictionary, count(*) AS n_tokens, count(answer) AS n_known,
  count(*) FILTER (coalesce(answer, form) = lemma) AS n_right, n_right / n_tokens AS accuracy
FROM (SELECT *, unnest(['lexicon', 'model_catalog', 'trained']) AS dictionary FROM labels WHERE fold = 'test')
LEFT JOIN answers USING (dictionary, lang, form)
GROUP BY lang, dictionary
"""

SCORED_PROPOSALS = f"""
WITH {LABELS_CTE},
stored AS (SELECT lang, form, lemma AS old_lemma FROM {deduplicate_lexicon_sql("lexicon")}),
trained AS (SELECT lang, form, lemma AS new_lemma FROM ({TRAINED_ENTRIES})),
scores AS (
  SELECT lang, count(*) FILTER (coalesce(old_lemma, form) = lemma) AS n_before,
    count(*) FILTER (coalesce(new_lemma, old_lemma, form) = lemma) AS n_after
  FROM labels LEFT JOIN stored USING (lang, form) LEFT JOIN trained USING (lang, form) WHERE fold = 'test' GROUP BY lang
)
SELECT lang, form, old_lemma, new_lemma, coalesce(n_before, 0) AS right_before, coalesce(n_after, 0) AS right_after,
  right_after > right_before AS published
FROM trained LEFT JOIN stored USING (lang, form) LEFT JOIN scores USING (lang)
WHERE old_lemma IS DISTINCT FROM new_lemma
"""

DISPUTED_ENTRIES = f"""
WITH {LABELS_CTE},
votes AS (SELECT lang, form, lemma AS label, count(*) AS n FROM labels GROUP BY ALL)
SELECT e.lang, e.form, e.lemma, best.label, coalesce(own.n, 0) AS n_lemma, best.n AS n_label
FROM {deduplicate_lexicon_sql("lexicon")} AS e
JOIN (FROM votes QUALIFY row_number() OVER (PARTITION BY lang, form ORDER BY n DESC, label) = 1) AS best
  USING (lang, form)
LEFT JOIN votes own ON own.lang = e.lang AND own.form = e.form AND own.label = e.lemma
WHERE best.n >= 2 AND best.n > coalesce(own.n, 0)
"""

_TEST_TOKENS = f"""(
  SELECT sentence_id, generate_subscripts(tokens, 1) - 1 AS pos, {resolve_lang_sql("lang")} AS lang,
    unnest(tokens).form AS form, unnest(tokens).lemma AS label
  FROM annotated_sentences WHERE fold = 'test'
)"""

UNSEEN_TEST_TOKENS = f"""
WITH {LABELS_CTE},
seen AS (SELECT lang, form FROM labels WHERE fold = 'train' UNION SELECT lang, form FROM {usable("lexicon")})
SELECT lang, form, label FROM {_TEST_TOKENS} ANTI JOIN seen USING (lang, form) WHERE form IS NOT NULL
"""

AMBIGUOUS_TEST_TOKENS = f"""
SELECT sentence_id, pos, label, list(DISTINCT lemma) AS candidates
FROM {_TEST_TOKENS} JOIN {usable("lexicon")} USING (lang, form) GROUP BY ALL HAVING len(candidates) > 1
"""

UNKNOWN_WORDS = (
    f"WITH {TOKENS_CTE} SELECT DISTINCT lang, form FROM words WHERE NOT known"
)
