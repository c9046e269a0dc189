"""DuckDB SQL fragments for tokenization, language resolution and lemma lookup, shared by the ``*_sql`` modules.

They are implemented independently of the Spark code, so that the two can be cross-checked.
"""

_EDGE_PUNCTUATION = r".,;:!?*()\x22\x27-"
_TOKEN_PATTERN = rf"[{_EDGE_PUNCTUATION}]+|[^\x09-\x0D {_EDGE_PUNCTUATION}](?:[^\x09-\x0D ]*[^\x09-\x0D {_EDGE_PUNCTUATION}])?"


def tokenize_sql(text: str) -> str:
    return f"regexp_extract_all({text}, '{_TOKEN_PATTERN}')"


def resolve_lang_sql(code: str) -> str:
    return f"(CASE {code} WHEN 'no' THEN 'nb' ELSE {code} END)"


def model_name_sql(lang: str) -> str:
    return f"(CASE WHEN {lang} = 'en' THEN 'lemma_antbnc' WHEN {lang} IS NOT NULL THEN 'lemma' END)"


def strip_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def utc_date_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def utf16_sort_key_sql(text: str) -> str:
    """Return a UTF-16 sort key, which orders U+E000 to U+FFFF after all characters encoded as surrogate pairs."""
    code_points = (
        f"list_transform(regexp_extract_all({text}, '(?s).'), lambda c: unicode(c))"
    )
    return f"list_transform({code_points}, lambda p: CASE WHEN p BETWEEN 57344 AND 65535 THEN p + 2000000 ELSE p END)"


def usable(table: str) -> str:
    return f"(SELECT lang, form, lemma FROM {table} WHERE lemma IS NOT NULL AND model = {model_name_sql('lang')})"


def deduplicate_lexicon_sql(table: str) -> str:
    return f"(SELECT lang, form, min(lemma) AS lemma FROM {usable(table)} GROUP BY lang, form)"


def lemmatized(relation: str, text: str = "text", entries: str = "entries") -> str:
    """Return a subquery that adds a ``lemmatized`` column to ``relation``."""
    return f"""(
  WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {relation}),
  lists AS (SELECT row_id, {resolve_lang_sql("lang")} AS lang, {tokenize_sql(text)} AS forms FROM numbered),
  pieces AS (SELECT row_id, lang, unnest(forms) AS form, generate_subscripts(forms, 1) AS pos FROM lists),
  joined AS (
    SELECT row_id, {strip_sql("string_agg(coalesce(lemma, form), ' ' ORDER BY pos)")} AS lemmas
    FROM pieces LEFT JOIN {entries} USING (lang, form) GROUP BY row_id
  )
  SELECT numbered.* EXCLUDE (row_id),
    CASE WHEN lang IS NULL OR {text} IS NULL THEN {text} ELSE coalesce(lemmas, '') END AS lemmatized
  FROM numbered LEFT JOIN joined USING (row_id)
)"""


ENTRIES_CTE = f"entries AS {deduplicate_lexicon_sql('lexicon')}"

# The lexicon merged with the catalog. For a language in both, `extended` uses the lexicon and `upgraded` the catalog.
EXTENDED_CTE = f"""extended AS (
  FROM {deduplicate_lexicon_sql("lexicon")} UNION ALL
  FROM {deduplicate_lexicon_sql("model_catalog")} WHERE lang NOT IN (SELECT lang FROM {usable("lexicon")})
)"""
UPGRADED_CTE = f"""upgraded AS (
  FROM {deduplicate_lexicon_sql("model_catalog")} UNION ALL
  FROM {deduplicate_lexicon_sql("lexicon")} WHERE lang NOT IN (SELECT lang FROM {usable("model_catalog")})
)"""

# `tokens` has every token of the texts with its lemma; `words` keeps only the tokens that contain a letter.
TOKENS_CTE = rf"""{ENTRIES_CTE},
corpus AS (
  SELECT * REPLACE ({resolve_lang_sql("lang")} AS lang), {tokenize_sql("text")} AS forms
  FROM texts WHERE lang IS NOT NULL AND text IS NOT NULL
),
tokens AS (
  SELECT written.*, coalesce(lemma, form) AS lemma, lemma IS NOT NULL AS known
  FROM (SELECT * EXCLUDE (text, forms), unnest(forms) AS form, generate_subscripts(forms, 1) - 1 AS pos FROM corpus)
    AS written
  LEFT JOIN entries USING (lang, form)
),
words AS (FROM tokens WHERE regexp_matches(form, '\p{{L}}'))"""

LABELS_CTE = f"""labels AS (
  SELECT lang, fold, token.form AS form, token.lemma AS lemma
  FROM (SELECT {resolve_lang_sql("lang")} AS lang, fold, unnest(tokens) AS token FROM annotated_sentences)
  WHERE token.form IS NOT NULL AND token.lemma IS NOT NULL
)"""

_SHORT_ESCAPES = {8: "b", 9: "t", 10: "n", 12: "f", 13: "r"}


def json_string_sql(text: str) -> str:
    """Return an expression that encodes a string as JSON, with uppercase hex digits in its escapes."""
    escaped = rf"""replace(replace({text}, '\', '\\'), '"', '\"')"""
    for code_point in range(32):
        escape = _SHORT_ESCAPES.get(code_point, f"u{code_point:04X}")
        escaped = rf"replace({escaped}, chr({code_point}), '\{escape}')"
    return f"""coalesce('"' || {escaped} || '"', 'null')"""


def json_object_sql(key: str, value: str, order_by: str) -> str:
    """Return an aggregate expression that builds a JSON object from keys and already JSON-encoded values."""
    return f"'{{' || string_agg({json_string_sql(key)} || ':' || {value}, ',' ORDER BY {order_by}) || '}}'"
