"""Operators for lemmatizing full texts.

Every operator preserves the input columns. ``lang`` is either a column of language codes or a
single code for all rows, and defaults to the ``lang`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    posexplode,
    transform,
    when,
    zip_with,
)

from headword.functions.language import language_code, resolve_language
from headword.functions.text import join_lemmas, strip_padding, tokenize
from headword.functions.unicode_forms import normalize_nfc, normalize_nfc_lower
from headword.operators.lexicon import Lexicon

MAX_LANGUAGES_IN_MESSAGE = 100


class MissingDictionaryError(LookupError):
    """Raised when the input contains languages that have no usable dictionary entries.

    The number of codes is unbounded, so ``languages`` is truncated; the ``missing`` DataFrame has them all.
    """

    def __init__(self, missing_df: DataFrame):
        self.missing = missing_df
        self.languages = [
            row.lang
            for row in missing_df.orderBy("lang").take(MAX_LANGUAGES_IN_MESSAGE)
        ]
        n_omitted = missing_df.count() - len(self.languages)
        suffix = f" and {n_omitted} others" if n_omitted else ""
        super().__init__(
            f"No dictionary entries for {', '.join(map(repr, self.languages))}{suffix}"
        )


def require_dictionaries(
    df: DataFrame, lexicon: Lexicon, *, lang: Column | str | None = None
) -> None:
    """Raise :class:`MissingDictionaryError` if any non-null language in ``df`` has no dictionary entries."""
    required_df = (
        df.select(resolve_language(language_code(lang)).alias("lang"))
        .dropna()
        .distinct()
    )
    missing_df = required_df.join(lexicon.languages, "lang", "left_anti")
    if not missing_df.isEmpty():
        raise MissingDictionaryError(missing_df)


def _passthrough_if_null_lang(
    lemmatized: Column, text_col: str, lang: Column | str | None
) -> Column:
    return when(language_code(lang).isNull(), col(text_col)).otherwise(lemmatized)


def _coalesce_elementwise(preferred: Column | str, fallback: Column | str) -> Column:
    return zip_with(preferred, fallback, lambda left, right: coalesce(left, right))


def lemmatize(
    df: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    output_col: str = "lemmatized",
    *,
    lang: Column | str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add ``output_col``, the text with each token replaced by its lemma and joined by single spaces.

    Null text stays null, and a null language leaves the text unchanged. Tokens in a language with
    no dictionary are kept as is, unless ``strict`` is set, which raises an error before any text
    is read.
    """
    if strict:
        require_dictionaries(df, lexicon, lang=lang)
    lemmas_df = lexicon.lookup_lists(
        df, tokenize(text_col), "_found", lang=lang, result="joined"
    )
    lemmatized = _passthrough_if_null_lang(strip_padding("_found"), text_col, lang)
    return lemmas_df.withColumn(output_col, lemmatized).drop("_found")


def lemmatize_text_array(
    df: DataFrame, lexicon: Lexicon, texts: Column, *, lang: Column | str | None = None
) -> DataFrame:
    """Lemmatize an array of non-null ``texts`` without exploding the row; adds the array column ``lemmatized``."""
    # Flatten the tokens of all texts into one array for a single lookup, with a null sentinel after each text.
    tokens = flatten(
        transform(texts, lambda text: array_append(tokenize(text), lit(None)))
    )
    end_offsets = array_compact(
        transform("_found", lambda lemma, index: when(lemma.isNull(), index))
    )

    def rebuild_text(end: Column, index: Column) -> Column:
        start = coalesce(get("_ends", index - 1) + 1, lit(0))
        return join_lemmas(F.slice("_found", start + 1, end - start))

    lemmas_df = lexicon.lookup_lists(df, tokens, "_found", lang=lang).withColumn(
        "_ends", end_offsets
    )
    return lemmas_df.withColumn("lemmatized", transform("_ends", rebuild_text)).drop(
        "_found", "_ends"
    )


def lemmatize_with_fallback(
    df: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    *,
    lang: Column | str | None = None,
) -> DataFrame:
    """Like :func:`lemmatize`, but also match capitalized words and words with decomposed accents.

    An unknown token falls back to its NFC form, then to its lowercase NFC form, and is kept as is if
    neither matches. Adds ``lemmatized`` and ``n_rescued``, the number of tokens matched only by a fallback.
    """
    tokens = col("_written")
    n_tokens = array_size(tokens)
    # Concatenate the three spelling variants so that a single lookup covers them all.
    variants_df = df.withColumn("_written", tokenize(text_col)).withColumn(
        "_spellings", concat(tokens, normalize_nfc(tokens), normalize_nfc_lower(tokens))
    )
    lemmas_df = lexicon.lookup_lists(
        variants_df, col("_spellings"), "_found", lang=lang, result="matches"
    )
    exact, nfc, nfc_lower = (
        F.slice("_found", n_tokens * i + 1, n_tokens) for i in range(3)
    )
    best_df = lemmas_df.withColumn(
        "_best", _coalesce_elementwise(exact, _coalesce_elementwise(nfc, nfc_lower))
    )
    n_rescued = array_size(array_compact("_best")) - array_size(array_compact(exact))
    output_cols = {
        "lemmatized": _passthrough_if_null_lang(
            join_lemmas(_coalesce_elementwise("_best", tokens)), text_col, lang
        ),
        "n_rescued": coalesce(n_rescued, lit(0)).cast("long"),
    }
    return best_df.withColumns(output_cols).drop(
        "_written", "_spellings", "_found", "_best"
    )


def lemmatize_tokens(
    df: DataFrame, lexicon: Lexicon, tokens: Column, *, lang: Column | str | None = None
) -> DataFrame:
    """Lemmatize pre-tokenized arrays; adds ``n_tokens`` and ``lemmatized``.

    Tokens are not split further, and null tokens are skipped. A null array yields null in both columns.
    """
    lemmas_df = lexicon.lookup_lists(df, array_compact(tokens), "_found", lang=lang)
    output_cols = {
        "n_tokens": array_size("_found").cast("long"),
        "lemmatized": join_lemmas("_found"),
    }
    return lemmas_df.withColumns(output_cols).drop("_found")


def explode_tokens(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Explode each text into one row per token, replacing it with a zero-based ``pos`` and the raw ``token``."""
    tokens_df = df.select(
        "*", posexplode(tokenize(text_col)).alias("pos", "token")
    ).drop(text_col)
    return tokens_df.withColumn("pos", col("pos").cast("long"))


def explode_lemmas(
    df: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    *,
    lang: Column | str | None = None,
) -> DataFrame:
    """Return one row per token with ``pos``, ``token``, ``lemma`` and ``known``, dropping rows with no language."""
    tokens_df = explode_tokens(df.filter(language_code(lang).isNotNull()), text_col)
    return lexicon.lookup(tokens_df, lang=lang)
