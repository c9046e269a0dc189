"""Resolve input language codes to dictionaries.

Codes are matched exactly and are not validated, so ``EN`` is simply treated as a language with
no dictionary.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

# Codes that use another language's dictionary: Norwegian maps to Bokmål.
ALIASES = {"no": "nb"}
# Name of the dictionary that each language uses.
DEFAULT_MODEL = "lemma"
MODELS = {"en": "lemma_antbnc"}


def _map_code(code: Column, mapping: dict[str, str], otherwise: Column) -> Column:
    for source, target in mapping.items():
        otherwise = when(code == source, target).otherwise(otherwise)
    return otherwise


def language_code(lang: Column | str | None) -> Column:
    """Convert an operator's ``lang`` argument to a column. Accepts a column, a literal code, or None for column ``lang``."""
    return col("lang") if lang is None else lit(lang)


def with_language(df: DataFrame, lang: Column | str | None) -> DataFrame:
    """Set column ``lang`` from an operator's ``lang`` argument, or to null if both argument and column are missing."""
    has_lang = lang is not None or "lang" in df.columns
    return df.withColumn(
        "lang", (language_code(lang) if has_lang else lit(None)).cast("string")
    )


def resolve_language(code: Column) -> Column:
    """Resolve ``code`` to the language whose dictionary it uses, preserving nulls."""
    return _map_code(code, ALIASES, code)


def resolve_code(code: str) -> str:
    """Resolve a single code; the plain Python equivalent of :func:`resolve_language`."""
    return ALIASES.get(code, code)


def resolves_to_any(code: Column, langs: Iterable[str]) -> Column:
    """Check whether ``code`` resolves to one of ``langs``, using a plain ``IN`` filter to allow predicate pushdown."""
    targets = set(langs)
    return code.isin(
        sorted(
            name for name in targets | ALIASES.keys() if resolve_code(name) in targets
        )
    )


def model_name(lang: Column) -> Column:
    """Return the dictionary name for a resolved language, preserving nulls."""
    return when(lang.isNotNull(), _map_code(lang, MODELS, lit(DEFAULT_MODEL)))
