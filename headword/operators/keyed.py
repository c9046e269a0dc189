"""Deduplicate and lemmatize texts submitted under caller-defined keys.

The input requires a key column and ``text``. With ``batch_id``, keys are scoped to their batch. With
``sent_at`` and ``entry_id``, the input is a change log in which later entries supersede earlier ones.
``lang`` and ``strict`` behave as in ``lemmatize``; if no language is provided, texts are left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from headword.functions.language import with_language
from headword.operators.lexicon import Lexicon
from headword.operators.texts import lemmatize
from headword.plans.ranking import max_row_per_key, add_group_offsets

KEY = ("batch_id", "line_key")
# The latest entry for a key is the most recently sent one, with ties broken by the highest entry id.
VERSION = ("sent_at", "entry_id")


def _resolve_key_cols(log: DataFrame, key_col: str | None) -> list[str]:
    batch_cols = ["batch_id"] if "batch_id" in log.columns else []
    return [
        *batch_cols,
        key_col or ("line_key" if "line_key" in log.columns else "key"),
    ]


def get_latest_entries(log: DataFrame, key_col: str | None = None) -> DataFrame:
    """Return the latest entry per key regardless of arrival order, or the max ``(text, lang)`` if unversioned."""
    key_cols = _resolve_key_cols(log, key_col)
    version_cols = [
        name for name in VERSION if name in log.columns and name not in key_cols
    ]
    return max_row_per_key(
        log.select(*key_cols, *version_cols, "lang", "text"),
        key_cols,
        version_cols or ["text", "lang"],
    )


def lemmatize_keyed(
    log: DataFrame,
    lexicon: Lexicon,
    *,
    key_col: str | None = None,
    lang: Column | str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Lemmatize the latest entry for each key, replacing ``text`` with ``lemmatized``.

    ``key_col`` defaults to ``line_key`` if that column exists, and to ``key`` otherwise.
    """
    return lemmatize(
        get_latest_entries(with_language(log, lang), key_col), lexicon, strict=strict
    ).drop("text")


def lemmatize_lines(
    log: DataFrame,
    lexicon: Lexicon,
    *,
    key_col: str | None = None,
    lang: Column | str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Like :func:`lemmatize_keyed`, but number the entries from 0 in ascending key order.

    Returns ``(line_no, lemmatized)``, preceded by ``batch_id`` if the input has that column.
    """
    *batch_cols, line_key_col = _resolve_key_cols(log, key_col)
    entries = get_latest_entries(with_language(log, lang), line_key_col).select(
        *batch_cols, line_key_col, "lang", "text"
    )
    lines = add_group_offsets(entries, batch_cols, line_key_col, "line_no")
    return lemmatize(lines, lexicon, strict=strict).select(
        *batch_cols, "line_no", "lemmatized"
    )
