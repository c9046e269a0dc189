"""Lemma dictionaries and token lookup."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, size, sort_array

from headword.functions.language import language_code, model_name, resolve_language
from headword.operators.list_lookup import (
    ResultMode,
    broadcast_entries,
    look_up_by_block,
    look_up_in_broadcast,
    look_up_on_stream,
)
from headword.plans.joins import fits_broadcast, lookup_join


class Lexicon:
    """Lemma dictionaries for any number of languages, built from ``(lang, model, form, lemma)`` rows.

    The input may contain invalid or duplicate rows. A row is *usable* only if its form and lemma are
    non-null and its model matches its language. A form with several lemmas resolves to the smallest by
    code point. Lookup is an exact match, without case folding or normalization, and is not recursive.

    Reuse the instance across lookups so that the size check and broadcast run only once.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self._narrowed: tuple[set[str], Lexicon] | None = None

    @classmethod
    def from_pairs(cls, pairs: DataFrame) -> Lexicon:
        """Build a lexicon from ``(lang, form, lemma)`` rows, deriving the model from the language."""
        return cls(
            pairs.select(
                "lang", model_name(col("lang")).alias("model"), "form", "lemma"
            )
        )

    @cached_property
    def usable(self) -> DataFrame:
        """The usable rows as ``(lang, form, lemma)``, including duplicates and conflicting lemmas."""
        is_complete = col("form").isNotNull() & col("lemma").isNotNull()
        model_matches_lang = col("model") == model_name(col("lang"))
        return self.rows.filter(is_complete & model_matches_lang).select(
            "lang", "form", "lemma"
        )

    @cached_property
    def entries(self) -> DataFrame:
        """The deduplicated lookup table ``(lang, form, model, lemma)``, with one row per language and form."""
        deduplicated = self.usable.groupBy("form", "lang").agg(
            F.min("lemma").alias("lemma")
        )
        return deduplicated.select(
            "lang", "form", model_name(col("lang")).alias("model"), "lemma"
        )

    @cached_property
    def ambiguous(self) -> DataFrame:
        """The forms with multiple lemmas, as ``(lang, form, candidates)`` with the candidates sorted."""
        lemmas = self.usable.groupBy("form", "lang").agg(
            sort_array(collect_set("lemma")).alias("candidates")
        )
        return lemmas.filter(size("candidates") > 1).select(
            "lang", "form", "candidates"
        )

    @cached_property
    def languages(self) -> DataFrame:
        """The distinct languages with usable entries, in a ``lang`` column."""
        return self.usable.select("lang").distinct()

    @cached_property
    def is_small(self) -> bool:
        """Whether the usable rows, and therefore any aggregate of them, are small enough to broadcast."""
        return fits_broadcast(self.usable)

    def only(self, langs: Iterable[str]) -> Lexicon:
        """Return a lexicon filtered to the given resolved languages."""
        return Lexicon(self.rows.filter(col("lang").isin(list(langs))))

    def without(self, langs: Iterable[str]) -> Lexicon:
        """Return a lexicon that excludes the given resolved languages."""
        return Lexicon(self.rows.filter(~col("lang").isin(list(langs))))

    def narrowed_to(self, df: DataFrame) -> Lexicon:
        """Prune a lexicon that is too large to broadcast to the languages in the ``lang`` column of ``df``.

        The last result is reused while it covers all requested languages, so a stream broadcasts it only once.
        """
        if self.is_small:
            return self
        requested_langs = set(self.languages_among(df))
        if self._narrowed is None or not requested_langs <= self._narrowed[0]:
            self._narrowed = requested_langs, self.only(requested_langs)
        return self._narrowed[1]

    def languages_among(self, df: DataFrame) -> list[str]:
        """Return the resolved languages in the ``lang`` column of ``df`` that have entries.

        The collected result is bounded by the number of dictionaries, however many distinct codes ``df`` has.
        """
        requested_langs = df.select(
            resolve_language(col("lang")).alias("lang")
        ).distinct()
        return [
            row.lang
            for row in self.languages.join(
                requested_langs, "lang", "left_semi"
            ).collect()
        ]

    def served_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose ``lang`` resolves to a language with entries."""
        probe_df = df.withColumn("_lang", resolve_language(col("lang")))
        can_broadcast = self.is_small or fits_broadcast(self.languages)
        return lookup_join(
            probe_df,
            self.languages.toDF("_lang"),
            ["_lang"],
            "left_semi",
            small=can_broadcast,
        ).drop("_lang")

    def lookup(
        self,
        df: DataFrame,
        token_col: str = "token",
        *,
        lang: Column | str | None = None,
    ) -> DataFrame:
        """Add ``lemma`` and ``known`` for a column of single tokens. For unknown tokens, the lemma is the token itself.

        ``lang`` is a column of language codes or a single code for all rows, and defaults to the ``lang`` column.
        No rows are dropped or duplicated, and ``df`` may be a streaming DataFrame.
        """
        probe_df = df.withColumns(
            {"_lang": resolve_language(language_code(lang)), "_form": col(token_col)}
        )
        entries = self.entries.select("lang", "form", "lemma").toDF(
            "_lang", "_form", "_lemma"
        )
        joined = lookup_join(
            probe_df, entries, ["_form", "_lang"], "left", small=self.is_small
        )
        result_cols = {
            "lemma": coalesce("_lemma", "_form"),
            "known": col("_lemma").isNotNull(),
        }
        return joined.withColumns(result_cols).drop("_lang", "_form", "_lemma")

    def lookup_vocabulary(self, forms: DataFrame) -> DataFrame:
        """Like :meth:`lookup`, for rows already aggregated by ``form`` and resolved ``lang``, so without key skew."""
        joined = forms.join(self.entries.drop("model"), ["form", "lang"], "left")
        return joined.withColumns(
            {"lemma": coalesce("lemma", "form"), "known": col("lemma").isNotNull()}
        )

    def lookup_lists(
        self,
        df: DataFrame,
        tokens: Column,
        output_col: str = "lemmas",
        *,
        lang: Column | str | None = None,
        result: ResultMode = "lemmas",
    ) -> DataFrame:
        """Add the lemmas for the ``tokens`` array column, one per token and in the same order.

        ``result`` selects the output: ``"lemmas"`` is an array with unknown tokens unchanged, ``"matches"``
        is an array with nulls for unknown tokens, and ``"joined"`` is the lemmas joined by spaces. Null
        arrays and null tokens stay null. With ``"joined"``, arrays must not contain null tokens.

        Small dictionaries are broadcast, which avoids a shuffle. Larger ones are joined to the
        rows. In both cases ``df`` may be a streaming DataFrame.
        """
        resolved_lang = resolve_language(language_code(lang))
        if self.is_small:
            return df.withColumn(
                output_col,
                look_up_in_broadcast(self._broadcast, resolved_lang, tokens, result),
            )
        lookup_fn = look_up_on_stream if df.isStreaming else look_up_by_block
        return lookup_fn(self.entries, df, resolved_lang, tokens, output_col, result)

    @cached_property
    def _broadcast(self) -> Broadcast:
        return broadcast_entries(self.usable)
