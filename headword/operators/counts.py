"""Aggregate frequency tables by lemma.

Each term or n-gram is lemmatized as a single text. When several share a lemma, ``merge`` determines the count:

* ``"sum"`` adds the counts, preserving all totals.
* ``"first"`` uses the count of the first form in UTF-16 order. Terms keep only that count; n-grams
  multiply it by the number of colliding n-grams. Totals change; :func:`compute_merge_drift` reports by how much.

Counts are grouped by ``group_cols`` and the unresolved language code, so ``no`` and ``nb`` share a
dictionary but are counted separately. ``group_cols`` defaults to ``batch_id`` if that column exists.
``lang`` and ``strict`` behave as in ``lemmatize``; if no language is provided, terms are left unchanged.

With ``n_tasks``, the data is repartitioned into that many partitions and each group is merged in a single
task, which takes one shuffle instead of two. Use it only when the groups are known to be small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, struct

from headword.functions.language import with_language
from headword.functions.text import utf16_sort_key
from headword.operators.lexicon import Lexicon
from headword.operators.texts import lemmatize
from headword.plans.gathering import apply_colocated

MergeStrategy = Literal["first", "sum"]


def _merged_freq(merge: MergeStrategy, first_freq: Column) -> Column:
    if merge not in ("first", "sum"):
        raise ValueError(f"merge must be 'first' or 'sum', not {merge!r}")
    return first_freq if merge == "first" else col("true_freq")


def _resolve_group_cols(
    counts: DataFrame, group_cols: Sequence[str] | None
) -> Sequence[str]:
    return (
        [name for name in counts.columns if name == "batch_id"]
        if group_cols is None
        else group_cols
    )


def _aggregate_by_lemma(
    counts: DataFrame,
    lexicon: Lexicon,
    form_col: str,
    group_cols: Sequence[str],
    strict: bool,
    n_tasks: int | None,
) -> DataFrame:
    """Return ``first`` (form and count), ``n_forms`` and ``true_freq`` for each group, language and lemma."""
    key_cols = ["lang", *group_cols]
    freq = F.sum("freq").alias("freq")
    sort_key = utf16_sort_key("form")
    valid_counts = counts.dropna(subset=[form_col, "freq"]).select(
        *key_cols, col(form_col).alias("form"), "freq"
    )
    if n_tasks:
        # Repartition after the lookup, because Spark loses partitioning information across it.
        partitioned = lemmatize(
            valid_counts, lexicon, "form", "lemma", strict=strict
        ).repartition(n_tasks, *key_cols)
        # Computing the sort key as an aggregate lets both aggregations share one sort and avoid a hash table.
        forms = partitioned.groupBy("lemma", *key_cols, "form").agg(
            freq, F.min(sort_key).alias("_order")
        )
    else:
        form_totals = valid_counts.groupBy(*group_cols, "lang", "form").agg(freq)
        forms = lemmatize(
            form_totals, lexicon, "form", "lemma", strict=strict
        ).withColumn("_order", sort_key)
    return forms.groupBy("lemma", *key_cols).agg(
        min_by(struct("form", "freq"), "_order").alias("first"),
        count("*").alias("n_forms"),
        F.sum("freq").alias("true_freq"),
    )


def lemmatize_term_counts(
    counts: DataFrame,
    lexicon: Lexicon,
    *,
    merge: MergeStrategy = "first",
    group_cols: Sequence[str] | None = None,
    lang: Column | str | None = None,
    strict: bool = False,
    n_tasks: int | None = None,
) -> DataFrame:
    """Aggregate ``(lang, term, freq)`` rows by lemma. Rows with a null term or count are dropped.

    Returns the group columns, ``lang``, ``lemma``, ``freq``, ``n_terms`` (the number of distinct
    terms) and ``true_freq`` (the sum of their counts).
    """
    freq = _merged_freq(merge, col("first.freq"))
    group_cols = _resolve_group_cols(counts, group_cols)
    return _aggregate_by_lemma(
        with_language(counts, lang), lexicon, "term", group_cols, strict, n_tasks
    ).select(
        *group_cols,
        "lang",
        "lemma",
        freq.alias("freq"),
        col("n_forms").alias("n_terms"),
        "true_freq",
    )


def lemmatize_ngram_counts(
    counts: DataFrame,
    lexicon: Lexicon,
    *,
    merge: MergeStrategy = "first",
    group_cols: Sequence[str] | None = None,
    lang: Column | str | None = None,
    strict: bool = False,
    n_tasks: int | None = None,
) -> DataFrame:
    """Aggregate ``(lang, original_form, freq)`` rows by lemmatized form. Rows with a null form or count are dropped.

    Returns the group columns, ``lang``, ``lemmatized_form``, the first ``original_form``, ``freq``,
    ``n_forms`` (the number of distinct forms) and ``true_freq`` (the sum of their counts).
    """
    freq = _merged_freq(merge, col("first.freq") * col("n_forms"))
    group_cols = _resolve_group_cols(counts, group_cols)
    return _aggregate_by_lemma(
        with_language(counts, lang),
        lexicon,
        "original_form",
        group_cols,
        strict,
        n_tasks,
    ).select(
        *group_cols,
        "lang",
        col("lemma").alias("lemmatized_form"),
        col("first.form").alias("original_form"),
        freq.alias("freq"),
        "n_forms",
        "true_freq",
    )


def compute_lemma_totals(counts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Sum ``(lang, term, freq)`` rows across all batches into ``(lang, lemma, freq, n_rows)``."""
    valid_counts = counts.dropna(subset=["freq"])
    terms = valid_counts.groupBy("lang", "term").agg(
        F.sum("freq").alias("freq"), count("*").alias("n_rows")
    )
    lemmas = lemmatize(terms, lexicon, "term", "lemma")
    return lemmas.groupBy("lang", "lemma").agg(
        F.sum("freq").alias("freq"), F.sum("n_rows").alias("n_rows")
    )


def compute_merge_drift(
    term_counts: DataFrame, ngram_counts: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Compute the difference between the ``merge="first"`` total and the true total, per batch and table kind."""
    terms = apply_colocated(
        partial(lemmatize_term_counts, lexicon=lexicon), term_counts, "batch_id", "term"
    )
    terms = terms.withColumnRenamed("n_terms", "n_forms")
    ngrams = apply_colocated(
        partial(lemmatize_ngram_counts, lexicon=lexicon),
        ngram_counts,
        "batch_id",
        "original_form",
    )
    common_cols = ["batch_id", "n_forms", "freq", "true_freq"]
    return (
        terms.select(lit("terms").alias("kind"), *common_cols)
        .unionByName(ngrams.select(lit("ngrams").alias("kind"), *common_cols))
        .groupBy("kind", "batch_id")
        .agg(
            count("*").alias("n_groups"),
            count_if(col("n_forms") > 1).alias("n_collided"),
            F.sum("freq").alias("merged_total"),
            F.sum("true_freq").alias("true_total"),
        )
        .withColumn("drift", col("merged_total") - col("true_total"))
    )
