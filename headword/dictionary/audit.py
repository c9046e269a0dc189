"""Data quality checks for invalid, ambiguous or unreachable dictionary entries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    lit,
    when,
)

from headword.functions.language import ALIASES, model_name
from headword.functions.text import tokenize
from headword.operators.lexicon import Lexicon
from headword.plans.joins import lookup_join
from headword.plans.lineage import pin


def audit_lexicons(lexicons: Mapping[str, Lexicon]) -> DataFrame:
    """Report the problems in each named lexicon as ``(source, lang, model, form, problem, n_rows)``.

    * ``null_lemma``: one of the form's rows has a null lemma.
    * ``repeated``: the form has duplicate rows for the same lemma.
    * ``ambiguous``: the form has multiple distinct lemmas.
    * ``unused_model``: no language code resolves to this language and model.
    * ``unreachable``: the tokenizer never produces this form as a single token.
    * ``chained``: the form's lemma is itself a form of another lemma.
    """
    dictionary_keys = ["source", "lang", "model"]
    source_dfs = [
        lexicon.rows.withColumn("source", lit(name))
        for name, lexicon in lexicons.items()
    ]
    form_stats = pin(
        reduce(DataFrame.unionByName, source_dfs)
        .groupBy(*dictionary_keys, "form", "lemma")
        .count()
        .groupBy("form", *dictionary_keys)
        .agg(
            F.sum("count").alias("n_rows"),
            bool_or(col("lemma").isNull()).alias("has_null"),
            bool_or(col("lemma").isNotNull() & (col("count") > 1)).alias("has_repeat"),
            count("lemma").alias("n_lemmas"),
            F.min("lemma").alias("lemma"),
        )
    )
    inflected_forms = form_stats.filter(col("lemma") != col("form"))
    inflected_forms = inflected_forms.select(
        *dictionary_keys, col("form").alias("lemma"), lit(True).alias("leads_on")
    )
    checks = {
        "null_lemma": col("has_null"),
        "repeated": col("has_repeat"),
        "ambiguous": col("n_lemmas") > 1,
        "unused_model": col("lang").isin(list(ALIASES))
        | (col("model") != model_name(col("lang"))),
        "unreachable": tokenize("form") != array("form"),
        "chained": col("leads_on"),
    }
    failed_checks = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    with_chain_flag = lookup_join(
        form_stats, inflected_forms, ["lemma", *dictionary_keys], "left"
    )
    return with_chain_flag.select(
        *dictionary_keys, "form", explode(failed_checks).alias("problem"), "n_rows"
    )
