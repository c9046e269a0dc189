"""Word families: the connected components of the form-lemma graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from headword.plans.components import connected_components
from headword.plans.joins import lookup_join
from headword.plans.lineage import pin, release_checkpoints


def find_word_families(pairs: DataFrame) -> DataFrame:
    """Group words into connected components per language, treating each ``(lang, form, lemma)`` row as an edge.

    Returns ``(lang, word, family, family_size)``, where ``family`` is the component's lexicographically smallest word.
    """
    endpoints = [
        struct(col(col_name).alias("word"), "lang") for col_name in ("form", "lemma")
    ]
    edges = pin(pairs.select(*endpoints).toDF("one", "other").distinct())
    components = pin(connected_components(edges))
    release_checkpoints(edges)
    component_sizes = pin(
        components.groupBy("component").agg(count("*").alias("family_size"))
    )
    with_sizes = lookup_join(components, component_sizes, ["component"])
    return with_sizes.select(
        "node.lang", "node.word", col("component.word").alias("family"), "family_size"
    )
