"""Per-file license detection using only built-in Spark functions.

A file's *notice* is its full text if it is a license file, and otherwise the sentences anywhere in it
that contain a license keyword. Notices and templates are sparse TF-IDF vectors of unigrams and
bigrams, stored as one row per term, so cosine similarity is computed by joining on the term. The full
text of a long license scores low against any short template, so its paragraphs, such as the title, are
also compared. A file with no license of its own inherits from the nearest license file up the directory tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    get,
    inline,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    posexplode,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from headword.llm.frames import low_memory_settings
from headword.llm.license_templates import TEMPLATES
from headword.plans.joins import lookup_join
from headword.plans.lineage import pin

# The SPDX value for a license that could not be determined.
UNKNOWN_LICENSE = "NOASSERTION"
LICENSE_FILE_PATTERN = (
    r"(?i)\A(?:(?:un)?licen[cs]e|copying)(?:-[\w.]+)?(?:\.(?:txt|md|rst))?\z"
)
# Substrings that mark a sentence as license-related.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "redistribut",
    "public domain",
)
SENTENCE_BREAK = r"\n|\. +(?=\p{Lu})"
PARAGRAPH_BREAK = r"\n\s*\n"
# Skip paragraphs with no words, and copyright statements, which often say "all rights reserved" under any license.
IGNORED_PARAGRAPH_PATTERN = r"(?i)\A[^\p{L}\p{N}]*+(?:copyright|\z)"
# Synonyms that are normalized to "license", and stop words that are dropped.
LICENSE_SYNONYMS = r"\b(?:licen[cs]e[ds]?|released)\b"
STOP_WORDS = ("", "a", "an", "is", "of", "the", "this", "work", "file")


def _has_license_keyword(lowered: Column) -> Column:
    return reduce(or_, map(lowered.contains, LICENSE_KEYWORDS))


def _extract_license_header(text: Column) -> Column:
    """Return the sentences with a license keyword, or null if none. Most texts have no keyword and skip the split."""

    def mentions_license(segment: Column) -> Column:
        return exists(array(lower(segment)), _has_license_keyword)

    return when(
        mentions_license(text),
        array_join(F.filter(split(text, SENTENCE_BREAK), mentions_license), "\n"),
    )


def _count_terms(notices: DataFrame) -> DataFrame:
    """Count the unigrams and bigrams in ``(key, notice)`` rows, returning ``(key, term, count)``."""
    normalized = regexp_replace(lower("notice"), LICENSE_SYNONYMS, "license")
    words = F.filter(
        split(normalized, r"[^\p{L}\p{N}]+"), lambda word: ~word.isin(*STOP_WORDS)
    )
    bigrams = transform(
        "words", lambda word, i: concat(word, lit(" "), get("words", i + 1))
    )
    terms = notices.select("key", words.alias("words")).select(
        "key", explode(concat("words", bigrams)).alias("term")
    )
    return terms.dropna().groupBy("key", "term").count()


def _apply_idf_weights(term_counts: DataFrame, idf: DataFrame) -> DataFrame:
    """Return TF-IDF rows ``(key, term, weight)``. Out-of-vocabulary terms, such as author names, get the minimum IDF."""
    weight = (1 + log("count")) * coalesce("rarity", lit(1.0))
    return lookup_join(term_counts, idf, ["term"], "left").select(
        "key", "term", weight.alias("weight")
    )


def _l2_norm() -> Column:
    return sqrt(F.sum(col("weight") * col("weight"))).alias("length")


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[DataFrame, DataFrame]:
    """Return the IDF table and L2-normalized vectors for each template's full text and extracted header."""
    rows = array(*[struct(lit(name), lit(text)) for name, text in templates])
    templates_df = spark.range(1).select(
        inline(rows.cast("array<struct<license: string, text: string>>"))
    )
    variant_texts = array_distinct(array("text", _extract_license_header(col("text"))))
    variants = templates_df.select("license", explode(variant_texts).alias("notice"))
    term_counts = pin(
        _count_terms(
            variants.withColumn("key", struct("license", md5("notice").alias("form")))
        )
    )
    n_variants = term_counts.select("key").distinct().count()
    idf = pin(
        term_counts.groupBy("term").agg(
            (1 + log((1 + n_variants) / (1 + count("*")))).alias("rarity")
        )
    )
    weights = _apply_idf_weights(term_counts, idf)
    with_norms = weights.join(weights.groupBy("key").agg(_l2_norm()), "key")
    normalized_weight = col("weight") / col("length")
    return idf, pin(
        with_norms.select(
            "term", col("key").alias("template"), normalized_weight.alias("share")
        )
    )


def _find_best_templates(
    notices: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the best match ``(key, license, similarity)`` for each notice that shares a term with any template."""
    idf, template_vectors = _build_template_vectors(notices.sparkSession, templates)
    weights = pin(_apply_idf_weights(_count_terms(notices), idf))
    shared_terms = lookup_join(weights, template_vectors, ["term"]).groupBy(
        "key", "template"
    )
    dot_products = shared_terms.agg(F.sum(col("weight") * col("share")).alias("dot"))
    with_norms = dot_products.join(weights.groupBy("key").agg(_l2_norm()), "key")
    # Round so that floating-point summation order does not affect tie-breaking.
    sort_key = struct(
        (-F.round(col("dot") / col("length"), 9)).alias("negated"), "template.license"
    )
    best = with_norms.groupBy("key").agg(F.min(sort_key).alias("best"))
    return best.select(
        "key", "best.license", (-col("best.negated")).alias("similarity")
    )


def _classify_notices(
    notices: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_similarity: float,
    min_paragraph_similarity: float,
) -> DataFrame:
    """Return ``(key, license, similarity)`` for notices that match a template in full or in one paragraph."""
    paragraphs = F.filter(
        split("notice", PARAGRAPH_BREAK),
        lambda paragraph: ~paragraph.rlike(IGNORED_PARAGRAPH_PATTERN),
    )
    segments = notices.select(
        "key", posexplode(array_distinct(array_prepend(paragraphs, col("notice"))))
    )
    best = _find_best_templates(
        segments.select(struct("key", "pos"), "col").toDF("key", "notice"), templates
    )
    # Position 0 is the full notice and position 1 is its title.
    position = col("pos")
    is_strong_match = col("similarity") >= min_paragraph_similarity
    matches = best.select("key.*", "license", "similarity").filter(
        col("similarity") >= min_similarity
    )
    sort_key = struct(position > 1, ~is_strong_match, position)
    best_match_cols = [
        min_by(name, sort_key).alias(name) for name in ("license", "similarity")
    ]
    return (
        matches.filter(is_strong_match | (position == 0))
        .groupBy("key")
        .agg(*best_match_cols)
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return ``(folder, nearest)`` with the detection result of the nearest license file in or above each folder."""
    sort_key = struct(
        col("own.license") == UNKNOWN_LICENSE, -col("own.similarity"), "own"
    )
    license_files = files.filter("is_license_file").groupBy(
        col("folder").alias("ancestor")
    )
    path_parts = split("folder", "/")
    ancestors = transform(
        path_parts, lambda _, depth: array_join(F.slice(path_parts, 1, depth + 1), "/")
    )
    hierarchy = (
        files.select("folder")
        .distinct()
        .select("folder", posexplode(ancestors).alias("depth", "ancestor"))
    )
    candidates = lookup_join(
        hierarchy,
        pin(license_files.agg(min_by("own", sort_key).alias("own"))),
        ["ancestor"],
    )
    return candidates.groupBy("folder").agg(max_by("own", "depth").alias("nearest"))


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_similarity: float = 0.5,
    min_paragraph_similarity: float = 0.8,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Detect licenses, returning one row ``(id, path, license, similarity, found_in, inherited)`` per input row.

    ``templates`` are ``(license name, text)`` pairs. Paths are ``/``-separated and start with the
    repository. ``found_in`` is the file whose notice determined the license, and ``similarity`` is its
    cosine similarity. A full notice must reach ``min_similarity``; a paragraph must also reach
    ``min_paragraph_similarity``. A title that reaches this threshold takes precedence over a full text
    that does not. Later paragraphs often contain the licenses of vendored code, so they are only a
    fallback when neither matches, in which case the first matching paragraph is used.

    A license file that matches no template is ``NOASSERTION`` and overrides licenses in parent folders.
    Files with no license of their own and none to inherit get nulls. Null and empty texts have no notice,
    and long texts are not truncated. A null path inherits nothing. Ties are broken by license name, then
    by path. Duplicate rows get the same result, and other columns are ignored.
    """
    path_parts = F.filter(split(path_col, "/"), lambda part: ~part.isin("", "."))
    with_paths = files.select(id_col, path_col, text_col, path_parts).toDF(
        "id", "path", "text", "steps"
    )
    is_license_file = coalesce(
        try_element_at("steps", lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
    )
    with_notices = with_paths.select(
        "id",
        "path",
        array_join(
            F.slice(array_prepend("steps", ""), 1, array_size("steps")), "/"
        ).alias("folder"),
        is_license_file.alias("is_license_file"),
        when(is_license_file, col("text"))
        .otherwise(_extract_license_header(col("text")))
        .alias("notice"),
    )
    with low_memory_settings(files.sparkSession):
        with_keys = pin(with_notices).withColumn("key", md5("notice"))
        notices = with_keys.select("key", "notice").dropna().distinct()
        classified = pin(
            _classify_notices(
                notices, templates, min_similarity, min_paragraph_similarity
            )
        )
        matched = lookup_join(with_keys, classified, ["key"], "left")
        labeled = matched.withColumn(
            "license",
            coalesce("license", when(col("is_license_file"), UNKNOWN_LICENSE)),
        )
        detection = struct("license", "similarity", col("path").alias("found_in"))
        detection = when(col("license").isNotNull(), detection)
        own_licenses = labeled.select(
            "id", "path", "folder", "is_license_file", detection.alias("own")
        )
        resolved = lookup_join(
            own_licenses,
            pin(_resolve_inherited_licenses(own_licenses)),
            ["folder"],
            "left",
        )
    is_inherited = col("own").isNull() & col("nearest").isNotNull()
    result = resolved.withColumn("final", coalesce("own", "nearest"))
    file_cols = col("id").alias(id_col), col("path").alias(path_col)
    return result.select(*file_cols, "final.*", is_inherited.alias("inherited"))
