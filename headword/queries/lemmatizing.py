"""Queries that lemmatize texts, keyed lines, token lists and counts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    to_json,
    transform,
    when,
)

from headword.functions import text
from headword.jobs import lemmatizing as jobs
from headword.operators import counts, texts
from headword.operators.stages import DocumentStage, lemma_stages
from headword.queries.workspace import Workspace
from headword.sources import schemas
from headword.sources.readers import read_rows
from headword.sources.table import Table


def text_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the texts as the jobs do: one row per string, including duplicates and nulls."""
    return read_rows(
        spark, Workspace(spark, data_dir).table("texts"), schemas.TEXTS
    ).select("text_id", "lang", "text")


def assemble_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each text to a single document, without any cleanup."""
    stage = DocumentStage(inputCol="text", outputCol="document")
    return stage.transform(text_source(spark, data_dir)).select("text_id", "document")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text into word and punctuation tokens with their positions."""
    return texts.explode_tokens(
        Workspace(spark, data_dir).texts.select("text_id", "text")
    )


def lookup_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the lemma of each term in the term counts, treating the whole term as one token."""
    data = Workspace(spark, data_dir)
    return data.lexicon.lookup(data.term_counts.drop("arrived_at"), "term")


def explode_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each text into one row per token, with its position and lemma."""
    data = Workspace(spark, data_dir)
    return texts.explode_lemmas(data.texts, data.lexicon).select(
        "text_id", "pos", "token", "lemma", "known"
    )


def finish_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ML pipeline and return each text's ordered lemmas as a JSON array."""
    data = Workspace(spark, data_dir)
    transformed_df = lemma_stages(data.lexicon).fit(data.texts).transform(data.texts)
    return transformed_df.select("text_id", to_json("finished_lemma").alias("lemmas"))


def join_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each sentence's annotated lemmas into its gold-standard lemmatized text.

    Unlabelled tokens fall back to their surface form and are counted in ``n_unlabelled``.
    """
    gold_lemmas = transform("tokens", lambda token: coalesce(token.lemma, token.form))
    unlabelled = F.filter(
        "tokens", lambda token: token.lemma.isNull() & token.form.isNotNull()
    )
    return Workspace(spark, data_dir).sentences.select(
        "sentence_id",
        text.join_lemmas(gold_lemmas).alias("lemmatized"),
        array_size(unlabelled).cast("long").alias("n_unlabelled"),
    )


def lemmatize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each text using the dictionary for its language."""
    data = Workspace(spark, data_dir)
    return jobs.lemmatize_texts(
        spark, **data.tables("texts", "lexicon"), output=data.scratch("output")
    ).read()


def null_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each text and flag rows passed through unchanged as ``null_text`` or ``null_lang``."""
    data = Workspace(spark, data_dir)
    reason = when(col("text").isNull(), "null_text").when(
        col("lang").isNull(), "null_lang"
    )
    return texts.lemmatize(data.texts, data.lexicon).select(
        "text_id", reason.alias("passed_through"), "lemmatized"
    )


def lemmatize_with_model_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch languages missing from the lexicon from the catalog, then lemmatize each text."""
    data = Workspace(spark, data_dir)
    paths = (
        data.tables("texts")
        | data.stocked_store()
        | data.scratches("output", "quarantine")
    )
    return jobs.lemmatize_fetching(spark, **paths).read()


def lemmatize_case_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each text, falling back to NFC-normalized and lowercased lookups for unknown tokens."""
    data = Workspace(spark, data_dir)
    return texts.lemmatize_with_fallback(data.texts, data.lexicon).select(
        "text_id", "lemmatized", "n_rescued"
    )


def lemmatize_token_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize the pre-tokenized annotated sentences, ignoring their labels."""
    data = Workspace(spark, data_dir)
    lemmatized_df = texts.lemmatize_tokens(
        data.sentences, data.lexicon, col("tokens.form")
    )
    return lemmatized_df.select("sentence_id", "lang", "n_tokens", "lemmatized")


def saved_lemma_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the pipeline model, then return each text's document, tokens and lemmas."""
    data = Workspace(spark, data_dir)
    jobs.save_stages(
        spark, **data.tables("texts", "lexicon"), model=data.scratch("model")
    )
    return (
        PipelineModel.load(data.scratch("model"))
        .transform(data.texts)
        .select(
            "text_id",
            "document",
            array_size("token").cast("long").alias("n_tokens"),
            array_join("token", "\t").alias("tokens"),
            array_join("finished_lemma", "\t").alias("lemmas"),
        )
    )


def lemmatize_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize the latest text per batch and key, preserving the caller's keys."""
    data = Workspace(spark, data_dir)
    return jobs.lemmatize_keyed(
        spark, **data.tables("keyed_texts", "lexicon"), output=data.scratch("output")
    ).read()


def lemmatize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize the latest text per batch and key, numbering each batch's lines from 0 in key order."""
    data = Workspace(spark, data_dir)
    return jobs.lemmatize_lines(
        spark, **data.tables("keyed_texts", "lexicon"), output=data.scratch("output")
    ).read()


def lemmatize_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each batch's term counts by lemma, keeping the first term's count when terms share a lemma."""
    data = Workspace(spark, data_dir)
    table = jobs.lemmatize_term_counts(
        spark, **data.tables("term_counts", "lexicon"), output=data.scratch("output")
    )
    return table.read().drop("n_terms", "true_freq")


def lemmatize_term_counts_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each batch's term counts by lemma."""
    data = Workspace(spark, data_dir)
    return counts.lemmatize_term_counts(
        data.term_counts, data.lexicon, merge="sum"
    ).drop("true_freq")


def lemmatize_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each batch's n-grams by lemmatized form, multiplying the first n-gram's count by the group size."""
    data = Workspace(spark, data_dir)
    table = jobs.lemmatize_ngram_counts(
        spark, **data.tables("ngram_counts", "lexicon"), output=data.scratch("output")
    )
    return table.read().drop("n_forms", "true_freq")


def lemmatize_ngram_counts_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each batch's n-gram counts by lemmatized form."""
    data = Workspace(spark, data_dir)
    return counts.lemmatize_ngram_counts(
        data.ngram_counts, data.lexicon, merge="sum"
    ).drop("n_forms", "true_freq")


def lemmatize_plain_calls(
    spark: SparkSession, data_dir: str, lang: str = "en"
) -> DataFrame:
    """Run the keyed, line, term and n-gram jobs in plain mode for one language, fetching its dictionary once."""
    data = Workspace(spark, data_dir)
    common_args = {
        "plain": True,
        "lang": lang,
        "lexicon": data.scratch("store"),
        "catalog": data.table("model_catalog"),
    }

    def run_job(
        kind: str, job: Callable[..., Table], table_name: str, **options: str
    ) -> DataFrame:
        output_table = job(
            spark,
            **data.tables(table_name),
            output=data.scratch(kind),
            **common_args,
            **options,
        )
        renames = {
            "key": "item_key",
            "line_no": "item_key",
            "lemma": "lemmatized",
            "lemmatized_form": "lemmatized",
        }
        return (
            output_table.read()
            .withColumnsRenamed(renames)
            .withColumn("kind", lit(kind))
        )

    results = [
        run_job("keyed", jobs.lemmatize_keyed, "keyed_texts", key_col="entry_id"),
        run_job("lines", jobs.lemmatize_lines, "keyed_texts", key_col="entry_id"),
        run_job("terms", jobs.lemmatize_term_counts, "term_counts"),
        run_job("ngrams", jobs.lemmatize_ngram_counts, "ngram_counts"),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), results
    )
    return combined_df.select("kind", "item_key", "lemmatized", "original_form", "freq")


def count_merge_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far first-term merging deviates from each batch's true totals, to find results to recompute."""
    data = Workspace(spark, data_dir)
    return counts.compute_merge_drift(data.term_counts, data.ngram_counts, data.lexicon)
