"""Queries that train and evaluate dictionaries and models on the annotated sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headword.jobs import learning as jobs
from headword.learning import annotations
from headword.learning.context import ContextModel
from headword.learning.inflection import InflectionModel
from headword.operators.lexicon import Lexicon
from headword.queries.workspace import Workspace


def train_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dictionary from the training sentences, with support counts for each entry."""
    data = Workspace(spark, data_dir)
    sentences = data.table("annotated_sentences")
    return jobs.train_dictionaries(
        spark, sentences=sentences, **data.scratches("store", "report")
    ).read()


def extend_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new and corrected entries from the annotations, and publish them where held-out accuracy improves.

    Accuracy is compared per language. Returns every proposal and whether it was published.
    """
    data = Workspace(spark, data_dir)
    sentences = data.table("annotated_sentences")
    store = data.stocked_store()["store"]
    return jobs.extend_dictionaries(
        spark, sentences=sentences, store=store, report=data.scratch("report")
    ).read()


def lemmatizer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored, catalog and trained dictionaries per language on the test sentences."""
    data = Workspace(spark, data_dir)
    trained = Lexicon(annotations.train_lexicon(data.sentences))
    lexicons = {
        "lexicon": data.lexicon,
        "model_catalog": data.catalog,
        "trained": trained,
    }
    return annotations.score_lexicons(data.sentences, lexicons)


def disputed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored entries that disagree with the most frequent annotated lemma, as candidates for correction."""
    data = Workspace(spark, data_dir)
    return annotations.find_disputed_entries(data.sentences, data.lexicon)


def learn_unseen_form_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict lemmas for test words that appear in neither the lexicon nor the training sentences."""
    data = Workspace(spark, data_dir)
    model_path = data.scratch("model")
    jobs.learn_inflection(
        spark,
        sentences=data.table("annotated_sentences"),
        **data.tables("lexicon"),
        model=model_path,
    )
    unseen_df = annotations.find_unseen_forms(data.sentences, data.lexicon)
    return InflectionModel.load(spark, model_path).guess(unseen_df).drop("confidence")


def guess_unknown_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dictionary entries, with confidence scores, for out-of-vocabulary words in the texts."""
    data = Workspace(spark, data_dir)
    shared_paths = data.tables("lexicon") | data.scratches("model")
    jobs.learn_inflection(
        spark, sentences=data.table("annotated_sentences"), **shared_paths
    )
    return jobs.guess_lemmas(
        spark, texts=data.table("texts"), output=data.scratch("output"), **shared_paths
    ).read()


def learn_context_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the lemma of each ambiguous token in the test sentences from its context."""
    data = Workspace(spark, data_dir)
    model_path = data.scratch("model")
    jobs.learn_context(
        spark, sentences=data.table("annotated_sentences"), model=model_path
    )
    return ContextModel.load(spark, model_path).choose(
        annotations.filter_fold(data.sentences, annotations.TEST), data.lexicon
    )
