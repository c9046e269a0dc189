"""Jobs that train dictionaries and models on annotated sentences and run inference with them."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from headword.corpus.words import count_words_with_lemmas
from headword.functions.language import model_name
from headword.functions.text import is_plain_word
from headword.learning.annotations import (
    TRAIN,
    filter_fold,
    score_proposed_entries,
    train_lexicon,
    build_training_pairs,
)
from headword.learning.context import ContextModel
from headword.learning.inflection import InflectionModel
from headword.operators.lexicon import Lexicon
from headword.plans.lineage import pin
from headword.sources.lexicon_store import EXTENDED, TRAINED, LexiconStore
from headword.sources.readers import read_lexicon, read_sentences, read_texts
from headword.sources.table import Table


def train_dictionaries(
    spark: SparkSession, *, sentences: str, store: str, report: str
) -> Table:
    """Train dictionaries from annotations and write them to a store that the lemmatization jobs can load.

    Existing dictionaries for the trained languages are overwritten. ``report`` lists the support for each entry.
    """
    report_table = Table(spark, report).replace(
        train_lexicon(read_sentences(spark, sentences))
    )
    LexiconStore(spark, store).put(Lexicon(report_table.read()), TRAINED)
    return report_table


def extend_dictionaries(
    spark: SparkSession, *, sentences: str, store: str, report: str
) -> Table:
    """Upsert annotated words and corrections into the store, for languages where they improve held-out accuracy.

    ``report`` lists every proposal with its language's scores, and is written before the store is updated.
    If nothing is published, any existing report is preserved too, so the job is idempotent.
    """
    lexicon_store = LexiconStore(spark, store)
    report_table = Table(spark, report)
    current_lexicon = lexicon_store.load()
    proposals = pin(
        score_proposed_entries(read_sentences(spark, sentences), current_lexicon)
    )
    accepted = proposals.filter("published").select(
        "lang", "form", col("new_lemma").alias("lemma")
    )
    published_langs = [row.lang for row in accepted.select("lang").distinct().collect()]
    if published_langs or not report_table.exists():
        report_table.replace(proposals)
    unchanged = current_lexicon.only(published_langs).usable.join(
        accepted, ["form", "lang"], "left_anti"
    )
    lexicon_store.put(Lexicon.from_pairs(unchanged.unionByName(accepted)), EXTENDED)
    return report_table


def learn_inflection(
    spark: SparkSession, *, sentences: str, lexicon: str, model: str
) -> Table:
    """Train an inflection model on the dictionaries and training sentences, and save it."""
    pairs = build_training_pairs(
        read_sentences(spark, sentences), read_lexicon(spark, lexicon)
    )
    return InflectionModel.learn(pairs).save(model)


def guess_lemmas(
    spark: SparkSession, *, texts: str, lexicon: str, model: str, output: str
) -> Table:
    """Predict lemmas for the out-of-vocabulary words in the texts using a saved inflection model.

    The output has the lexicon columns plus ``confidence``, so it can be reviewed and then added to
    a lexicon. Addresses, handles and similar tokens are excluded. So are words that match no rule,
    which prevents an invalid language code from appearing to have a dictionary.
    """
    words = count_words_with_lemmas(
        read_texts(spark, texts), read_lexicon(spark, lexicon)
    )
    predictions = InflectionModel.load(spark, model).guess(
        pin(words.filter(~col("known") & is_plain_word("form")))
    )
    entries = predictions.filter(col("confidence") > 0).select(
        "lang",
        model_name(col("lang")).alias("model"),
        "form",
        col("guess").alias("lemma"),
        "confidence",
    )
    return Table(spark, output).replace(entries)


def learn_context(spark: SparkSession, *, sentences: str, model: str) -> Table:
    """Train a model on the training fold to disambiguate lemmas from neighbouring words, and save it."""
    return ContextModel.learn(
        filter_fold(read_sentences(spark, sentences), TRAIN)
    ).save(model)


def choose_lemmas(
    spark: SparkSession, *, sentences: str, lexicon: str, model: str, output: str
) -> Table:
    """Apply a saved context model to ambiguous tokens. The sentences do not need labels."""
    predictions = ContextModel.load(spark, model).choose(
        read_sentences(spark, sentences), read_lexicon(spark, lexicon)
    )
    return Table(spark, output).replace(predictions)
