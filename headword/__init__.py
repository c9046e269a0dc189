"""Multilingual lemmatization of tables and streams on Apache Spark."""

import sys

from pyspark import cloudpickle

from headword.functions.text import is_word, join_lemmas, tokenize
from headword.operators.counts import lemmatize_ngram_counts, lemmatize_term_counts
from headword.operators.keyed import lemmatize_keyed, lemmatize_lines
from headword.operators.lexicon import Lexicon
from headword.operators.stages import lemma_stages
from headword.operators.texts import (
    MissingDictionaryError,
    explode_lemmas,
    lemmatize,
    lemmatize_tokens,
    lemmatize_with_fallback,
)
from headword.sources.lexicon_store import LexiconStore
from headword.sources.readers import read_lexicon
from headword.sources.table import Table

__all__ = [
    "Lexicon",
    "LexiconStore",
    "MissingDictionaryError",
    "Table",
    "explode_lemmas",
    "is_word",
    "join_lemmas",
    "lemma_stages",
    "lemmatize",
    "lemmatize_keyed",
    "lemmatize_lines",
    "lemmatize_ngram_counts",
    "lemmatize_term_counts",
    "lemmatize_tokens",
    "lemmatize_with_fallback",
    "read_lexicon",
    "tokenize",
]

# Pickle the few functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
