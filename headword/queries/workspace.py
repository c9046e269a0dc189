"""Input tables and scratch output paths for queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from headword.operators.lexicon import Lexicon
from headword.plans.lineage import create_scratch_folder
from headword.sources import schemas
from headword.sources.lexicon_store import LexiconStore
from headword.sources.readers import read_lexicon, read_rows, read_sentences, read_texts


class Workspace:
    """Provides access to the input tables in a data directory and to a per-query scratch directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.data_dir}/{name}.parquet"

    def tables(self, *names: str) -> dict[str, str]:
        """Return input table paths as keyword arguments for a job."""
        return {name: self.table(name) for name in names}

    def scratch(self, name: str) -> str:
        """Return an output path in the scratch directory."""
        return f"{self._scratch}/{name}"

    def scratches(self, *names: str) -> dict[str, str]:
        """Return scratch output paths as keyword arguments for a job."""
        return {name: self.scratch(name) for name in names}

    @cached_property
    def _scratch(self) -> str:
        return create_scratch_folder(self.spark)

    @cached_property
    def texts(self) -> DataFrame:
        return read_texts(self.spark, self.table("texts"))

    @cached_property
    def term_counts(self) -> DataFrame:
        return read_rows(self.spark, self.table("term_counts"), schemas.TERM_COUNTS)

    @cached_property
    def ngram_counts(self) -> DataFrame:
        return read_rows(self.spark, self.table("ngram_counts"), schemas.NGRAM_COUNTS)

    @cached_property
    def requests(self) -> DataFrame:
        return read_rows(self.spark, self.table("requests"), schemas.REQUESTS)

    @cached_property
    def sentences(self) -> DataFrame:
        return read_sentences(self.spark, self.table("annotated_sentences"))

    @cached_property
    def lexicon(self) -> Lexicon:
        return read_lexicon(self.spark, self.table("lexicon"))

    @cached_property
    def catalog(self) -> Lexicon:
        return read_lexicon(self.spark, self.table("model_catalog"))

    def stocked_store(self) -> dict[str, str]:
        """Import the lexicon into a new store, and return ``store`` and ``catalog`` arguments for a job."""
        LexiconStore(self.spark, self.scratch("store")).import_missing(self.lexicon)
        return {"store": self.scratch("store"), "catalog": self.table("model_catalog")}
