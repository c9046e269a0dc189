"""Versioned dictionary store. Each language is written atomically and can be read independently."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from headword.folder import HadoopDirectory
from headword.functions.language import resolve_code
from headword.operators.lexicon import Lexicon
from headword.sources import schemas
from headword.sources.commits import CommitLog

# Origin labels that record how a dictionary version was added to the store.
IMPORTED = "imported"
FETCHED = "fetched"
TRAINED = "trained"
EXTENDED = "extended"

_PARTITION_COL = "language"
_HEX_PREFIX = "0x"


def _encode_folder_name(lang: Column) -> Column:
    """Hex-encode unusual language codes so that ``../en``, ``EN`` and the empty string are safe directory names."""
    return when(lang.rlike(r"\A[a-z]+\z"), lang).otherwise(
        concat(lit(_HEX_PREFIX), F.hex(lang))
    )


def _decode_folder_name(folder_name: str) -> str:
    name = folder_name.removeprefix(f"{_PARTITION_COL}=")
    return (
        bytes.fromhex(name.removeprefix(_HEX_PREFIX)).decode("utf-8")
        if name.startswith(_HEX_PREFIX)
        else name
    )


class DictionaryVersion(NamedTuple):
    """The path and origin of a language's current dictionary."""

    path: str
    origin: str


class LexiconStore:
    """Store of dictionaries with one entry per language and form, partitioned by version and language.

    Each write commits complete languages atomically, and reads always use a language's latest version.
    An interrupted job therefore never leaves a language partially written or mixed across versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._log = CommitLog(HadoopDirectory(spark, path), "_editions")

    def exists(self) -> bool:
        return bool(self._log.commits())

    def editions(self) -> dict[str, DictionaryVersion]:
        """Return the current version of each stored language without reading any entries."""
        return {
            _decode_folder_name(name): DictionaryVersion(
                f"{commit.path}/{name}", commit.label
            )
            for commit in self._log.commits()
            for name in HadoopDirectory(self.spark, commit.path).names(
                f"{_PARTITION_COL}=*"
            )
        }

    def load(self, codes: Iterable[str] | None = None) -> Lexicon:
        """Load the dictionaries for ``codes``, or all by default. Files of other languages are not opened."""
        versions = self.editions()
        selected_langs = (
            versions.keys()
            if codes is None
            else versions.keys() & set(map(resolve_code, codes))
        )
        if not selected_langs:
            return Lexicon(self.spark.createDataFrame([], schemas.LEXICON))
        paths = [versions[lang].path for lang in sorted(selected_langs)]
        return Lexicon(self.spark.read.schema(schemas.LEXICON).parquet(*paths))

    def put(self, lexicon: Lexicon, origin: str) -> list[str]:
        """Write a new version of every language in ``lexicon`` and return those languages."""
        if lexicon.usable.isEmpty():
            return []
        entries_df = lexicon.entries.withColumn(
            _PARTITION_COL, _encode_folder_name(col("lang"))
        )
        with self._log.writing(origin) as commit_dir:
            entries_df.write.partitionBy(_PARTITION_COL).parquet(commit_dir.path)
        return sorted(
            lang
            for lang, version in self.editions().items()
            if version.path.startswith(commit_dir.path)
        )

    def import_missing(self, source: Lexicon) -> list[str]:
        """Import and return the languages in ``source`` that are not yet stored. Existing ones are unchanged."""
        return self.put(source.without(self.editions()), IMPORTED)

    def fetch_needed(self, df: DataFrame, catalog: Lexicon) -> list[str]:
        """Fetch from ``catalog`` the languages required by the ``lang`` column of ``df`` that are not yet stored."""
        missing_langs = catalog.without(self.editions()).languages_among(df)
        return self.put(catalog.only(missing_langs), FETCHED) if missing_langs else []
