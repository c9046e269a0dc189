"""Spark ML pipeline stages for lemmatization, with save and load support."""

from __future__ import annotations

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, transform, when

from headword.functions.arrays import zip_named
from headword.functions.text import tokenize
from headword.operators.lexicon import Lexicon

_ENTRIES_FOLDER = "entries"
_ENTRIES_SCHEMA = "lang string, form string, lemma string"


class _ColumnStage(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Base class for stages that add ``outputCol`` and leave all other columns unchanged."""

    def __init__(self, **params: str):
        super().__init__()
        self._set(**params)


class DocumentStage(_ColumnStage):
    """Treats each text as a single document, without any cleanup."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), col(self.getInputCol()))


class TokenStage(_ColumnStage):
    """Splits each document into an array of tokens."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), tokenize(self.getInputCol()))


class LemmaStage(_ColumnStage):
    """Annotates each token as ``struct<token, lemma>``, with a null lemma if the token is unknown.

    The output is null for rows with a null language. The dictionaries are saved with the stage, so a
    saved model does not depend on their original source.
    """

    langCol = Param(
        Params._dummy(),
        "langCol",
        "name of the column of language codes",
        TypeConverters.toString,
    )

    def __init__(self, lexicon: Lexicon | None = None, **params: str):
        super().__init__(**params)
        self._setDefault(langCol="lang")
        self.lexicon = lexicon

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lang = col(self.getOrDefault(self.langCol))
        tokens = col(self.getInputCol())
        lemmas_df = self.lexicon.lookup_lists(
            dataset, tokens, "_found", lang=lang, result="matches"
        )
        annotations = when(lang.isNotNull(), zip_named(token=tokens, lemma="_found"))
        return lemmas_df.withColumn(self.getOutputCol(), annotations).drop("_found")

    def write(self) -> DefaultParamsWriter:
        return _LemmaStageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _LemmaStageReader(cls)


class _LemmaStageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.lexicon.usable.write.parquet(f"{path}/{_ENTRIES_FOLDER}")


class _LemmaStageReader(DefaultParamsReader):
    def load(self, path: str) -> LemmaStage:
        stage = super().load(path)
        entries_df = self.sparkSession.read.schema(_ENTRIES_SCHEMA).parquet(
            f"{path}/{_ENTRIES_FOLDER}"
        )
        stage.lexicon = Lexicon.from_pairs(entries_df)
        return stage


class FinishStage(_ColumnStage):
    """Converts the annotations to an ordered array of lemmas, keeping unknown tokens unchanged."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lemmas = transform(
            self.getInputCol(), lambda item: coalesce(item["lemma"], item["token"])
        )
        return dataset.withColumn(self.getOutputCol(), lemmas)


def lemma_stages(
    lexicon: Lexicon, text_col: str = "text", lang_col: str = "lang"
) -> Pipeline:
    """Build a pipeline that adds ``document``, ``token``, ``lemma`` and ``finished_lemma``. No stage is trained."""
    return Pipeline(
        stages=[
            DocumentStage(inputCol=text_col, outputCol="document"),
            TokenStage(inputCol="document", outputCol="token"),
            LemmaStage(lexicon, inputCol="token", outputCol="lemma", langCol=lang_col),
            FinishStage(inputCol="lemma", outputCol="finished_lemma"),
        ]
    )
