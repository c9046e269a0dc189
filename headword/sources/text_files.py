"""Reading and parsing plain-text files stored in one directory per language."""

from __future__ import annotations

from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    get,
    is_valid_utf8,
    lit,
    nullif,
    regexp_extract,
    replace,
    size,
    split,
    url_decode,
    when,
)

from headword.folder import HadoopDirectory

FieldOrder = Literal["form-lemma", "lemma-form"]


def read_language_folders(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read ``(lang, line)`` rows from the UTF-8 files in the subdirectories of ``path``.

    Subdirectories are named like ``en`` or ``lang=en``; files directly under ``path`` get a null language.
    Lines end at CRLF, LF or CR. Empty and duplicate lines are kept, and large files are split across tasks.
    """
    lines_df = spark.read.text(str(path), recursiveFileLookup=True)
    lang_dir_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{HadoopDirectory(spark, path).depth()}}}/(?:lang=)?([^/]+)/"
    lang_dir = nullif(
        regexp_extract("_metadata.file_path", lang_dir_pattern, 1), lit("")
    )
    lang = url_decode(replace(lang_dir, lit("+"), lit("%2B")))
    return lines_df.select(lang.alias("lang"), col("value").alias("line"))


def parse_entries(
    lines_df: DataFrame, delimiter: str = "\t", fields: FieldOrder = "form-lemma"
) -> DataFrame:
    """Parse ``(lang, line)`` rows from dictionary files, adding ``form``, ``lemma`` and ``problem`` columns.

    A valid line has exactly two non-empty fields, which are used verbatim. For invalid lines,
    ``problem`` is ``no_language``, ``not_utf8``, ``field_count`` or ``empty_field``.
    """
    if not delimiter or fields not in get_args(FieldOrder):
        raise ValueError(
            f"The delimiter must not be empty, and the fields must be one of {get_args(FieldOrder)}."
        )
    parts = split("line", "".join(f"\\x{{{ord(char):X}}}" for char in delimiter))
    parse_error = (
        when(col("lang").isNull(), "no_language")
        .when(~is_valid_utf8("line"), "not_utf8")
        .when(size(parts) != 2, "field_count")
        .when(array_contains(parts, ""), "empty_field")
    )
    field_cols = {
        name: get(parts, index) for index, name in enumerate(fields.split("-"))
    }
    return lines_df.withColumns(field_cols | {"problem": parse_error})
