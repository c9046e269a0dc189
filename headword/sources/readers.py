"""Batch and streaming readers for input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from headword.folder import HadoopDirectory
from headword.functions.language import resolve_code
from headword.operators.lexicon import Lexicon
from headword.sources import schemas
from headword.sources.lexicon_store import LexiconStore
from headword.sources.table import Table

# Process a backlog in micro-batches of about this size, so that an interruption loses little work.
BYTES_PER_MICRO_BATCH = 64 * 1024**3


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory, or another job's output table, with an explicit schema."""
    table = Table(spark, path)
    if table.exists():
        return table.read().to(StructType.fromDDL(schema))
    return spark.read.schema(schema).parquet(str(path))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would leave at least half idle; otherwise avoid the shuffle.

    A Parquet row group is read by a single task, so without this a few compact files would be
    tokenized on only a few cores.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    active_partitions = df.rdd.getNumPartitions()
    if (
        num_cores / 2 < active_partitions <= num_cores
        and len(df.inputFiles()) < num_cores
    ):
        # Files were split by size to give every core a task, but splits without a row group are empty.
        active_partitions = df.select(spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if active_partitions <= num_cores / 2 else df


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of texts, repartitioning if needed for parallel tokenization."""
    return repartition_small_scan(read_rows(spark, path, schemas.TEXTS))


def read_sentences(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of annotated sentences."""
    return read_rows(spark, path, schemas.ANNOTATED_SENTENCES)


def read_lexicon(
    spark: SparkSession, path: str, codes: Iterable[str] | None = None
) -> Lexicon:
    """Read dictionaries from a :class:`LexiconStore` or a plain Parquet table, optionally filtered by ``codes``."""
    store = LexiconStore(spark, path)
    if store.exists():
        return store.load(codes)
    lexicon = Lexicon(read_rows(spark, path, schemas.LEXICON))
    return lexicon if codes is None else lexicon.only(map(resolve_code, codes))


def read_required_lexicon(
    df: DataFrame, path: str, catalog: str | None = None
) -> Lexicon:
    """Read the dictionaries required by the ``lang`` column of ``df``.

    If ``catalog`` is given, ``path`` is a new or existing store, and missing languages are fetched into it first.
    """
    spark = df.sparkSession
    if catalog is None:
        return read_lexicon(spark, path).narrowed_to(df)
    store = LexiconStore(spark, path)
    if not store.exists() and (
        HadoopDirectory(spark, path).names("*.parquet") or Table(spark, path).exists()
    ):
        raise ValueError(
            f"{path} is a plain table. Import it into a store before fetching from a catalog."
        )
    store.fetch_needed(df, read_lexicon(spark, catalog))
    return store.load().narrowed_to(df)


def read_stream(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing directory, oldest first, or stream the rows of a single file."""
    if Table(spark, path).exists():
        raise ValueError(
            f"{path} is another job's table, whose rows can be replaced. Stream a folder of plain files."
        )
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": BYTES_PER_MICRO_BATCH}
    )
    reader = spark.readStream.schema(schema).options(**rate_limit)
    source = HadoopDirectory(spark, path)
    if source.is_file():
        # The file source only accepts directories and glob patterns, so match the file with a glob.
        parent, separator, name = source.path.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")
    return reader.parquet(source.path)
