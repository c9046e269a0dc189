"""Jobs that build analytics tables from a corpus."""

from __future__ import annotations

from pyspark.sql import SparkSession

from headword.corpus.frequencies import batch_lemma_counts
from headword.corpus.index import build_index
from headword.corpus.network import cooccurrence
from headword.corpus.sketches import daily_summaries
from headword.plans.settings import preferring
from headword.sources.readers import read_lexicon, read_texts
from headword.sources.table import Table

# Above this many sketches, a task falls back to sort-based aggregation of its tokens. Spark's default of 128
# does not cover a month of data in five languages, while 4,096 pairs of sketches take only 64 MB.
SKETCH_SETTINGS = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}


def count_batches(
    spark: SparkSession, *, texts: str, lexicon: str, output: str
) -> Table:
    """Write lemma frequencies per batch, computed directly from the texts."""
    return Table(spark, output).replace(
        batch_lemma_counts(read_texts(spark, texts), read_lexicon(spark, lexicon))
    )


def index_lemmas(
    spark: SparkSession, *, texts: str, lexicon: str, output: str
) -> Table:
    """Write the inverted index from lemmas to texts and positions, partitioned for ``find_postings``."""
    postings = build_index(read_texts(spark, texts), read_lexicon(spark, lexicon))
    return Table(spark, output).replace(postings, partition_by=["bucket"])


def link_lemmas(spark: SparkSession, *, texts: str, lexicon: str, output: str) -> Table:
    """Write the edges of each language's lemma co-occurrence network."""
    return Table(spark, output).replace(
        cooccurrence(read_texts(spark, texts), read_lexicon(spark, lexicon))
    )


def summarize_days(
    spark: SparkSession, *, texts: str, lexicon: str, output: str
) -> Table:
    """Write daily vocabulary sketches that ``estimate_vocabulary`` can query over any date range.

    Only the days present in ``texts`` are upserted, so the job can run incrementally on each new day.
    """
    table = Table(spark, output)
    with preferring(spark, SKETCH_SETTINGS):
        table.upsert(
            daily_summaries(read_texts(spark, texts), read_lexicon(spark, lexicon)),
            ["lang", "day"],
        )
    return table
