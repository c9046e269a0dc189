"""Jobs that process JSON requests and write JSON response bodies."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from headword.operators import requests as calls
from headword.operators.counts import MergeStrategy, lemmatize_term_counts
from headword.operators.json_export import lines_to_json, term_counts_to_json
from headword.operators.keyed import lemmatize_lines
from headword.operators.lexicon import Lexicon
from headword.plans.lineage import cached
from headword.sources import schemas
from headword.sources.lexicon_store import LexiconStore
from headword.sources.readers import read_lexicon, read_rows
from headword.sources.table import Table

log = logging.getLogger(__name__)


class RequestHandler:
    """Serves requests from a lexicon store, fetching missing languages from a catalog on demand."""

    def __init__(self, store: LexiconStore, catalog: Lexicon):
        self.store = store
        self.catalog = catalog
        self._editions = None
        self._lexicon = None

    @contextmanager
    def responding(self, requests: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield ``(responses, rejected)`` for deduplicated ``requests``.

        Write both DataFrames inside the ``with`` block so that each body is decoded only once.
        """
        with cached(calls.decode_requests(requests)) as decoded:
            if fetched_langs := self.store.fetch_needed(
                decoded.filter(col("error").isNull()), self.catalog
            ):
                log.info("Fetched languages: %s", fetched_langs)
            # Reload and rebroadcast the dictionaries only when the store has changed.
            if (versions := self.store.editions()) != self._editions:
                self._editions, self._lexicon = versions, self.store.load()
            validated = calls.reject_unsupported_languages(decoded, versions)
            yield calls.build_responses(
                validated, self._lexicon.narrowed_to(decoded)
            ), calls.get_rejected_requests(validated)


def answer_requests(
    spark: SparkSession,
    *,
    requests: str,
    store: str,
    catalog: str,
    output: str,
    quarantine: str,
    route: Literal["lines", "counts"] | None = None,
) -> Table:
    """Write ``(request_id, route, error, response)`` for each request, optionally filtered by ``route``.

    Languages missing from the store are fetched from the catalog. Failed requests are also
    written, unmodified, to the quarantine table.
    """
    deduplicated = calls.deduplicate_requests(
        read_rows(spark, requests, schemas.REQUESTS), route
    )
    handler = RequestHandler(LexiconStore(spark, store), read_lexicon(spark, catalog))
    with handler.responding(deduplicated) as (responses, rejected):
        Table(spark, quarantine).replace(rejected)
        return Table(spark, output).replace(responses)


def screen_requests(
    spark: SparkSession, *, requests: str, output: str, quarantine: str
) -> Table:
    """Validate request bodies: write valid requests to a table and quarantine invalid ones with their error."""
    deduplicated = calls.deduplicate_requests(
        read_rows(spark, requests, schemas.REQUESTS)
    )
    with cached(
        calls.decode_requests(deduplicated).drop("texts", "freqs")
    ) as validated:
        Table(spark, quarantine).replace(calls.get_rejected_requests(validated))
        return Table(spark, output).replace(calls.get_accepted_requests(validated))


def export_lines(
    spark: SparkSession,
    *,
    keyed_texts: str,
    lexicon: str,
    output: str,
    bytes_per_part: int | None = None,
) -> Table:
    """Write each batch's lemmatized lines as one JSON object, in UTF-8 JSON Lines files.

    ``bytes_per_part`` splits each object into parts to concatenate in order; objects over 2 GB require it.
    """
    lines = lemmatize_lines(
        read_rows(spark, keyed_texts, schemas.KEYED_TEXTS), read_lexicon(spark, lexicon)
    )
    return Table(spark, output).replace(
        lines_to_json(lines, bytes_per_part), file_format="json"
    )


def export_term_counts(
    spark: SparkSession,
    *,
    term_counts: str,
    lexicon: str,
    output: str,
    merge: MergeStrategy = "first",
    bytes_per_part: int | None = None,
) -> Table:
    """Write each batch's counts by lemma as one JSON object per language, in UTF-8 JSON Lines files.

    ``bytes_per_part`` splits each object into parts to concatenate in order; objects over 2 GB require it.
    """
    term_counts_df = read_rows(spark, term_counts, schemas.TERM_COUNTS)
    lemma_counts = lemmatize_term_counts(
        term_counts_df, read_lexicon(spark, lexicon), merge=merge
    )
    return Table(spark, output).replace(
        term_counts_to_json(lemma_counts, bytes_per_part), file_format="json"
    )
