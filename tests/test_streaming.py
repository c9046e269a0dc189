"""Streaming job tests: input arrives in micro-batches, newest rows first, and jobs are interrupted mid-write."""

import os

import pytest

from headword import Table, lemmatize
from headword.queries import lemmatizing_sql, requests_sql, streams_sql
from headword.queries.workspace import Workspace
from headword.sources import schemas
from headword.sources.readers import read_stream
from headword.streaming import lemmatizing, requests, vocabulary
from tests import odd_tables
from tests.helpers import assert_matches_sql, stopped_at_commit


@pytest.fixture
def data(spark, odd_dir):
    return Workspace(spark, str(odd_dir))


@pytest.fixture
def run_with_stops(spark, tmp_path):
    def run(job, table_name, **paths):
        rows = odd_tables.ROWS[table_name][::-1]
        batch_size = len(rows) // 3
        paths |= {
            table_name: tmp_path / "inbox",
            "output": tmp_path / "output",
            "checkpoint": tmp_path / "checkpoint",
        }

        odd_tables.write(
            tmp_path / "inbox" / "0.parquet", table_name, rows[:batch_size]
        )
        with stopped_at_commit(tmp_path / "output", committed=True):
            job(spark, files_per_portion=1, **paths)
        odd_tables.write(
            tmp_path / "inbox" / "1.parquet",
            table_name,
            rows[batch_size : 2 * batch_size],
        )
        odd_tables.write(
            tmp_path / "inbox" / "2.parquet", table_name, rows[2 * batch_size :]
        )
        with stopped_at_commit(tmp_path / "output", committed=False):
            job(spark, files_per_portion=1, **paths)
        output_table = job(spark, files_per_portion=1, **paths)
        assert len(output_table.current_folders()) == 3
        return output_table.read()

    return run


def test_stream_texts(run_with_stops, data):
    result_df = run_with_stops(
        lemmatizing.stream_texts, "texts", **data.tables("lexicon")
    )
    assert_matches_sql(result_df, data.data_dir, streams_sql.STREAMED_TEXTS)


def test_lemmatize_accepts_streaming_dataframe(spark, data, either_join):
    texts_df = read_stream(spark, data.table("texts"), schemas.TEXTS)
    writer = (
        lemmatize(texts_df, data.lexicon)
        .select("text_id", "lang", "lemmatized")
        .writeStream
    )
    query = writer.trigger(availableNow=True).start(
        data.scratch("out"), checkpointLocation=data.scratch("checkpoint")
    )
    query.awaitTermination()
    assert_matches_sql(
        spark.read.parquet(data.scratch("out")),
        data.data_dir,
        lemmatizing_sql.LEMMATIZED_TEXTS,
    )


def test_stream_rejects_another_jobs_table_as_source(spark, data):
    source_table = Table(spark, data.scratch("texts")).replace(data.texts)
    paths = data.tables("lexicon") | data.scratches("output", "checkpoint")
    with pytest.raises(ValueError, match="another job's table"):
        lemmatizing.stream_texts(spark, texts=source_table.path, **paths)


def test_stream_rejects_mismatched_checkpoint_and_output_table(spark, data, tmp_path):
    paths = data.tables("texts", "lexicon") | data.scratches("output", "checkpoint")
    lemmatizing.stream_texts(spark, **paths)
    with pytest.raises(ValueError, match="another checkpoint"):
        lemmatizing.stream_texts(spark, **paths | {"checkpoint": tmp_path})
    with pytest.raises(ValueError, match="another table"):
        lemmatizing.stream_texts(spark, **paths | {"output": tmp_path})


def test_stream_keyed_texts(run_with_stops, data):
    result_df = run_with_stops(
        lemmatizing.stream_keyed_texts, "keyed_texts", **data.tables("lexicon")
    )
    assert_matches_sql(
        result_df.drop("sent_at"), data.data_dir, lemmatizing_sql.CURRENT_ENTRIES
    )


def test_stream_lemma_totals(run_with_stops, data):
    result_df = run_with_stops(
        lemmatizing.stream_lemma_totals, "term_counts", **data.tables("lexicon")
    )
    assert_matches_sql(result_df, data.data_dir, streams_sql.LEMMA_TOTALS)


def test_stream_daily_counts_quarantines_late_or_invalid_timestamps(
    spark, run_with_stops, data
):
    paths = data.tables("lexicon") | data.scratches("set_aside")
    result_df = run_with_stops(vocabulary.stream_daily_counts, "texts", **paths)
    assert_matches_sql(result_df, data.data_dir, streams_sql.DAILY_LEMMA_COUNTS)
    is_on_time = "coalesce(epoch_us(arrived_at) - epoch_us(written_at) BETWEEN 0 AND 86400000000, false)"
    quarantined_df = Table(spark, paths["set_aside"]).read().select("text_id", "text")
    assert_matches_sql(
        quarantined_df,
        data.data_dir,
        f"SELECT text_id, text FROM texts WHERE NOT {is_on_time}",
    )


def test_stream_unknown_forms(run_with_stops, data):
    result_df = run_with_stops(
        vocabulary.stream_unknown_forms, "texts", **data.tables("lexicon")
    )
    assert_matches_sql(result_df, data.data_dir, streams_sql.FIRST_OCCURRENCES)


def test_unknown_forms_are_deduplicated_across_batches(spark, data, tmp_path):
    paths = data.tables("lexicon") | data.scratches("output", "checkpoint")
    for i, text in enumerate(["zebras cats", "zebras yaks"]):
        odd_tables.write(
            tmp_path / f"{i}.parquet",
            "texts",
            [(i, 1, "en", text, None, odd_tables.START)],
        )
        output_table = vocabulary.stream_unknown_forms(spark, texts=tmp_path, **paths)
    written_forms = [
        spark.read.parquet(path).select("form").collect()
        for path in output_table.current_folders()
    ]
    assert written_forms == [[("zebras",)], [("yaks",)]]


def test_serve_requests_writes_responses_and_quarantines_errors(
    spark, run_with_stops, data
):
    paths = data.stocked_store() | data.scratches("quarantine")
    result_df = run_with_stops(requests.serve_requests, "requests", **paths)
    assert_matches_sql(result_df, data.data_dir, requests_sql.RESPONSES)
    quarantined_df = (
        Table(spark, paths["quarantine"]).read().select("request_id", "error")
    )
    rejected_sql = f"SELECT request_id, error FROM ({requests_sql.RESPONSES}) WHERE error IS NOT NULL"
    assert_matches_sql(quarantined_df, data.data_dir, rejected_sql)


def test_stream_request_health(run_with_stops, data):
    result_df = run_with_stops(requests.stream_request_health, "requests")
    assert_matches_sql(result_df, data.data_dir, streams_sql.HOURLY_HEALTH)


@pytest.mark.parametrize("forget_after, n_requests", [("30 days", 3), ("0 seconds", 4)])
def test_duplicate_request_is_recounted_only_after_state_expires(
    spark, data, tmp_path, forget_after, n_requests
):
    for i, request_id in enumerate([1, 2, 3, 1]):
        request = (request_id, "lines", "en", "{}", odd_tables.START, odd_tables.START)
        path = odd_tables.write(tmp_path / f"{i}.parquet", "requests", [request])
        os.utime(path, (i, i))
    options = dict(
        data.scratches("output", "checkpoint"),
        files_per_portion=1,
        forget_after=forget_after,
    )
    assert (
        requests.stream_request_health(spark, requests=tmp_path, **options)
        .read()
        .first()
        .n_requests
        == n_requests
    )
