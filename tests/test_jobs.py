import json
from pathlib import Path

import pytest

from headword import Table, cli
from headword.corpus.index import find_postings
from headword.jobs import corpus, requests
from headword.queries import corpus_sql, requests_sql
from headword.queries.workspace import Workspace
from tests.helpers import assert_matches_sql, get_physical_plan, run_sql


@pytest.fixture
def data(spark, odd_dir):
    return Workspace(spark, str(odd_dir))


def test_rejected_requests_are_quarantined_with_body_and_error(spark, data):
    paths = (
        data.tables("requests")
        | data.stocked_store()
        | data.scratches("output", "quarantine")
    )
    assert_matches_sql(
        requests.answer_requests(spark, **paths).read(),
        data.data_dir,
        requests_sql.RESPONSES,
    )
    quarantined = (
        Table(spark, paths["quarantine"]).read().select("request_id", "body", "error")
    )
    sql = f"SELECT DISTINCT request_id, body, error FROM ({requests_sql.RESPONSES}) JOIN requests USING (request_id)"
    assert_matches_sql(quarantined, data.data_dir, f"{sql} WHERE error IS NOT NULL")


def test_downstream_job_reads_upstream_output(spark, data):
    validated_table = requests.screen_requests(
        spark, **data.tables("requests"), **data.scratches("output", "quarantine")
    )
    paths = dict(
        data.stocked_store(),
        output=data.scratch("answers"),
        quarantine=data.scratch("unserved"),
    )
    responses = requests.answer_requests(
        spark, requests=validated_table.path, **paths
    ).read()
    assert_matches_sql(
        responses,
        data.data_dir,
        f"{requests_sql.RESPONSES} WHERE error IS NULL OR error = 'no_model'",
    )


def test_exported_bodies_are_plain_utf8_files(spark, data, tmp_path):
    table = requests.export_lines(
        spark, **data.tables("keyed_texts", "lexicon"), output=tmp_path / "out"
    )
    [output_dir] = table.current_folders()
    records = [
        json.loads(line)
        for file in Path(output_dir).glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    _, expected = run_sql(data.data_dir, requests_sql.LINE_BODIES)
    assert {record["batch_id"]: record["body"] for record in records} == dict(expected)


def test_index_lookup_prunes_partitions_by_bucket(spark, data):
    index = corpus.index_lemmas(
        spark, **data.tables("texts", "lexicon"), output=data.scratch("index")
    ).read()
    postings = find_postings(index, "no", "student")
    assert_matches_sql(
        postings,
        data.data_dir,
        f"FROM ({corpus_sql.POSTINGS}) WHERE lang = 'nb' AND lemma = 'student'",
    )
    assert "PartitionFilters: [bucket" in get_physical_plan(postings)


def test_cli_runs_job_and_prints_output_path(spark, data, tmp_path, capsys):
    input_args = ["--texts", data.table("texts"), "--lexicon", data.table("lexicon")]
    cli.main(
        [
            "lemmatize-texts",
            *input_args,
            "--output",
            str(tmp_path),
            "--lang",
            "no",
            "--strict",
        ]
    )
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert output_df.select("lang").distinct().collect() == [("no",)]
    assert not output_df.filter("lemmatized = 'student gatos chevaux niños'").isEmpty()
