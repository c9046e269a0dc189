"""Test the pipeline stages on a corpus with known cases. All texts and toxic terms are synthetic."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from headword.llm.queries import TOKENIZER_FILE, read_table
from headword.plans.lineage import pin
from tests.helpers import to_multiset, make_df
from tests.llm.conftest import CONFLICTING_COLUMNS

COLUMNS = ["doc_id long", "text string", "lang string", "source string", "n_chars long"]
SCHEMA = ", ".join([*COLUMNS, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)])
CLEAN, TOXIC = range(120), range(120, 150)
EXACT_COPY, NEAR_COPY, QUOTING, NULL_TEXT, EMPTY_TEXT, LONG, REPEATED_ROW = range(
    200, 207
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)

    def random_text(n_words):
        return " ".join(
            "".join(rng.choices("acdemnoprstué", k=6)) for _ in range(n_words)
        )

    text_by_id = {doc_id: random_text(150) for doc_id in CLEAN} | {
        doc_id: random_text(60) + " blorg blorg" for doc_id in TOXIC
    }
    text_by_id |= {
        EXACT_COPY: text_by_id[0],
        NEAR_COPY: text_by_id[1] + " more",
        QUOTING: f"<{text_by_id[2][:420]}>",
    }
    return text_by_id | {
        NULL_TEXT: None,
        EMPTY_TEXT: "",
        LONG: random_text(50_000),
        REPEATED_ROW: random_text(30),
        None: random_text(30),
    }


@pytest.fixture(scope="module")
def stages(spark, texts, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [
        (
            doc_id,
            text,
            None,
            ["a", "b", None][(doc_id or 0) % 3],
            text and len(text) or 0,
            *CONFLICTING_COLUMNS,
        )
        for doc_id, text in [*texts.items(), (REPEATED_ROW, texts[REPEATED_ROW])]
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC]]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    docs_df, results = make_df(spark, rows, SCHEMA), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes and all(
            list(row[len(COLUMNS) :]) == CONFLICTING_COLUMNS
            for row in docs_df.collect()
        )
        docs_df = pin(stage(spark, docs_df, str(data_dir)))
        results[name] = docs_df.collect()
    return results


def test_toxicity_stage_drops_only_toxic_documents(stages, texts):
    expected_ids = [doc_id for doc_id in [*texts, REPEATED_ROW] if doc_id not in TOXIC]
    assert to_multiset(row[:1] for row in stages["toxicity"]) == to_multiset(
        zip(expected_ids)
    )


def test_near_duplicates_stage_keeps_one_document_per_group(stages, texts):
    expected_ids = texts.keys() - {*TOXIC, EXACT_COPY, NEAR_COPY}
    assert to_multiset(row[:1] for row in stages["near_duplicates"]) == to_multiset(
        zip(expected_ids)
    )


def test_repeated_passages_stage_removes_only_later_occurrence(stages, texts):
    rows = stages["repeated_passages"]
    assert len(rows) == len(stages["near_duplicates"])
    assert [
        (row.doc_id, row.text, row.n_chars)
        for row in rows
        if row.text != texts[row.doc_id]
    ] == [(QUOTING, "<>", 2)]


def test_mixing_stage_upsamples_high_weight_sources_using_only_input_rows(stages):
    row_counts = to_multiset(stages["mixing"])
    assert row_counts.keys() <= to_multiset(stages["repeated_passages"]).keys()
    assert {count for row, count in row_counts.items() if row[3] == "a"} == {3}
    assert {count for row, count in row_counts.items() if row[3] == "b"} == {1}


def test_encoding_stage_tokenizes_every_mixed_row(stages):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected = [
        (
            row.doc_id,
            *reference_tokenizer.encode(row.text or "", add_special_tokens=False).ids,
        )
        for row in stages["mixing"]
    ]
    assert to_multiset(
        (row.doc_id, *row.ids) for row in stages["encoding"]
    ) == to_multiset(expected)


def test_runs_end_to_end_on_populated_and_empty_corpus(spark, corpus_dir, empty_dir):
    encoded_rows = corpus_pipeline.run(spark, str(corpus_dir)).collect()
    input_ids = {
        row.doc_id for row in read_table(spark, str(corpus_dir), "documents").collect()
    }
    assert set() < {row.doc_id for row in encoded_rows} < input_ids and all(
        row.n_tokens == len(row.ids) for row in encoded_rows
    )
    assert corpus_pipeline.run(spark, str(empty_dir)).collect() == []
