"""Check the built-in queries against brute force on tables with nulls, conflicting column names or no rows."""

import os
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from headword.llm import queries
from tests.helpers import to_multiset
from tests.llm.brute_force import jaccard_components, repeated_windows, split_words

COLUMNS = {
    queries.repeated_passages: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.shuffled_shards: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
    "grown_shard:int",
    queries.similar_documents: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.similar_embeddings: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double,measured_recall:double",
    queries.token_digests: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
}


@pytest.fixture(scope="module")
def rows_of(spark, corpus_dir, empty_dir):
    """Run all queries concurrently, since each is far too small to saturate the cores on its own."""

    def run_query(query, data_dir):
        result_df = query(spark.newSession(), str(data_dir))
        assert result_df.schema.simpleString() == f"struct<{COLUMNS[query]}>"
        return result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            (query, data_dir): pool.submit(run_query, query, data_dir)
            for data_dir in (corpus_dir, empty_dir)
            for query in COLUMNS
        }
        yield lambda query, data_dir=corpus_dir: futures[query, data_dir].result()


@pytest.fixture(scope="module")
def documents(corpus_dir):
    return pq.read_table(corpus_dir / "documents.parquet").to_pydict()


@pytest.fixture(scope="module")
def texts(documents):
    return {
        doc_id: text or ""
        for doc_id, text in zip(documents["doc_id"], documents["text"])
    }


def test_repeated_passages(rows_of, texts):
    expected = []
    for (doc_id, text), spans in repeated_windows(texts.items(), 100).items():
        removed_offsets = {offset for span in spans for offset in range(*span)}
        kept_bytes = bytes(
            byte
            for offset, byte in enumerate(text.encode())
            if offset not in removed_offsets
        )
        expected.append(
            (
                doc_id,
                len(text.encode()),
                len(removed_offsets),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert to_multiset(rows_of(queries.repeated_passages)) == to_multiset(
        expected
    ) and any(row[2] for row in expected)


def test_shuffled_shards(rows_of, texts):
    rows = rows_of(queries.shuffled_shards)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert to_multiset(row[4:] for row in rows) == to_multiset(
        (i % 40, i // 40, None) for i in range(len(texts))
    )


def test_similar_documents(rows_of, texts):
    rows = rows_of(queries.similar_documents)
    assert to_multiset(rows) == jaccard_components(texts.items(), 4, 0.85)
    assert any(row.doc_id != row.component_id for row in rows)


def test_toxicity_scores(rows_of, texts):
    rows = rows_of(queries.toxicity_scores)
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in texts
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )


def test_toxicity_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    labels_df, documents_df = (
        queries.read_table(spark, data_dir, name) for name in ("labels", "documents")
    )
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    lexicon = queries.train_toxicity_lexicon(documents_df, data_dir)
    assert queries.train_toxicity_lexicon(documents_df, str(tmp_path)) == lexicon

    held_out_df = documents_df.join(labels_df.filter(queries.is_held_out()), "doc_id")
    confusion_matrix = to_multiset(
        held_out_df.select("toxic", lexicon.score("text") >= queries.TOXICITY_THRESHOLD)
    )
    assert (
        confusion_matrix[1, True] > 9 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 500 * confusion_matrix[0, True]
    )


def test_embedding_queries(rows_of, corpus_dir):
    table = pq.read_table(
        corpus_dir / "embeddings.parquet", columns=["vec_id", "embedding"]
    )
    ids, vectors = (
        np.array(column.to_pylist()) for column in table.drop_null().columns
    )
    dot_products = vectors @ vectors.T - 9 * np.eye(len(ids))
    assert dot_products.max() < 0.8
    assert to_multiset(rows_of(queries.similar_embeddings)) == to_multiset(
        (vec_id, 0, vec_id, True) for vec_id in table["vec_id"].to_pylist()
    )

    expected_pairs = {
        (ids[i], ids[j])
        for i in np.flatnonzero(ids % 20 == 0)
        for j in np.argsort(-dot_products[i])[:20]
    }
    actual_pairs = {
        (row.query_id, row.vec_id) for row in rows_of(queries.nearest_embeddings)
    }
    assert len(actual_pairs) == len(expected_pairs) and len(
        actual_pairs & expected_pairs
    ) >= 0.9 * len(expected_pairs)


def test_token_digests(rows_of, texts):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in texts.items():
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in digest_inputs),
            )
        )
    assert to_multiset(rows_of(queries.token_digests)) == to_multiset(expected)


def test_source_mix(rows_of, documents, texts):
    rows = rows_of(queries.source_mix)
    source_by_id = dict(zip(documents["doc_id"], documents["source"]))
    sampled_sizes = Counter()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, len(split_words(text))) for doc_id, text in texts.items()
    )
    targets = {source_by_id[row.doc_id]: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for row in rows:
        assert (
            row.taken in [row.size * copies for copies in range(4)]
            and row.target <= 3 * row.source_size
        )
        sampled_sizes[source_by_id[row.doc_id]] += row.taken
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in rows if source_by_id[row.doc_id] == source) / 2
        )


@pytest.mark.parametrize("query", COLUMNS)
def test_empty_input_returns_no_rows(rows_of, empty_dir, query):
    assert rows_of(query, empty_dir) == []
