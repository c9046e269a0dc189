"""The exact scoring stage of nearest-neighbour search: compare each query with the vectors in the leaves it probes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headword.llm.arrays import (
    as_byte_strings,
    iter_group_indices,
    concat_ranges,
    run_offsets,
)
from headword.llm.embeddings import to_padded_matrix

MATCH_SCHEMA = "query_id long, id long, leaf int, score double"
# Limits both the size of each score matrix and the number of candidate pairs buffered before reranking.
MAX_SCORE_CELLS = 500_000


def _top_n_per_group(labels: np.ndarray, order: np.ndarray, n: int) -> np.ndarray:
    """Return the first ``n`` row indices per label from ``order``, which must keep equal labels contiguous."""
    return order[concat_ranges(0, np.diff(run_offsets(labels[order]))) < n]


def _prune_duplicate_vectors(corpus: pa.Table, width: int, k: int) -> pa.Table:
    """Keep the ``k + 1`` smallest ids among identical vectors, since no others can be in any query's top ``k``."""
    vector_keys = as_byte_strings(
        to_padded_matrix(corpus["vector"], width).view(np.uint8)
    )
    return corpus.take(
        _top_n_per_group(
            vector_keys, np.lexsort((corpus["id"].to_numpy(), vector_keys)), k + 1
        )
    )


def _iter_comparison_blocks(
    queries: pa.Table, leaves: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(query rows, corpus rows)`` to compare, pairing each leaf with batches of the queries that probe it."""
    if "leaves" in queries.column_names:
        leaf_lists = queries["leaves"].combine_chunks()
        rows_by_leaf = dict(iter_group_indices(leaves))
        query_idx = pc.list_parent_indices(leaf_lists).to_numpy()
        blocks = (
            (query_idx[idx], rows_by_leaf[leaf])
            for leaf, idx in iter_group_indices(leaf_lists.flatten().to_numpy())
            if leaf in rows_by_leaf
        )
    else:
        blocks = [(np.arange(len(queries)), np.arange(len(leaves)))]
    for query_rows, corpus_rows in blocks:
        batch_size = 1 + MAX_SCORE_CELLS // (1 + len(corpus_rows))
        yield from (
            (query_rows[start : start + batch_size], corpus_rows)
            for start in range(0, len(query_rows), batch_size)
        )


def find_top_k_matches(
    queries: pa.Table, corpus: pa.Table, width: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` matches by inner product among the ``(id, vector, leaf)`` rows of ``corpus``.

    If ``queries`` has a ``leaves`` column, only those leaves are searched. Otherwise all rows are scanned.

    Matrix multiplication can round the scores of identical vectors differently, so it is used only to
    select candidates within a tolerance. The final scores are recomputed in a fixed summation order.
    """
    corpus = _prune_duplicate_vectors(corpus, width, k)
    query_matrix = to_padded_matrix(queries["vector"], width)
    corpus_matrix = to_padded_matrix(corpus["vector"], width)
    query_ids = queries["id"].to_numpy()
    corpus_ids = corpus["id"].to_numpy()
    leaves = corpus["leaf"].to_numpy()
    tolerance = (
        4
        * width
        * np.finfo(float).eps
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(corpus_matrix).max(initial=0)
    )
    top_scores = np.full((len(query_matrix), k), -np.finfo(float).max)

    def rerank(candidates: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        query_idx, corpus_rows, approx_scores = map(np.concatenate, zip(*candidates))
        within_tolerance = approx_scores >= (top_scores[:, 0] - tolerance)[query_idx]
        query_idx, corpus_rows = (
            query_idx[within_tolerance],
            corpus_rows[within_tolerance],
        )
        scores = sum(
            query_matrix[query_idx, dim] * corpus_matrix[corpus_rows, dim]
            for dim in range(width)
        )
        top_k = _top_n_per_group(
            query_idx, np.lexsort((corpus_ids[corpus_rows], -scores, query_idx)), k
        )
        return query_idx[top_k], corpus_rows[top_k], scores[top_k]

    candidates, n_buffered = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))], 0
    for query_rows, corpus_rows in _iter_comparison_blocks(queries, leaves):
        approx_scores = query_matrix[query_rows] @ corpus_matrix[corpus_rows].T
        approx_scores[query_ids[query_rows, None] == corpus_ids[corpus_rows]] = -np.inf
        top_scores[query_rows] = np.partition(
            np.hstack([top_scores[query_rows], approx_scores]), -k, axis=1
        )[:, -k:]
        query_idx, corpus_idx = np.nonzero(
            approx_scores
            >= (top_scores[query_rows, 0] - tolerance[query_rows])[:, None]
        )
        candidates.append(
            (
                query_rows[query_idx],
                corpus_rows[corpus_idx],
                approx_scores[query_idx, corpus_idx],
            )
        )
        if (n_buffered := n_buffered + len(query_idx)) > MAX_SCORE_CELLS:
            candidates, n_buffered = [rerank(candidates)], 0
    query_idx, corpus_rows, scores = rerank(candidates)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "id": corpus_ids[corpus_rows],
            "leaf": leaves[corpus_rows],
            "score": scores,
        }
    )
