"""Tests for worker memory usage during lemma lookup on long synthetic documents."""

import tracemalloc

import numpy as np
import pyarrow as pa

from headword.operators import list_lookup


def make_lookup_table(pairs):
    forms, lemmas = zip(*pairs)
    return list_lookup._LookupTable(
        pa.table({"lang": ["en"] * len(forms), "form": forms, "lemma": lemmas})
    )


def test_memory_usage_for_long_documents_stays_close_to_result_size(monkeypatch):
    lookup_table = make_lookup_table([("cats", "cat")])
    original_results = list_lookup._results
    allocated_bytes = []
    langs = pa.array(["en"] * 1500)
    token_lists = pa.array([["cats", "purr"] * 3000, None, []] * 500)

    def record_allocation(*args):
        allocated_bytes.append(pa.total_allocated_bytes())
        return original_results(*args)

    monkeypatch.setattr(list_lookup, "_results", record_allocation)
    baseline_bytes = pa.total_allocated_bytes()
    result = lookup_table.search(langs, token_lists, "joined")
    assert result.to_pylist() == [" ".join(["cat", "purr"] * 3000), None, ""] * 500
    assert max(allocated_bytes) - baseline_bytes < 1.5 * result.nbytes


def test_index_memory_per_entry_is_bounded():
    lookup_table = make_lookup_table([(f"form{i}", f"lemma{i}") for i in range(50_000)])
    tracemalloc.start()
    result = lookup_table.search(
        pa.array(["en"]), pa.array([["form7", "other"]]), "lemmas"
    )
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert result.to_pylist() == [["lemma7", "other"]] and retained_bytes < 24 * 50_000


def test_lookup_resolves_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        list_lookup, "_hashes", lambda keys: np.zeros(len(keys), np.int64)
    )
    lookup_table = make_lookup_table(
        [("a", "first"), ("b", "only"), ("a", "last"), ("c", "")]
    )
    result = lookup_table.search(
        pa.array(["en", None]), pa.array([["a", "b", "c", "d", None], ["a"]]), "matches"
    )
    assert result.to_pylist() == [["last", "only", "", None, None], [None]]
