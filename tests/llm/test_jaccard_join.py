import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from headword.llm.jaccard_join import JaccardJoin
from headword.llm.prefix_filters import count_overlap, suffix_overlap_bound
from headword.llm.rare_first import build_ordered_sets
from headword.llm.shingles import build_shingle_sets
from tests.helpers import to_multiset, make_df
from tests.llm.brute_force import jaccard_components, jaccard_links, shingles

SCHEMA = "doc_id long, text string"


def make_near_duplicate_groups(seed):
    """Generate near-duplicate groups, including chained edits, from a vocabulary small enough for chance matches."""
    rng, texts = random.Random(seed), []
    vocabulary = [f"w{i}" for i in range(12)] + [
        "W1",
        "É",
        "é",
        "a-word-of-more-than-sixteen-bytes",
    ]
    for size in [150, 30, 10, 5, *[2] * 20, *[1] * 30]:
        group = [rng.choices(vocabulary, k=rng.randrange(20, 120))]
        while len(group) < size:
            variant = list(rng.choice([group[0], rng.choice(group)]))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(variant))
                variant[pos : pos + rng.randrange(2)] = rng.choices(
                    vocabulary, k=rng.randrange(2)
                )
            group.append(variant)
        texts += map(" ".join, group)
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


@given(
    st.lists(
        st.none() | st.text("aAé\0 \t\n\xa0", max_size=40), min_size=1, max_size=6
    ),
    st.integers(1, 4),
)
def test_fingerprint_overlap_matches_shingle_overlap(texts, width):
    _, fingerprints, offsets = build_shingle_sets(pa.array(texts, pa.string()), width)
    actual = [set(part) for part in np.split(fingerprints, offsets[1:-1])]
    expected = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@given(st.sets(st.integers(0, 60), min_size=1), st.sets(st.integers(0, 60), min_size=1))
def test_suffix_filter_never_underestimates_overlap(left, right):
    arrays = np.array(sorted(left)), np.array(sorted(right))
    assert (
        len(left & right)
        == count_overlap(*arrays)
        <= suffix_overlap_bound(*arrays)
        <= min(len(left), len(right))
    )


def test_ordering_is_unchanged_with_multiple_blocks_per_task(spark, few_tasks):
    texts_df = make_df(spark, make_near_duplicate_groups(3), "id long, text string")
    single_block_df, multi_block_df = (
        build_ordered_sets(texts_df, 4, Fraction(4, 5), block_bytes)
        for block_bytes in (1 << 20, 4000)
    )
    assert multi_block_df.rdd.getNumPartitions() == 8
    assert to_multiset(multi_block_df.drop("prefix")) == to_multiset(
        single_block_df.drop("prefix")
    )


def test_components_match_brute_force_when_groups_span_many_tiles(spark, either_join):
    rows = make_near_duplicate_groups(1)
    components_df = JaccardJoin(4, 0.85, block_tokens=8000).components(
        make_df(spark, rows, SCHEMA)
    )
    assert to_multiset(components_df) == jaccard_components(rows, 4, 0.85)


def test_emits_each_pair_exactly_once(spark):
    rows = sorted(make_near_duplicate_groups(2))
    canonical_ids = {shingles(text, 3): doc_id for doc_id, text in reversed(rows)}
    pairs_df, duplicates_df = JaccardJoin(3, 0.7, block_tokens=8000).pairs(
        make_df(spark, rows, SCHEMA)
    )
    assert to_multiset(pairs_df) == to_multiset(
        jaccard_links([row for row in rows if row[0] in canonical_ids.values()], 3, 0.7)
    )
    duplicate_rows = [row for row in rows if row[0] not in canonical_ids.values()]
    assert to_multiset(duplicates_df) == to_multiset(
        (doc_id, canonical_ids[shingles(text, 3)]) for doc_id, text in duplicate_rows
    )


def test_large_near_duplicate_group_is_not_replicated_for_verification(
    spark, monkeypatch
):
    def make_edited_text(doc_id, n_edits):
        edit_positions = random.Random(doc_id).sample(range(5, 145, 5), n_edits)
        return " ".join(
            f"{doc_id}@{pos}" if pos in edit_positions else str(pos)
            for pos in range(150)
        )

    original_verify = JaccardJoin._verify
    verify_row_counts = []
    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda *args: verify_row_counts.append(args[1].count())
        or original_verify(*args),
    )
    # Texts with up to two edits match the original; texts with more edits match nothing.
    rows = [
        (doc_id, make_edited_text(doc_id, doc_id and 1 + doc_id % 5))
        for doc_id in range(3000)
    ]
    components_df = JaccardJoin(4, 0.85, block_tokens=50_000).components(
        make_df(spark, rows, SCHEMA)
    )
    assert to_multiset(components_df) == to_multiset(
        (doc_id, 147, 0 if doc_id % 5 < 2 else doc_id) for doc_id in range(3000)
    )
    assert sum(verify_row_counts) < len(rows)


def test_handles_edge_case_rows(spark):
    def make_numbered_text(n_words):
        return " ".join(map(str, range(n_words)))

    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, "a b"),
        (6, "A\tB "),
        (7, "a b c"),
        (7, "a b c"),
    ]
    # An overlap of 17/20 shingles is exactly at the threshold, and 14/17 is below it.
    rows += [
        (8, make_numbered_text(23)),
        (9, make_numbered_text(20)),
        (10, make_numbered_text(17)),
        (None, "a b"),
        (11, "É"),
        (12, "é"),
    ]
    rows += [
        (13, make_numbered_text(200_000)),
        (14, make_numbered_text(180_000)),
        (15, "x"),
        (15, "y"),
        (16, "y"),
    ]
    components_df = JaccardJoin(4, 0.85).components(make_df(spark, rows, SCHEMA))
    assert to_multiset(components_df) == jaccard_components(rows, 4, 0.85)
    assert {(9, 17, 8), (10, 14, 10), (14, 179_997, 13)} <= set(
        to_multiset(components_df)
    )


def test_deduplicate_keeps_one_document_per_group(spark):
    rows = [
        (2, "a b", "p"),
        (1, "A B", "q"),
        (1, "A B", "q"),
        (3, None, None),
        (4, None, "r"),
        (None, "a b", "s"),
    ]
    deduplicated_df = JaccardJoin().deduplicate(
        make_df(spark, rows, SCHEMA + ", stays string")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "stays"]
    assert to_multiset(deduplicated_df) == to_multiset(rows[2:])
