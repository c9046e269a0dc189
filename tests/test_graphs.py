"""Tests that compare the iterative graph algorithms with reference implementations on adversarial graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from headword import Lexicon
from headword.corpus.centrality import page_rank
from headword.corpus.communities import detect_communities
from headword.dictionary.families import find_word_families
from headword.dictionary.roots import find_lemma_roots
from headword.queries import corpus_sql
from tests.helpers import to_multiset, make_corpus, make_df, run_sql

PAIRS_SCHEMA = "lang string, form string, lemma string"
EDGES_SCHEMA = "lang string, lemma_a string, lemma_b string, weight long"


def names(prefix, count):
    """Return `count` node names in a deterministic random order, independent of their sort order."""
    return random.Random(count).sample([f"{prefix}{i}" for i in range(count)], count)


def reference_families(pairs):
    family_by_word = {}
    for lang, form, lemma in pairs:
        form_family, lemma_family = (
            family_by_word.setdefault((lang, word), {word}) for word in (form, lemma)
        )
        form_family |= lemma_family
        family_by_word.update({(lang, word): form_family for word in lemma_family})
    return [
        (lang, word, min(words), len(words))
        for (lang, word), words in family_by_word.items()
    ]


def reference_root(lemma_by_form, form):
    path = []
    while form not in path:
        path.append(form)
        form = lemma_by_form.get(form, form)
    cycle = path[path.index(form) :]
    return min(cycle), path.index(form), len(cycle) > 1


def reference_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weights[
            nodes.index(dst), nodes.index(src)
        ] = weight
    strengths = weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / strengths,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, zip(strengths, scores)))


def expected_ranks(edges_by_lang):
    return {
        (lang, lemma): (strength, pytest.approx(score, rel=1e-3))
        for lang, lang_edges in edges_by_lang.items()
        for lemma, (strength, score) in reference_page_rank(lang_edges).items()
    }


def test_finds_roots_of_long_chains_and_cycles(spark):
    chain = names("chain", 70)
    tail = names("tail", 17)
    lemma_by_form = (
        dict(pairwise(chain)) | dict(pairwise([*tail, "ring37x5"])) | {"same": "same"}
    )
    for size in (2, 4, 16, 37):
        cycle = names(f"ring{size}x", size)
        lemma_by_form |= dict(pairwise([*cycle, cycle[0]]))
    lexicon = Lexicon.from_pairs(
        make_df(spark, [("en", *pair) for pair in lemma_by_form.items()], PAIRS_SCHEMA)
    )

    roots = find_lemma_roots(
        make_corpus(spark, [" ".join(lemma_by_form), "stranger"]), lexicon
    )
    assert to_multiset(roots) == to_multiset(
        ("en", form, *reference_root(lemma_by_form, form)) for form in lemma_by_form
    )


def test_finds_families_in_chain_star_and_isolated_nodes(spark, either_join):
    pairs = [
        ("en", *(edge if i % 3 else edge[::-1]))
        for i, edge in enumerate(pairwise(names("chain", 40)))
    ]
    pairs += [("en", form, "hub") for form in names("ray", 60)] * 2
    pairs += [("en", "alone", "alone"), ("en", "", "x"), ("fr", "chain1", "hub")]
    assert to_multiset(
        find_word_families(make_df(spark, pairs, PAIRS_SCHEMA))
    ) == to_multiset(reference_families(pairs))


def test_page_rank_matches_reference_within_tolerance(spark, either_join):
    star = [("hub", leaf, 2 + 50 * (i % 2)) for i, leaf in enumerate(names("ray", 80))]
    path = [
        (src, dst, 2 ** (i % 12))
        for i, (src, dst) in enumerate(pairwise(["hub", *names("step", 40)]))
    ]
    edges_by_lang = {
        "en": [*star, *path, ("apart", "aside", 9)],
        "fr": [("hub", "ray1", 2), ("hub", "ray2", 3)],
    }
    edges = make_df(
        spark,
        [
            (lang, *edge)
            for lang, lang_edges in edges_by_lang.items()
            for edge in lang_edges
        ],
        EDGES_SCHEMA,
    )
    assert {row[:2]: row[2:] for row in page_rank(edges).collect()} == expected_ranks(
        edges_by_lang
    )


def test_detects_planted_communities_despite_hub_node(spark, either_join):
    cliques = [names(f"theme{i}x", 9) for i in range(5)]
    edges = [("en", *pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    edges += [("en", "the", word, 6) for clique in cliques for word in clique] + [
        ("fr", "a", "b", 2)
    ]
    assignments = detect_communities(make_df(spark, edges, EDGES_SCHEMA)).collect()

    members = defaultdict(set)
    for row in assignments:
        members[row.lang, row.community].add(row.lemma)
    assert Counter(frozenset(words - {"the"}) for words in members.values()) == Counter(
        map(frozenset, [*cliques, "ab"])
    )
    assert all(row.community in members[row.lang, row.community] for row in assignments)
    assert all(
        row.community_size == len(members[row.lang, row.community])
        for row in assignments
    )


def test_reported_modularity_is_correct_and_not_improved_by_merging(spark):
    rng, words = random.Random(1), names("word", 90)
    edge_probabilities = {
        (a, b): 0.03 + 0.3 * (i % 6 == j % 6)
        for (i, a), (j, b) in combinations(enumerate(words), 2)
    }
    edges = [
        edge
        for edge, probability in edge_probabilities.items()
        if rng.random() < probability
    ]
    assignments = detect_communities(
        make_df(spark, [("en", *edge, 1) for edge in edges], EDGES_SCHEMA),
        tolerance=0.002,
    ).collect()

    def compute_modularity(community_by_node):
        volumes = Counter(community_by_node[node] for edge in edges for node in edge)
        n_internal_edges = sum(
            community_by_node[a] == community_by_node[b] for a, b in edges
        )
        return n_internal_edges / len(edges) - sum(
            (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
        )

    detected = {row.lemma: row.community for row in assignments}
    assert assignments[0].modularity == pytest.approx(compute_modularity(detected))
    assert (
        compute_modularity(detected)
        > compute_modularity({word: i % 6 for i, word in enumerate(words)}) - 0.03
    )
    for target, source in combinations(set(detected.values()), 2):
        merged = {
            word: target if community == source else community
            for word, community in detected.items()
        }
        assert compute_modularity(merged) <= compute_modularity(detected) + 0.002


@pytest.fixture
def odd_networks(odd_dir):
    edges_by_lang = defaultdict(list)
    for lang, *edge in run_sql(odd_dir, corpus_sql.COOCCURRENCE)[1]:
        edges_by_lang[lang].append(edge)
    return edges_by_lang
