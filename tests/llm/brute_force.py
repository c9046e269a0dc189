"""Brute-force reference implementations of several operators."""

import re
import zlib
from fractions import Fraction
from itertools import combinations

from tests.helpers import to_multiset


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    members = {node: {node} for node in nodes}
    for src, dst in edges:
        if members[src] is not members[dst]:
            members[src] |= members[dst]
            members.update(dict.fromkeys(members[dst], members[src]))
    return {node: min(component) for node, component in members.items()}


def repeated_windows(rows, width):
    """Return the duplicate byte spans of each distinct row, using a set of all previously seen windows."""
    seen, result = set(), {}
    sorted_rows = sorted(
        set(rows),
        key=lambda row: (row[0] is None, row[0], zlib.crc32((row[1] or "").encode())),
    )
    for doc_id, text in sorted_rows:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - width + 1):
            if data[start : start + width] not in seen:
                seen.add(data[start : start + width])
            elif spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], start + width)
            else:
                spans.append((start, start + width))
        result[doc_id, text] = tuple(spans)
    return result


def shingles(text, width):
    tokens = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def jaccard_links(rows, width, threshold):
    shingle_sets = [
        (doc_id, shingles(text, width))
        for doc_id, text in rows
        if doc_id is not None and split_words(text)
    ]
    scored_pairs = (
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    return [
        (min(a, b), max(a, b), float(score))
        for a, b, score in scored_pairs
        if score >= Fraction(str(threshold))
    ]


def jaccard_components(rows, width, threshold):
    component_ids = components(
        {row[0] for row in rows} - {None},
        [edge[:2] for edge in jaccard_links(rows, width, threshold)],
    )
    return to_multiset(
        (doc_id, len(shingles(text, width)), component_ids.get(doc_id))
        for doc_id, text in rows
    )
