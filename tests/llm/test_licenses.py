import math
from collections import Counter

import pytest

from headword.llm.license_templates import TEMPLATES, LICENSE_TEXTS
from headword.llm.licenses import scan_licenses
from tests.helpers import to_multiset, make_df

SCHEMA = "doc_id long, path string, text string"


def run_license_scan(spark, files, *templates, **options):
    rows = [(doc_id, path, text) for doc_id, (path, text) in enumerate(files)]
    return (
        scan_licenses(make_df(spark, rows, SCHEMA), *templates, **options)
        .orderBy("doc_id")
        .collect()
    )


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("one", "red green blue green"),
        ("two", "red black"),
        ("three", "white"),
    ]
    texts = ["green blue pink pink", "black red black", "white"]

    def count_terms(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    def to_unit_vector(text):
        doc_freqs = {
            term: sum(
                term in count_terms(template_text) for _, template_text in templates
            )
            for term in count_terms(text)
        }
        idf = {
            term: 1 + math.log(4 / (1 + count)) if count else 1
            for term, count in doc_freqs.items()
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def cosine_similarity(left, right):
        return sum(
            weight * to_unit_vector(right)[term]
            for term, weight in to_unit_vector(left).items()
        )

    files = [(f"{i}/LICENSE", text) for i, text in enumerate(texts)]
    for row, text in zip(
        run_license_scan(spark, files, templates, min_similarity=0.01), texts
    ):
        similarity, name = max(
            (cosine_similarity(text, template_text), name)
            for name, template_text in templates
        )
        assert (row.license, row.similarity) == (name, pytest.approx(similarity))


def test_identifies_every_template_in_headers_and_license_files(spark):
    # The copyright holder is fictional.
    notices = [
        f"Copyright 2020 Example Authors\n{template_text}"
        for _, template_text in TEMPLATES
    ]
    headers = [
        (None, "# " + notice.replace("\n", "\n# ") + "\nprint(1)") for notice in notices
    ]
    files = [
        (f"{i}/LICENSE.md", notice.replace("\n", " "))
        for i, notice in enumerate(notices)
    ]
    assert [row.license for row in run_license_scan(spark, headers + files)] == [
        name for name, _ in TEMPLATES
    ] * 2


def test_identifies_long_license_file_by_first_matching_paragraph(spark):
    # The copyright holder and clauses are synthetic; the clauses add up to the length of a real license.
    copyright_line = "Copyright (c) Example Authors. All rights reserved."
    clauses = [f"Clause{i} binds party{i} to duty{i}." for i in range(800)]
    cases = [
        (
            ["  GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", *clauses],
            "GPL-3.0",
        ),
        (
            [
                copyright_line,
                "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999",
                *clauses,
            ],
            "LGPL-2.1",
        ),
        (
            [
                "Mozilla Public License Version 2.0\n=====",
                *clauses,
                LICENSE_TEXTS["MIT"],
            ],
            "MPL-2.0",
        ),
        ([*clauses, LICENSE_TEXTS["Apache-2.0"]], "Apache-2.0"),
        (
            [copyright_line, "Example Public License, Version 2.0", *clauses],
            "NOASSERTION",
        ),
    ]
    files = [
        (f"{i}/COPYING", "\r\n\r\n".join(paragraphs))
        for i, (paragraphs, _) in enumerate(cases)
    ]
    assert [row.license for row in run_license_scan(spark, files)] == [
        name for _, name in cases
    ]


def test_inherits_license_from_nearest_license_file(spark, either_join):
    cases = [
        (1, "a/LICENSE", LICENSE_TEXTS["MIT"], "MIT", "a/LICENSE", False),
        (2, "a/x/y/z.py", "print(1)", "MIT", "a/LICENSE", True),
        (
            3,
            "a/lib/COPYING",
            LICENSE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "a/lib/COPYING",
            False,
        ),
        (
            4,
            "a/lib/LICENSE",
            LICENSE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "a/lib/LICENSE",
            False,
        ),
        (5, "/a/./lib//deep/f.c", None, "GPL-2.0", "a/lib/COPYING", True),
        (6, "a/library/f.c", "", "MIT", "a/LICENSE", True),
        (
            7,
            "a/lib/own.c",
            "Text. " * 200_000 + "Released under the ISC licence.",
            "ISC",
            "a/lib/own.c",
            False,
        ),
        (
            8,
            "a/vendor/LICENSE",
            "Ask us first.",
            "NOASSERTION",
            "a/vendor/LICENSE",
            False,
        ),
        (
            9,
            "a/vendor/v.js",
            "A driving license costs money.",
            "NOASSERTION",
            "a/vendor/LICENSE",
            True,
        ),
        (10, "a/license.py", "x = 1", "MIT", "a/LICENSE", True),
        *[(None, "a/copy", "x", "MIT", "a/LICENSE", True)] * 2,
        (11, "ab/f.py", "x", None, None, False),
        (12, None, "x", None, None, False),
        (13, "", "x", None, None, False),
    ]
    result_df = scan_licenses(make_df(spark, [case[:3] for case in cases], SCHEMA))
    assert to_multiset(result_df.drop("similarity")) == to_multiset(
        case[:2] + case[3:] for case in cases
    )


def test_handles_conflicting_column_names_and_empty_input(spark):
    files_df = make_df(
        spark,
        [(1, "f", "All rights reserved.", 0, 0, 0)],
        SCHEMA + ", id int, key int, steps int",
    )
    assert scan_licenses(files_df).select("doc_id", "license").collect() == [
        (1, "LicenseRef-Proprietary")
    ]
    assert scan_licenses(files_df.limit(0)).collect() == []
