"""All files, authors and notices in these tests are synthetic."""

import math
import random
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from forecourt.llm.licence_matching import TemplateIndex
from forecourt.llm.licence_templates import (
    ALL_RIGHTS_RESERVED,
    GRANTS,
    build_common_templates,
)
from forecourt.llm.licences import UNRECOGNISED, scan_licences
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, path string, text string"


def best_matches(texts: list[str], min_cosine: float = 0.75) -> list[tuple]:
    match_columns = TemplateIndex(build_common_templates()).best_matches(
        pa.array(texts), min_cosine
    )
    return list(zip(*(column.to_pylist() for column in match_columns)))


def test_each_template_matches_its_own_licence():
    templates = [
        (licence, text) for licence, text in build_common_templates() if " " in text
    ]
    assert best_matches([text for _, text in templates]) == [
        (licence, 1.0) for licence, _ in templates
    ]


def test_cosine_similarity_matches_reference_tfidf():
    def count_terms(text: str) -> Counter:
        return Counter(re.findall("[a-z0-9é]+", text.lower()))

    templates = build_common_templates()
    doc_freq = Counter(
        term
        for _, term in {
            (licence, term) for licence, text in templates for term in count_terms(text)
        }
    )

    def idf(term: str) -> float:
        return (1 + math.log((1 + len(dict(templates))) / (1 + doc_freq[term]))) / (
            1 if doc_freq[term] else 2
        )

    def compute_tfidf(text: str) -> dict[str, float]:
        weights = {
            term: (1 + math.log(count)) * idf(term)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    rng = random.Random(1)
    vectors = [compute_tfidf(text) for _, text in templates]
    texts = [
        apply_random_edits(rng, grant.replace(". ", " "), 3)
        for grant in GRANTS.values()
    ]
    for text, (_, cosine) in zip(texts, best_matches(texts, 0.5)):
        query_vector = compute_tfidf(text)
        assert cosine == pytest.approx(
            max(
                sum(query_vector.get(term, 0) * w for term, w in v.items())
                for v in vectors
            )
        )


def test_detects_notices_at_any_position_and_ignores_prose():
    rng = random.Random(2)
    header = textwrap.indent(textwrap.fill(GRANTS["BSD-3-Clause"], 70), " * ")
    cases = {
        f"/* Copyright 2020 Nobody. All rights reserved.\n *\n{header}\n */\nint main() {{}}": "BSD-3-Clause",
        f"{random_text(rng, 200_000)}\nThis project is released under the MIT license": "MIT",
        f"{random_text(rng, 80)}. Distributed under the GNU General Public License version 2. {random_text(rng, 80)}": "GPL-2.0",
        "# SPDX-License-Identifier: CC-BY-SA-4.0\nx = 1": "CC-BY-SA-4.0",
        "Copyright 2020 Nobody. All rights reserved.": ALL_RIGHTS_RESERVED,
        **dict.fromkeys(
            [
                "Mit.\nKomm mit uns.",
                "The MIT lab is under the bridge.",
                "This work is under the table.",
            ]
        ),
        **dict.fromkeys(["version 2.0", "The general public."]),
        **dict.fromkeys(text or "" for text in EDGE_CASE_TEXTS),
    }
    assert [licence for licence, _ in best_matches(list(cases))] == list(cases.values())
    assert best_matches([""]) == [(None, None)]


def test_files_inherit_from_nearest_licence_file(spark):
    cases = [
        ((1, "a/LICENSE", GRANTS["MIT"]), ("MIT", "own", "a/LICENSE")),
        ((2, "a/src/deep/x.py", "x = 1"), ("MIT", "inherited", "a/LICENSE")),
        ((2, "a/src/deep/x.py", "x = 1"), ("MIT", "inherited", "a/LICENSE")),
        (
            (3, "a/vendor/COPYING.txt", GRANTS["GPL-3.0"]),
            ("GPL-3.0", "own", "a/vendor/COPYING.txt"),
        ),
        (
            (4, "a/vendor/LICENSE-ISC", GRANTS["ISC"]),
            ("ISC", "own", "a/vendor/LICENSE-ISC"),
        ),
        (
            (5, "./a//vendor/lib/y.c", None),
            ("GPL-3.0", "inherited", "a/vendor/COPYING.txt"),
        ),
        ((6, "a/vendor/z.c", GRANTS["MPL-2.0"]), ("MPL-2.0", "own", "a/vendor/z.c")),
        ((7, "a/vendored/license.py", ""), ("MIT", "inherited", "a/LICENSE")),
        (
            (8, "a/secret/LICENSE", "Ask us first."),
            (UNRECOGNISED, "own", "a/secret/LICENSE"),
        ),
        ((None, "a/secret/s.c", "s"), (UNRECOGNISED, "inherited", "a/secret/LICENSE")),
        ((9, "b/x.py", "x = 1"), (None, "none", None)),
        ((10, None, "x = 1"), (None, "none", None)),
        ((11, None, "MIT License"), ("MIT", "own", None)),
    ]
    files = with_conflicting_columns(
        spark.createDataFrame([file for file, _ in cases], SCHEMA)
    )
    assert_same_rows(
        scan_licences(files).drop("cosine"),
        [(*file[:2], *expected) for file, expected in cases],
    )


def test_custom_templates_with_root_licence_file(spark):
    files = spark.createDataFrame(
        [(1, "LICENSE", "share with friends only"), (2, "x/y", "")], SCHEMA
    )
    scanned = scan_licences(files, [("Friendly", "Share with friends only.")])
    assert_same_rows(
        scanned.select("licence", "origin"),
        [("Friendly", "own"), ("Friendly", "inherited")],
    )


def test_empty_input(spark):
    assert scan_licences(spark.createDataFrame([], SCHEMA)).collect() == []
