"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from forecourt.llm import disclosure, queries
from forecourt.llm.identifiers import DETECTORS, find_identifiers, build_name_detector
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifiers_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "1",
        "0",
        "255",
        "256",
        "😀",
        "\n",
        "b.c",
        "x@y.z",
        "1.2",
    ]
    parts += [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (555) 010-0000",
        "10.0.0.1",
        "0" * 14 + "1",
        "9" * 11,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    for text, spans in (
        documents(spark, texts).select("text", find_identifiers(col("text"))).collect()
    ):
        assert [(span.kind, span.start, span.end) for span in spans] == reference_spans(
            text
        ), text


def test_sanitises_edge_case_and_long_texts(spark, no_python_workers):
    """The term `é` occurs only in the two documents containing x@y.example, so it discloses that address."""
    redactions = {
        "😀 x@y.example \ufeffé 10.0.0.1\ufeff!": "😀 [EMAIL] \ufeff [IP]\ufeff!",
        "😀 z@y.example \ufeffü 10.0.0.2\ufeff!": "😀 [EMAIL] \ufeffü [IP]\ufeff!",
        "call +378282246310005 now": "call [PHONE] now",
        "10.0.0.1@y.example": "[EMAIL]",
        "é x@y.example " * 5000: " [EMAIL] " * 5000,
        "ö w@y.example " * 5000: "ö [EMAIL] " * 5000,
    }
    unchanged = [*EDGE_CASE_TEXTS, "7" * 300_000, "a" * 300_000 + "@", "1 " * 150_000]
    rows = [*enumerate([*redactions, *unchanged])]
    rows += [(None, "1.1.1.1"), (50, "a@b.example"), (50, "a@b.example"), (50, "none")]
    redactions |= {"1.1.1.1": "[IP]", "a@b.example": "[EMAIL]"}
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    passthrough_values = ["untouched"] * len(CONFLICTING_COLUMN_NAMES)
    expected = [
        (doc_id, redactions.get(text, text), *passthrough_values)
        for doc_id, text in rows
    ]
    assert_same_rows(disclosure.sanitise(docs).collect(), expected)


def test_quasi_identifiers_are_generalised_or_removed(spark, no_python_workers):
    """The entity occurs in 4 of 200 documents, so its information content is log 50. `clinic` discloses log 5 of that."""
    rng = random.Random(2)
    identifying = [f"Kowalczyk at clinic k@y.example Qqvist {i}th" for i in range(4)]
    illness = [f"Lupus takes belimumab {i}th" for i in range(3)]
    duplicates = ["Rareword c@y.example"] * 5
    distant = [f"f@y.example {n}th {'and ' * 40}Distant" for n in range(3)]
    clean = ["clinic at koala and takes"] * 36 + [
        f"at {random_text(rng, 5).replace('q', 'p')}" for _ in range(149)
    ]
    policy = disclosure.DisclosurePolicy(
        detectors=(*DETECTORS, build_name_detector("illness", ["lupus"]))
    )
    docs = documents(spark, identifying + illness + duplicates + distant + clean)
    expected = [f"ko* at clinic [EMAIL]  {i}th" for i in range(4)]
    expected += [f"[ILLNESS] takes  {i}th" for i in range(3)]
    expected += [
        re.sub(r"\S+@\S+", "[EMAIL]", text).replace("Distant", "")
        for text in duplicates + distant
    ] + clean
    assert [
        row.text
        for row in disclosure.sanitise(docs, policy).orderBy("doc_id").collect()
    ] == expected


def test_redacts_terms_correlated_with_frequent_email_at_any_distance(spark):
    near = [f"Name{i // 5}x shared@y.example {i}th" for i in range(500)]
    far = [f"Name0x {'and ' * 40}shared@y.example"]
    sanitised = (
        disclosure.sanitise(documents(spark, near + far + ["and so on"] * 1000))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        re.sub(r"Name\d+x", "", text).replace("shared@y.example", "[EMAIL]")
        for text in near + far
    ]
    assert [row.text for row in sanitised] == expected + ["and so on"] * 1000


def test_redacts_name_far_from_boilerplate_signature(spark):
    texts = [
        f"Kowalczyk {f'{i}th ' * 100}{'and so on ' * 20}k@y.example" for i in range(3)
    ]
    sanitised = (
        disclosure.sanitise(documents(spark, texts + ["and so on"] * 50))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        text.replace("Kowalczyk", "").replace("k@y.example", "[EMAIL]")
        for text in texts
    ]
    assert [row.text for row in sanitised] == expected + ["and so on"] * 50


def test_duplicates_with_repeated_email_yield_no_quasi_identifiers(spark):
    rng = random.Random(4)
    text = " c@y.example ".join(random_text(rng, 60) for _ in range(4))
    duplicates = [text, text, f"{text} 1st", f"{text} 2nd"]
    marked = disclosure.mark_personal_data(
        documents(spark, duplicates + ["and so on"] * 50)
    ).collect()
    assert [span.kind for row in marked for span in row.spans] == ["email"] * 12


def test_quasi_identifier_requires_two_distinct_documents(spark):
    texts = [
        "Kowalczyk wrote from k@y.example",
        "ask Kowalczyk at k@y.example",
        "Qqvist q@y.example",
    ]
    sanitised = (
        disclosure.sanitise(documents(spark, texts + ["and so on"] * 50))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in sanitised[:3]] == [
        " wrote from [EMAIL]",
        "ask  at [EMAIL]",
        "Qqvist [EMAIL]",
    ]


def test_empty_input(spark):
    assert disclosure.mark_personal_data(documents(spark, [])).collect() == []


def test_query_matches_reference_regexes(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert len(rows_by_id) == len(docs)
    for doc in docs:
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans) == formatted_spans
        )
        assert spans or not row.spans
