import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import anchors, bwt, queries, repeats
from forecourt.llm.arrays import flatten_bytes
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)

BYTE_STRING_LISTS = st.lists(
    st.text("ab\x00", max_size=40).map(str.encode), min_size=1, max_size=6
)


def reference_repeat_spans(
    texts: list[bytes], window: int
) -> list[list[tuple[int, int]]]:
    window_counts = Counter(
        hash(text[pos : pos + window])
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    spans = []
    for text in texts:
        covered = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if window_counts[hash(text[pos : pos + window])] > 1:
                covered[pos : pos + window] = b"x" * window
        spans.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans


def assert_marks_all_repeats(docs, window):
    marked = repeats.mark_repeats(docs, window).collect()
    assert len(marked) == docs.count()
    expected = reference_repeat_spans(
        [(row.text or "").encode() for row in marked], window
    )
    assert [[tuple(span) for span in row.repeats] for row in marked] == expected


@settings(deadline=None)
@given(st.text("abc", max_size=60).map(str.encode), st.integers(1, 12))
def test_lcp_array_is_exact_up_to_limit(text, limit):
    symbols = np.frombuffer(text + b"\0", np.uint8).astype(np.int64)
    suffix_array = bwt.build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda pos: text[pos:]
    )
    expected = [
        min(limit, len(commonprefix([text[a:], text[b:]])))
        for a, b in pairwise(suffix_array)
    ]
    assert bwt.build_lcp_array(
        symbols[suffix_array - 1].astype(np.uint16), limit
    ).tolist() == [0, *expected, 0]


@settings(deadline=None)
@given(BYTE_STRING_LISTS, st.integers(1, 9))
def test_finds_repeated_windows_within_block(texts, window):
    text_counts = Counter(texts)
    runs = bwt.find_repeated_runs(
        *flatten_bytes(pa.array(list(text_counts))),
        np.array(list(text_counts.values())),
        window,
    )
    starts = {
        (text_idx, pos)
        for text_idx, start, end in zip(*runs)
        for pos in range(start, end - window + 1)
    }
    window_counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    all_positions = [
        (text_idx, pos, text)
        for text_idx, text in enumerate(text_counts)
        for pos in range(len(text))
    ]
    assert starts == {
        (text_idx, pos)
        for text_idx, pos, text in all_positions
        if window_counts[text[pos : pos + window]] > 1
    }


def test_every_window_is_in_one_segment_and_equal_windows_share_an_anchor(monkeypatch):
    monkeypatch.setattr(anchors, "WINDOWS_PER_STEP", 37)
    rng = random.Random(1)
    passage = random_text(rng, 60)
    texts = list(
        map(
            str.encode,
            [
                passage,
                "",
                "short",
                "x" + passage,
                "a" * 90,
                apply_random_edits(rng, passage, 3),
                "b" * 30,
            ],
        )
    )
    data, offsets = flatten_bytes(pa.array(texts))
    anchor_by_window, starts = {}, []
    for text_idx, start, end, anchor in zip(
        *anchors.split_segments(data, offsets, 30, 10)
    ):
        for pos in range(start, end - 29):
            assert (
                anchor_by_window.setdefault(data[pos : pos + 30].tobytes(), anchor)
                == anchor
            )
            starts.append((text_idx, pos - offsets[text_idx]))
    assert starts == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - 29)
    ]


def test_edge_case_rows_match_brute_force(spark):
    rng = random.Random(2)
    full_window = "1" + "é" * 99 + "2"
    too_short = "3" * 100 + "4" * 99
    split_text = random_text(rng, 60)
    repeated = random_text(rng, 50)
    long_text = random_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"a{full_window}b",
        f"c{full_window}d",
        f"e{too_short}f",
        f"g{too_short}h",
        split_text,
        split_text[:150],
        split_text[150:300],
    ]
    texts += [
        f"{repeated} and {repeated}",
        "z" * 201,
        "y" * 200,
        "ab" * 3000,
        long_text,
        long_text[200_000:200_500],
    ]
    duplicate = random_text(rng, 50)
    rows = [
        *enumerate(texts),
        (90, duplicate),
        (90, duplicate),
        (90, random_text(rng, 50)),
        (None, random_text(rng, 50)),
        (None, repeated),
    ]
    assert_marks_all_repeats(
        spark.createDataFrame(rows, "doc_id long, text string"), 200
    )


def test_skewed_anchors_are_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 600)
    rng = random.Random(3)
    line = random_text(rng, 7)
    passage = random_text(rng, 25)
    texts = [
        f"{random_text(rng, 12)}{rng.choice([line, passage, passage[:50]])}{random_text(rng, 12)}"
        for _ in range(300)
    ]
    assert_marks_all_repeats(documents(spark, texts + texts[:20]), 50)


def test_removal_preserves_utf8_boundaries_and_other_columns(spark):
    passage = random_text(random.Random(4), 50)
    # In UTF-8, é and è share their first byte; é and © share their last byte.
    docs = with_conflicting_columns(
        documents(
            spark, [f"aé{passage}éb", f"c©{passage}èd", passage, None, "", "kept"]
        )
    )
    cleaned = repeats.remove_repeats(docs)
    assert cleaned.columns == docs.columns
    rows = cleaned.collect()
    assert {row.doc_id: row.text for row in rows} == {
        0: "aéb",
        1: "c©d",
        3: None,
        4: "",
        5: "kept",
    }
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {
        "untouched"
    }


def test_empty_input(spark):
    assert repeats.mark_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    texts = [(doc["text"] or "").encode() for doc in docs]
    expected = []
    for doc, text, spans in zip(docs, texts, reference_repeat_spans(texts, 200)):
        cleaned = b"".join(
            text[a:b] for (_, a), (b, _) in pairwise([(0, 0), *spans, (len(text), 0)])
        )
        expected.append(
            (
                doc["doc_id"],
                len(text),
                len(text) - len(cleaned),
                len(spans),
                hashlib.sha256(cleaned).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
