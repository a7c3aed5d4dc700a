import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import packing, queries
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


def sequence_lengths(placements, max_tokens: int) -> list[int]:
    """Return each sequence's token count, asserting the (sequence, offset, length) placements have no gaps, overlaps or skipped IDs."""
    token_counts = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert sorted(token_counts) == list(range(len(token_counts))) and all(
        n <= max_tokens for n in token_counts.values()
    )
    return list(token_counts.values())


def expected_pieces(tokenizer, docs, max_tokens: int) -> list[tuple]:
    pieces = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), max_tokens):
            piece = ids[start : start + max_tokens]
            pieces.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
    return pieces


def test_plan_matches_hand_computed_example():
    """Length-3 pieces go into the shortest packs (length 6). The first length-2 piece then fits only in the length-7 pack."""
    plan = packing.plan_packs({7: 1, 6: 2, 3: 2, 2: 2}, 10)
    assert plan == [
        (7, 6, 1, 0, 0),
        (6, 4, 2, 1, 0),
        (3, 2, 2, 1, 6),
        (2, 0, 1, 0, 7),
        (2, 1, 1, 3, 0),
    ]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_plan_assigns_each_rank_exactly_once(histogram):
    plan = packing.plan_packs(histogram, 32)
    pieces = sorted(
        (rank + i, sequence_id + i, offset, length)
        for length, rank, n, sequence_id, offset in plan
        for i in range(n)
    )
    assert [(rank, length) for rank, *_, length in pieces] == list(
        enumerate(sorted(Counter(histogram).elements()))
    )
    sequence_lengths([piece[1:] for piece in pieces], 32)


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(1)
    assert (
        len(
            packing.plan_packs(
                {length: rng.randrange(10**9) + 1 for length in range(1, 2049)}, 2048
            )
        )
        < 50_000
    )


def test_packs_edge_case_rows_without_data_loss(
    spark, vocabulary, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "PIECES_PER_LOT", 5)
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 5000),
        " a" * 63,
        " a" * 64,
        *(random_text(rng, rng.randint(1, 30)) for _ in range(100)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (500, "twice"), (500, "twice")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    pieces = with_conflicting_columns(
        packing.split_into_pieces(docs, vocabulary, 1, 64)
    )
    packed = packing.pack_pieces(pieces, 64)
    packed_rows = packed.collect()
    assert_same_rows(
        [row[:5] for row in packed_rows], expected_pieces(tokenizer, rows, 64)
    )
    assert {row[name] for row in packed_rows for name in CONFLICTING_COLUMN_NAMES} == {
        "untouched"
    }
    sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 64
    )
    assert_same_rows(
        packing.pack_pieces(pieces.repartition(3), 64).collect(), packed_rows
    )

    ids_by_sequence = defaultdict(bytes)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        ids_by_sequence[row.sequence_id] += row.ids
    assembled = packing.assemble_sequences(packed, max_tokens=64).select(
        "sequence_id", "ids"
    )
    assert_same_rows(
        assembled,
        [
            (sequence_id, ids.ljust(256, b"\0"))
            for sequence_id, ids in ids_by_sequence.items()
        ],
    )


def test_rejects_invalid_piece_lengths(spark):
    pieces = spark.createDataFrame(
        [(1, 0, n) for n in (0, 1, 9, None)], "doc_id int, start int, length int"
    )
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(pieces, 8)


def test_empty_input(spark, vocabulary):
    assert (
        packing.pack_pieces(
            packing.split_into_pieces(documents(spark, []), vocabulary, 1)
        ).collect()
        == []
    )


def test_query_packs_every_token_with_little_padding(spark, sample_dir, tokenizer):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    pieces = expected_pieces(tokenizer, zip(docs["doc_id"], docs["text"]), 2048)
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    assert_same_rows(
        [row[:5] for row in packed_rows],
        [(*span, zlib.crc32(ids), n) for *span, n, ids in pieces],
    )
    assert (
        np.mean(
            sequence_lengths(
                [(row.sequence_id, row.offset, row.length) for row in packed_rows], 2048
            )
        )
        > 0.99 * 2048
    )
