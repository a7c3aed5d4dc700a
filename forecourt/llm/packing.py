"""Pack documents into training sequences using shortest-pack-first histogram packing.

The packing plan is built from a length histogram, so its size is independent of the corpus size (Krell et al.,
"Efficient sequence packing without cross-contamination", 2021). Pieces are then joined to the plan by rank.
"""

import heapq
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from forecourt.llm.bpe import prepare_for_encoding, encode_batches
from forecourt.llm.frames import (
    checkpoint_and_free_shuffle,
    unpack_row,
    pack_row,
    with_prefix_sums,
)
from forecourt.llm.vocabulary import Vocabulary

SEQUENCE_TOKENS = 2048
ID_BYTES = 4

# Equal-length pieces are ranked within hash buckets (`lot`) of about this size, so common lengths do not cause skew.
PIECES_PER_LOT = 64


class Placement(NamedTuple):
    """Maps `n_pieces` equal-length pieces with consecutive ranks to as many consecutive sequences, at one offset."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    offset: int


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    max_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize `docs` (doc_id, text), append `end_id` to each, and split only those longer than `max_tokens`.

    Returns doc_id, start, length, doc_tokens and `ids` (little-endian uint32). A null or empty text produces one piece
    containing `end_id`. Each row is processed independently, regardless of its id. Other columns are ignored.
    """
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return prepare_for_encoding(docs).mapInArrow(
        partial(_encode_and_split, vocabulary, end_id, max_tokens), schema
    )


def pack_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to `pieces` (doc_id, start, length), replacing any existing columns with those names.

    `pieces` is scanned twice, and its other columns are shuffled once. Every row gets a unique position, including
    duplicates and rows with a null id, and positions do not depend on partitioning. Empty input returns no rows.
    Raises ValueError if any length is outside 1 to `max_tokens`.
    """
    keyed = pieces.select(
        pack_row(),
        col("length").cast("long"),
        xxhash64("doc_id", "start").alias("draw"),
    )
    piece_keys = checkpoint_and_free_shuffle(keyed.drop("row"))
    histogram = dict(
        piece_keys.groupBy(when(col("length").between(1, max_tokens), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have 1 to {max_tokens} tokens."
        )

    def create_broadcast_df(rows: list[tuple], names: tuple[str, ...]) -> DataFrame:
        columns = np.array(rows, np.int64).reshape(-1, len(names)).T
        return broadcast(
            pieces.sparkSession.createDataFrame(pa.table(dict(zip(names, columns))))
        )

    bucket_counts = create_broadcast_df(
        [(length, -(-n // PIECES_PER_LOT)) for length, n in histogram.items()],
        ("length", "n_lots"),
    )
    placements = create_broadcast_df(
        plan_packs(histogram, max_tokens), Placement._fields
    )

    def assign_buckets(df: DataFrame) -> DataFrame:
        return df.join(bucket_counts, "length").withColumn(
            "lot", pmod("draw", "n_lots")
        )

    bucket_keys = ["length", "lot"]
    buckets = with_prefix_sums(
        assign_buckets(piece_keys).groupBy(*bucket_keys).count(),
        bucket_keys,
        lot_rank=col("count"),
    )
    # Match each bucket to the few placements overlapping its ranks first, to avoid joining pieces to the whole plan.
    rank_offset = col("lot_rank") - col("first_rank")
    candidates = buckets.join(placements, "length").filter(
        (rank_offset > -col("count")) & (rank_offset < col("n_pieces"))
    )

    rank_in_bucket = (
        row_number().over(
            Window.partitionBy(*bucket_keys).orderBy("draw", "row.doc_id", "row.start")
        )
        - 1
    )
    piece_index = rank_offset + col("in_lot")
    placed = (
        assign_buckets(keyed)
        .withColumn("in_lot", rank_in_bucket)
        .join(candidates, bucket_keys)
        .filter((piece_index >= 0) & (piece_index < col("n_pieces")))
    )
    return unpack_row(
        placed, sequence_id=col("first_sequence") + piece_index, offset=col("offset")
    )


def plan_packs(histogram: Mapping[int, int], max_tokens: int) -> list[Placement]:
    """Assign pieces, longest first, to the shortest open packs they fit in, opening new packs as needed.

    Packs with the same pattern of lengths share one entry with a count, which is split when only some of them receive
    a piece. Each length adds at most two patterns, so the plan size is bounded by `max_tokens` alone. Ranks are global
    across all pieces, in ascending order of length.
    """
    placements: list[Placement] = []
    # Min-heap of (tokens used, first sequence, sequence count), one entry per pattern.
    patterns: list[tuple[int, int, int]] = []
    n_sequences, end_rank = 0, sum(histogram.values())
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        n_remaining = n_pieces
        while n_remaining:
            if not patterns or patterns[0][0] + length > max_tokens:
                n_new_sequences = -(-n_remaining // (max_tokens // length))
                heapq.heappush(patterns, (0, n_sequences, n_new_sequences))
                n_sequences += n_new_sequences
            used_tokens, first_sequence, count = heapq.heappop(patterns)
            n_assigned = min(count, n_remaining)
            placements.append(
                Placement(
                    length,
                    end_rank - n_remaining,
                    n_assigned,
                    first_sequence,
                    used_tokens,
                )
            )
            heapq.heappush(patterns, (used_tokens + length, first_sequence, n_assigned))
            if n_assigned < count:
                heapq.heappush(
                    patterns,
                    (used_tokens, first_sequence + n_assigned, count - n_assigned),
                )
            n_remaining -= n_assigned
        end_rank -= n_pieces
    return placements


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with padded `ids`, plus its pieces' doc_ids and lengths for the attention mask."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(ids, max_tokens * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded, "pieces.doc_id", "pieces.length"
    ).toDF("sequence_id", "ids", "doc_ids", "lengths")


def _encode_and_split(
    vocabulary: Vocabulary,
    end_id: int,
    max_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in encode_batches(vocabulary, batches):
        offsets = batch["ids"].offsets.to_numpy()
        ids = np.insert(
            batch["ids"].values.to_numpy().astype("<u4"), offsets[1:], end_id
        )
        doc_tokens = np.diff(offsets).astype(np.int64) + 1
        n_pieces = -(-doc_tokens // max_tokens)
        doc_indices = np.repeat(np.arange(batch.num_rows), n_pieces)
        start = concat_ranges(0, n_pieces) * max_tokens
        length = np.minimum(doc_tokens[doc_indices] - start, max_tokens)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(ids, lengths_to_offsets(length) * ID_BYTES),
            }
        )
