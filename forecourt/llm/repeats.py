"""Exact substring deduplication: remove every passage of a minimum length that occurs more than once in a corpus.

A single suffix array would be many times the size of the corpus. Instead, windows are partitioned by anchor (see
`anchors`), which co-locates identical windows, and each block of anchors gets its own Burrows-Wheeler index (see
`bwt`). Three optimizations limit shuffle size and skew:

- a segment with a unique anchor cannot contain a duplicate, so its bytes are never shuffled;
- identical segments are counted and indexed once, so a passage in a third of all documents costs no more than others;
- a skewed anchor (one with too many distinct segments, e.g. inside a very common line) has its segments repartitioned
  by longer anchors. The longest anchor is the whole window, which has only one distinct segment.

Segments are treated as identical when the 64-bit hashes of both their anchors and their bytes match.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    get,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from forecourt.llm.anchors import split_segments
from forecourt.llm.arrays import (
    split_batches,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
)
from forecourt.llm.bwt import find_repeated_runs
from forecourt.llm.expressions import bind
from forecourt.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    checkpoint_and_free_shuffle,
    text_or_empty,
    unpack_row,
    pack_row,
)

MIN_REPEAT_BYTES = 200

# Anchor lengths to try in order, as fractions of the window size.
ANCHOR_LENGTH_FRACTIONS = (0.32, 0.92, 1.0)

# Target size of one index block. An anchor whose distinct segments exceed it is flagged as skewed (`crowded`).
BLOCK_BYTES = 256 * 1024
BATCH_BYTES = 2 * 1024 * 1024

_SEGMENT_KEY = ["anchor", "digest"]


def mark_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Add or replace the `repeats` column of `docs` (doc_id, text), a sorted array of (start, end) spans.

    Each span is a maximal range of UTF-8 bytes covered by `min_bytes`-long substrings that also occur elsewhere, in
    the same document or another, including overlapping occurrences. Every occurrence is marked, and spans never cross
    documents. Null, empty and too-short texts have no spans, and long texts are not truncated. Duplicate rows count as
    repeats of each other, and null or duplicate ids do not affect the result. Empty input returns no rows.
    """
    return unpack_row(_compute_repeat_spans(docs, min_bytes), repeats=col("repeats"))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES) -> DataFrame:
    """Remove the spans found by `mark_repeats` from `text`, dropping documents that are entirely duplicated.

    A character is kept or removed based on its first byte, so texts remain valid UTF-8. Other columns and texts without
    repeats, including nulls, are unchanged.
    """
    remaining = remaining_bytes(
        col("row.text"), col("repeats"), whole_characters=True
    ).cast("string")
    text = when(size("repeats") > 0, remaining).otherwise(col("row.text"))
    is_fully_duplicated = (size("repeats") > 0) & (
        count_covered_bytes(col("repeats")) == octet_length("row.text")
    )
    return unpack_row(
        _compute_repeat_spans(docs, min_bytes).filter(~is_fully_duplicated), text=text
    )


def count_covered_bytes(repeats: Column) -> Column:
    return aggregate(
        repeats, lit(0).cast("long"), lambda acc, run: acc + run["end"] - run["start"]
    )


def remaining_bytes(
    text: Column, repeats: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes of `text` outside the spans in `repeats`."""

    def remove_spans(data: Column) -> Column:
        def align_offset(position: Column) -> Column:
            continuation = regexp_extract(
                F.hex(substring(data, position + 1, 3)), "^([89AB].)*", 0
            )
            return (
                position + shiftright(length(continuation), 1)
                if whole_characters
                else position
            )

        starts = transform(array_prepend(repeats["end"], 0), align_offset)
        ends = transform(array_append(repeats["start"], length(data)), align_offset)
        pieces = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return concat_ws("", pieces).cast("binary")

    return bind(text.cast("binary"), remove_spans)


def _compute_repeat_spans(docs: DataFrame, window: int) -> DataFrame:
    if not 0 < window <= 100_000:
        raise ValueError("The minimum length must be 1 to 100,000 bytes.")
    key_cols = document_key(text_or_empty())
    data = text_or_empty().cast("binary")
    texts = docs.select(
        *key_cols, lit(1).cast("long").alias("copies"), data.alias("data")
    )
    anchor_lengths = sorted(
        {max(1, round(fraction * window)) for fraction in ANCHOR_LENGTH_FRACTIONS}
    )
    runs = _find_repeated_runs(
        texts.filter(length("data") >= window), window, anchor_lengths
    )

    # Runs that start within one window overlap. Merging them first bounds the size of the collected list, even for a
    # text made of a single repeated character.
    premerged_runs = runs.groupBy(*DOCUMENT_KEY, floor(col("start") / window)).agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("run")
    )
    repeats = bind(sort_array(collect_list("run")), _merge_runs)
    repeats_by_doc = checkpoint_and_free_shuffle(
        premerged_runs.groupBy(*DOCUMENT_KEY).agg(repeats.alias("repeats"))
    )
    marked = docs.select(pack_row(), *key_cols).join(
        repeats_by_doc, DOCUMENT_KEY, "left"
    )
    return marked.select("row", coalesce("repeats", array()).alias("repeats"))


def _merge_runs(runs: Column) -> Column:
    """Merge sorted runs that overlap or are adjacent. No window belongs to two runs, so their ends are also sorted."""
    first_runs = F.filter(
        runs, lambda run, i: (i == 0) | (get(runs, i - 1)["end"] < run["start"])
    )
    last_runs = F.filter(
        runs,
        lambda run, i: (i == size(runs) - 1) | (run["end"] < get(runs, i + 1)["start"]),
    )
    return zip_with(
        first_runs,
        last_runs,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _find_repeated_runs(
    texts: DataFrame, window: int, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Return the key, start and end of each run of repeated windows in `texts` (key, copies, data)."""
    occurrences = _find_shared_segments(texts, window, anchor_lengths[0])
    representative = F.min(struct(*DOCUMENT_KEY, "at", "length")).alias("example")
    segments = checkpoint_and_free_shuffle(
        occurrences.groupBy(*_SEGMENT_KEY).agg(
            F.sum("copies").alias("copies"), representative
        )
    )

    is_skewed = (
        (count("*") > 1)
        & (F.sum("example.length") > BLOCK_BYTES)
        & lit(len(anchor_lengths) > 1)
    )
    skewed_anchors = checkpoint_and_free_shuffle(
        segments.groupBy("anchor").agg(is_skewed.alias("crowded")).filter("crowded")
    )
    segment_data = checkpoint_and_free_shuffle(
        _with_segment_bytes(
            segments.join(skewed_anchors, "anchor", "left").fillna({"crowded": False}),
            texts,
        )
    )

    by_anchor = (
        segment_data.filter(~col("crowded"))
        .drop("crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    runs = by_anchor.mapInArrow(
        partial(_search_blocks, window), "anchor long, digest long, start int, end int"
    )
    if not skewed_anchors.isEmpty():
        skewed_texts = (
            segment_data.filter("crowded")
            .select(*_SEGMENT_KEY, "copies", "data")
            .toDF(*texts.columns)
        )
        runs = runs.union(_find_repeated_runs(skewed_texts, window, anchor_lengths[1:]))

    absolute_offsets = [
        (col("at") + col(name)).alias(name) for name in ("start", "end")
    ]
    return occurrences.join(runs, _SEGMENT_KEY).select(*DOCUMENT_KEY, *absolute_offsets)


def _find_shared_segments(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Locate segments whose anchor occurs more than once. Splitting twice is cheaper than storing every segment."""
    anchors = texts.select("copies", "data").mapInArrow(
        partial(_list_anchors, window, anchor_length), "anchor long, copies long"
    )
    shared_anchors = checkpoint_and_free_shuffle(
        anchors.groupBy("anchor")
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    schema = "owner long, variant long, copies long, at int, length int, anchor long, digest long"
    segments = texts.mapInArrow(partial(_list_segments, window, anchor_length), schema)
    return checkpoint_and_free_shuffle(
        segments.join(shared_anchors, "anchor", "left_semi")
    )


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Read each segment's bytes from its `example` text, grouping lookups to avoid copying the text per segment."""
    passthrough_cols = [*_SEGMENT_KEY, "copies", "crowded"]
    lookup_struct = struct(struct(*passthrough_cols).alias("segment"), "at", "length")
    lookups = (
        segments.select(*passthrough_cols, "example.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(lookup_struct).alias("wanted"))
    )

    def extract_segment(data: Column, lookup: Column) -> Column:
        return lookup["segment"].withField(
            "data", substring(data, lookup["at"] + 1, lookup["length"])
        )

    extracted_segments = bind(
        col("data"),
        lambda data: transform("wanted", lambda lookup: extract_segment(data, lookup)),
    )
    unique_texts = texts.drop("copies").dropDuplicates(DOCUMENT_KEY)
    return unique_texts.join(lookups, DOCUMENT_KEY).select(inline(extracted_segments))


def _list_anchors(
    window: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "data", BATCH_BYTES):
        segments = split_segments(*flatten_bytes(batch["data"]), window, anchor_length)
        yield pa.record_batch(
            {"anchor": segments.anchor, "copies": batch["copies"].take(segments.text)}
        )


def _list_segments(
    window: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "data", BATCH_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        text_indices, starts, ends, anchors = split_segments(
            data, offsets, window, anchor_length
        )
        raw = data.tobytes()
        digests = [
            xxhash.xxh3_64_intdigest(raw[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(text_indices)
                    for name in (*DOCUMENT_KEY, "copies")
                },
                "at": (starts - offsets[text_indices]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "anchor": anchors,
                "digest": np.array(digests, np.uint64).view(np.int64),
            }
        )


def _search_blocks(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        segment_indices, starts, ends = find_repeated_runs(
            *flatten_bytes(block["data"]), block["copies"].to_numpy(), window
        )
        keys = {name: block[name].take(segment_indices) for name in _SEGMENT_KEY}
        yield pa.record_batch(
            {**keys, "start": starts.astype(np.int32), "end": ends.astype(np.int32)}
        )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor into blocks of about `BLOCK_BYTES`, keeping each anchor in a single block."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        buffered = pa.concat_batches([*pending, batch])
        anchor_starts = np.flatnonzero(run_start_mask(buffered["anchor"].to_numpy()))
        byte_offsets = lengths_to_offsets(
            pc.binary_length(buffered["data"]).to_numpy()
        )[anchor_starts]
        block_starts = anchor_starts[run_start_mask(byte_offsets // BLOCK_BYTES)]
        yield from (
            buffered.slice(start, stop - start)
            for start, stop in pairwise(block_starts)
        )
        pending = [buffered.slice(start) for start in block_starts[-1:]]
    yield from pending
