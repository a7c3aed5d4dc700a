"""Byte-pair encoding (BPE) and decoding with contiguous rank arrays.

Each word is stored as a row of tokens and a row of merge ranks for adjacent token pairs. Each step finds the lowest
rank, merges that pair and recomputes the two neighbouring ranks. Words are first deduplicated within a batch, and each
step is vectorised over all words with the same token count. No shuffle is required.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, make_valid_utf8

from forecourt.llm.arrays import (
    to_binary_array,
    split_batches,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from forecourt.llm.frames import text_or_empty
from forecourt.llm.pretokens import PreTokenizer
from forecourt.llm.vocabulary import NO_MERGE, Vocabulary

# Bytes of text a task encodes at a time. Encoding needs about 30 times this much memory.
BATCH_BYTES = 3 * 1024 * 1024

# Scanning is quadratic in word length, so longer words use a heap of ranks. Both paths produce the same token ids.
SHORT_WORD_BYTES = 128


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise each row of `docs` (doc_id, text) into (doc_id, ids), matching the `tokenizers` library.

    No special tokens are added, but any that appear in the text are encoded as such. Null or empty text yields no ids,
    long text is not truncated, and invalid UTF-8 is treated as U+FFFD. On rank ties, the leftmost pair merges first.
    Rows are independent, so null and duplicate doc_ids pass through. Other columns are ignored.
    """
    return prepare_for_encoding(docs).mapInArrow(
        partial(encode_batches, vocabulary), "doc_id long, ids array<int>"
    )


def decode_ids(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row of `encoded_docs` (doc_id, ids) into (doc_id, text), keeping special tokens.

    Null arrays, null ids and unknown ids decode to empty text. A truncated character becomes U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _decode_id_lists(vocabulary, batch["ids"]),
                }
            )

    ids = coalesce(col("ids").cast("array<int>"), F.array()).alias("ids")
    return encoded_docs.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode like `encode_texts` and add the round-tripped text as `decoded`, to audit a vocabulary in one pass."""

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in encode_batches(vocabulary, batches):
            yield batch.append_column(
                "decoded", _decode_id_lists(vocabulary, batch["ids"])
            )

    return prepare_for_encoding(docs).mapInArrow(
        round_trip_batches, "doc_id long, ids array<int>, decoded string"
    )


def prepare_for_encoding(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and non-null, valid UTF-8 `text`, as expected by `encode_batches`."""
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )


def encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pre_tokenizer = PreTokenizer(vocabulary.special_ids)
    for batch in split_batches(batches, "text", BATCH_BYTES):
        data, text_offsets = flatten_bytes(batch["text"])
        word_offsets = pre_tokenizer.word_offsets(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = _encode_words(vocabulary, words.dictionary).take(words.indices)
        id_offsets = encoded.offsets.take(np.searchsorted(word_offsets, text_offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": pa.ListArray.from_arrays(id_offsets, encoded.values),
            }
        )


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    """Encode distinct words as token ids. Each word's ids are written in place at the start of its byte range."""
    data, offsets = flatten_bytes(words)
    ids = vocabulary.byte_ids[data]
    starts = offsets[:-1]
    counts = np.diff(offsets)

    is_special = pc.index_in(
        words, pa.array(vocabulary.special_ids.keys(), pa.binary())
    ).is_valid()
    for word_idx in np.flatnonzero(is_special):
        ids[starts[word_idx]], counts[word_idx] = (
            vocabulary.special_ids[words[word_idx].as_py()],
            1,
        )

    long_words = np.flatnonzero(counts > SHORT_WORD_BYTES)
    for finished, tokens in _merge_short_words(vocabulary, ids, starts, counts.copy()):
        ids[starts[finished, None] + np.arange(tokens.shape[1])] = tokens
        counts[finished] = tokens.shape[1]
    for word_idx in long_words:
        tokens = _merge_long_word(
            vocabulary, ids[starts[word_idx] : offsets[word_idx + 1]]
        )
        ids[starts[word_idx] : starts[word_idx] + len(tokens)], counts[word_idx] = (
            tokens,
            len(tokens),
        )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts), ids[concat_ranges(starts, counts)]
    )


def _merge_short_words(
    vocabulary: Vocabulary, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and their final tokens. After each merge, a word is batched with words one token shorter."""
    max_len = int(lengths.max(initial=1, where=lengths <= SHORT_WORD_BYTES))
    words, tokens, ranks = (
        np.empty(0, np.int64),
        np.empty((0, max_len), np.int32),
        np.empty((0, max_len - 1), np.uint32),
    )
    for width in range(max_len, 1, -1):
        new_words = np.flatnonzero(lengths == width)
        unmerged = ids[starts[new_words, None] + np.arange(width)]
        words, tokens = np.append(words, new_words), np.vstack([tokens, unmerged])
        ranks = np.vstack([ranks, vocabulary.ranks(unmerged[:, :-1], unmerged[:, 1:])])

        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(words)), merge_pos]
        finished, active = np.flatnonzero(min_ranks == NO_MERGE), np.flatnonzero(
            min_ranks != NO_MERGE
        )
        yield words[finished], tokens[finished]
        words, tokens, ranks, merge_pos = (
            array.take(active, axis=0) for array in (words, tokens, ranks, merge_pos)
        )

        is_before_merge = np.arange(width - 1) < merge_pos[:, None]
        tokens = np.where(is_before_merge, tokens[:, :-1], tokens[:, 1:])
        ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
        tokens[np.arange(len(words)), merge_pos] = vocabulary.merged_ids[
            min_ranks[active]
        ]
        for boundary in (merge_pos - 1, merge_pos):
            rows = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
            left = boundary[rows]
            ranks[rows, left] = vocabulary.ranks(
                tokens[rows, left], tokens[rows, left + 1]
            )
    yield words, tokens


def _merge_long_word(vocabulary: Vocabulary, ids: np.ndarray) -> list[int]:
    tokens = ids.tolist()
    ranks = [*vocabulary.ranks(ids[:-1], ids[1:]).tolist(), NO_MERGE]
    prev_pos = list(range(-1, len(tokens)))
    next_pos = list(range(1, len(tokens) + 1))
    heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] != rank:
            continue
        right = next_pos[pos]
        tokens[pos], tokens[right] = int(vocabulary.merged_ids[rank]), None
        ranks[pos] = ranks[right] = NO_MERGE
        next_pos[pos] = next_pos[right]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos):
            if left >= 0 and next_pos[left] < len(tokens):
                pair = tokens[left] << 32 | tokens[next_pos[left]]
                ranks[left] = (
                    vocabulary.pairs.get_loc(pair)
                    if pair in vocabulary.pairs
                    else NO_MERGE
                )
                if ranks[left] != NO_MERGE:
                    heapq.heappush(heap, (ranks[left], left))
    return [token for token in tokens if token is not None]


def _decode_id_lists(vocabulary: Vocabulary, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    data, offsets = flatten_bytes(vocabulary.spellings.take(valid_ids).fill_null(b""))
    bounds = offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
    return pa.array(
        [str(data[start:stop], "utf-8", "replace") for start, stop in pairwise(bounds)],
        pa.string(),
    )
