"""Word shingling and exact Jaccard similarity between shingle sets. Each shingle is stored as its 64-bit hash."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from forecourt.llm.arrays import chain_hashes, lengths_to_offsets, run_start_mask

# Number of shared shingles per matrix product when accumulating intersection sizes.
SHINGLES_PER_PRODUCT = 8192


def build_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `n_words`-word shingles.

    A text with fewer words produces one shingle, and a text with no words produces none. Words are split on ASCII
    whitespace, and only A to Z are lowercased.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.cast(pa.binary()).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
        words.indices.to_numpy()[is_word]
    ]

    hashes_by_width = [word_hashes[:0], word_hashes]
    for offset in range(1, n_words):
        hashes_by_width.append(
            chain_hashes(hashes_by_width[-1][:-1], word_hashes[offset:])
        )

    shingle_sets = []
    for start, stop in pairwise(
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()].tolist()
    ):
        width = min(n_words, stop - start)
        sorted_hashes = np.sort(hashes_by_width[width][start : stop - width + 1])
        shingle_sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    return shingle_sets


def find_similar_pairs(
    shingle_sets: Sequence[np.ndarray], numerator: int, denominator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of non-empty sets with Jaccard similarity >= numerator / denominator, compared as integers."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _compute_intersection_sizes(
        np.concatenate(shingle_sets),
        np.repeat(np.arange(len(shingle_sets)), sizes),
        len(shingle_sets),
    )
    return np.nonzero(
        np.triu(
            denominator * intersections
            >= numerator * (sizes[:, None] + sizes - intersections),
            1,
        )
        & (intersections > 0)
    )


def _compute_intersection_sizes(
    shingles: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only shared shingles get a column, so only the off-diagonal entries are valid.
    """
    order = np.argsort(shingles)
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = set_indices[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((n_sets, n_sets), np.int64)
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(columns // SHINGLES_PER_PRODUCT)), len(columns)]
    ):
        chunk_columns = columns[start:stop] - columns[start]
        incidence = np.zeros((n_sets, chunk_columns[-1] + 1), np.float32)
        incidence[rows[start:stop], chunk_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
