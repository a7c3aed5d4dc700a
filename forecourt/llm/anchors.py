"""Split texts into overlapping segments so that identical windows always share a key.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash, taking the leftmost on ties
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004). It depends only on the
window's bytes. A segment is a run of windows that share one occurrence of an anchor, so each window belongs to exactly
one segment, and two identical windows belong to different segments with the same anchor.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import chain_hashes, run_start_mask

# Small enough for the arrays to fit in the CPU cache, regardless of text length.
WINDOWS_PER_STEP = 32_768

_POSITION_MASK = np.uint64(2**24 - 1)


class Segments(NamedTuple):
    """Parallel arrays describing segments. `start` and `end` are offsets into the concatenated data."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


def split_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> Segments:
    """Split the texts delimited by `offsets` into segments. Texts shorter than `window_size` produce none."""
    if len(data) < window_size:
        return Segments(*np.empty((4, 0), np.int64))
    changes, positions, anchors = map(
        np.concatenate, zip(*_iter_anchor_changes(data, window_size, anchor_length))
    )
    is_new_anchor = run_start_mask(positions)
    changes = changes[is_new_anchor]
    anchors = anchors[is_new_anchor]

    has_window = np.diff(offsets) >= window_size
    bounds = np.sort(
        np.concatenate(
            [
                changes,
                offsets[:-1][has_window],
                offsets[1:][has_window] - window_size + 1,
            ]
        )
    )
    bounds = bounds[run_start_mask(bounds)]
    start = bounds[:-1]
    end = bounds[1:] - 1 + window_size
    text_idx = np.searchsorted(offsets, start, "right") - 1
    anchor = anchors[np.searchsorted(changes, start, "right") - 1]
    in_bounds = end <= offsets[text_idx + 1]
    return Segments(
        text_idx[in_bounds], start[in_bounds], end[in_bounds], anchor[in_bounds]
    )


def _iter_anchor_changes(
    data: np.ndarray, window_size: int, anchor_length: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each chunk, yield the window offsets where the anchor changes, with each anchor's position and hash."""
    for chunk_start in range(0, len(data) - window_size + 1, WINDOWS_PER_STEP):
        hashes = _hash_substrings(
            data[chunk_start : chunk_start + WINDOWS_PER_STEP + window_size - 1],
            anchor_length,
        )
        min_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(1, window_size - anchor_length + 1):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        changes = np.flatnonzero(run_start_mask(min_keys))
        positions = (min_keys[changes] & _POSITION_MASK).view(np.int64)
        yield chunk_start + changes, chunk_start + positions, hashes[positions].view(
            np.int64
        )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
        np.uint64
    )
    for step in _doubling_steps(width, length):
        hashes = chain_hashes(hashes[:-step], hashes[step:])
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step
