"""Compare two tiles of vectors by cosine similarity along their principal axes, pruning pairs as early as possible.

After the leading dimensions, the rest of a dot product is bounded by the product of the two residual norms. Principal
axes concentrate the norm in the leading dimensions, so the upper bound quickly drops below the threshold for all but
the true neighbours.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from forecourt.llm.graph import union_components

VECTORS_PER_STEP = 384

# Fractions of the dimensions after which the upper bound is checked.
STAGE_FRACTIONS = (0.25, 0.5, 0.75)

# Bounds are accumulated in float32. This margin exceeds the rounding error, so no matching pair is pruned.
BOUND_MARGIN = 1e-3


def normalise_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalise finite, non-zero vectors of equal dimension into rows. Pre-scaling avoids overflow when squaring."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows


def rotate(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto the principal axes, or return them unchanged if the dimensions do not match."""
    return unit_vectors @ axes if unit_vectors.shape[1] == len(axes) else unit_vectors


def link_tiles(axes: np.ndarray, threshold: float, table: pa.Table) -> pa.Table:
    """Link similar vectors within one tile or across two. `table` has columns tile, number, vec_id, copies and vector.

    Returns one row per linked vector, with its link count and its component's `root`, both local to this comparison.
    """
    table = table.sort_by("number")
    unit_vectors = normalise_rows(table["vector"].combine_chunks())
    tiles = table["tile"].to_numpy()
    copy_counts = table["copies"].to_numpy().astype(np.float64)
    n_links = np.zeros(len(unit_vectors))
    components = np.arange(len(unit_vectors))
    for left, right, is_similar in _iter_similar_blocks(
        unit_vectors, axes, int((tiles == tiles[0]).sum()), threshold
    ):
        n_links[left] += is_similar @ copy_counts[right]
        n_links[right] += copy_counts[left] @ is_similar
        row_idx, col_idx = np.nonzero(
            is_similar & (components[left, None] != components[right])
        )
        union_components(components, left[row_idx], right[col_idx])

    link_columns = {
        "n_links": n_links.astype(np.int64),
        "root": table["vec_id"].take(components),
    }
    return pa.table(
        {"number": table["number"], "vec_id": table["vec_id"], **link_columns}
    ).filter(n_links > 0)


def _iter_similar_blocks(
    unit_vectors: np.ndarray, axes: np.ndarray, n_left: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, column indices and a mask of the pairs that meet the threshold. Each pair appears once."""
    rotated = rotate(unit_vectors, axes).astype(np.float32)
    stops = sorted(
        {
            0,
            *(
                int(np.ceil(fraction * unit_vectors.shape[1]))
                for fraction in STAGE_FRACTIONS
            ),
        }
    )
    stages = [
        (rotated[:, start:stop].copy(), np.linalg.norm(rotated[:, stop:], axis=1))
        for start, stop in pairwise(stops)
    ]
    for row_start in range(0, n_left, VECTORS_PER_STEP):
        for col_start in range(
            row_start if n_left == len(unit_vectors) else n_left,
            len(unit_vectors),
            VECTORS_PER_STEP,
        ):
            left = np.arange(row_start, min(row_start + VECTORS_PER_STEP, n_left))
            right = np.arange(
                col_start, min(col_start + VECTORS_PER_STEP, len(unit_vectors))
            )
            left, right = _prune_candidates(
                stages, left, right, threshold - BOUND_MARGIN
            )
            if len(left):
                yield left, right, (
                    unit_vectors[left] @ unit_vectors[right].T >= threshold
                ) & (left[:, None] < right)


def _prune_candidates(
    stages: list[tuple[np.ndarray, np.ndarray]],
    left: np.ndarray,
    right: np.ndarray,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """At each stage, drop the block's rows and columns in which no pair's upper bound reaches `min_similarity`."""
    partial_dot = np.float32(0)
    for coordinates, residual_norms in stages:
        partial_dot = partial_dot + coordinates[left] @ coordinates[right].T
        is_candidate = (
            partial_dot + np.outer(residual_norms[left], residual_norms[right])
            >= min_similarity
        )
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        left = left[row_mask]
        right = right[col_mask]
        partial_dot = partial_dot[row_mask][:, col_mask]
        if not len(left):
            break
    return left, right
