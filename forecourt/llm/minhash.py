"""Circulant MinHash (Li and Li, "C-MinHash: improving minwise hashing with circulant permutation", 2022).

Uses two permutations of the universe instead of one per signature coordinate. The initial permutation shuffles a set's
elements. Coordinate k is their minimum under the second permutation, circularly shifted by k. All shifts of an element
form a contiguous slice of that permutation, so a signature is a column-wise minimum over slices, with no extra hashing.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from forecourt.llm.arrays import split_batches, chain_hashes
from forecourt.llm.shingles import build_shingle_sets

BATCH_BYTES = 2 * 1024 * 1024
SHINGLES_PER_STEP = 512

SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, set_digest binary, buckets array<long>"
)


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash with LSH banding. `universe` should far exceed most sets; a small one only adds false candidates."""

    shingle_words: int = 5
    n_bands: int = 48
    band_rows: int = 4
    universe: int = 2**20
    seed: int = 0

    def least_shared_bands(self, similarity: float, miss_rate: float) -> int:
        """Return the minimum number of bands two sets of this similarity share, with probability >= 1 - `miss_rate`."""
        n, p = self.n_bands, similarity**self.band_rows
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        min_shared_bands = sum(probability <= miss_rate for probability in binomial_cdf)
        if not min_shared_bands:
            raise ValueError(
                "These bands miss too many pairs at this similarity. Use more bands, or fewer rows."
            )
        return min_shared_bands

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert batches of (doc_id, text) to `SIGNATURE_SCHEMA`. Each bucket is a hash of one band and its number."""
        permutations = self.permutations()
        for batch in split_batches(batches, "text", BATCH_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
            signatures = np.array(
                [self.signature(shingles, *permutations) for shingles in shingle_sets],
                np.uint64,
            )
            band_values = signatures.reshape(
                len(shingle_sets), self.n_bands, self.band_rows
            ).transpose(2, 0, 1)
            band_numbers = np.tile(
                np.arange(1, self.n_bands + 1, dtype=np.uint64), (len(shingle_sets), 1)
            )
            buckets = reduce(chain_hashes, band_values, band_numbers)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": list(buckets.view(np.int64)),
                }
            )

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial permutation and a view of the second with one row per element and one column per shift."""
        rng = np.random.default_rng(self.seed)
        n_shifts = self.n_bands * self.band_rows
        initial_perm, circulant_perm = (
            rng.permutation(self.universe).astype(np.uint32) for _ in range(2)
        )
        return initial_perm, sliding_window_view(
            np.append(circulant_perm[-n_shifts:], circulant_perm), n_shifts
        )

    def signature(
        self, shingles: np.ndarray, initial_perm: np.ndarray, shifted_perms: np.ndarray
    ) -> np.ndarray:
        elements = initial_perm[(shingles >> np.uint64(32)) % self.universe]
        min_hashes = np.full(shifted_perms.shape[1], self.universe, np.uint32)
        for start in range(0, len(elements), SHINGLES_PER_STEP):
            np.minimum(
                min_hashes,
                shifted_perms[elements[start : start + SHINGLES_PER_STEP]].min(axis=0),
                out=min_hashes,
            )
        return min_hashes
