"""Find repeated windows in a block of strings using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) of adjacent suffixes is computed in order of increasing length, by breadth-first
backward extension of BWT intervals (Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform", 2013). The search stops at the window size: suffixes that are still
indistinguishable at that depth start with the same window.
"""

import numpy as np

from forecourt.llm.arrays import concat_ranges, run_start_mask

# Two ranks and a position must fit in 64 bits.
MAX_BLOCK_SYMBOLS = 2**21 - 1

# The BWT stores each byte as its value plus one, reserving 0 for the string terminator.
_SYMBOL_BITS = 9


def find_repeated_runs(
    data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and end of each run of repeated windows, weighting strings by `copy_counts`."""
    n_strings = len(copy_counts)
    lengths = np.diff(offsets) + 1
    # Terminate each string with a unique sentinel so that no common prefix crosses a string boundary.
    symbols = np.insert(
        data.astype(np.int64) + n_strings, offsets[1:], np.arange(n_strings)
    )
    suffix_array = build_suffix_array(symbols)
    bwt = np.maximum(symbols[suffix_array - 1] - (n_strings - 1), 0).astype(np.uint16)
    shares_window = build_lcp_array(bwt, window_size) == window_size

    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_array] = shares_window[:-1] | shares_window[1:]
    string_starts = offsets[:-1] + np.arange(n_strings)
    is_repeated[
        concat_ranges(
            string_starts,
            np.where(copy_counts > 1, np.maximum(lengths - window_size, 0), 0),
        )
    ] = True

    start, stop = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    string_idx = np.searchsorted(string_starts, start, "right") - 1
    return (
        string_idx,
        start - string_starts[string_idx],
        stop - 1 + window_size - string_starts[string_idx],
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by sorting on progressively longer prefixes. The last symbol must be unique."""
    if len(symbols) > MAX_BLOCK_SYMBOLS:
        raise ValueError(f"A block holds at most {MAX_BLOCK_SYMBOLS} symbols.")
    positions = np.arange(len(symbols), dtype=np.uint64)
    position_bits = len(symbols).bit_length()
    ranks = symbols.astype(np.uint64)
    max_rank = int(symbols.max()) + 1
    prefix_len = 1
    while True:
        ranks_per_key = (64 - position_bits) // max_rank.bit_length()
        keys = ranks.copy()
        for offset in range(prefix_len, ranks_per_key * prefix_len, prefix_len):
            keys <<= max_rank.bit_length()
            keys[:-offset] |= ranks[offset:]
        keys <<= position_bits
        keys |= positions
        keys.sort()

        suffix_array = (keys & ((1 << position_bits) - 1)).view(np.int64)
        keys >>= position_bits
        sorted_ranks = np.cumsum(run_start_mask(keys), dtype=np.uint64)
        max_rank = int(sorted_ranks[-1])
        prefix_len = ranks_per_key * prefix_len
        if max_rank == len(symbols):
            return suffix_array
        ranks[suffix_array] = sorted_ranks


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each row's LCP length with the previous row, capped at `max_lcp`, plus a 0 for the final boundary.

    An interval is the range of rows that share a prefix. Prepending a symbol to that prefix gives an interval one level
    deeper. A boundary's LCP value is the first level at which an interval ends there. Intervals that end at an already
    resolved boundary add no new values and are pruned.
    """
    n_rows, row_bits = len(bwt), len(bwt).bit_length()
    sort_order = np.argsort(bwt, kind="stable")
    first_symbols = bwt[sort_order].astype(np.int64)
    # Pack each row's LF-mapping target and symbol into the high bits, leaving the low bits for an interval id.
    lf_mapping = np.empty(n_rows, np.int64)
    lf_mapping[sort_order] = (
        np.arange(n_rows) << _SYMBOL_BITS | first_symbols
    ) << row_bits

    starts = np.flatnonzero(run_start_mask(first_symbols) | (first_symbols == 0))
    widths = np.diff(starts, append=n_rows)
    lcp = np.full(n_rows + 1, max_lcp, np.int32)
    lcp[starts] = lcp[n_rows] = 0
    for level in range(1, max_lcp):
        extended = lf_mapping[concat_ranges(starts, widths)] | np.repeat(starts, widths)
        extended.sort()
        children = np.flatnonzero(
            run_start_mask(extended & ((1 << (_SYMBOL_BITS + row_bits)) - 1))
        )
        starts = extended[children] >> (_SYMBOL_BITS + row_bits)
        widths = np.diff(children, append=len(extended))
        unresolved = np.flatnonzero(lcp[starts + widths] == max_lcp)
        if not len(unresolved):
            break
        starts = starts[unresolved]
        widths = widths[unresolved]
        lcp[starts + widths] = level
    return lcp
