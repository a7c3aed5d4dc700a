r"""Pre-tokenization for byte-level BPE: split texts into words that merges cannot cross.

Words are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A word boundary depends only on a few neighbouring characters, so splitting is vectorized over a whole batch.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that form a separate word together with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# One example per character class: letter, number, symbol. A character that groups with none of them is whitespace.
_CLASS_EXAMPLES = "a1!"
_WHITE_SPACE, _UNSEEN = 3, 4


class PreTokenizer:
    """Finds word boundaries, treating each special token as a single word and as a text boundary for its neighbours.

    Each character is classified once by the tokenizers library and cached, because Python's Unicode tables may be a
    different version from those the vocabulary is used with.
    """

    def __init__(self, special_tokens: Collection[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)

    def word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of word boundaries in the UTF-8 texts delimited by `offsets`."""
        raw = data.tobytes()
        text_bounds = pairwise(offsets.tolist())
        special_byte_spans = [
            match.span()
            for bounds in text_bounds
            for match in self._special.finditer(raw, *bounds)
        ]
        char_to_byte = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        special_char_spans = np.searchsorted(
            char_to_byte, np.array(special_byte_spans, np.int64).reshape(-1, 2)
        )
        is_text_boundary = np.zeros(len(char_to_byte), bool)
        is_text_boundary[np.searchsorted(char_to_byte, offsets)] = is_text_boundary[
            special_char_spans
        ] = True

        is_word_start = self._word_starts(
            np.frombuffer(raw.decode().encode("utf-32-le"), "<u4"), is_text_boundary
        )
        for start, stop in special_char_spans:
            is_word_start[start + 1 : stop] = False
        return char_to_byte[np.flatnonzero(is_word_start)]

    def _word_starts(
        self, code_points: np.ndarray, is_text_boundary: np.ndarray
    ) -> np.ndarray:
        classes = self._classify(code_points)
        is_word_start = is_text_boundary.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before a word, and attach it to that word if it is a plain space.
        is_whitespace = classes == _WHITE_SPACE
        precedes_word = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_boundary[1:-1]
        )
        is_word_start[:-2] |= precedes_word
        is_word_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for suffix in CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_text_boundary[positions + offset]]
                positions = positions[code_points[positions + offset] == letter]
            is_word_start[positions + 1] = False
            is_word_start[positions + 1 + len(suffix)] = True
        return is_word_start

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._classes.take(code_points)
        uncached = np.unique(code_points[classes == _UNSEEN])
        for code_point in uncached.tolist():
            class_matches = (
                len(self._splitter.pre_tokenize_str(example + chr(code_point))) == 1
                for example in _CLASS_EXAMPLES
            )
            self._classes[code_point] = next(
                (
                    class_id
                    for class_id, is_match in enumerate(class_matches)
                    if is_match
                ),
                _WHITE_SPACE,
            )
        return self._classes.take(code_points) if len(uncached) else classes
