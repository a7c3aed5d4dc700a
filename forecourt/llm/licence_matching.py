"""Sparse TF-IDF cosine similarity between text passages and licence templates.

A notice may be a single sentence at the end of a long text, so every sentence, line and paragraph is scored, as well as
the full text. Terms used by fewer licences get higher weights. IDF is computed from the templates only, so a file's
licence never depends on which other files are scanned with it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from forecourt.llm.licence_templates import ALL_RIGHTS_RESERVED

# A single distinctive term, such as "MIT", is not enough for a match. A two-term template requires both terms.
MIN_SHARED_TERMS = 3

# Approximate number of (passage, template) dot products computed per batch.
PAIRS_PER_STEP = 250_000

# Byte lookup table that lowercases ASCII alphanumerics, maps other ASCII to 0 and leaves non-ASCII bytes unchanged.
_CASE_FOLD_TABLE = np.array(
    [b if b > 127 else ord(chr(b).lower()) * chr(b).isalnum() for b in range(256)],
    np.uint8,
)


class TemplateIndex:
    """An inverted index of licence templates. Its size is independent of the corpus being scanned."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        licences, texts = zip(*sorted(templates))
        self.licences = np.array(licences)
        tokens, (token_template_ids, *_) = _tokenize_passages(pa.array(texts))
        self._terms = tokens.dictionary
        template_ids, term_ids, tf = _compute_term_frequencies(
            token_template_ids, tokens.indices.to_numpy()
        )

        licence_names, licence_ids = np.unique(self.licences, return_inverse=True)
        licences_per_term = np.bincount(
            _compute_term_frequencies(licence_ids[template_ids], term_ids)[1],
            minlength=len(self._terms) + 1,
        )
        self._idf = 1 + np.log((1 + len(licence_names)) / (1 + licences_per_term))
        # The last entry is for out-of-vocabulary terms. At full weight, a project name would outweigh a short notice.
        self._idf[-1] /= 2
        self._least_shared = np.clip(
            np.bincount(template_ids, minlength=len(texts)), 2, MIN_SHARED_TERMS
        )

        weights = tf * self._idf[term_ids]
        term_order = np.argsort(term_ids, kind="stable")
        self._posting_offsets = lengths_to_offsets(np.bincount(term_ids))
        self._posting_templates = template_ids[term_order]
        self._posting_weights = (
            weights / np.sqrt(np.bincount(template_ids, weights**2))[template_ids]
        )[term_order]

    def best_matches(
        self, texts: pa.Array, min_cosine: float
    ) -> tuple[pa.Array, pa.Array]:
        """Return each text's best licence and cosine similarity, or nulls if none match. Ties break by licence name."""
        tokens, passage_ids_by_level = _tokenize_passages(texts)
        token_to_term = (
            pc.index_in(tokens.dictionary, self._terms).fill_null(-1).to_numpy()
        )
        matches = [np.empty((3, 0))]
        for token_passage_ids in passage_ids_by_level:
            for passage_ids, template_ids, cosines in self._compare(
                token_passage_ids, tokens.indices.to_numpy(), token_to_term, min_cosine
            ):
                matches.append(
                    [
                        passage_ids_by_level[0][
                            np.searchsorted(token_passage_ids, passage_ids)
                        ],
                        template_ids,
                        cosines,
                    ]
                )

        text_ids, template_ids, cosines = np.hstack(matches)
        licences = self.licences[template_ids.astype(int)]
        order = np.lexsort(
            (template_ids, -cosines, licences == ALL_RIGHTS_RESERVED, text_ids)
        )
        best_indices = pa.array(order).take(
            pc.index_in(np.arange(len(texts)), pa.array(text_ids[order].astype(int)))
        )
        return pa.array(licences, pa.string()).take(best_indices), pa.array(
            cosines
        ).take(best_indices)

    def _compare(
        self,
        token_passage_ids: np.ndarray,
        token_ids: np.ndarray,
        token_to_term: np.ndarray,
        min_cosine: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of passages scoring at least `min_cosine`, with their best templates and similarities."""
        passage_ids, passage_token_ids, tf = _compute_term_frequencies(
            token_passage_ids, token_ids
        )
        term_ids = token_to_term[passage_token_ids]
        weights = tf * self._idf[term_ids]
        norms = np.sqrt(np.bincount(passage_ids, weights**2))
        in_vocab = np.flatnonzero(term_ids >= 0)
        passage_ids, term_ids, weights = (
            passage_ids[in_vocab],
            term_ids[in_vocab],
            weights[in_vocab] / norms[passage_ids[in_vocab]],
        )

        # The norm of a passage's in-vocabulary weights is an upper bound on its cosine similarity to any template.
        is_candidate = (
            np.sqrt(np.bincount(passage_ids, weights**2)).round(9) >= min_cosine
        ) & (np.bincount(passage_ids) > 1)
        passage_ids, term_ids, weights = (
            column[is_candidate[passage_ids]]
            for column in (passage_ids, term_ids, weights)
        )
        starts = np.flatnonzero(run_start_mask(passage_ids))
        batch_size = max(1, PAIRS_PER_STEP // len(self.licences))
        for batch_indices in np.split(
            np.arange(len(passage_ids)), starts[batch_size::batch_size]
        ):
            batch_passage_ids, row_indices = np.unique(
                passage_ids[batch_indices], return_inverse=True
            )
            cosines = self._products(
                row_indices,
                term_ids[batch_indices],
                weights[batch_indices],
                len(batch_passage_ids),
            )
            matched = np.flatnonzero(cosines.max(axis=1) >= min_cosine)
            yield batch_passage_ids[matched], cosines[matched].argmax(axis=1), cosines[
                matched
            ].max(axis=1)

    def _products(
        self,
        row_indices: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
        n_rows: int,
    ) -> np.ndarray:
        n_postings = np.diff(self._posting_offsets)[term_ids]
        shape = (n_rows, len(self.licences))
        posting_indices = concat_ranges(self._posting_offsets[term_ids], n_postings)
        flat_indices = (
            np.repeat(row_indices, n_postings) * shape[1]
            + self._posting_templates[posting_indices]
        )
        dot_products = np.bincount(
            flat_indices,
            np.repeat(weights, n_postings) * self._posting_weights[posting_indices],
            n_rows * shape[1],
        )
        n_shared = np.bincount(flat_indices, minlength=len(dot_products)).reshape(shape)
        return np.where(
            n_shared >= self._least_shared, dot_products.reshape(shape).round(9), 0
        )


def _compute_term_frequencies(
    token_passage_ids: np.ndarray, token_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (passage, token) pairs and their sublinear term frequencies, 1 + log(count)."""
    keys = np.sort(token_passage_ids << 32 | token_ids)
    run_starts = np.flatnonzero(run_start_mask(keys))
    return (
        keys[run_starts] >> 32,
        keys[run_starts] & 0xFFFFFFFF,
        1 + np.log(np.diff(run_starts, append=len(keys))),
    )


def _tokenize_passages(texts: pa.Array) -> tuple[pa.DictionaryArray, list[np.ndarray]]:
    """Return the tokens of all texts, along with each token's text, paragraph, line and sentence ids."""
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets[1:], ord("\n"))
    folded = _CASE_FOLD_TABLE.take(data)
    starts, ends = (
        np.flatnonzero(np.diff(folded > 0, prepend=False)).reshape(-1, 2).T.copy()
    )
    tokens = to_binary_array(
        folded[folded > 0], lengths_to_offsets(ends - starts)
    ).dictionary_encode()

    def count_before_each_token(positions: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(starts, positions), minlength=len(starts) + 1
        )[:-1]

    text_ends = count_before_each_token(offsets[1:] + np.arange(len(texts)))
    line_ends = count_before_each_token(np.flatnonzero(data == ord("\n")))
    sentence_ends = count_before_each_token(
        np.flatnonzero((data[:-1] == ord(".")) & (data[1:] == ord(" ")))
    )
    boundaries_by_level = (
        text_ends,
        (text_ends > 0) | (line_ends > 1),
        line_ends > 0,
        line_ends + sentence_ends > 0,
    )
    return tokens, [np.cumsum(boundaries) for boundaries in boundaries_by_level]
