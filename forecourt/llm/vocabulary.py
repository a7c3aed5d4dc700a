"""Load a byte-level BPE vocabulary into arrays from a Hugging Face tokenizers file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

NO_MERGE = np.iinfo(np.uint32).max


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables, serialised to executors with the tasks. They take a few MB, regardless of corpus size."""

    byte_ids: np.ndarray
    # Both ordered by merge rank: each token id pair packed into one integer, and the id of the merged token.
    pairs: pd.Index
    merged_ids: np.ndarray
    # The bytes of each token, indexed by token id.
    spellings: pa.Array
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a tokenizer file on the submitting machine, ignoring its truncation and padding settings."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(tokenizer, path)
        vocab = tokenizer["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in tokenizer["model"]["merges"]
        ]
        special_ids = {
            token["content"].encode(): token["id"]
            for token in tokenizer["added_tokens"]
        }

        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            idx: token.translate(byte_decoder).encode("latin-1", "replace")
            for token, idx in vocab.items()
        }
        id_to_bytes |= {idx: token for token, idx in special_ids.items()}
        return cls(
            byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
            pairs=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges],
                dtype="int64",
            ),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            spellings=pa.array(
                [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)],
                pa.binary(),
            ),
            special_ids=special_ids,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of adjacent token ids, or `NO_MERGE` if the pair has no merge rule."""
        keys = left.astype(np.int64) << 32 | right
        return (
            self.pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its character in the tokenizer file: itself if visible, otherwise one from U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _require_plain_byte_level(tokenizer: dict, path: str) -> None:
    model = tokenizer["model"]
    pre_tok = tokenizer.get("pre_tokenizer") or {}
    unsupported_settings = [
        model.get("type") != "BPE",
        pre_tok.get("type") != "ByteLevel"
        or pre_tok.get("add_prefix_space")
        or not pre_tok.get("use_regex", True),
        tokenizer.get("normalizer"),
        *(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(key)
            for token in tokenizer["added_tokens"]
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_settings):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
