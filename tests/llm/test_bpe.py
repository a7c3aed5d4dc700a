import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from forecourt.llm import bpe, queries
from forecourt.llm.vocabulary import Vocabulary, get_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ve",
    "ll",
    "d",
    "m",
    "S",
    "l",
    " ",
    " ",
    "\n",
    "\t",
    "1",
    "²",
    "!",
    "é",
    "日",
    "😀",
    "aaa",
]
TEXT_FRAGMENTS += [
    " ",
    "\x85",
    "\x1c",
    "\u3000",
    "\u0301",
    "\u200b",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


def encode(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    batches = bpe.encode_batches(
        vocabulary, [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    return [ids for batch in batches for ids in batch["ids"].to_pylist()]


def reference_token_ids(tokenizer, texts: list[str | None]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_edge_case_fragments_match_reference_tokenizer(vocabulary, tokenizer):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(30_000)
    ]
    assert encode(vocabulary, texts) == reference_token_ids(tokenizer, texts)


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_arbitrary_text_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    assert encode(vocabulary, texts) == reference_token_ids(tokenizer, texts)


def test_encodes_words_near_and_above_short_word_limit(vocabulary, tokenizer):
    rng = random.Random(2)
    lengths = [bpe.SHORT_WORD_BYTES + delta for delta in (-1, 0, 1, 20_000)]
    alphabets = ["a", "ethan", "=-", "01", " \n"]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in alphabets
    ]
    assert encode(vocabulary, texts) == reference_token_ids(tokenizer, texts)


def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(random.Random(3), 100_000),
                "a<|endoftext|>b",
            ]
        )
    ]
    rows += [(None, "x"), (0, "y"), (0, "y")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    encoded = bpe.encode_texts(docs, vocabulary)
    doc_ids, texts = zip(*rows)
    assert_same_rows(encoded, zip(doc_ids, reference_token_ids(tokenizer, texts)))
    assert_same_rows(
        bpe.decode_ids(encoded, vocabulary),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_handles_malformed_input(spark, vocabulary, tokenizer):
    partial_char_ids = tokenizer.encode("😀").ids[:1]
    edge_case_ids = [None, [], [64, None, -1, 10**6], partial_char_ids]
    encoded = spark.createDataFrame(
        enumerate(edge_case_ids), "doc_id long, ids array<int>"
    )
    assert_same_rows(
        bpe.decode_ids(encoded, vocabulary),
        enumerate(["", "", "a", tokenizer.decode(partial_char_ids)]),
    )
    # These bytes are deliberately invalid UTF-8.
    invalid_docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff").cast("string").alias("text")
    )
    assert bpe.encode_and_decode(invalid_docs, vocabulary).first().decoded == "a\ufffd"


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.load(get_tokenizer_path("word_bpe_49k.json"))


def test_empty_input(spark, vocabulary):
    assert bpe.encode_and_decode(documents(spark, []), vocabulary).collect() == []


def test_query_matches_reference_tokenizer(spark, sample_dir, tokenizer):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in zip(
            docs["doc_id"], reference_token_ids(tokenizer, docs["text"])
        )
    ]
    assert_same_rows(queries.token_round_trips(spark, sample_dir), expected)
