"""Queries that run each corpus operator on its full table in a data directory, using production settings.

Texts and token ids are reported as digests, so that results can be compared without storing the data twice.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from forecourt.llm import (
    bpe,
    disclosure,
    embeddings,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    urls,
)
from forecourt.llm.frames import (
    read_corpus_table,
    checkpoint_and_free_shuffle,
    text_or_empty,
)
from forecourt.llm.identifiers import DETECTORS
from forecourt.llm.vocabulary import Vocabulary, get_tokenizer_path

MIN_VECTOR_COSINE = 0.95
MIN_TEXT_SIMILARITY = 0.85
URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)
N_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "size")
END_OF_DOCUMENT_ID = 1


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII identifier counts by kind, and the spans of identifiers and terms that reveal them."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    identifiers = F.filter("spans", lambda span: span.kind != disclosure.TERM_KIND)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return disclosure.mark_personal_data(docs).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS),
        sha2(format_spans(identifiers), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is the group's representative."""
    return embeddings.group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_VECTOR_COSINE
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return near_duplicates.group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MIN_TEXT_SIMILARITY
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicated byte and span counts, with a digest of the remaining bytes."""
    return repeats.mark_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        repeats.count_covered_bytes(col("repeats")).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(repeats.remaining_bytes(text_or_empty(), col("repeats")), 256).alias(
            "kept_sha256"
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes its group's thresholds."""
    return quality.evaluate_documents(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by a matching rule, falling back to models trained on the rules."""
    return urls.classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and the decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.encode_and_decode(docs, Vocabulary.load(get_tokenizer_path())).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by bytes and clustered by lang, source and size."""
    metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        sharding.stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        checkpoint_and_free_shuffle(metadata),
        SHARD_DIMENSIONS,
        N_SHARDS,
        weight=col("size"),
    )
    balance_strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of every document piece, with a digest of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(
        docs, Vocabulary.load(get_tokenizer_path()), END_OF_DOCUMENT_ID
    )
    digests = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(checkpoint_and_free_shuffle(digests))
