"""Preprocessing pipeline that converts raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
return the `documents` schema. Intermediate results are written as Parquet to shared storage, so losing an executor
never triggers recomputation of an earlier stage.

Stages can also run independently. Each handles texts of any length without truncation and returns empty output for
empty input. All except the last pass through extra columns, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from forecourt.llm import disclosure, near_duplicates, packing, quality, repeats
from forecourt.llm.frames import read_corpus_table
from forecourt.llm.queries import END_OF_DOCUMENT_ID
from forecourt.llm.vocabulary import Vocabulary, get_tokenizer_path
from forecourt.session import build_session, new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds for their language and source.

    Null and empty texts are dropped, and thresholds are inclusive. A null language or source forms its own group.
    Rows with null or duplicate ids are evaluated independently.
    """
    return quality.filter_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (at least 80% similarity on five-word shingles).

    Null texts, empty texts and rows with a null id are kept without clustering. Other rows are deduplicated by id.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte passage, and drop documents that have no remaining content.

    Null and empty texts are unchanged. Ids are ignored, so the text of a duplicate row counts as duplicated.
    """
    return _with_char_count(repeats.remove_repeats(docs))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers (PII), and generalise or remove terms that could disclose them.

    Null texts, empty texts and the row count are unchanged. When identifiers overlap, the first takes precedence.
    """
    return _with_char_count(disclosure.sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text yields only the end-of-document token. Duplicate rows and rows with null ids get their own
    positions. Chunks of equal length are ordered by a hash of their id and start offset.
    """
    chunks = packing.split_into_pieces(
        docs, Vocabulary.load(get_tokenizer_path()), END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(chunks).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    scratch_dir = new_scratch_path(spark, "corpus")
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        df = spark.read.parquet(f"{scratch_dir}/{name}")
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--inputs", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, for one row per padded sequence"
    )
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.inputs)).write.parquet(
        args.output
    )


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    main()
