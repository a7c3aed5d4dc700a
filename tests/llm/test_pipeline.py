import random

import numpy as np
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("with_losses", [False, True])
def test_applies_all_stages_end_to_end(
    spark, tmp_path, tokenizer, request, with_losses
):
    if with_losses:
        request.getfixturevalue("lost_shuffle_output")
    rng = random.Random(1)
    clean = {doc_id: random_text(rng, 150) for doc_id in range(60)} | {
        60: random_text(rng, 30_000),
        None: random_text(rng, 150),
    }
    passage, first, second, email_context = (
        random_text(rng, count) for count in (60, 150, 150, 150)
    )
    # The email address is synthetic.
    modified = {
        70: f"{first}({passage}",
        71: f"{passage}){second}",
        72: f"{email_context} someone@mail.example",
    }
    dropped = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 150).upper(),
        "again and " * 50,
        clean[0],
        apply_random_edits(rng, clean[1], 2),
    ]
    rows = [*clean.items(), (2, clean[2]), *modified.items(), *enumerate(dropped, 100)]
    docs = spark.createDataFrame([(*row, "en", None) for row in rows], SCHEMA)
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )

    result = docs
    for name, stage in corpus_pipeline.STAGES:
        assert result.dtypes == docs.dtypes
        assert result.filter(col("n_chars") != length("text")).isEmpty()
        stage(spark, result, str(tmp_path)).write.parquet(str(tmp_path / name))
        result = spark.read.parquet(str(tmp_path / name))

    token_ids_by_doc = {}
    for piece in result.orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = clean | {
        70: f"{first}(",
        71: f"){second}",
        72: f"{email_context} [EMAIL]",
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize(
    "name", ["near_duplicates", "repeated_passages", "personal_data", "packing"]
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    docs = with_conflicting_columns(
        spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    if name == "packing":
        assert_same_rows(result.select("doc_id"), [(doc_id,) for doc_id, _ in rows])
    else:
        assert_same_rows(
            result.select("doc_id", "text"),
            rows[:-1] if name == "near_duplicates" else rows,
        )


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
