"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    max_by,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from forecourt.llm.arrays import split_batches
from forecourt.llm.frames import checkpoint_and_free_shuffle, text_or_empty
from forecourt.llm.licence_matching import TemplateIndex
from forecourt.llm.licence_templates import build_common_templates

LICENCE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.[0-9]+)*)?(\.(txt|md|rst|lesser))?\z"

# The SPDX value for a licence that exists but was not recognised.
UNRECOGNISED = "NOASSERTION"

BATCH_BYTES = 1024 * 1024


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Return doc_id, path, licence, cosine, origin and licence_path for every row of `files` (doc_id, path, text).

    origin is `own` for a notice anywhere in the file's text, `inherited` for the nearest licence file in its folder or
    an ancestor, and otherwise `none`, with a null licence. A licence file that matches no template is `UNRECOGNISED`
    and still overrides ancestor licences. If a folder has several, the best match is used, with ties broken by path.

    A null or empty text has no notice, and a null path inherits nothing. Each input row produces one output row,
    regardless of its id or path. Other columns are ignored, and empty input gives empty output.
    """
    return inherit_licences(
        checkpoint_and_free_shuffle(match_licences(files, templates, min_cosine))
    )


def match_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Return doc_id, path, and the licence and cosine of each file's best-matching passage. Texts are not shuffled."""
    match_batches = partial(
        _match, TemplateIndex(templates or build_common_templates()), min_cosine
    )
    texts = files.select(
        col("doc_id").cast("long"),
        col("path").cast("string"),
        text_or_empty().alias("text"),
    )
    return texts.mapInArrow(
        match_batches, "doc_id long, path string, licence string, cosine double"
    )


def inherit_licences(matched: DataFrame) -> DataFrame:
    """Add inherited licences to `match_licences` output. Ancestors are expanded per distinct folder, not per file."""
    with_folder = matched.withColumn("folder", _folder(col("path")))
    is_licence_file = col("path").rlike(LICENCE_FILE_PATTERN)
    own_licence = struct(
        coalesce("licence", lit(UNRECOGNISED)).alias("licence"),
        "cosine",
        col("path").alias("source"),
    )

    best_licence = min_by(
        own_licence, struct(-zeroifnull("cosine"), "path", "licence")
    ).alias("grant")
    folder_licences = checkpoint_and_free_shuffle(
        with_folder.filter(is_licence_file)
        .groupBy(col("folder").alias("ancestor"))
        .agg(best_licence)
    )
    ancestors = transform(
        sequence(lit(0), size("folder")), lambda depth: F.slice("folder", 1, depth)
    )
    folder_ancestors = (
        with_folder.select("folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    nearest_licence = max_by("grant", size("ancestor")).alias("inherited")
    inherited_licences = checkpoint_and_free_shuffle(
        folder_ancestors.join(folder_licences, "ancestor")
        .groupBy("folder")
        .agg(nearest_licence)
    )

    has_own_licence = col("licence").isNotNull() | is_licence_file
    origin = (
        when(has_own_licence, "own")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    resolved = with_folder.join(inherited_licences, "folder", "left").withColumns(
        {
            "grant": when(has_own_licence, own_licence).otherwise(col("inherited")),
            "origin": origin,
        }
    )
    licence_path = col("grant.source").alias("licence_path")
    return resolved.select(
        "doc_id", "path", "grant.licence", "grant.cosine", "origin", licence_path
    )


def _folder(path: Column) -> Column:
    """Return the directory segments of a path, ignoring repeated slashes and `.` segments."""
    return F.filter(
        regexp_extract_all(path, lit(r"(?<![^/])([^/]++)/")),
        lambda segment: segment != ".",
    )


def _match(
    index: TemplateIndex, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", BATCH_BYTES):
        licences, cosines = index.best_matches(batch["text"], min_cosine)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "path": batch["path"],
                "licence": licences,
                "cosine": cosines,
            }
        )
