"""Group near-duplicate documents using circulant MinHash, LSH banding and exact Jaccard verification.

Candidate pairs are never materialized. Each bucket selects a pivot, and buckets with the same pivot are merged into a
candidate group that covers all their pairs. A cluster of near duplicates mostly selects the same pivot in every bucket,
so each text is shuffled to about one group rather than once per band or pair. Each group returns one link per member.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    every,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from forecourt.llm.arrays import split_batches
from forecourt.llm.frames import checkpoint_and_free_shuffle, text_or_empty, pack_row
from forecourt.llm.graph import index_range, union_components, with_components
from forecourt.llm.minhash import BATCH_BYTES, SIGNATURE_SCHEMA, CirculantMinHash
from forecourt.llm.shingles import build_shingle_sets, find_similar_pairs

# Candidate groups are compared in blocks of about this many documents, or this many shingles for long documents.
DOCUMENTS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 500_000


def group_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    minhash: CirculantMinHash = CirculantMinHash(),
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every row of `docs` (doc_id, text).

    Documents are linked if the Jaccard similarity of their full shingle sets is at least `similarity` (inclusive).
    Every link is verified against those sets. LSH misses a pair at the threshold with probability `miss_rate`, and more
    similar pairs far less often. component_id is the smallest id in the connected component; that row is marked kept.

    Rows with a null id or a null, empty or blank text have no links and are kept. Rows with the same id count as one
    document, with the links of all their texts. Other columns are ignored, and empty input gives empty output.
    """
    min_shared_bands = minhash.least_shared_bands(similarity, miss_rate)
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    signatures = checkpoint_and_free_shuffle(
        texts.mapInArrow(minhash.sign, SIGNATURE_SCHEMA)
    )
    valid_signatures = signatures.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )

    # Deduplicate identical shingle sets, using the document with the smallest id as the representative.
    first_doc = F.min(struct("doc_id", "n_shingles", "buckets")).alias("first")
    representatives = checkpoint_and_free_shuffle(
        valid_signatures.groupBy("set_digest")
        .agg(first_doc)
        .select("set_digest", "first.*")
    )
    exact_matches = valid_signatures.join(
        representatives.select("set_digest", col("doc_id").alias("root")), "set_digest"
    )

    candidates = checkpoint_and_free_shuffle(
        _group_candidates_by_pivot(
            _select_probe_buckets(representatives, min_shared_bands)
        ).join(texts, "doc_id")
    )
    verified_links = _verify_candidates(
        candidates,
        partial(_link_block, minhash.shingle_words, Fraction(str(similarity))),
    )
    edges = verified_links.union(exact_matches.select("doc_id", "root")).toDF(
        "node", "other"
    )
    return with_components(signatures.select("doc_id", "n_shingles"), "doc_id", edges)


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep each group's lowest-id document, with all its columns. Repeated ids keep one row; null ids keep all."""
    duplicate_ids = checkpoint_and_free_shuffle(
        group_near_duplicates(docs, similarity).filter(~col("kept")).select("doc_id")
    )
    packed = docs.select(pack_row(), col("doc_id").cast("long"))
    # Break ties by text hash so that reruns pick the same row.
    unique_by_id = (
        packed.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(max_by("row", xxhash64("row.text")).alias("row"))
    )
    return (
        unique_by_id.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(packed.filter("doc_id IS NULL"))
        .select("row.*")
    )


def _select_probe_buckets(
    representatives: DataFrame, min_shared_bands: int
) -> DataFrame:
    """Select the buckets each document probes for candidates, using prefix filtering.

    Similar documents share at least `min_shared_bands` buckets, so they still collide in the smallest of those if each
    skips its `min_shared_bands` - 1 largest. This empties the very large buckets caused only by shared boilerplate.
    """
    doc_buckets = representatives.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    bucket_sizes = checkpoint_and_free_shuffle(
        doc_buckets.groupBy("bucket").count().filter("count > 1")
    )
    documents = (
        doc_buckets.join(bucket_sizes, "bucket")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.sum("count").alias("centrality"),
            sort_array(collect_list(struct("count", "bucket")))["bucket"].alias(
                "buckets"
            ),
        )
    )
    n_probes = size("buckets") - min_shared_bands + 1
    bucket = explode(F.slice("buckets", 1, n_probes)).alias("bucket")
    return checkpoint_and_free_shuffle(documents.filter(n_probes > 0)).select(
        "doc_id", "n_shingles", "centrality", bucket
    )


def _group_candidates_by_pivot(probes: DataFrame) -> DataFrame:
    """Return pivot (the bucket member with the most collisions), doc_id and `load` (the fraction of a block used)."""
    most_central = max_by("doc_id", struct("centrality", "doc_id")).alias("pivot")
    pivots = checkpoint_and_free_shuffle(
        probes.groupBy("bucket")
        .agg(most_central, count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    load = (1 / DOCUMENTS_PER_BLOCK + col("n_shingles") / SHINGLES_PER_BLOCK).alias(
        "load"
    )
    return probes.join(pivots, "bucket").select("pivot", "doc_id", load).distinct()


def _verify_candidates(
    candidates: DataFrame, link_block: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Return links (doc_id, root) that preserve the connected components of similar pairs in each candidate group.

    The first pass compares documents within each block, with the pivot replicated to every block. Members connected to
    the pivot need no further comparison with each other, so a large cluster of near duplicates takes linear time. The
    second pass compares only the unmatched members (the `stray` column) against every block.
    """

    def compare_tiles(members: DataFrame, tiles: Column) -> DataFrame:
        tiled = members.select("pivot", explode(tiles).alias("tile"), "doc_id", "text")
        # Repartition explicitly, or Spark would reuse the partitioning by pivot and send a whole group to one task.
        blocks = tiled.repartition("pivot", "tile").groupBy("pivot", "tile")
        return blocks.applyInArrow(
            lambda block: link_block(block), "pivot long, doc_id long, root long"
        )

    def assign_block(n_blocks: Column) -> Column:
        return pmod(xxhash64("doc_id"), n_blocks)

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, least("load", lit(1))).otherwise(0)))

    n_blocks = col("n_blocks")
    with_block_counts = candidates.join(
        checkpoint_and_free_shuffle(
            candidates.groupBy("pivot").agg(count_blocks(lit(True)).alias("n_blocks"))
        ),
        "pivot",
    )
    pivot_blocks = when(col("doc_id") == col("pivot"), index_range(n_blocks))
    intra_block_links = checkpoint_and_free_shuffle(
        compare_tiles(
            with_block_counts, pivot_blocks.otherwise(array(assign_block(n_blocks)))
        )
    )

    is_unmatched = col("stray")
    n_unmatched_blocks = col("n_stray")
    n_matched_blocks = col("n_core")
    unmatched_flags = intra_block_links.groupBy("pivot", "doc_id").agg(
        every(col("root") != col("pivot")).alias("stray")
    )
    flagged = checkpoint_and_free_shuffle(
        with_block_counts.filter(n_blocks > 1).join(
            unmatched_flags, ["pivot", "doc_id"]
        )
    )
    block_counts = checkpoint_and_free_shuffle(
        flagged.groupBy("pivot").agg(
            count_blocks(is_unmatched).alias("n_stray"),
            count_blocks(~is_unmatched).alias("n_core"),
        )
    )
    block_id = when(is_unmatched, assign_block(n_unmatched_blocks)).otherwise(
        n_unmatched_blocks + assign_block(n_matched_blocks)
    )
    target_blocks = index_range(
        when(is_unmatched, n_unmatched_blocks + n_matched_blocks).otherwise(
            n_unmatched_blocks
        )
    )
    block_pair_keys = transform(
        target_blocks,
        lambda other_id: shiftleft(least(block_id, other_id), 32)
        + greatest(block_id, other_id),
    )
    cross_block_links = compare_tiles(
        flagged.join(block_counts.filter(n_unmatched_blocks > 0), "pivot"),
        block_pair_keys,
    )
    return intra_block_links.union(cross_block_links).select("doc_id", "root")


def _link_block(shingle_words: int, similarity: Fraction, block: pa.Table) -> pa.Table:
    """Assign each document a root: the pivot if they are connected, otherwise a member of its own component."""
    batches = split_batches(block.to_batches(), "text", BATCH_BYTES)
    shingle_sets = [
        shingles
        for batch in batches
        for shingles in build_shingle_sets(batch["text"], shingle_words)
    ]
    components = np.arange(len(shingle_sets))
    union_components(
        components,
        *find_similar_pairs(
            shingle_sets, *similarity.limit_denominator().as_integer_ratio()
        ),
    )

    doc_ids = block["doc_id"].to_numpy()
    pivot = block["pivot"][0].as_py()
    roots = doc_ids.copy()
    roots[components[doc_ids == pivot]] = pivot
    return pa.table(
        {"pivot": block["pivot"], "doc_id": doc_ids, "root": roots[components]}
    )
