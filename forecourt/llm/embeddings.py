"""Exact near-duplicate search over embeddings, using tiled comparison along principal axes.

Distinct vectors are sorted by their leading principal coordinates and split into equal-sized tiles. Two tiles are
compared only if their bounding boxes are within the search radius, and `cosine_tiles` then prunes their vector pairs.
Vector pairs are never materialized as rows: each comparison returns a link count and a root per vector. The less
variance the leading axes capture, the more tile pairs are compared; for directions uniform on a sphere, all are.
Comparisons therefore run in waves, each freeing its shuffle files before the next starts, so disk usage stays linear
in the input size.

Sorting, counting and labelling shuffle a 128-bit digest instead of each vector. Equal digests count as equal vectors.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    lit,
    mode,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.cosine_tiles import link_tiles, rotate, normalise_rows
from forecourt.llm.frames import checkpoint_and_free_shuffle, with_prefix_sums
from forecourt.llm.graph import with_components
from forecourt.operators.lookup import join_lookup

# Total vector components per tile. This bounds task memory regardless of the embedding dimension.
COMPONENTS_PER_TILE = 2**20

# Number of leading axes used to assign tiles and compute their bounding boxes.
BOX_AXES = 4

# Each wave shuffles about this many copies of the input, or this many tiles per core, whichever is larger.
COPIES_PER_WAVE = 2
TILES_PER_CORE = 8

_DIGEST_COLUMNS = ["first_hash", "second_hash"]
_LINK_RESULT_SCHEMA = "number long, vec_id long, n_links long, root long"


def group_similar_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every row of `embeddings` (vec_id, embedding).

    Two rows are linked if and only if their double-precision cosine similarity is at least `threshold`; identical
    vectors are always linked. component_id is the smallest id in the connected component, and that row is marked kept.

    Rows with a null id, or whose vector is null, empty, zero or has a null or non-finite element, have no links and are
    kept. Vectors of different dimensions are never linked. Duplicate rows link to each other, and rows with the same id
    belong to the same component. Other columns are ignored, and empty input gives empty output.
    """
    vector = when(
        col("vec_id").isNotNull() & _is_finite_nonzero(col("embedding")),
        col("embedding"),
    )
    vectors = embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))
    valid = vectors.filter(col("vector").isNotNull())
    distinct = checkpoint_and_free_shuffle(
        valid.groupBy("vector").agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        )
    )

    axes = compute_principal_axes(distinct)
    # Euclidean distance between unit vectors with cosine similarity `threshold`, plus a small tolerance.
    radius = math.sqrt(max(2 - 2 * threshold, 0)) + 1e-3
    tile_assignments = checkpoint_and_free_shuffle(
        _assign_tiles(_with_digest(distinct), axes, radius)
    )
    tiled = (
        _with_digest(distinct.select("vector"))
        .join(tile_assignments.drop("position"), _DIGEST_COLUMNS)
        .drop(*_DIGEST_COLUMNS)
    )
    link_results = _compare_in_waves(
        tiled,
        _find_tile_pairs(tile_assignments, radius),
        lambda tile_pair: link_tiles(axes, threshold, tile_pair),
    )

    with_link_counts = tile_assignments.join(
        link_results.select("number", "n_links"), "number", "left"
    )
    n_links = (zeroifnull("n_links") + col("copies") - 1).alias("n_links")
    by_digest = with_link_counts.select(
        *_DIGEST_COLUMNS, n_links, col("vec_id").alias("root")
    )
    labelled = join_lookup(
        _with_digest(vectors).drop("vector"), by_digest, _DIGEST_COLUMNS, "left"
    )
    row_results = checkpoint_and_free_shuffle(
        labelled.drop(*_DIGEST_COLUMNS).fillna({"n_links": 0})
    )
    edges = (
        link_results.select("vec_id", "root")
        .union(row_results.select("vec_id", "root"))
        .toDF("node", "other")
    )
    return with_components(row_results.drop("root"), "vec_id", edges)


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalised vectors, as columns in descending eigenvalue order.

    Only vectors of the most common dimension are used. They are not centred, because the rotation must preserve dot
    products. Each task contributes one second-moment matrix.
    """
    dim = vectors.agg(mode(size("vector"), deterministic=True)).first()[0] or 0
    partial_moments = (
        vectors.filter(size("vector") == dim)
        .select("vector")
        .mapInArrow(_compute_second_moments, "cell long, value double")
    )
    moments = (
        partial_moments.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        np.linalg.eigh(moments["value"].to_numpy().reshape(dim, dim))
        .eigenvectors[:, ::-1]
        .copy()
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector, lambda x: x != 0)


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: xxhash64(lit(seed), "vector")
            for seed, name in enumerate(_DIGEST_COLUMNS)
        }
    )


def _assign_tiles(distinct: DataFrame, axes: np.ndarray, radius: float) -> DataFrame:
    """Rank the vectors by grid cell along the leading axes, and split that ordering into tiles."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return _project_onto_leading_axes(axes, vectors)

    projected = distinct.select(
        "*", size("vector").alias("length"), project("vector").alias("position")
    )
    with_cells = projected.drop("vector").withColumn(
        "cell", transform("position", lambda x: floor(x / radius))
    )
    ranked = with_prefix_sums(
        with_cells, ["length", "cell", "position", "vec_id"], number=lit(1)
    )
    return ranked.withColumn(
        "tile", floor(col("number") * col("length") / COMPONENTS_PER_TILE)
    ).drop("cell")


def _find_tile_pairs(tile_assignments: DataFrame, radius: float) -> DataFrame:
    """Return the tile pairs (a, b) within `radius`, one row per member tile. Only neighbouring slabs are joined."""
    corners = [
        array(*(agg_func(col("position")[axis]) for axis in range(BOX_AXES)))
        for agg_func in (F.min, F.max)
    ]
    boxes = tile_assignments.groupBy("length", "tile").agg(*corners)
    boxes_a, boxes_b = (
        boxes.toDF("length", name, f"low_{name}", f"high_{name}") for name in "ab"
    )

    def slab_index(corner: str) -> Column:
        return floor(col(corner)[0] / radius)

    def axis_gap(axis: int) -> Column:
        gap_ab, gap_ba = (
            col(f"low_{x}")[axis] - col(f"high_{y}")[axis] for x, y in ("ab", "ba")
        )
        return greatest(gap_ab, gap_ba, lit(0.0))

    # Tiles are ordered by grid slab, so a later tile cannot start in an earlier slab.
    exploded_a = boxes_a.withColumn(
        "slab", explode(sequence(slab_index("low_a"), slab_index("high_a") + 1))
    )
    tile_pairs = exploded_a.join(
        boxes_b.withColumn("slab", slab_index("low_b")), ["length", "slab"]
    ).filter(
        (col("a") <= col("b"))
        & (sum(axis_gap(axis) ** 2 for axis in range(BOX_AXES)) <= radius**2)
    )
    return checkpoint_and_free_shuffle(
        tile_pairs.select(
            "length", "a", "b", explode(array_distinct(array("a", "b"))).alias("tile")
        )
    )


def _compare_in_waves(
    tiled: DataFrame, tile_pairs: DataFrame, compare: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Compare each tile pair once and return the link results, compacted by `_condensed`."""
    n_tile_copies, n_tiles = tile_pairs.agg(
        count("*"), count_distinct("length", "tile")
    ).first()
    n_cores = tiled.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(
        n_tile_copies / max(COPIES_PER_WAVE * n_tiles, TILES_PER_CORE * n_cores)
    )
    if n_waves > 1:
        tiled = checkpoint_and_free_shuffle(tiled)

    link_results = tiled.sparkSession.createDataFrame([], _LINK_RESULT_SCHEMA).limit(0)
    for wave in range(n_waves):
        wave_pairs = tile_pairs.filter(
            pmod(xxhash64("length", "a", "b"), lit(n_waves)) == wave
        )
        pairs_by_tile = wave_pairs.groupBy("length", "tile").agg(
            collect_list(struct("a", "b")).alias("pairs")
        )
        replicated = join_lookup(tiled, pairs_by_tile, ["length", "tile"]).select(
            *tiled.columns, inline("pairs")
        )
        link_results = _condensed(
            link_results.union(
                replicated.groupBy("length", "a", "b").applyInArrow(
                    compare, _LINK_RESULT_SCHEMA
                )
            )
        )
    return link_results


def _condensed(found: DataFrame) -> DataFrame:
    """Compact link results to one row per vector with its smallest root, preserving link counts and components.

    Extra rows with a null `number` link the vector's other roots to that one. Vectors in a large cluster share these
    edges, so few are needed.
    """
    aggregations = (
        F.sum("n_links").alias("n_links"),
        collect_set("root").alias("roots"),
    )
    by_vector = checkpoint_and_free_shuffle(
        found.groupBy("number", "vec_id").agg(*aggregations)
    ).withColumn("root", array_min("roots"))
    root_edges = (
        by_vector.select(explode("roots").alias("vec_id"), "root")
        .filter("vec_id != root")
        .distinct()
    )
    return by_vector.drop("roots").unionByName(root_edges, allowMissingColumns=True)


def _compute_second_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = sum(
        unit_vectors.T @ unit_vectors
        for unit_vectors in (normalise_rows(batch["vector"]) for batch in batches)
    )
    if np.ndim(moments):
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )


def _project_onto_leading_axes(axes: np.ndarray, vectors: pa.Array) -> pa.Array:
    dims = vectors.value_lengths().to_numpy()
    positions = np.zeros((len(vectors), BOX_AXES))
    for dim in np.unique(dims):
        mask = dims == dim
        positions[mask, :dim] = rotate(
            normalise_rows(vectors.filter(mask)), axes[:, :BOX_AXES]
        )[:, :BOX_AXES]
    return pa.array(list(positions), pa.list_(pa.float64()))
