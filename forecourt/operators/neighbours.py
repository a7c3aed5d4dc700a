"""Exact neighbour search among stations, without enumerating all pairs in dense areas.

Points (x, y, z; see `functions.geo`) are bucketed into grid cells, and cells within the search radius of each
other are paired. If no cell pair is dense, points are compared pairwise. Otherwise each cell pair is pruned if it
cannot affect the result, kept as a *block* if all its points are within the radius of each other, compared
pairwise if it is small, or else subdivided into finer cells. This is a dual-tree search (Gray and Moore, "N-body
problems in statistical learning", 2000), run level by level.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from forecourt.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    arc_to_chord_km,
    chord_distance_km,
    length,
)
from forecourt.operators.lookup import join_lookup
from forecourt.operators.proximity import (
    GRID_COLUMNS,
    TIE_TOLERANCE_KM,
    with_other_prefix,
    with_grid_cell,
    distance_sort_key,
    explode_grid_cells,
)
from forecourt.session import materialize, spread

# Maximum number of point comparisons for a brute-force search of a cell pair.
DIRECT_COMPARISONS = 65_536

_LOW = tuple(f"low_{axis}" for axis in AXES)
_HIGH = tuple(f"high_{axis}" for axis in AXES)


@dataclass(frozen=True)
class Neighbourhoods:
    """A search result covering each ordered pair of points within the radius `reach` once, including self-pairs.

    `members` holds each point with its `cell`, once per grid level it descended to. `small` and `blocks` hold
    (cell, other_cell) pairs. All points in a block are neighbours; `blocks` is None if no cell pair was dense.
    """

    reach: float
    members: DataFrame
    small: DataFrame
    blocks: DataFrame | None

    def pairs(self, *upper_bounds: Column) -> DataFrame:
        """Return the neighbour pairs outside blocks, with the neighbour's columns prefixed by `other_`.

        Candidate points are replicated to each cell, so pairs exist only inside the last join and are never shuffled.
        `upper_bounds` are expressions over `members` that tighten each point's search radius.
        """
        candidates = self.small.select("cell", "other_cell").join(
            with_other_prefix(self.members), "other_cell"
        )
        query_points = self.members
        if self.blocks is not None:
            # Only cells in dense areas can be missing from `small`; any other cell is paired at least with itself.
            query_points = query_points.join(
                self.small.select("cell"), "cell", "left_semi"
            )
        # Repartitioning only the larger side also gives the join at least the session's number of shuffle partitions.
        return (
            query_points.withColumn(
                "reach", reduce(least, upper_bounds, lit(self.reach))
            )
            .join(spread(candidates, "cell"), "cell")
            .filter(chord_distance_km() <= col("reach"))
            .drop("cell", "other_cell", "reach")
        )


def find_neighbourhoods(
    points: DataFrame, km: float, keys: Sequence[str] = ()
) -> Neighbourhoods:
    """Find the points with equal `keys` that are at most `km` apart. `points` is read several times."""
    radius = arc_to_chord_km(km)

    def filter_partly_in_range(cell_pairs: DataFrame) -> DataFrame:
        return cell_pairs.filter(col("farthest") > radius)

    return _search_cells(points, radius, keys, filter_partly_in_range)


def find_nearest_neighbours(
    points: DataFrame, km: float, id_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Find each point's nearest neighbour within `km`, returning its id, `keys` and neighbour_id.

    Points must have distinct positions. Ties are broken by smallest id, and points without a neighbour are omitted.
    """

    def filter_nearest_candidates(cell_pairs: DataFrame) -> DataFrame:
        has_other_point = (col("cell") != col("other_cell")) | (col("size") > 1)
        upper_bound = F.min(when(has_other_point, col("farthest"))).over(
            Window.partitionBy("cell")
        )
        return cell_pairs.withColumn("assured", upper_bound).filter(
            col("closest") <= col("assured") + TIE_TOLERANCE_KM
        )

    # The distance to any other point in the same cell is an upper bound on the nearest-neighbour distance.
    cell_window = Window.partitionBy("cell").orderBy("z")
    upper_bounds = (
        length([col(axis) - shift(axis).over(cell_window) for axis in AXES])
        for shift in (lag, lead)
    )
    other_id_col = f"other_{id_col}"
    return (
        _search_cells(points, arc_to_chord_km(km), keys, filter_nearest_candidates)
        .pairs(*(bound + TIE_TOLERANCE_KM for bound in upper_bounds))
        .filter(col(id_col) != col(other_id_col))
        .groupBy(id_col, *keys)
        .agg(
            F.min(distance_sort_key(chord_distance_km(), other_id_col))[
                other_id_col
            ].alias("neighbour_id")
        )
    )


def patch(km: float) -> Column:
    """Return each row's patch id. A patch is a grid cell small enough that all its points are within `km` of each other."""
    cell_size = _initial_cell_size(arc_to_chord_km(km))
    cells_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / cell_size) + 2
    if cells_per_axis**3 >= 2**63:
        raise ValueError(
            f"{km} km is too short a distance to number the patches of the Earth."
        )
    return reduce(
        lambda acc, axis: acc * cells_per_axis + floor(col(axis) / cell_size),
        AXES,
        lit(0),
    )


def build_patch_edges(points: DataFrame, km: float) -> DataFrame:
    """Build edges (node, other) between patches that have points at most `km` apart."""
    radius = arc_to_chord_km(km)
    edge_cols = ["patch", "other_patch"]

    def filter_unconnected(cell_pairs: DataFrame) -> DataFrame:
        connected = (
            cell_pairs.filter(col("farthest") <= radius).select(*edge_cols).distinct()
        )
        return cell_pairs.join(connected, edge_cols, "left_anti")

    neighbourhoods = _search_cells(
        points.withColumn("patch", patch(km)),
        radius,
        (),
        filter_unconnected,
        labels=["patch"],
    )
    edges = neighbourhoods.pairs().select(*edge_cols)
    if neighbourhoods.blocks is not None:
        edges = edges.union(neighbourhoods.blocks.select(*edge_cols))
    return edges.toDF("node", "other")


def _search_cells(
    points: DataFrame,
    radius: float,
    keys: Sequence[str],
    filter_unresolved: Callable[[DataFrame], DataFrame],
    labels: Sequence[str] = (),
) -> Neighbourhoods:
    """Run the dual-tree search over successively finer grid levels.

    `filter_unresolved` selects the cell pairs that need further search, using their `closest` and `farthest`
    distance bounds. It may also use the `labels` columns, which must be constant within a first-level cell.
    """
    is_dense = col("size") > DIRECT_COMPARISONS / col("other_size")
    cell_size = _initial_cell_size(radius)
    members = points.withColumn("cell", _cell_key(0, cell_size, keys))
    cell_pairs = _filter_pairs_within_radius(
        _pair_adjacent_cells(
            _compute_bounding_boxes(members, [*keys, *labels]), radius, keys
        ),
        radius,
    )
    if cell_pairs.filter(is_dense).isEmpty():
        return Neighbourhoods(radius, members, cell_pairs, None)

    levels, small_pairs, blocks = [], [], []
    while True:
        unresolved_pairs = materialize(filter_unresolved(cell_pairs))
        levels.append(members)
        small_pairs.append(unresolved_pairs.filter(~is_dense))
        blocks.append(cell_pairs.filter(col("farthest") <= radius))
        dense_pairs = unresolved_pairs.filter(is_dense)
        max_width = dense_pairs.select(F.max("width")).first()[0]
        if max_width is None:
            break
        # Dividing by a power of two keeps cells nested. Sizing by the widest box skips levels where no cell would split.
        cell_size /= 2 ** math.ceil(math.log2(2 * cell_size / max_width))
        parents = dense_pairs.select(
            explode(array("cell", "other_cell")).alias("cell")
        ).distinct()
        children = materialize(
            join_lookup(members, parents, ["cell"], "left_semi")
            .withColumnRenamed("cell", "parent")
            .withColumn("cell", _cell_key(len(levels), cell_size, keys))
        )
        cell_pairs = _filter_pairs_within_radius(
            _pair_child_cells(
                dense_pairs, _compute_bounding_boxes(children, ["parent", *labels])
            ),
            radius,
        )
        members = children.drop("parent")
    return Neighbourhoods(
        radius,
        *(reduce(DataFrame.unionByName, dfs) for dfs in (levels, small_pairs, blocks)),
    )


def _initial_cell_size(radius: float) -> float:
    """Return a cell size for which the cell's diagonal is shorter than `radius`."""
    return radius / 2


def _cell_key(level: int, cell_size: float, keys: Sequence[str]) -> Column:
    """Build a cell key without floats. Spark normalizes floating-point join keys, which causes a redundant shuffle."""
    cell_indices = (floor(col(axis) / cell_size).alias(axis) for axis in AXES)
    return struct(*cell_indices, lit(level).alias("level"), *keys)


def _compute_bounding_boxes(
    members: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Compute the point count and axis-aligned bounding box of each cell."""
    return members.groupBy("cell", *passthrough_cols).agg(
        count("*").alias("size"),
        *(F.min(axis).alias(min_col) for axis, min_col in zip(AXES, _LOW)),
        *(F.max(axis).alias(max_col) for axis, max_col in zip(AXES, _HIGH)),
    )


def _pair_adjacent_cells(
    boxes: DataFrame, radius: float, keys: Sequence[str]
) -> DataFrame:
    """Pair nearby first-level cells by joining on a coarser grid, which holds a bounded number of them per cell."""
    cell_size = 4 * radius
    other_boxes = with_other_prefix(
        with_grid_cell(boxes, _LOW, cell_size), *keys, *GRID_COLUMNS
    )
    return (
        explode_grid_cells(boxes, _LOW, _HIGH, radius, cell_size)
        .join(other_boxes, [*keys, *GRID_COLUMNS])
        .drop(*keys, *GRID_COLUMNS)
    )


def _pair_child_cells(cell_pairs: DataFrame, children: DataFrame) -> DataFrame:
    parents = cell_pairs.select(
        col("cell").alias("parent"), col("other_cell").alias("other_parent")
    )
    child_pairs = (
        spread(parents, *parents.columns)
        .join(children, "parent")
        .join(with_other_prefix(children), "other_parent")
    )
    return child_pairs.drop("parent", "other_parent")


def _filter_pairs_within_radius(cell_pairs: DataFrame, radius: float) -> DataFrame:
    """Keep cell pairs that may contain neighbours, adding their boxes' min and max chord distance and max width."""
    min_deltas, max_deltas, widths = [], [], []
    for min_col, max_col in zip(_LOW, _HIGH):
        start, end, other_start, other_end = map(
            col, (min_col, max_col, f"other_{min_col}", f"other_{max_col}")
        )
        min_deltas.append(greatest(start - other_end, other_start - end, lit(0.0)))
        max_deltas.append(greatest(end - other_start, other_end - start))
        widths += [end - start, other_end - other_start]
    box_cols = [prefix + name for prefix in ("", "other_") for name in (*_LOW, *_HIGH)]
    distances = {
        "closest": length(min_deltas),
        "farthest": length(max_deltas),
        "width": greatest(*widths),
    }
    return materialize(
        cell_pairs.withColumns(distances)
        .drop(*box_cols)
        .filter(col("closest") <= radius)
    )
