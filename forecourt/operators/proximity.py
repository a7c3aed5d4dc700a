"""Exact distance joins between stations and a table of places, such as the communes.

Both sides have x, y and z columns (see `functions.geo`). Each place is replicated to the few grid cells within the
search radius, so a station is compared only with nearby places, regardless of how many stations share its cell.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, rint, sequence, struct, when

from forecourt.functions.geo import (
    AXES,
    HALF_CIRCUMFERENCE_KM,
    arc_to_chord_km,
    chord_distance_km,
    great_circle_km,
)
from forecourt.session import materialize

GRID_COLUMNS = tuple(f"grid_{axis}" for axis in AXES)

INITIAL_RADIUS_KM = 25.0
RADIUS_GROWTH_FACTOR = 4

# Distances are compared at micrometre precision so that floating-point error does not decide ties.
TIE_TOLERANCE_KM = 1e-9


def with_other_prefix(df: DataFrame, *excluded_cols: str) -> DataFrame:
    """Prefix all columns except `excluded_cols` with `other_`, to disambiguate the right side of a join."""
    return df.toDF(
        *(
            column if column in excluded_cols else f"other_{column}"
            for column in df.columns
        )
    )


def with_grid_cell(
    df: DataFrame, coord_cols: Sequence[str], cell_size: float
) -> DataFrame:
    """Add the indices of the grid cell that contains each row's point."""
    return df.withColumns(
        {
            grid_col: floor(col(axis) / cell_size)
            for grid_col, axis in zip(GRID_COLUMNS, coord_cols)
        }
    )


def explode_grid_cells(
    df: DataFrame,
    min_cols: Sequence[str],
    max_cols: Sequence[str],
    radius: float,
    cell_size: float,
) -> DataFrame:
    """Replicate each row for every grid cell that overlaps its bounding box, expanded by `radius`."""
    for grid_col, min_col, max_col in zip(GRID_COLUMNS, min_cols, max_cols):
        cells = sequence(
            floor((col(min_col) - radius) / cell_size),
            floor((col(max_col) + radius) / cell_size),
        )
        df = df.withColumn(grid_col, explode(cells))
    return df


def join_places_within(
    points: DataFrame, places: DataFrame, km: float, how: str = "inner"
) -> DataFrame:
    """Join each point to the places at most `km` away, adding their columns and distance_km."""
    radius = arc_to_chord_km(km)
    rename_map = {column: f"other_{column}" for column in (*AXES, *GRID_COLUMNS)}
    place_cells = explode_grid_cells(
        places, AXES, AXES, radius, radius
    ).withColumnsRenamed(rename_map)
    same_cell = [
        col(grid_col) == col(rename_map[grid_col]) for grid_col in GRID_COLUMNS
    ]
    return (
        with_grid_cell(points, AXES, radius)
        .join(place_cells, [*same_cell, chord_distance_km() <= radius], how)
        .withColumn("distance_km", great_circle_km(chord_distance_km()))
        .drop(*GRID_COLUMNS, *rename_map.values())
    )


def join_nearest_place(
    points: DataFrame, places: DataFrame, place_id_col: str
) -> DataFrame:
    """Add the nearest place's id and distance_km to each point, with no distance limit.

    The search radius expands only for points that are still unmatched. Ties are broken by smallest id.
    """
    matches = []
    unmatched, km = points, INITIAL_RADIUS_KM
    while True:
        candidate = when(
            col(place_id_col).isNotNull(),
            distance_sort_key(col("distance_km"), place_id_col),
        )
        search_results = materialize(
            join_places_within(unmatched, places, km, "left")
            .groupBy(*points.columns)
            .agg(F.min(candidate).alias("nearest"))
        )
        matches.append(search_results.filter(col("nearest").isNotNull()))
        unmatched = search_results.filter(col("nearest").isNull()).drop("nearest")
        if km >= HALF_CIRCUMFERENCE_KM or unmatched.isEmpty():
            break
        km *= RADIUS_GROWTH_FACTOR
    return reduce(DataFrame.union, matches).select(
        *points.columns, f"nearest.{place_id_col}", "nearest.distance_km"
    )


def distance_sort_key(distance_km: Column, tie_breaker: str) -> Column:
    """Build a struct that sorts by rounded distance, then `tie_breaker`, and includes the exact distance_km."""
    return struct(
        rint(distance_km / TIE_TOLERANCE_KM).alias("order"),
        tie_breaker,
        distance_km.alias("distance_km"),
    )
