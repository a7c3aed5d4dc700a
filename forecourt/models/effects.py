"""Two-way fixed effects model that separates station price levels from daily market movements.

Per fuel, closing prices are fitted as mean + station effect + day effect, with a ridge penalty of 1. Given the
day effects, a station's effect is a shrunken mean of its residuals. Substituting it eliminates the station effects
from the normal equations and leaves one equation per day. The conjugate gradient method solves those without forming
the days-by-days matrix: each iteration is one pass over the series, in which a task emits one partial sum per day.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_from_unix_date,
    inline,
    lit,
    pmod,
    struct,
    unix_date,
)

from forecourt.models.features import get_clean_closing_prices
from forecourt.operators.lookup import LookupTable
from forecourt.schemas import SERIES_KEY
from forecourt.session import materialize

L2_PENALTY = 1.0

# Fuels are hashed into chunks of roughly this many unknowns. The fuels in a chunk are solved together.
DAYS_PER_CHUNK = 1_000_000

# The solver has converged when no day's residual exceeds this many euros per observation.
TOLERANCE = 1e-12


def fit_station_and_day_levels(prices: DataFrame) -> DataFrame:
    """Fit the price_level (mean plus effect) of every station and every day, per fuel."""
    series = materialize(
        get_clean_closing_prices(prices)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_days"),
            F.sum("p_prix").alias("total"),
            collect_list(struct(unix_date("p_maj_date").alias("day"), "p_prix")).alias(
                "closings"
            ),
        )
        .withColumn("weight", 1 / (col("n_days") + L2_PENALTY))
    )
    observations = series.select("*", inline("closings")).drop("closings")
    day_effects = LookupTable(
        _fit_day_effects(series, observations), ["p_carburant", "day"]
    )

    residual = col("p_prix") - col("mean") - col("effect")
    station_levels = (
        day_effects.attach_to(observations)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n"),
            (F.max("mean") + F.sum(residual * col("weight"))).alias("level"),
        )
        .select("p_carburant", lit("station"), col("s_id").cast("string"), "n", "level")
    )
    day_levels = day_effects.table.select(
        "p_carburant",
        lit("day"),
        date_from_unix_date("day").cast("string"),
        "n",
        col("mean") + col("effect"),
    )
    levels = station_levels.union(day_levels)
    return levels.toDF(
        "p_carburant", "effect_kind", "member", "n_observations", "price_level"
    )


def _fit_day_effects(series: DataFrame, observations: DataFrame) -> DataFrame:
    daily_stats = materialize(
        observations.groupBy("p_carburant", "day").agg(
            count("*").alias("n"),
            F.sum("p_prix").alias("day_total"),
            F.sum(col("total") * col("weight")).alias("station_part"),
            F.sum("weight").alias("day_weight"),
        )
    )
    n_chunks = daily_stats.count() // DAYS_PER_CHUNK + 1
    chunk_filters = (
        pmod(F.hash("p_carburant"), lit(n_chunks)) == chunk_id
        for chunk_id in range(n_chunks)
    )
    return reduce(
        DataFrame.union,
        (
            materialize(
                _solve_day_effects(
                    daily_stats.filter(in_chunk), series.filter(in_chunk)
                )
            )
            for in_chunk in chunk_filters
        ),
    )


def _solve_day_effects(daily_stats: DataFrame, series: DataFrame) -> DataFrame:
    table = daily_stats.toArrow().sort_by(
        [("p_carburant", "ascending"), ("day", "ascending")]
    )
    fuels = pc.unique(table["p_carburant"])
    fuel_idx = pc.index_in(table["p_carburant"], fuels).to_numpy()
    sums = table.select(["n", "day_total", "station_part", "day_weight"])
    n, total, station_part, weight = (column.to_numpy() for column in sums.columns)
    mean = (np.bincount(fuel_idx, total) / np.bincount(fuel_idx, n))[fuel_idx]
    series_days = series.select("p_carburant", "weight", "closings.day")
    cells = _encode_fuel_day_keys(fuel_idx, table["day"].to_numpy())

    def matvec(effects: np.ndarray) -> np.ndarray:
        partial_sums = series_days.mapInArrow(
            partial(_compute_absorbed_effects, fuels, cells, effects),
            "cell long, part double",
        )
        absorbed = (
            partial_sums.groupBy("cell")
            .agg(F.sum("part").alias("part"))
            .toArrow()
            .sort_by("cell")
        )
        return (n + L2_PENALTY) * effects - absorbed["part"].to_numpy()

    effects = _solve_conjugate_gradient(
        matvec, total - station_part - mean * weight, n + L2_PENALTY - weight, fuel_idx
    )
    solved = (
        table.select(["p_carburant", "day", "n"])
        .append_column("mean", [mean])
        .append_column("effect", [effects])
    )
    return daily_stats.sparkSession.createDataFrame(solved)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    fuel_idx: np.ndarray,
) -> np.ndarray:
    """Solve every fuel's linear system at once, with per-fuel step sizes and a Jacobi (diagonal) preconditioner."""

    def ratio_by_fuel(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        numerator = np.bincount(fuel_idx, numerator)
        denominator = np.bincount(fuel_idx, denominator)
        return np.divide(
            numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
        )[fuel_idx]

    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    while np.abs(residual / diagonal).max(initial=0) > TOLERANCE:
        product = matvec(direction)
        scaled_sq_residual = residual**2 / diagonal
        step_size = ratio_by_fuel(scaled_sq_residual, direction * product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal
            + ratio_by_fuel(residual**2 / diagonal, scaled_sq_residual) * direction
        )
    return solution


def _compute_absorbed_effects(
    fuels: pa.Array,
    cells: np.ndarray,
    effects: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each fuel-day key in `cells`, sum the part of the day `effects` absorbed by stations that posted that day."""
    partial_sums = np.zeros(len(cells))
    for batch in batches:
        row_idx = pc.list_parent_indices(batch["day"]).to_numpy()
        fuel_idx = pc.index_in(batch["p_carburant"], fuels).to_numpy()
        cell_idx = np.searchsorted(
            cells,
            _encode_fuel_day_keys(fuel_idx[row_idx], batch["day"].flatten().to_numpy()),
        )
        station_effects = batch["weight"].to_numpy() * np.bincount(
            row_idx, effects[cell_idx]
        )
        partial_sums += np.bincount(cell_idx, station_effects[row_idx], len(cells))
    yield pa.record_batch({"cell": np.arange(len(cells)), "part": partial_sums})


def _encode_fuel_day_keys(fuel_idx: np.ndarray, day: np.ndarray) -> np.ndarray:
    return (fuel_idx.astype(np.int64) << 32) + day
