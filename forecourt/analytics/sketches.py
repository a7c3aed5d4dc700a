"""Sketch-based approximate aggregations: a single pass, with shuffle size independent of row count."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
)

from forecourt.functions.calendar import month_start
from forecourt.schemas import BINARY, DATE, LONG, STRING, struct_of
from forecourt.storage.versioned import VersionedTable

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_PRECISION = 14

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


class StationSketches:
    """Stored HyperLogLog sketches of reporting stations per day and fuel, mergeable over any date range."""

    def __init__(self, spark: SparkSession, root: str):
        schema = struct_of(
            p_maj_date=DATE, p_carburant=STRING, n_rows=LONG, stations=BINARY
        )
        self.table = VersionedTable(spark, root, schema, part=month_start("p_maj_date"))

    def replace_days(self, prices: DataFrame) -> None:
        """Upsert the sketches for each day in `prices`, which must contain all rows for those days."""
        sketches = prices.groupBy("p_maj_date", "p_carburant").agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("s_id", HLL_PRECISION).alias("stations"),
        )
        self.table.upsert(sketches, ["p_maj_date"])

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return row counts and approximate distinct station counts per fuel over an inclusive date range."""
        daily_sketches = self.table.read().filter(
            col("p_maj_date").between(start_date, end_date)
        )
        return daily_sketches.groupBy("p_carburant").agg(*_sketch_aggregates())

    def by_month(self) -> DataFrame:
        """Return row counts and approximate distinct station counts per month and fuel.

        Total rows have the period `all` or a null fuel.
        """
        daily_sketches = self.table.read().withColumn(
            "period", date_format("p_maj_date", "yyyy-MM")
        )
        return (
            daily_sketches.cube("period", "p_carburant")
            .agg(*_sketch_aggregates())
            .fillna("all", "period")
        )


def _sketch_aggregates() -> tuple[Column, Column]:
    approx_stations = hll_sketch_estimate(hll_union_agg("stations"))
    return F.sum("n_rows").alias("n_rows"), approx_stations.alias("approx_stations")


def estimate_monthly_quantiles(
    prices: DataFrame, percentiles: Sequence[int] = (1, 10, 50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of all posted prices per month and fuel. Each is an observed price, not an interpolation."""
    quantiles = percentile_approx(
        "p_prix", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        prices.groupBy(month_start("p_maj_date").alias("month_start"), "p_carburant")
        .agg(
            count("*").alias("n_rows"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("*", explode("quantiles").alias("pct", "approx_price"))
        .select("month_start", "p_carburant", "pct", "n_rows", "approx_price")
    )


def find_heavy_hitters(prices: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every station with at least `min_share` of a month's rows, and none with less than half that share."""
    # This many counters bound the error to a tenth of min_share, so a threshold midway between the two limits is safe.
    num_counters = int(40 / min_share)
    threshold = 0.75 * min_share
    top_stations = expr(f"approx_top_k(s_id, {int(2 / min_share)}, {num_counters})")
    return (
        prices.groupBy(month_start("p_maj_date").alias("month_start"))
        .agg(count("*").alias("month_rows"), top_stations.alias("frequent"))
        .select("*", inline("frequent").alias("s_id", "approx_rows"))
        .filter(col("approx_rows") >= threshold * col("month_rows"))
        .select("month_start", "s_id", "month_rows", "approx_rows")
    )
