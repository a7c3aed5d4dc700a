"""Price comparisons across stations, areas and brands."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from forecourt.functions.calendar import month_start
from forecourt.functions.prices import department, mills
from forecourt.operators.grouping import MEDIAN, compute_exact_quantiles
from forecourt.operators.prices import (
    join_station_infos,
    get_closing_prices,
    current_prices,
    get_weekly_prices,
)
from forecourt.session import materialize

UNKNOWN = "unknown"
MOTORWAY, ROAD = "A", "R"

# Minimum population density (people per square km) for a postal code to be classified as town or urban.
TOWN_DENSITY, URBAN_DENSITY = 100, 500


def compute_daily_percentiles(prices: DataFrame) -> DataFrame:
    """Compute exact percentiles of station closing prices per day and fuel, without interpolation."""
    return compute_exact_quantiles(
        get_closing_prices(prices),
        ["p_maj_date", "p_carburant"],
        "p_prix",
        min_price=Fraction(0),
        p10=Fraction(1, 10),
        p50=MEDIAN,
        p90=Fraction(9, 10),
        max_price=Fraction(1),
    ).withColumnRenamed("n", "n_stations")


def roll_up_by_region(prices: DataFrame, communes: DataFrame) -> DataFrame:
    """Roll up monthly update counts, station counts and mean prices per fuel by department, region and country.

    A postal code shared by multiple communes is assigned to the one with the lowest INSEE code.
    """
    area_lookup = communes.groupBy(col("code_postal").alias("s_cp")).agg(
        *(
            min_by(column, "code_insee").alias(column)
            for column in ("reg_nom", "dep_code")
        )
    )
    station_totals = prices.groupBy(
        month_start("p_maj_date").alias("month_start"), "p_carburant", "s_id", "s_cp"
    ).agg(count("*").alias("n"), F.sum("p_prix").alias("total"))
    keys = ["month_start", "p_carburant", "reg_nom", "dep_code"]
    level = (
        when(col("reg_nom").isNull(), "country")
        .when(col("dep_code").isNull(), "region")
        .otherwise("department")
    )
    return (
        station_totals.join(area_lookup, "s_cp", "left")
        .fillna(UNKNOWN, keys[2:])
        .groupingSets([keys, keys[:3], keys[:2]], *keys)
        .agg(
            F.sum("n").alias("n_updates"),
            count_distinct("s_id").alias("n_stations"),
            (F.sum("total") / F.sum("n")).alias("mean_price"),
        )
        .select(
            *keys[:2],
            level.alias("area_level"),
            *keys[2:],
            "n_updates",
            "n_stations",
            "mean_price"
        )
    )


def find_cheapest_by_department(
    prices: DataFrame, station_info: DataFrame, today: date, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` cheapest stations per department and fuel. Spark applies a per-task limit before the shuffle."""
    rank_window = Window.partitionBy("department", "p_carburant").orderBy(
        "p_prix", "s_id"
    )
    ranked = (
        current_prices(prices, today, "s_cp")
        .filter(col("s_cp").isNotNull())
        .select("*", department())
        .withColumn("price_rank", row_number().over(rank_window))
        .filter(col("price_rank") <= top_n)
    )
    return join_station_infos(ranked, station_info).select(
        "department",
        "p_carburant",
        "price_rank",
        "s_id",
        "p_prix",
        "p_maj",
        "nom",
        "marque",
    )


def compare_brands(prices: DataFrame, station_info: DataFrame) -> DataFrame:
    """Compare each brand's closing prices with the same-day market mean, by month. A price_ratio below 1 is cheaper."""
    brand_month_keys = [
        month_start("p_maj_date").alias("month_start"),
        "p_carburant",
        "marque",
    ]
    month_window = Window.partitionBy(
        "s_id", "p_carburant", month_start("p_maj_date")
    ).orderBy("p_maj_date")
    daily_brand_totals = materialize(
        join_station_infos(
            get_closing_prices(prices.filter(col("p_prix") > 0)), station_info
        )
        .withColumn("counts_station", row_number().over(month_window) == 1)
        .groupBy("p_maj_date", "p_carburant", "marque")
        .agg(
            count_if("counts_station").alias("stations"),
            count("*").alias("n"),
            F.sum("p_prix").alias("total"),
        )
    )
    day_keys = ["p_maj_date", "p_carburant"]
    market_means = daily_brand_totals.groupBy(*day_keys).agg(
        (F.sum("total") / F.sum("n")).alias("market_price")
    )
    return (
        daily_brand_totals.join(market_means, day_keys)
        .groupBy(*brand_month_keys)
        .agg(
            F.sum("stations").alias("n_stations"),
            F.sum("n").alias("n_station_days"),
            (F.sum("total") / F.sum("n")).alias("mean_price"),
            (F.sum("total") / F.sum(col("n") * col("market_price"))).alias(
                "price_ratio"
            ),
        )
    )


def compute_motorway_premium(prices: DataFrame) -> DataFrame:
    """Compute weekly median prices per fuel for motorway and road stations, and the difference between them."""
    week_keys = ["week_start", "p_carburant"]
    weekly_prices = get_weekly_prices(
        prices.filter(col("s_pop").isin(MOTORWAY, ROAD)), "s_pop"
    )
    medians = compute_exact_quantiles(
        weekly_prices.withColumn("mills", mills("p_prix")),
        [*week_keys, "s_pop"],
        "mills",
        median=MEDIAN,
    )

    def get_metric(road_type: str, column: str) -> Column:
        return F.max(when(col("s_pop") == road_type, col(column)))

    return medians.groupBy(*week_keys).agg(
        zeroifnull(get_metric(MOTORWAY, "n")).alias("n_motorway"),
        zeroifnull(get_metric(ROAD, "n")).alias("n_road"),
        get_metric(MOTORWAY, "median").alias("motorway_mills"),
        get_metric(ROAD, "median").alias("road_mills"),
        (get_metric(MOTORWAY, "median") - get_metric(ROAD, "median")).alias(
            "premium_mills"
        ),
    )


def aggregate_prices_by_density(
    prices: DataFrame, communes: DataFrame, today: date
) -> DataFrame:
    """Compute station counts and mean current prices per fuel for rural, town and urban postal codes."""
    density = 100 * F.sum("population") / F.sum("superficie_hectare")
    band = (
        when(density < TOWN_DENSITY, "rural")
        .when(density < URBAN_DENSITY, "town")
        .otherwise("urban")
    )
    density_bands = (
        communes.filter(col("population").isNotNull() & (col("superficie_hectare") > 0))
        .groupBy(col("code_postal").alias("s_cp"))
        .agg(band.alias("density_band"))
    )
    return (
        current_prices(prices, today, "s_cp")
        .groupBy("s_cp", "p_carburant")
        .agg(count("*").alias("n"), F.sum("p_prix").alias("total"))
        .join(density_bands, "s_cp", "left")
        .fillna(UNKNOWN, "density_band")
        .groupBy("density_band", "p_carburant")
        .agg(
            F.sum("n").alias("n_stations"),
            (F.sum("total") / F.sum("n")).alias("mean_price"),
        )
    )
