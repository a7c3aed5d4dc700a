"""Rank station-days by their deviation from the station's own baseline.

Each day has four signals. A station's baseline is the median of each signal and the typical deviation from it. Both
use quantiles, so they are robust to outliers. For a station with little history, the typical deviation is shrunk
heavily towards that of its brand.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_first,
    explode,
    greatest,
    lag,
    least,
    lit,
    log,
    log2,
    median,
    percentile,
    percentile_approx,
    rint,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from forecourt.analytics.crude import LITRES_PER_BARREL, with_crude_close
from forecourt.models.features import MARKET_DAY_KEY, is_at_night
from forecourt.operators.grouping import MEDIAN, compute_exact_quantiles
from forecourt.operators.lookup import join_lookup
from forecourt.operators.prices import LATEST_PRICE_ORDER, join_station_infos
from forecourt.schemas import SERIES_KEY
from forecourt.session import materialize

# Lower bound on each signal's baseline deviation, so that a low-variance station is not flagged
# for a negligible change.
MIN_SIGNAL_SCALES = {
    "price_level": 0.01,  # largest deviation from the station's usual premium over the market, in euros
    "price_move": 0.02,  # closing price change net of the per-litre crude change, in euros
    "activity": 0.5,  # log of the row count
    "night_posting": 0.25,  # fraction of rows posted at night
}

# Weight of the brand-level prior, in equivalent days of station history.
BRAND_PRIOR_DAYS = 10

# 90% of a normal distribution lies within this many standard deviations of the mean.
_Z_SCORE_90 = 1.645


def compute_anomaly_scores(
    prices: DataFrame, station_infos: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return each station-day with its anomaly_score, top contributing signal (reason) and 1-based review_rank."""
    by_station = Window.partitionBy("s_id")
    deviations = materialize(
        compute_daily_signals(prices, quotes).withColumns(
            {
                signal: F.abs(col(signal) - median(signal).over(by_station))
                for signal in MIN_SIGNAL_SCALES
            }
        )
    )
    z_scores = {
        signal: col(signal) / col(f"usual_{signal}") for signal in MIN_SIGNAL_SCALES
    }
    top_signal = greatest(
        *(struct(z.alias("z"), lit(name).alias("name")) for name, z in z_scores.items())
    )
    scored = deviations.join(
        _compute_baseline_deviations(deviations, station_infos), "s_id"
    ).select(
        "s_id",
        "p_maj_date",
        "marque",
        "n_updates",
        (rint(100 * sqrt(sum(z * z for z in z_scores.values()))) / 100).alias(
            "anomaly_score"
        ),
        top_signal["name"].alias("reason"),
    )
    return _with_rank(materialize(scored))


def compute_daily_signals(prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute n_updates and the anomaly signals for each station-day that has price updates."""
    daily_stats = materialize(
        prices.groupBy(*SERIES_KEY, "p_maj_date").agg(
            F.max(struct(*LATEST_PRICE_ORDER))["p_prix"].alias("closing"),
            F.min("p_prix").alias("lowest"),
            F.max("p_prix").alias("highest"),
            count("*").alias("n_updates"),
            count_if(is_at_night()).alias("n_at_night"),
        )
    )
    market = compute_exact_quantiles(
        daily_stats, MARKET_DAY_KEY, "closing", market=MEDIAN
    ).drop("n")
    market_with_crude = with_crude_close(market, quotes, col("p_maj_date")).drop(
        "quote_date"
    )

    by_series = Window.partitionBy(*SERIES_KEY)
    by_day = by_series.orderBy("p_maj_date")
    expected = col("market") + median(col("closing") - col("market")).over(by_series)
    pump_change = col("closing") - lag("closing").over(by_day)
    crude_change = (
        zeroifnull(col("crude_close") - lag("crude_close").over(by_day))
        / LITRES_PER_BARREL
    )
    max_deviation = greatest(
        col("highest") - col("expected"), col("expected") - col("lowest")
    )
    return (
        join_lookup(daily_stats, market_with_crude, MARKET_DAY_KEY)
        .repartition("s_id")
        .withColumns({"expected": expected, "move": F.abs(pump_change - crude_change)})
        .groupBy("s_id", "p_maj_date")
        .agg(
            F.sum("n_updates").alias("n_updates"),
            F.max(max_deviation).alias("price_level"),
            zeroifnull(F.max("move")).alias("price_move"),
            log(F.sum("n_updates")).alias("activity"),
            (F.sum("n_at_night") / F.sum("n_updates")).alias("night_posting"),
        )
    )


def _compute_baseline_deviations(
    deviations: DataFrame, station_infos: DataFrame
) -> DataFrame:
    scales = (
        (percentile(signal, 0.9) / _Z_SCORE_90).alias(signal)
        for signal in MIN_SIGNAL_SCALES
    )
    stats = deviations.groupBy("s_id").agg(count("*").alias("n_days"), *scales)
    stations = materialize(
        join_station_infos(stats, station_infos).withColumn(
            "brand", coalesce("marque", lit(""))
        )
    )
    brands = stations.groupBy("brand").agg(
        *(
            percentile_approx(signal, 0.5).alias(f"brand_{signal}")
            for signal in MIN_SIGNAL_SCALES
        )
    )
    station_weight = col("n_days") / (col("n_days") + BRAND_PRIOR_DAYS)

    def shrink(signal: str) -> Column:
        return station_weight * col(signal) + (1 - station_weight) * col(
            f"brand_{signal}"
        )

    baselines = (
        greatest(shrink(name), lit(floor)).alias(f"usual_{name}")
        for name, floor in MIN_SIGNAL_SCALES.items()
    )
    return join_lookup(stations, brands, ["brand"]).select("s_id", "marque", *baselines)


def _with_rank(scored: DataFrame) -> DataFrame:
    """Rank rows by descending score, with ties sharing a rank, while avoiding a single-partition sort.

    Distinct scores are ranked within bands that double in width. Each band also gets one null-score row, which holds
    the row count of all higher bands and acts as the rank offset.
    """
    score_band = F.floor(log2(1 + least("anomaly_score", lit(1e9))))
    by_score_desc = Window.partitionBy("band").orderBy(
        desc_nulls_first("anomaly_score")
    )
    ranks = (
        scored.withColumn("band", explode(sequence(lit(0), score_band)))
        .groupBy(
            "band",
            when(col("band") == score_band, col("anomaly_score")).alias(
                "anomaly_score"
            ),
        )
        .count()
        .select(
            "anomaly_score",
            (F.sum("count").over(by_score_desc) - col("count") + 1).alias(
                "review_rank"
            ),
        )
        .filter(col("anomaly_score").isNotNull())
    )
    return join_lookup(scored, ranks, ["anomaly_score"]).select(
        *scored.columns, "review_rank"
    )
