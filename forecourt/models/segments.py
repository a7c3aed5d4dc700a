"""Cluster stations by pricing behaviour: price level, update frequency and share of night-time updates."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    datediff,
    lit,
    stddev_pop,
)

from forecourt.functions.prices import is_plausible_price
from forecourt.models.features import (
    MARKET_DAY_KEY,
    is_at_night,
    compute_market_prices,
    get_clean_closing_prices,
    fraction_where,
)
from forecourt.operators.lookup import join_lookup
from forecourt.session import materialize, run_concurrently

FEATURES = ("price_level", "pace", "night_share")

# Minimum number of dates with a closing price for a station's features to be reliable.
MIN_DATES = 10

# K-means can converge to a poor local minimum, so run it with several seeds and keep the best model.
KMEANS_RUNS = 3


def build_pricing_features(prices: DataFrame) -> DataFrame:
    """Compute each station's mean ratio to the market price, share of days with a post and share of night-time rows."""
    post_date = col("p_maj_date")
    closing_prices = materialize(get_clean_closing_prices(prices))
    station_stats = (
        join_lookup(
            closing_prices, compute_market_prices(closing_prices), MARKET_DAY_KEY
        )
        .groupBy("s_id")
        .agg(
            avg(col("p_prix") / col("market_price")).alias("price_level"),
            count_distinct(post_date).alias("n_dates"),
            (
                count_distinct(post_date)
                / (datediff(F.max(post_date), F.min(post_date)) + 1)
            ).alias("pace"),
        )
    )
    night_shares = (
        prices.filter(is_plausible_price())
        .groupBy("s_id")
        .agg(fraction_where(is_at_night()).alias("night_share"))
    )
    return (
        station_stats.filter(col("n_dates") >= MIN_DATES)
        .join(night_shares, "s_id")
        .select("s_id", *FEATURES)
    )


def assign_pricing_segments(prices: DataFrame, n_segments: int = 4) -> DataFrame:
    """Return each station's features and k-means segment. Features are scaled to unit variance for clustering."""
    stations = materialize(build_pricing_features(prices))
    stddevs = stations.select(*map(stddev_pop, FEATURES)).first()
    scaled_features = [
        col(feature) / stddev
        for feature, stddev in zip(FEATURES, stddevs)
        if (stddev or 0) > 1e-12
    ]
    if not scaled_features:
        return stations.withColumn("segment", lit(0))
    vectorized = stations.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    estimators = [
        KMeans(k=n_segments, seed=seed, tol=1e-2, predictionCol="segment")
        for seed in range(KMEANS_RUNS)
    ]
    models = run_concurrently(
        prices.sparkSession,
        *(partial(estimator.fit, vectorized) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectorized)
        .drop("features")
    )
