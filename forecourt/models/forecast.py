"""Forecast a station's daily closing price using only the data available the evening before.

Pump prices follow crude over a week or two, and each station keeps a stable premium over the market. A linear
model therefore predicts the change since the station's last closing price from the crude price change over that
period, at several lags, and from the gap between that price and the market price plus the station's average premium.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    percentile,
    try_divide,
)

from forecourt.analytics.crude import with_crude_close
from forecourt.functions.prices import PLAUSIBLE_PRICE_RANGE
from forecourt.models.features import (
    MARKET_DAY_KEY,
    compute_market_prices,
    get_clean_closing_prices,
)
from forecourt.operators.lookup import join_lookup
from forecourt.schemas import SERIES_KEY
from forecourt.session import materialize

CRUDE_LAG_DAYS = (1, 3, 4, 5, 7, 9, 12)
FEATURES = ("gap_to_usual", *(f"crude_move_{lag}" for lag in CRUDE_LAG_DAYS))

# A larger relative price change is treated as an error or its correction, and is excluded from training.
MAX_PLAUSIBLE_CHANGE = 0.15


def build_price_features(prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Build features for every closing price but the first of its series, using only data from earlier days."""
    closing_prices = materialize(get_clean_closing_prices(prices))
    by_day = Window.partitionBy(*SERIES_KEY).orderBy("p_maj_date")
    previous_price = F.lag("p_prix").over(by_day)
    preceding_days = by_day.rowsBetween(Window.unboundedPreceding, -1)
    avg_premium = avg(col("p_prix") - col("market_price")).over(preceding_days)
    crude_changes = [
        (col(str(lag)) - F.lag(str(lag)).over(by_day)) * previous_price
        for lag in CRUDE_LAG_DAYS
    ]
    feature_exprs = [
        col("market_before") + avg_premium - previous_price,
        *crude_changes,
    ]
    examples = join_lookup(
        closing_prices, _build_market_features(closing_prices, quotes), MARKET_DAY_KEY
    ).select(
        *SERIES_KEY,
        "p_maj_date",
        col("p_prix").alias("actual_price"),
        previous_price.alias("previous_price"),
        *(expr.alias(name) for name, expr in zip(FEATURES, feature_exprs)),
    )
    return examples.dropna(subset="previous_price").fillna(0.0, list(FEATURES))


def _build_market_features(closing_prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the current and previous market price per day and fuel, with one crude close column per lag."""
    previous_market_price = F.lag("market_price").over(
        Window.partitionBy("p_carburant").orderBy("p_maj_date")
    )
    market_prices = compute_market_prices(closing_prices).withColumn(
        "market_before", previous_market_price
    )
    lagged = market_prices.withColumn("lag", explode(lit(list(CRUDE_LAG_DAYS))))
    return (
        with_crude_close(
            lagged, _drop_outlier_quotes(quotes), date_sub("p_maj_date", "lag")
        )
        .groupBy(*market_prices.columns)
        .pivot("lag", list(CRUDE_LAG_DAYS))
        .max("crude_close")
    )


def _drop_outlier_quotes(quotes: DataFrame) -> DataFrame:
    """Drop closes far from the five-quote rolling median. A zero or a typo would propagate to every prediction."""
    rolling_window = (
        Window.partitionBy("ticker").orderBy("quote_date").rowsBetween(-4, 0)
    )
    ratio = try_divide(
        "close_price", percentile("close_price", 0.5).over(rolling_window)
    )
    return (
        quotes.withColumn("ratio", ratio)
        .filter(F.abs(col("ratio") - 1) <= MAX_PLAUSIBLE_CHANGE)
        .drop("ratio")
    )


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit a linear model of the price change in one pass. Return None given fewer than two distinct valid labels."""
    change = col("actual_price") - col("previous_price")
    valid = examples.withColumn("label", change).filter(
        F.abs(change) <= MAX_PLAUSIBLE_CHANGE * col("previous_price")
    )
    if len(valid.select("label").distinct().take(2)) < 2:
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(
        stages=[assembler, LinearRegression(solver="normal", regParam=1e-6)]
    ).fit(valid)


def forecast_prices(
    prices: DataFrame, quotes: DataFrame, score_from: date
) -> DataFrame:
    """Train on the days before `score_from` and predict each closing price from that date onwards."""
    examples = materialize(build_price_features(prices, quotes))
    model = train(examples.filter(col("p_maj_date") < score_from))
    held_out = examples.filter(col("p_maj_date") >= score_from)
    scored = (
        model.transform(held_out)
        if model
        else held_out.withColumn("prediction", lit(0.0))
    )
    min_price, max_price = map(lit, PLAUSIBLE_PRICE_RANGE)
    predicted = least(
        greatest(col("previous_price") + col("prediction"), min_price), max_price
    )
    base_columns = (*SERIES_KEY, "p_maj_date", "actual_price", "previous_price")
    return scored.select(*base_columns, predicted.alias("predicted_price"))
