"""Predict a station's brand from its pricing. Chains reprice centrally, at fixed hours and with fixed last digits."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    datediff,
    lit,
    minute,
    radians,
    sin,
    weekday,
    when,
)

from forecourt.analytics.dashboard import DISPLAYED_FUELS
from forecourt.analytics.market import MOTORWAY
from forecourt.analytics.stations import standardise_brand_spellings
from forecourt.functions.prices import is_plausible_price, mills
from forecourt.models.features import (
    MARKET_DAY_KEY,
    compute_market_prices,
    fraction_where,
)
from forecourt.operators.lookup import join_lookup
from forecourt.operators.prices import join_station_infos
from forecourt.session import materialize


def build_station_features(prices: DataFrame) -> DataFrame:
    """Build one feature vector per station in a single pass over its rows."""
    day, hour = col("p_maj_date"), F.hour("p_maj")
    time_of_day_angle = radians(15 * hour + minute("p_maj") / 4)
    feature_exprs = [
        avg(sin(time_of_day_angle)),
        avg(cos(time_of_day_angle)),
        *(fraction_where(hour.between(start, start + 1)) for start in range(0, 24, 2)),
        fraction_where(weekday(day) >= 5),
        count("*") / (datediff(F.max(day), F.min(day)) + 1),
        fraction_where(mills("p_prix") % 10 == 9),
        coalesce(
            avg(when(is_plausible_price(), col("p_prix") / col("market_price"))),
            lit(1.0),
        ),
        fraction_where(col("s_pop") == MOTORWAY),
        *(fraction_where(col("p_carburant") == fuel) for fuel in DISPLAYED_FUELS),
    ]
    updates = prices.select("s_id", "s_pop", "p_maj", "p_prix", *MARKET_DAY_KEY)
    return (
        join_lookup(
            updates,
            compute_market_prices(updates.filter(is_plausible_price())),
            MARKET_DAY_KEY,
            "left",
        )
        .groupBy("s_id")
        .agg(array_to_vector(array(*feature_exprs)).alias("features"))
    )


def train(stations: DataFrame) -> PipelineModel:
    """Fit a random forest to predict marque from features, normalising each brand to its most frequent spelling."""
    spellings = standardise_brand_spellings(stations).select(
        "marque", coalesce("standard_marque", "marque").alias("brand")
    )
    examples = join_lookup(stations, spellings, ["marque"])
    label_indexer = StringIndexer(inputCol="brand", outputCol="label").fit(examples)
    classifier = RandomForestClassifier(numTrees=30, maxDepth=7, seed=0)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_marque", labels=label_indexer.labels
    )
    return Pipeline(stages=[classifier, label_converter]).fit(
        label_indexer.transform(examples)
    )


def predict_brands(
    prices: DataFrame, station_infos: DataFrame, held_out: Column
) -> DataFrame:
    """Predict brands for unlabelled stations and for the `held_out` stations used to evaluate accuracy."""
    stations = materialize(
        join_station_infos(
            build_station_features(prices), station_infos.filter(col("marque") != "")
        )
    )
    should_score = col("marque").isNull() | held_out
    training = stations.filter(~should_score)
    scored = stations.filter(should_score)
    if training.isEmpty():
        scored = scored.withColumn("predicted_marque", lit(None).cast("string"))
    else:
        scored = train(training).transform(scored)
    return scored.select(
        "s_id", col("marque").alias("known_marque"), "predicted_marque"
    )
