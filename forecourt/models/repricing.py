"""Predict the daily probability that a station posts prices, to distinguish normal inactivity from a feed outage."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    log,
    log1p,
    rint,
    row_number,
)

from forecourt.functions.calendar import date_series
from forecourt.operators.grouping import table_max
from forecourt.session import materialize

# Weight of the prior, in weeks of observations, when smoothing a station's weekday rate towards its overall rate.
PRIOR_WEEKS = 4

_WEEKDAYS = tuple(f"is_weekday_{day}" for day in range(1, 7))
FEATURES = ("habit", "weekday_habit", "silence", "overdue", *_WEEKDAYS)


def build_posting_features(prices: DataFrame) -> DataFrame:
    """Build one row per station and day, with features computed from earlier days only.

    Covers the days after the station's first post and before the table's last date, which is incomplete.
    """
    post_date = F.col("p_maj_date")
    target_date = F.col("target_date")
    station_window = Window.partitionBy("s_id").orderBy(post_date)
    last_target_date = least("next_post", date_sub(table_max(prices, "p_maj_date"), 1))
    station_days = (
        prices.select("s_id", post_date)
        .distinct()
        .withColumns(
            {
                "first_post": F.min(post_date).over(station_window),
                "next_post": lead(post_date).over(station_window),
                "n_posts": row_number().over(station_window),
            }
        )
        .withColumn("targets", date_series(date_add(post_date, 1), last_target_date))
        .withColumn("target_date", explode("targets"))
        .withColumn("posted", target_date.eqNullSafe(F.col("next_post")))
    )

    previous_weeks = (
        Window.partitionBy("s_id", F.weekday(target_date))
        .orderBy(target_date)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    posting_rate = F.col("n_posts") / (datediff(target_date, "first_post") + 1)
    weekday_rate = (
        count_if("posted").over(previous_weeks) + PRIOR_WEEKS * posting_rate
    ) / (count("*").over(previous_weeks) + PRIOR_WEEKS)
    inactive_days = datediff(target_date, post_date) - 1
    feature_cols = [
        _log_odds(posting_rate),
        _log_odds(weekday_rate),
        log1p(inactive_days),
        log1p(inactive_days * posting_rate) ** 2,
        *(
            (F.weekday(target_date) == weekday).cast("double")
            for weekday in range(1, 7)
        ),
    ]
    return station_days.select(
        "s_id",
        target_date,
        "posted",
        *(col.alias(name) for name, col in zip(FEATURES, feature_cols)),
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression, or return None if the examples do not contain both classes.

    Fitting scans the input many times, so features are first rounded to one decimal place and identical examples
    are aggregated into weighted rows.
    """
    rounded_features = (
        (rint(10 * F.col(feature)) / 10).alias(feature) for feature in FEATURES
    )
    weighted = materialize(
        examples.groupBy(
            *rounded_features, F.col("posted").cast("double").alias("label")
        ).count()
    )
    if weighted.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    classifier = LogisticRegression(
        weightCol="count", regParam=1e-4, maxIter=20, tol=1e-3
    )
    return Pipeline(stages=[assembler, classifier]).fit(weighted)


def predict_posting_probabilities(prices: DataFrame, score_from: date) -> DataFrame:
    """Train on the days before `score_from` and score the rest, for stations first seen before that date."""
    first_target = F.min("target_date").over(Window.partitionBy("s_id"))
    examples = materialize(
        build_posting_features(prices)
        .withColumn("known", first_target <= score_from)
        .filter("known")
    )
    model = train(examples.filter(F.col("target_date") < score_from))
    to_score = examples.filter(F.col("target_date") >= score_from)
    scored, probability = (
        (model.transform(to_score), vector_to_array("probability")[1])
        if model
        else (to_score, lit(0.5))
    )
    return scored.select(
        "s_id", "target_date", "posted", probability.alias("probability")
    )
