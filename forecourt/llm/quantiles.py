"""Mergeable quantile sketches stored as DataFrame rows.

A sketch counts values in buckets of geometrically growing width (Masson, Rim and Lee, "DDSketch", 2019). It has at most
about a thousand rows regardless of input size. Merging sums the counts, so the result does not depend on row order or
partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.01
# Smaller values, including zero, are clamped to this minimum.
SMALLEST_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-null values in `value_col` for each key. Returns the key columns, `bucket` and `n`."""
    bucket = ceil(
        log(greatest(value_col, lit(SMALLEST_VALUE))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by key, to roll up finer-grained groups or combine a union of sketches from different runs."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Merge the sketches for each key, and return its `total` count and each named quantile."""
    running_window = Window.partitionBy(*keys).orderBy("bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = merge_sketches(sketches, keys).withColumns(
        {
            "so_far": F.sum("n").over(running_window),
            "total": F.sum("n").over(full_window),
        }
    )

    def compute_quantile(probability: float) -> Column:
        bucket = F.min(when(col("so_far") >= probability * col("total"), col("bucket")))
        return 2 * F.pow(_BUCKET_GROWTH_FACTOR, bucket) / (_BUCKET_GROWTH_FACTOR + 1)

    return cumulative_counts.groupBy(*keys, "total").agg(
        *(
            compute_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
