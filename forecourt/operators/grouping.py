"""Grouping operators that bound task size. Partial aggregation keeps whole groups from being shuffled to one task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from forecourt.session import MAX_TASKS

MEDIAN = Fraction(1, 2)

# A key outside the 10,000 most frequent holds less than 0.01% of the rows and needs no skew handling.
MAX_HOT_KEYS = 10_000

# Bounds the size of each task's hash tables, regardless of input size.
GROUPED_ROWS_PER_TASK = 500_000


def group_by_high_cardinality(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by a high-cardinality key, scaling the number of partitions with the row count.

    A plain `groupBy` would partially aggregate each input split for no benefit, then hash a fixed fraction of all
    keys in each task. This runs a count first, which reads no columns for Parquet files.
    """
    n_partitions = min(df.count() // GROUPED_ROWS_PER_TASK + 1, MAX_TASKS)
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    ).groupBy(*keys)


def get_max_row_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[str]
) -> DataFrame:
    """Return the maximum row of each group, comparing the `order` columns lexicographically with nulls lowest.

    The result contains the keys and the `order` columns. With a timestamp first, this selects each group's latest
    row. The remaining columns break ties, so the result does not depend on input order.
    """
    max_rows = df.groupBy(*keys).agg(F.max(struct(*order)).alias("_greatest"))
    return max_rows.select(*max_rows.columns[:-1], "_greatest.*")


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **quantiles: Fraction
) -> DataFrame:
    """Return each group's size `n` and, for each named quantile, the exact value at rank ceil(quantile * n).

    Rows are first counted per distinct value. Prices have low cardinality, so only a small histogram is sorted,
    regardless of group size.
    """
    value_window = Window.partitionBy(*keys).orderBy(value)
    cumulative_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        df.groupBy(*keys, value)
        .count()
        .withColumns(
            {
                "position": F.sum("count").over(cumulative_window),
                "n": F.sum("count").over(group_window),
            }
        )
    )

    def get_quantile_value(quantile: Fraction) -> Column:
        reaches_rank = (
            col("position") * quantile.denominator >= col("n") * quantile.numerator
        )
        return F.min(when(reaches_rank, col(value)))

    return histogram.groupBy(*keys, "n").agg(
        *(get_quantile_value(q).alias(name) for name, q in quantiles.items())
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Return the top keys with more than `min_rows` rows and their counts, capped for safe broadcast or collection."""
    return (
        df.groupBy(*keys)
        .count()
        .filter(col("count") > min_rows)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )


def table_max(df: DataFrame, column: Column | str) -> Column:
    """Return the maximum of a column over the whole table, as a lazy scalar subquery."""
    return df.select(F.max(column)).scalar()
