"""Tables derived from the price history and stored alongside it."""

from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, create_map, lit
from pyspark.sql.types import StructType

from forecourt.functions.calendar import month_start
from forecourt.operators.grouping import group_by_high_cardinality
from forecourt.schemas import DATE, DOUBLE, LONG, STRING, UPDATE_KEY, UPDATES, struct_of
from forecourt.session import materialize
from forecourt.storage.dated import MonthlyTable
from forecourt.storage.versioned import VersionedTable

DEDUPLICATED_SCHEMA = StructType([*UPDATES, *struct_of(n_rows=LONG, n_prices=LONG)])
DAILY_MEANS_SCHEMA = struct_of(
    p_maj_date=DATE, p_carburant=STRING, n_updates=LONG, prix=DOUBLE
)


def store_deduplicated(prices: DataFrame, root: str) -> MonthlyTable:
    """Write one row per station, fuel and timestamp, keeping the highest price; n_prices > 1 marks a conflict."""
    table = MonthlyTable(
        prices.sparkSession, root, DEDUPLICATED_SCHEMA, dated_by="p_maj"
    )
    table.replace(
        group_by_high_cardinality(prices, UPDATE_KEY).agg(
            F.max("p_prix").alias("p_prix"),
            count("*").alias("n_rows"),
            count_distinct("p_prix").alias("n_prices"),
        )
    )
    return table


class DailyMeans:
    """Update count and mean price per day and fuel, maintained incrementally without rescanning the history."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(
            spark, root, DAILY_MEANS_SCHEMA, part=month_start("p_maj_date")
        )

    def rebuild(self, prices: DataFrame) -> None:
        self.table.replace(_compute_daily_means(prices))

    def replace_days(self, new_prices: DataFrame) -> DataFrame:
        """Recompute each day in `new_prices` from those rows only, since a refresh overwrites whole days.

        Returns the full table, with `replaced` flagging the recomputed days.
        """
        means = materialize(_compute_daily_means(new_prices))
        days = [day for (day,) in means.select("p_maj_date").distinct().collect()]
        is_replaced = col("p_maj_date").isin(days)
        self.table.merge(
            means,
            lambda existing, updates: existing.filter(~is_replaced).unionByName(
                updates
            ),
        )
        return self.table.read().withColumn("replaced", is_replaced)


def summary_by_month(
    prices: MonthlyTable, root: str, summarise: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return monthly summaries cached under `root`, recomputing only the months whose files have changed.

    `summarise` receives prices with a month_start column, which it must preserve in its output.
    """
    partitions = {
        month: f"{month}_{fingerprint}"
        for month, fingerprint in prices.month_stamps().items()
    }
    partition_expr = create_map(*map(lit, chain(*partitions.items()))).cast(
        "map<date, string>"
    )[col("month_start")]
    table = VersionedTable(prices.spark, root, part=partition_expr)
    existing = set(table.parts())
    if existing != set(partitions.values()) or not table.exists():
        changed = prices.read(
            [month for month in partitions if partitions[month] not in existing]
        )
        summaries = summarise(
            changed.withColumn("month_start", month_start("p_maj_date"))
        )
        table.replace(summaries, existing - set(partitions.values()))
    return table.read().drop("month_start")


def _compute_daily_means(prices: DataFrame) -> DataFrame:
    return prices.groupBy("p_maj_date", "p_carburant").agg(
        count("*").alias("n_updates"), avg("p_prix").alias("prix")
    )
