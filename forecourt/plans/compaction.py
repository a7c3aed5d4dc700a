"""Compaction of daily partitions into monthly partitions, which are far cheaper to scan."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnull,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.functions.calendar import date_parts, month_start
from forecourt.sources.listing import DAY, list_partitions
from forecourt.storage.dated import DatePartitionedTable
from forecourt.storage.files import Folder
from forecourt.storage.lake import Lake

# A refresh can still change the latest month and, just after month end, the previous one.
RECENT_MONTHS = 2

DIFFERENT = "different"


def months_to_compact(
    stored: Collection[date], compacted: Collection[date], forced: Collection[date] = ()
) -> list[date]:
    """Return the start dates of the stored months that are recent, forced or not yet compacted."""
    recent = sorted(stored)[-RECENT_MONTHS:]
    return sorted(
        month
        for month in stored
        if month in recent or month in forced or month not in compacted
    )


def compact_prices(
    lake: Lake, forced: Collection[date] = (), compacted: Collection[date] | None = None
) -> list[date]:
    """Rebuild the months that need compaction in a single job, and return those months.

    Rows are copied unchanged and daily files are retained. `compacted` lists the months already compacted,
    and defaults to those in the monthly table.
    """
    compacted_months = lake.monthly_prices.months() if compacted is None else compacted
    months = months_to_compact(lake.daily_prices.months(), compacted_months, forced)
    lake.monthly_prices.copy_months(lake.daily_prices, months)
    return months


def plan_compaction(files: DataFrame) -> DataFrame:
    """Return the compaction reason, or `current`, for each month with daily files in a storage listing."""
    is_daily = col("grain") == DAY
    months = (
        list_partitions(files)
        .groupBy(month_start("period_start").alias("month_start"))
        .agg(
            count_if(is_daily).alias("n_day_files"),
            F.sum(when(is_daily, col("size_bytes"))).alias("day_bytes"),
            F.max(when(is_daily, col("modified_at"))).alias("loaded_at"),
            F.max(when(~is_daily, col("modified_at"))).alias("compacted_at"),
        )
        .filter(col("n_day_files") > 0)
    )
    recent_cutoff = (
        months.orderBy(desc("month_start"))
        .limit(RECENT_MONTHS)
        .select(F.min("month_start"))
    )
    reason = (
        when(col("month_start") >= recent_cutoff.scalar(), "recent")
        .when(col("compacted_at").isNull(), "missing")
        .when(col("loaded_at") > col("compacted_at"), "stale")
        .otherwise("current")
    )
    return months.select(
        "month_start", "n_day_files", "day_bytes", reason.alias("reason")
    )


def audit_compaction(lake: Lake) -> DataFrame:
    """Reconcile the daily and monthly tables, marking each month `identical`, `different`, `missing` or `orphaned`.

    Modification times miss reloads that preserve them, and row counts miss price changes. A sum of row hashes
    detects both, is independent of row order, and avoids a row-level join of the two tables.
    """

    def compute_checksums(table: DatePartitionedTable, side: str) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = xxhash64(*table.schema.names, *map(isnull, table.schema.names))
        by_month = table.read().groupBy(month_start("p_maj_date").alias("month_start"))
        return by_month.agg(
            count("*").alias(f"n_{side}"),
            F.sum(row_hash.cast("decimal(28, 0)")).alias(side),
        )

    status = (
        when(col("monthly").isNull(), "missing")
        .when(col("daily").isNull(), "orphaned")
        .when(col("daily") != col("monthly"), DIFFERENT)
        .otherwise("identical")
    )
    return (
        compute_checksums(lake.daily_prices, "daily")
        .join(compute_checksums(lake.monthly_prices, "monthly"), "month_start", "full")
        .select("month_start", "n_daily", "n_monthly", status.alias("verdict"))
        .fillna(0)
    )


def find_outdated_months(lake: Lake) -> list[date]:
    """Return the months whose daily partitions have changed since compaction."""
    return [
        row.month_start
        for row in audit_compaction(lake).filter(col("verdict") == DIFFERENT).collect()
    ]


def migrate_mixed_tree(source_root: str, lake: Lake) -> None:
    """Copy a directory tree that mixes monthly files and daily partitions into the lake's two price tables.

    Spark rejects mixed partition depths, and a recursive scan duplicates rows, so each depth is read with its own
    glob pattern. Date parts are recomputed because older files name them differently. The source is not modified.
    """
    source = Folder(lake.spark, source_root)
    for table in (lake.daily_prices, lake.monthly_prices):
        if source.uri() == table.folder.uri():
            raise ValueError(
                "The lake must not lie on the tree that it is copied from."
            )
        pattern = "".join(f"{level}=*/" for level in table.levels) + "*.parquet"
        if source.has_match(pattern):
            df = lake.spark.read.schema(table.schema).parquet(
                source / pattern, recursiveFileLookup=True
            )
            table.replace(df.withColumns(date_parts("p_maj")), rebalance=False)


def compute_monthly_totals(lake: Lake) -> DataFrame:
    """Return the row counts of both price tables and the mean price for each month in the daily table."""
    month_cols = ["p_year", "p_month"]
    aggregations = (count("*").alias("n_daily"), avg("p_prix").alias("mean_price"))
    daily = lake.daily_prices.read().groupBy(*month_cols).agg(*aggregations)
    monthly = lake.monthly_prices.read().groupBy(*month_cols).count()
    joined = daily.join(monthly, month_cols, "left")
    return joined.select(
        *month_cols, "n_daily", zeroifnull("count").alias("n_monthly"), "mean_price"
    )
