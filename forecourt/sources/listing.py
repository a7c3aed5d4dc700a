"""Derive partition metadata from the lake's file listing, so jobs can be planned without reading data files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, regexp_extract, when

DAY, MONTH = "day", "month"

_PRICE_FILE_PATTERN = r"\Adaily_prices/year=(?!0000)([0-9]{4})/month=([0-9]{2})/(?:day=([0-9]{2})/)?data\.parquet\z"


def list_partitions(files: DataFrame) -> DataFrame:
    """Return grain, period_start, size_bytes and modified_at for each daily or monthly file with a valid path date."""
    year, month, day = (
        regexp_extract("file_path", _PRICE_FILE_PATTERN, group) for group in (1, 2, 3)
    )
    period_start = concat_ws(
        "-", year, month, when(day == "", "01").otherwise(day)
    ).try_cast("date")
    return files.select(
        when(day == "", MONTH).otherwise(DAY).alias("grain"),
        period_start.alias("period_start"),
        "size_bytes",
        "modified_at",
    ).dropna(subset="period_start")


def partition_inventory(files: DataFrame) -> DataFrame:
    """List the partitions, with is_newest flagging the latest of each grain."""
    partitions = list_partitions(files)
    latest_by_grain = partitions.groupBy("grain").agg(
        F.max("period_start").alias("newest")
    )
    return partitions.join(latest_by_grain, "grain").select(
        *partitions.columns, (col("period_start") == col("newest")).alias("is_newest")
    )
