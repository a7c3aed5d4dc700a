"""Read and write helpers shared by date-partitioned and versioned tables."""

import secrets
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from forecourt.session import setting

BYTES_PER_FILE = 64 * 1024 * 1024


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so joins against it can be eliminated."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def isolated_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with its own staging directory.

    By default, all jobs writing to a path share a staging directory and commit everything in it, including files
    left by a killed job. An append would then duplicate those rows.
    """
    return df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )


@contextmanager
def partitioned_writing(
    spark: SparkSession, bytes_per_file: int = BYTES_PER_FILE
) -> Iterator[None]:
    """Configure writes that follow a `rebalance` hint, which coalesces small partitions and splits large ones.

    File creation has a fixed overhead, so small partitions are not all coalesced into one task. A task that
    writes only a few partitions uses concurrent file writers instead of sorting its rows.
    """
    with (
        setting(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            str(bytes_per_file),
        ),
        setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"),
        setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "4"),
    ):
        yield
