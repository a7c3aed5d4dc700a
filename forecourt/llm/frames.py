"""DataFrame helpers shared by the corpus operators. All use built-in Spark operations only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from forecourt.session import materialize, setting

# Composite key that distinguishes documents even when ids are null or duplicated. Neither column is ever null.
DOCUMENT_KEY = ["owner", "variant"]

# Each batch sent to Python has several copies outside the JVM heap. Spark's default is 16 times this size.
ARROW_BATCH_BYTES = 4 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def document_key(*content: Column) -> list[Column]:
    """Build the `DOCUMENT_KEY` columns: the id and a hash of the `content` that determines the document's result."""
    return [
        zeroifnull(col("doc_id").cast("long")).alias("owner"),
        xxhash64(*content).alias("variant"),
    ]


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the `pack_row` struct back into columns, adding or replacing those given in `columns`."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and immediately delete its upstream shuffle files."""
    with (
        setting(
            df.sparkSession,
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
            "true",
        ),
        setting(
            df.sparkSession,
            "spark.sql.execution.arrow.maxBytesPerBatch",
            str(ARROW_BATCH_BYTES),
        ),
    ):
        return materialize(df.select("*"))


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **weights: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each named weight, ordered by `order_by`. A weight of 1 gives a zero-based rank.

    Rows are range-partitioned and summed per partition, so only the partition totals pass through a single task. Tied
    rows are ordered arbitrarily and may span several partitions.
    """
    with_tiebreaker = checkpoint_and_free_shuffle(df).withColumn(
        "_tie", monotonically_increasing_id()
    )
    partitioned = checkpoint_and_free_shuffle(
        with_tiebreaker.repartitionByRange(*order_by, "_tie").withColumn(
            "_range", spark_partition_id()
        )
    )
    n_partitions = (partitioned.agg(F.max("_range")).first()[0] or 0) + 1

    preceding_partitions = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by, "_tie")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_totals = partitioned.groupBy("_range").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    partition_offsets = struct(
        *(
            zeroifnull(F.sum(name).over(preceding_partitions)).alias(name)
            for name in weights
        )
    )
    return (
        partitioned.repartitionById(n_partitions, "_range")
        .withColumns(
            {
                name: zeroifnull(F.sum(weight).over(preceding_rows))
                for name, weight in weights.items()
            }
        )
        .join(
            broadcast(
                partition_totals.select("_range", partition_offsets.alias("_carried"))
            ),
            "_range",
        )
        .withColumns({name: col(name) + col("_carried")[name] for name in weights})
        .drop("_range", "_tie", "_carried")
    )
