"""Join a computed lookup table to a large DataFrame whose join keys may be skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from forecourt.operators.grouping import find_hot_keys
from forecourt.session import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 500_000

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampNTZType)


class LookupTable:
    """A materialized table with one row per non-null key, whose size determines the join strategy.

    Spark only learns the actual size of a computed table after the other side of the join has been shuffled.
    Measuring it up front allows a small table to be broadcast, avoiding that shuffle. Otherwise, hot keys on the
    other side are salted, with a number of salts proportional to each key's row count.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = materialize(table)
        self.is_small = _size_in_bytes(self.table) <= BROADCAST_BYTES

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup table; `how` is `inner`, `left`, `left_semi` or `left_anti`."""
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        return self._salted_join(df, how)

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        hot_keys = broadcast(
            materialize(
                find_hot_keys(df, self.keys, ROWS_PER_SALT).withColumnRenamed(
                    "count", "_rows"
                )
            )
        )
        n_salts = coalesce(ceil(col("_rows") / ROWS_PER_SALT), lit(1))
        # The partition id spreads exact duplicates across salts and, unlike a random number, is stable on task retry.
        salt = pmod(xxhash64(*df.columns, spark_partition_id()), n_salts)
        salted = df.join(hot_keys, self.keys, "left").withColumn("_salt", salt)
        all_salts = explode(sequence(lit(0), n_salts - 1))
        replicated = self.table.join(hot_keys, self.keys, "left").withColumn(
            "_salt", all_salts
        )
        return (
            salted.drop("_rows")
            .join(replicated.drop("_rows").hint("merge"), [*self.keys, "_salt"], how)
            .drop("_salt")
        )


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `table` through a single-use `LookupTable`."""
    return LookupTable(table, keys).attach_to(df, how)


def _size_in_bytes(table: DataFrame) -> int:
    row_bytes = lit(16 + 8 * len(table.columns))
    for field in table.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return table.select(F.sum(row_bytes)).first()[0] or 0
