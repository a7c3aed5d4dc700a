"""Plain Parquet tables with Hive-style `year=YYYY/month=MM[/day=DD]` partitions, readable by any engine."""

import hashlib
import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import suppress
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_date, to_date
from pyspark.sql.types import StructField, StructType

from forecourt.functions.calendar import month_start, partition_labels
from forecourt.schemas import DATE, INT, PRICES
from forecourt.session import cached, setting
from forecourt.storage.files import Folder
from forecourt.storage.parquet import (
    BYTES_PER_FILE,
    empty_table,
    isolated_writer,
    partitioned_writing,
)


class DatePartitionedTable:
    """A table partitioned by the date of one of its columns. Reads list only the required months."""

    levels: tuple[str, ...]
    compression: str
    # Applied as a session-wide setting during writes, so tables written concurrently must use the same value.
    bytes_per_file = BYTES_PER_FILE

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType = PRICES,
        dated_by: str = "p_maj_date",
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.schema = schema
        self.dated_by = dated_by

    def months(self) -> list[date]:
        """Return the start date of each non-empty month, newest first, using only directory listings."""
        return [
            month
            for month, path in self._month_folders()
            if any(self._periods(month, path))
        ]

    def latest_partition_date(self) -> date | None:
        """Return the start date of the latest non-empty partition, using only directory listings."""
        periods = (
            period
            for month, path in self._month_folders()
            for period in self._periods(month, path)
        )
        return next(periods, None)

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the months with the given start dates. A missing table reads as empty."""
        return self._scan(
            [
                path
                for month, path in self._month_folders()
                if months is None or month in months
            ]
        )

    def read_since(self, start_date: date) -> DataFrame:
        """Read the rows dated on or after `start_date`."""
        paths = [
            path
            for month, path in self._month_folders()
            if month >= start_date.replace(day=1)
        ]
        return self._scan(
            paths,
            (self._partition_date() >= self._period_of(start_date))
            & self._is_from(start_date),
        )

    def replace(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in `df`. If the job fails, the table is unchanged.

        `rebalance` is unnecessary when each source file contains rows for a single partition.
        """
        self._write(self._rebalanced(df) if rebalance else df, "overwrite")

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append rows whose key is not yet in the table, so retrying or resuming the call creates no duplicates.

        The key must be unique in `df` and determine the partition; only the affected partitions are read.
        """
        with cached(df.select(*self.schema.names)) as incoming:
            days = [
                day
                for (day,) in incoming.select(to_date(self.dated_by))
                .distinct()
                .collect()
            ]
            if not days:
                return
            months = {day.replace(day=1) for day in days}
            paths = [path for month, path in self._month_folders() if month in months]
            scan_filter = self._partition_date().isin(
                {*map(self._period_of, days)}
            ) & self._is_from(min(days))
            existing_keys = self._scan(paths, scan_filter).select(*key_cols).distinct()
            self._write(
                self._rebalanced(
                    incoming.join(existing_keys, list(key_cols), "left_anti")
                ),
                "append",
            )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        day = to_date(self.dated_by)
        period = day if "day" in self.levels else month_start(day)
        return df.select(*self.schema.names, period.alias("_period")).hint(
            "rebalance", "_period"
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        partition_cols = partition_labels(self.dated_by)
        output_df = df.select(
            *self.schema.names,
            *(partition_cols[level].alias(level) for level in self.levels),
        )
        writer = isolated_writer(output_df).options(
            partitionOverwriteMode="dynamic", compression=self.compression
        )
        with partitioned_writing(df.sparkSession, self.bytes_per_file):
            writer.mode(mode).partitionBy(*self.levels).parquet(self.folder.path)

    def _scan(self, paths: list[str], condition: Column | None = None) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        schema = StructType(
            [*self.schema, *(StructField(level, INT) for level in self.levels)]
        )
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        df = reader.parquet(
            *(self.folder / path for path in paths), pathGlobFilter="*.parquet"
        )
        if "day" in self.levels and self.schema[self.dated_by].dataType == DATE:
            # Derive the date from the partition columns so that filters on it enable partition pruning.
            df = df.withColumn(self.dated_by, self._partition_date())
        return (df if condition is None else df.filter(condition)).drop(*self.levels)

    def _partition_date(self) -> Column:
        return make_date("year", "month", "day" if "day" in self.levels else lit(1))

    def _is_from(self, start_date: date) -> Column:
        """Compare the column without casting it, so Parquet predicate pushdown can skip files for earlier days."""
        return col(self.dated_by) >= lit(start_date).cast(
            self.schema[self.dated_by].dataType
        )

    def _period_of(self, day: date) -> date:
        return day if "day" in self.levels else day.replace(day=1)

    def _month_folders(self) -> Iterator[tuple[date, str]]:
        for year, path in self._subfolders(date.min, "", "year"):
            yield from self._subfolders(year, path, "month")

    def _periods(self, month: date, path: str) -> Iterator[date]:
        """Yield the start date of each partition in the month that contains a data file, newest first."""
        for period, leaf_dir in (
            self._subfolders(month, path, "day")
            if "day" in self.levels
            else [(month, path)]
        ):
            if any(
                re.fullmatch(r"[^_.].*\.parquet", name)
                for name in self.folder.names(leaf_dir)
            ):
                yield period

    def _subfolders(
        self, parent_date: date, path: str, level: str
    ) -> list[tuple[date, str]]:
        """Return (start date, path) for each child partition directory with a valid date, newest first."""
        partitions = []
        for name in self.folder.names(path):
            if name.startswith(f"{level}="):
                with suppress(ValueError):
                    partitions.append(
                        (
                            parent_date.replace(**{level: int(name.partition("=")[2])}),
                            f"{path}{name}/",
                        )
                    )
        return sorted(partitions, reverse=True)


class DailyTable(DatePartitionedTable):
    """A table partitioned by day, for cheap overwrites as feeds arrive."""

    levels = ("year", "month", "day")
    compression = "snappy"


class MonthlyTable(DatePartitionedTable):
    """A table partitioned by month, with a few large ZSTD files per partition for efficient scans."""

    levels = ("year", "month")
    compression = "zstd"
    bytes_per_merge = 2 * BYTES_PER_FILE
    min_bytes_per_merge = BYTES_PER_FILE // 2

    def month_stamps(self) -> dict[date, str]:
        """Return a fingerprint for each month that changes whenever its files change."""
        return {
            month: hashlib.sha256(repr(self.folder.listing(path)).encode()).hexdigest()[
                :16
            ]
            for month, path in self._month_folders()
        }

    def copy_months(
        self, source: DatePartitionedTable, months: Collection[date]
    ) -> None:
        """Overwrite the given months with rows from `source`, compacting files in one job without a shuffle."""
        sizes = {
            path: source.folder.size_in_bytes(path)
            for month, path in source._month_folders()
            if month in months
        }
        total_bytes = sum(sizes.values())
        dfs = [
            source._scan([path]).coalesce(self._merge_tasks(size, total_bytes))
            for path, size in sizes.items()
        ]
        if dfs:
            # Otherwise Spark would run all months coalesced to a single partition in the same task.
            with setting(self.spark, "spark.sql.unionOutputPartitioning", "false"):
                self.replace(reduce(DataFrame.union, dfs), rebalance=False)

    def _merge_tasks(self, month_bytes: int, total_bytes: int) -> int:
        """Return a month's compaction task count: at least its share of the cores, unless that creates small files."""
        cores = round(
            self.spark.sparkContext.defaultParallelism
            * month_bytes
            / max(total_bytes, 1)
        )
        return max(
            month_bytes // self.bytes_per_merge + 1,
            min(cores, month_bytes // self.min_bytes_per_merge),
        )
