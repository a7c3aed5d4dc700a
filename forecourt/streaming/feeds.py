"""Streaming jobs for feed archives and records polled from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod
from pyspark.sql.types import StructField, StructType
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.calendar import partition_labels
from forecourt.functions.parsing import parse_integer
from forecourt.operators.entries import (
    parse_polled_updates,
    parse_prices_strict,
    parse_valid_updates,
)
from forecourt.operators.grouping import get_max_row_per_group
from forecourt.operators.prices import LATEST_PRICE_ORDER
from forecourt.plans.stations import filter_unknown_stations
from forecourt.schemas import (
    LONG,
    PRICES,
    SERIES_KEY,
    TIMESTAMP_NTZ,
    UPDATES,
    struct_of,
)
from forecourt.session import cached
from forecourt.sources.feed_xml import scan_archives
from forecourt.sources.feeds import DAILY, LIVE
from forecourt.storage.dated import MonthlyTable
from forecourt.storage.versioned import VersionedTable
from forecourt.streaming.job import StreamJob, station_bucket

# Number of write tasks, and therefore output files, per day in each micro-batch of archives.
WRITERS_PER_DAY = 2


def _merge_latest_prices(stored: DataFrame, updates: DataFrame) -> DataFrame:
    return get_max_row_per_group(
        updates.unionByName(stored), SERIES_KEY, LATEST_PRICE_ORDER
    )


class ArchiveLoader(StreamJob):
    """Appends prices from daily and live archives to daily partitions.

    The file sink's commit log guarantees exactly-once writes.
    """

    _SCHEMA = StructType([StructField("archive_id", LONG), *PRICES])

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self._SCHEMA)
            .parquet(f"{self.root}/prices")
            .select(*self._SCHEMA.names)
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        partition_cols = partition_labels("p_maj_date")
        prices = parse_prices_strict(
            scan_archives(stream.filter(col("feed_kind").isin(DAILY, LIVE))),
            ["archive_id"],
        )
        repartitioned = prices.repartition(
            "p_maj_date", pmod(F.hash("s_id", "p_maj"), lit(WRITERS_PER_DAY))
        )
        writer = (
            repartitioned.withColumns(partition_cols)
            .writeStream.format("parquet")
            .partitionBy(*partition_cols)
        )
        return writer.option("path", f"{self.root}/prices")


class UpdateLog(StreamJob):
    """Deduplicates polled records into a log of distinct price updates.

    Most polled records repeat current prices, which can be arbitrarily old. An anti-join against a small table of
    current prices removes these first, so only recent log entries need to be scanned for the remaining records.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._log = MonthlyTable(
            spark, f"{self.root}/updates", UPDATES, dated_by="p_maj"
        )
        self._standing = VersionedTable(
            spark, f"{self.root}/standing", UPDATES, part=station_bucket()
        )

    def read(self) -> DataFrame:
        return self._log.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            parse_valid_updates(stream)
            .select(*UPDATES.names)
            .writeStream.foreachBatch(self._append)
        )

    def _append(self, updates: DataFrame, batch_id: int) -> None:
        """Append to the log before updating current prices, so every current price is logged even after a failure."""
        with cached(
            updates.distinct().join(self._standing.read(), UPDATES.names, "left_anti")
        ) as incoming:
            self._log.append_missing(incoming, UPDATES.names)
            self._standing.merge(
                get_max_row_per_group(incoming, SERIES_KEY, LATEST_PRICE_ORDER),
                _merge_latest_prices,
            )


class CurrentPrices(StreamJob):
    """Maintains the latest price per series. The max aggregation ignores stale late rows and replayed batches."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = VersionedTable(
            spark, f"{self.root}/current", UPDATES, part=station_bucket()
        )

    def start_from(self, prices: DataFrame) -> None:
        """Bootstrap the table from historical prices, unless it already exists."""
        if not self._table.exists():
            self._table.replace(
                get_max_row_per_group(prices, SERIES_KEY, LATEST_PRICE_ORDER)
            )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            parse_polled_updates(stream)
            .select(*UPDATES.names)
            .writeStream.foreachBatch(self._upsert)
        )

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        self._table.merge(
            get_max_row_per_group(updates, SERIES_KEY, LATEST_PRICE_ORDER),
            _merge_latest_prices,
        )


class ScrapeQueue(StreamJob):
    """Queues live feed stations missing from `station_infos`, with first and last seen times and a record count."""

    def __init__(self, spark: SparkSession, root: str, station_infos: DataFrame):
        super().__init__(spark, root)
        schema = struct_of(
            s_id=LONG, first_seen=TIMESTAMP_NTZ, last_seen=TIMESTAMP_NTZ, n_records=LONG
        )
        self._queue = VersionedTable(
            spark, f"{self.root}/queue", schema, part=station_bucket()
        )
        self._infos = station_infos

    def read(self) -> DataFrame:
        return self._queue.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        station_stats = (
            stream.select(parse_integer(col("pdv_id")).alias("s_id"), "received_at")
            .filter(col("s_id").isNotNull())
            .groupBy("s_id")
            .agg(
                F.min("received_at").alias("first_seen"),
                F.max("received_at").alias("last_seen"),
                count("*").alias("n_records"),
            )
        )
        return station_stats.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._queue.upsert(filter_unknown_stations(batch_df, self._infos), ["s_id"])
