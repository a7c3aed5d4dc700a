"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Number of hash buckets for tables keyed by station, so that a micro-batch rewrites only the affected buckets. This
# value must not change while a job has existing tables.
STATION_BUCKETS = 8


def station_bucket() -> Column:
    return pmod(xxhash64("s_id"), lit(STATION_BUCKETS))


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one root and resumes from there on restart."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with `trigger_interval`, e.g. "5 minutes". By default, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self._writer(stream)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's streaming query and configure its sink."""
