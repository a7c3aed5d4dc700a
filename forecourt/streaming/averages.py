"""Streaming jobs that incrementally maintain average prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_add, date_sub, explode
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.calendar import date_series, month_start
from forecourt.operators.prices import join_station_infos
from forecourt.schemas import DATE, DOUBLE, LONG, STRING, struct_of
from forecourt.storage.versioned import VersionedTable
from forecourt.streaming.job import StreamJob

WINDOW_DAYS = 7


class DailyAverages(StreamJob):
    """Maintains the count, mean, minimum and maximum of prices per day and fuel."""

    _SCHEMA = struct_of(
        p_maj_date=DATE,
        p_carburant=STRING,
        n_updates=LONG,
        prix=DOUBLE,
        min_price=DOUBLE,
        max_price=DOUBLE,
    )
    _KEY = ("p_maj_date", "p_carburant")

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = VersionedTable(
            spark, f"{self.root}/days", self._SCHEMA, part=month_start("p_maj_date")
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        daily_stats = stream.groupBy(*self._KEY).agg(
            count("*").alias("n_updates"),
            avg("p_prix").alias("prix"),
            F.min("p_prix").alias("min_price"),
            F.max("p_prix").alias("max_price"),
        )
        return daily_stats.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, self._KEY)


class BrandSlidingAverages(StreamJob):
    """Maintains the mean price per brand and fuel over a seven-day sliding window.

    Each micro-batch is pre-aggregated by station before the brand join, then by brand before being exploded into
    windows. A streaming aggregation could do neither, so the partial sums are merged directly into the table.
    """

    _SCHEMA = struct_of(
        first_day=DATE,
        marque=STRING,
        p_carburant=STRING,
        last_day=DATE,
        n_updates=LONG,
        mean_price=DOUBLE,
        total=DOUBLE,
    )

    def __init__(self, spark: SparkSession, root: str, station_infos: DataFrame):
        super().__init__(spark, root)
        self._table = VersionedTable(
            spark, f"{self.root}/periods", self._SCHEMA, part=month_start("first_day")
        )
        self._infos = station_infos

    def read(self) -> DataFrame:
        return self._table.read().drop("total")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(
            "s_id", "p_carburant", "p_maj_date", "p_prix"
        ).writeStream.foreachBatch(self._add)

    def _add(self, prices: DataFrame, batch_id: int) -> None:
        if self._table.has_batch(batch_id):
            return
        day = col("p_maj_date")
        station_totals = prices.groupBy("s_id", "p_carburant", day).agg(
            count("*").alias("n_updates"), F.sum("p_prix").alias("total")
        )
        brand_totals = _sum_by_brand(
            join_station_infos(station_totals, self._infos), "p_maj_date"
        )
        windowed = brand_totals.withColumn(
            "first_day", explode(date_series(date_sub(day, WINDOW_DAYS - 1), day))
        )
        self._table.merge(windowed, self._combine, batch_id)

    @staticmethod
    def _combine(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return _sum_by_brand(
            existing.unionByName(incoming, allowMissingColumns=True), "first_day"
        ).withColumns(
            {
                "last_day": date_add("first_day", WINDOW_DAYS - 1),
                "mean_price": col("total") / col("n_updates"),
            }
        )


def _sum_by_brand(partial_sums: DataFrame, date_col: str) -> DataFrame:
    return partial_sums.groupBy(date_col, "marque", "p_carburant").agg(
        F.sum("n_updates").alias("n_updates"), F.sum("total").alias("total")
    )
