"""Table definitions for the data lake."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, format_string, lit

from forecourt import schemas
from forecourt.session import run_concurrently
from forecourt.storage.dated import DailyTable, MonthlyTable
from forecourt.storage.files import Folder
from forecourt.storage.versioned import VersionedTable


class Lake:
    """A data lake with five tables under one root directory.

    The daily and monthly price tables contain the same rows. They use separate directories because scanning a
    shared directory tree would count every row twice.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.daily_prices = DailyTable(spark, f"{self.root}/daily_prices")
        self.monthly_prices = MonthlyTable(spark, f"{self.root}/monthly_prices")
        self.station_infos = VersionedTable(
            spark, f"{self.root}/station_infos", schemas.STATION_INFOS
        )
        self.communes = VersionedTable(spark, f"{self.root}/communes")
        self.quotes = VersionedTable(spark, f"{self.root}/quotes", schemas.QUOTES)

    def import_tables(self, **tables: DataFrame) -> None:
        """Load existing external data into the named tables."""
        run_concurrently(
            self.spark,
            *(partial(getattr(self, name).replace, df) for name, df in tables.items()),
        )

    def unused_folders(self) -> list[str]:
        """Return unreferenced directories left by expired versions and aborted writes, which are safe to delete."""
        groups = [
            Folder(self.spark, f"{self.root}/{group}")
            for group in ("extracts", "summaries")
        ]
        derived_tables = [
            VersionedTable(self.spark, group / name)
            for group in groups
            for name in group.names()
        ]
        tables = [self.station_infos, self.communes, self.quotes, *derived_tables]
        return [folder for table in tables for folder in table.unused_folders()]

    def row_counts(self) -> DataFrame:
        """Return table_name, period and n_rows, where period is `yyyy-MM` for price tables and `all` otherwise."""
        month = format_string("%04d-%02d", "p_year", "p_month")
        counts = [
            table.read()
            .groupBy("p_year", "p_month")
            .count()
            .select(lit(name), month, "count")
            for name, table in (
                ("daily_prices", self.daily_prices),
                ("monthly_prices", self.monthly_prices),
            )
        ]
        reference_tables = {
            "station_infos": self.station_infos,
            "communes": self.communes,
            "quotes": self.quotes,
        }
        for name, table in reference_tables.items():
            df = table.read() if table.exists() else self.spark.range(0)
            counts.append(df.select(lit(name), lit("all"), count("*")))
        return reduce(DataFrame.union, counts).toDF("table_name", "period", "n_rows")
