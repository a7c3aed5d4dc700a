"""Read input tables from a data directory, where each is a Parquet file or directory named `NAME.parquet`.

A lake root can also be used as the data directory for tables stored in the lake.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt import schemas
from forecourt.sources.quotes import unstack_quotes
from forecourt.storage.files import Folder
from forecourt.storage.lake import Lake

TABLE_SCHEMAS = {
    "daily_prices": schemas.PRICES,
    "feed_archives": schemas.FEED_ARCHIVES,
    "shortage_archives": schemas.FEED_ARCHIVES,
    "feed_records": schemas.FEED_RECORDS,
    "station_infos": schemas.STATION_INFOS,
    "station_pages": schemas.STATION_PAGES,
    "communes": schemas.COMMUNES,
    "commune_files": schemas.COMMUNE_FILES,
    "market_quotes": schemas.WIDE_QUOTES,
    "lake_files": schemas.LAKE_FILES,
}

_LAKE_READERS = {
    "daily_prices": lambda lake: lake.daily_prices.read(),
    "station_infos": lambda lake: lake.station_infos.read(),
    "communes": lambda lake: lake.communes.read(),
    "market_quotes": lambda lake: unstack_quotes(lake.quotes.read()),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    folder = Folder(spark, data_dir)
    if _is_in_lake(folder, name):
        return _LAKE_READERS[name](Lake(spark, data_dir))
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(folder / f"{name}.parquet")


def read_prices_since(
    spark: SparkSession, data_dir: str, start_date: date | None
) -> DataFrame:
    """Read prices on or after `start_date`, or all prices if it is None. Lake reads skip listing earlier months."""
    if start_date is None:
        return read_table(spark, data_dir, "daily_prices")
    if _is_in_lake(Folder(spark, data_dir), "daily_prices"):
        return Lake(spark, data_dir).daily_prices.read_since(start_date)
    return read_table(spark, data_dir, "daily_prices").filter(
        col("p_maj_date") >= start_date
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream that picks up both existing and newly arriving files."""
    folder = Folder(spark, data_dir)
    basename = f"{name}.parquet"
    # The file stream source accepts a directory or a glob pattern, but not a plain path to a single file.
    path = folder / (f"{{{basename}}}" if folder.has_file(basename) else basename)
    # With the default maxFileAge, Spark would ignore a new file with a week-old modification time.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(TABLE_SCHEMAS[name]).parquet(path)


def _is_in_lake(folder: Folder, name: str) -> bool:
    return (
        name in _LAKE_READERS
        and not folder.has(f"{name}.parquet")
        and folder.has("daily_prices")
    )
