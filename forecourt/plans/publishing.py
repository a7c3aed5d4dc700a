"""Publishing of precomputed extracts, so that the dashboard never scans the price history."""

import hashlib
import re
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from forecourt.analytics import dashboard
from forecourt.functions.calendar import partition_labels
from forecourt.operators.prices import filter_trailing_days, recent_months_start
from forecourt.plans.derived_tables import summary_by_month
from forecourt.schemas import STATION_ATTRIBUTES
from forecourt.session import materialize, run_concurrently, setting
from forecourt.storage.files import Folder
from forecourt.storage.lake import Lake
from forecourt.storage.versioned import VersionedTable

# Marks a directory as an export whose tables the next export may overwrite.
EXPORT_MARKER = "_forecourt_export"


def publish_extracts(lake: Lake, today: date) -> DataFrame:
    """Overwrite the five extracts, register them as `extract_<name>` temp views, and return extract_name and n_rows."""
    spark = lake.spark
    extracts = _build_extracts(lake, today)
    tables = {
        name: VersionedTable(spark, f"{lake.root}/extracts/{name}") for name in extracts
    }
    run_concurrently(
        spark, *(partial(tables[name].replace, df) for name, df in extracts.items())
    )

    counts = []
    for name, table in tables.items():
        extract = table.read()
        extract.createOrReplaceTempView(f"extract_{name}")
        counts.append(
            extract.select(lit(name).alias("extract_name"), count("*").alias("n_rows"))
        )
    return reduce(DataFrame.union, counts)


def export_lake(lake: Lake, root: str, today: date) -> None:
    """Write the lake's tables and extracts as plain Parquet at fixed paths, for engines that only read by path.

    A previous export is overwritten table by table, not atomically, so readers should wait for completion. Rerunning
    repairs an interrupted export. Raises FileExistsError if `root` is neither empty nor a previous export.
    """
    folder = Folder(lake.spark, root)
    if not folder.has(EXPORT_MARKER):
        if any(not name.startswith(".") for name in folder.names()):
            raise FileExistsError(f"{root} is neither empty nor an earlier export.")
        folder.create(EXPORT_MARKER)

    labels = partition_labels("p_maj_date")
    prices = lake.monthly_prices.read().withColumns(
        {level: labels[level] for level in ("year", "month")}
    )
    writers = {
        "daily_prices": prices.write.option(
            "partitionOverwriteMode", "static"
        ).partitionBy("year", "month"),
        "infos_stations": lake.station_infos.read().write,
        "communes_data": lake.communes.read().write,
        "stocks_data": lake.quotes.read().write,
        **{
            f"extracts/{name}": df.write
            for name, df in _build_extracts(lake, today).items()
        },
    }
    options = {"mode": "overwrite", "compression": "zstd"}
    writes = (
        partial(writer.parquet, folder / path, **options)
        for path, writer in writers.items()
    )
    # Each input file holds one month, so tasks can write without sorting. Spark still sorts unless the limit on
    # concurrent writers exceeds the number of months a task processes.
    with setting(
        lake.spark,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(len(lake.monthly_prices.months()) + 1),
    ):
        run_concurrently(lake.spark, *writes)


def build_dashboard_tables(spark: SparkSession, today: date) -> dict[str, DataFrame]:
    """Build the dashboard's trend, details and matrix tables from the views registered by `publish_extracts`."""
    details = dashboard.join_station_details(
        spark.table("extract_prix_jour"), spark.table("extract_stations")
    )
    return {
        "trend": filter_trailing_days(
            spark.table("extract_avg_prix"), today, dashboard.TREND_DAYS
        ),
        "details": details,
        "matrix": dashboard.build_price_matrix(details),
    }


def store_full_matrix(details: DataFrame, table: VersionedTable) -> None:
    """Write the price matrix with one column per fuel, keeping the exact fuel name in the column metadata."""
    details = materialize(details)
    limit = int(details.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    fuels = sorted(
        fuel for (fuel,) in details.select("carburant").distinct().take(limit + 1)
    )
    if len(fuels) > limit:
        raise ValueError(
            f"More than {limit} fuel names; raise spark.sql.pivotMaxValues to store them all."
        )
    columns = {fuel: _column_name(fuel) for fuel in fuels}
    fuel_cols = (
        col(column).alias(column, metadata={"fuel": fuel})
        for fuel, column in columns.items()
    )
    table.replace(
        dashboard.build_price_matrix(details, columns).select(
            *dashboard.STATION_LABEL_COLUMNS, *fuel_cols
        )
    )


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot a stored matrix into station label columns, carburant and prix, dropping null prices."""
    cells = [
        struct(
            lit(field.metadata["fuel"]).alias("carburant"),
            col(field.name).alias("prix"),
        )
        for field in matrix.schema
        if "fuel" in field.metadata
    ]
    cell_array = array(*cells).cast("array<struct<carburant: string, prix: double>>")
    return matrix.select(*dashboard.STATION_LABEL_COLUMNS, inline(cell_array)).filter(
        col("prix").isNotNull()
    )


def _build_extracts(lake: Lake, today: date) -> dict[str, DataFrame]:
    """Build the extracts. The two full-history extracts use monthly summaries to avoid rescanning unchanged months."""
    means, versions = run_concurrently(
        lake.spark,
        partial(
            summary_by_month,
            lake.monthly_prices,
            f"{lake.root}/summaries/means",
            _compute_daily_means,
        ),
        partial(
            summary_by_month,
            lake.monthly_prices,
            f"{lake.root}/summaries/stations",
            _get_station_versions,
        ),
    )
    return {
        "avg_prix": means,
        "prix_jour": dashboard.get_latest_prices(
            lake.monthly_prices.read_since(recent_months_start(today)), today
        ),
        "stations": dashboard.build_station_dimension(
            versions, lake.station_infos.read()
        ),
        "communes": lake.communes.read(),
        "stocks": lake.quotes.read(),
    }


def _compute_daily_means(prices: DataFrame) -> DataFrame:
    return dashboard.compute_daily_average_price(prices, "month_start")


def _get_station_versions(prices: DataFrame) -> DataFrame:
    return prices.select("month_start", "s_id", *STATION_ATTRIBUTES).distinct()


def _column_name(fuel: str) -> str:
    """Return a deterministic column name. Spark is case-insensitive, so a hash separates `Gazole` from `gazole`."""
    return f"{re.sub('[^a-z0-9]+', '_', fuel.lower())}_{hashlib.sha256(fuel.encode()).hexdigest()[:8]}"
