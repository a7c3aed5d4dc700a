"""Maintain the table of station names and brands."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_date, when

from forecourt.plans.inputs import InputSource
from forecourt.session import materialize
from forecourt.sources.pages import build_page_requests, extract_latest_infos
from forecourt.storage.lake import Lake
from forecourt.storage.versioned import VersionedTable


def last_scrape_date(infos: DataFrame) -> date | None:
    """Return the date of the last scrape, or None if there was none.

    The date is collected to the driver rather than used as a subquery, so that filters on the price table can prune
    partitions and row groups.
    """
    return infos.select(to_date(F.max("date_scraping"))).first()[0]


def filter_since_scrape(prices: DataFrame, infos: DataFrame) -> DataFrame:
    """Return prices dated on or after the last scrape date, or all prices if there was no scrape."""
    scrape_date = last_scrape_date(infos)
    return prices.filter(col("p_maj_date") >= scrape_date) if scrape_date else prices


def distinct_station_ids(prices: DataFrame) -> DataFrame:
    return prices.select("s_id").dropna().distinct()


def filter_unknown_stations(stations: DataFrame, infos: DataFrame) -> DataFrame:
    return stations.join(infos.select(col("id_pdv").alias("s_id")), "s_id", "left_anti")


def find_new_station_ids(prices: DataFrame, infos: DataFrame) -> DataFrame:
    """Return the station IDs in `prices` that have no row in `infos`."""
    return filter_unknown_stations(distinct_station_ids(prices), infos)


def plan_page_downloads(
    prices: DataFrame, infos: DataFrame, base_url: str
) -> DataFrame:
    """Return s_id and url for each unknown station that has reported prices since the last scrape."""
    return build_page_requests(
        find_new_station_ids(filter_since_scrape(prices, infos), infos), base_url
    )


def add_new_stations(lake: Lake, source: InputSource) -> None:
    """Add unknown stations that have reported prices since the last scrape. Existing rows are never updated."""
    infos = lake.station_infos.read()
    scrape_date = last_scrape_date(infos)
    prices = (
        lake.daily_prices.read_since(scrape_date)
        if scrape_date
        else lake.daily_prices.read()
    )
    append_station_infos(
        lake.station_infos, find_new_station_ids(prices, infos), source
    )


def append_station_infos(
    table: VersionedTable, station_ids: DataFrame, source: InputSource
) -> None:
    """Atomically append a row for each unknown station in `station_ids` whose page can be read."""
    station_ids = materialize(station_ids)
    if not station_ids.isEmpty():
        table.append(extract_latest_infos(source.pages(station_ids)))


def upsert_infos(table: VersionedTable, pages: DataFrame) -> DataFrame:
    """Insert new stations and update existing ones whose name or brand differs in a newer scrape.

    Returns the merged table with each row's change_kind.
    """
    info_struct = struct("nom_station", "marque", "date_scraping")
    stored = col("stored")
    scraped = col("scraped")
    has_changed = (scraped.nom_station != stored.nom_station) | (
        scraped.marque != stored.marque
    )
    change_kind = (
        when(stored.isNull(), "inserted")
        .when((scraped.date_scraping > stored.date_scraping) & has_changed, "updated")
        .otherwise("unchanged")
    )
    merged = materialize(
        table.read()
        .select("id_pdv", info_struct.alias("stored"))
        .join(
            extract_latest_infos(pages).select("id_pdv", info_struct.alias("scraped")),
            "id_pdv",
            "full",
        )
        .withColumn("change_kind", change_kind)
        .withColumn(
            "current",
            when(col("change_kind") == "unchanged", stored).otherwise(scraped),
        )
        .select("id_pdv", "current.*", "change_kind")
    )
    table.replace(merged)
    return merged
