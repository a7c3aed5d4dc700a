"""Extract station names and brands from downloaded station pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    lit,
    octet_length,
    row_number,
    when,
)

from forecourt.functions.charsets import decode_body
from forecourt.functions.html import extract_page_fields
from forecourt.functions.structs import unpack_once
from forecourt.functions.text import clean_brand
from forecourt.session import spread

# Fallback values for pages with a missing name or brand.
DEFAULT_NAME = "N/A"
DEFAULT_BRAND = "Indépendant"


def build_page_requests(stations: DataFrame, base_url: str) -> DataFrame:
    """Add a url column with the station page URL for each s_id."""
    return stations.withColumn(
        "url", concat(lit(f"{base_url}/station/"), col("s_id").cast("string"))
    )


def decode_pages(responses: DataFrame) -> DataFrame:
    """Decode each response, replacing body and content_type with html, charset and body_bytes."""
    decoded = unpack_once(decode_body(col("body"), col("content_type")))
    with_size = responses.withColumn("body_bytes", octet_length("body").cast("long"))
    return (
        with_size.select("*", decoded)
        .withColumnRenamed("text", "html")
        .drop("body", "content_type")
    )


def _filter_successful_pages(pages: DataFrame) -> DataFrame:
    return pages.filter((col("http_status") == 200) & col("html").isNotNull())


def station_details(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract nom_station and marque from each successfully fetched page. Both are null unless the ok flag is true."""
    ok = col("ok")
    return (
        spread(_filter_successful_pages(pages), "fetch_id")
        .select("*", unpack_once(extract_page_fields(col("html"))))
        .select(
            "fetch_id",
            "s_id",
            "fetched_at",
            *passthrough_cols,
            when(ok, coalesce("name", lit(DEFAULT_NAME))).alias("nom_station"),
            when(
                ok, coalesce(clean_brand(col("after_label")), lit(DEFAULT_BRAND))
            ).alias("marque"),
            ok,
        )
    )


def extract_latest_infos(pages: DataFrame) -> DataFrame:
    """Extract station info from each station's latest successfully fetched page.

    Older pages are dropped before the shuffle and are never parsed.
    """
    window = Window.partitionBy("s_id").orderBy(desc("fetched_at"), desc("fetch_id"))
    latest = (
        _filter_successful_pages(pages)
        .withColumn("age", row_number().over(window))
        .filter(col("age") == 1)
    )
    return (
        station_details(latest)
        .filter("ok")
        .select(
            col("s_id").alias("id_pdv"),
            "nom_station",
            "marque",
            col("fetched_at").alias("date_scraping"),
        )
    )
