"""Station analytics: attribute history, entity resolution, brands and turnover."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    struct,
    to_json,
    when,
)

from forecourt.functions.calendar import date_series, month_start, time_slot
from forecourt.functions.parsing import is_filled
from forecourt.functions.prices import department
from forecourt.functions.text import address_key, brand_key
from forecourt.operators.components import group_stations
from forecourt.operators.grouping import get_max_row_per_group
from forecourt.operators.lookup import join_lookup
from forecourt.operators.prices import (
    join_station_infos,
    has_valid_position,
    recent_months_start,
)
from forecourt.operators.series import SLICE_DURATION, TimeSeries
from forecourt.schemas import SERIES_KEY, STATION_ATTRIBUTES, UPDATES
from forecourt.session import materialize
from forecourt.sources.feed_elements import scan_station_elements
from forecourt.sources.pages import DEFAULT_BRAND


def build_attribute_history(prices: DataFrame) -> DataFrame:
    """Build numbered SCD Type 2 versions of each station's position and address, with no gaps or overlaps.

    Attributes rarely change, so most rows do not need sorting: when a station's attributes are constant throughout
    a time slice, only its first row in that slice is kept.
    """
    sliced_rows = prices.select(
        "s_id",
        time_slot("p_maj", SLICE_DURATION).alias("slice"),
        *STATION_ATTRIBUTES,
        "p_maj",
    )
    first_rows = materialize(
        sliced_rows.groupBy("s_id", "slice", *STATION_ATTRIBUTES).agg(
            F.min("p_maj").alias("p_maj")
        )
    )
    changed_slices = (
        first_rows.groupBy("s_id", "slice").count().filter(col("count") > 1)
    )
    candidate_rows = materialize(
        first_rows.unionByName(
            join_lookup(sliced_rows, changed_slices, ["s_id", "slice"], "left_semi")
        )
    )
    versions = TimeSeries(candidate_rows, ["s_id"], STATION_ATTRIBUTES).runs(
        number="version_no"
    )
    return versions.select(
        "s_id",
        col("version_no").cast("int"),
        *STATION_ATTRIBUTES,
        "valid_from",
        "valid_to",
    )


def compute_turnover(prices: DataFrame) -> DataFrame:
    """Count active, new, returning and churned stations for every month in the date range of `prices`."""
    month = col("month_start")
    last_active = lag(month).over(Window.partitionBy("s_id").orderBy(month))
    monthly_counts = materialize(
        prices.select("s_id", month_start("p_maj_date").alias("month_start"))
        .distinct()
        .withColumn("last_active", last_active)
        .groupBy(month)
        .agg(
            count("*").alias("n_active"),
            count_if(col("last_active").isNull()).alias("n_new"),
            count_if(col("last_active") < add_months(month, -1)).alias("n_returned"),
        )
    )
    previous_counts = monthly_counts.select(add_months(month, 1), "n_active").toDF(
        "month_start", "n_active_before"
    )
    n_retained = col("n_active") - col("n_new") - col("n_returned")
    return (
        monthly_counts.select(
            date_series(F.min(month), F.max(month), "month").alias("months")
        )
        .select(explode("months").alias("month_start"))
        .join(monthly_counts, "month_start", "left")
        .join(previous_counts, "month_start", "left")
        .fillna(0)
        .select(
            *monthly_counts.columns,
            (col("n_active_before") - n_retained).alias("n_lost"),
        )
    )


def resolve_sites(prices: DataFrame) -> DataFrame:
    """Group station ids that ever shared exact coordinates, or a postal code and address, into physical sites.

    Each station is linked only to the smallest id with the same match key, which avoids generating all pairs.
    """
    address = address_key(col("s_adresse"))
    match_keys = array(
        # Adding zero normalises a longitude of -0.0 to 0.0.
        when(
            has_valid_position(), to_json(array("s_latitude", col("s_longitude") + 0.0))
        ),
        when(
            col("s_cp").isNotNull() & (address != ""), to_json(array("s_cp", address))
        ),
    )
    versions = materialize(
        prices.select(
            "s_id", "s_latitude", "s_longitude", "s_cp", "s_adresse"
        ).distinct()
    )
    station_keys = versions.select(
        col("s_id").alias("node"), explode(match_keys).alias("trait")
    ).dropna()
    shared_keys = (
        station_keys.groupBy("trait")
        .agg(F.min("node").alias("other"), F.max("node").alias("last"))
        .filter(col("other") < col("last"))
    )
    edges = join_lookup(station_keys, shared_keys, ["trait"]).select("node", "other")
    stations = versions.select("s_id").distinct().withColumn("node", col("s_id"))
    return group_stations(stations, edges).toDF("s_id", "site_id", "site_size")


def build_site_price_history(prices: DataFrame) -> DataFrame:
    """Build a continuous price series per site and fuel, flagging station id changes in `id_changed`.

    Timestamp ties are broken by highest price, then smallest station id.
    """
    site_mapping = (
        resolve_sites(prices)
        .filter(col("s_id") != col("site_id"))
        .select("s_id", "site_id")
    )
    # Key the series by site id. Bitwise NOT reverses the order of station ids, so the smallest id wins ties.
    site_updates = join_lookup(
        prices.select(*UPDATES.names), site_mapping, ["s_id"], "left"
    ).withColumns({"poster": bitwise_not("s_id"), "s_id": coalesce("site_id", "s_id")})
    series = TimeSeries(site_updates, SERIES_KEY, ["p_prix", "poster"])
    return series.with_neighbours(
        previous={"previous_poster": "poster"}, following={"valid_to": "p_maj"}
    ).select(
        col("s_id").alias("site_id"),
        "p_carburant",
        col("p_maj").alias("valid_from"),
        "valid_to",
        bitwise_not("poster").alias("s_id"),
        "p_prix",
        coalesce(col("poster") != col("previous_poster"), lit(False)).alias(
            "id_changed"
        ),
    )


def services(archives: DataFrame) -> DataFrame:
    """Return the first and last feed date per station and service, and whether the station's latest feed lists it."""
    listings = (
        scan_station_elements(archives, ["services", "service"])
        .groupBy("s_id", col("text").alias("service"))
        .agg(
            F.min("feed_date").alias("first_listed"),
            F.max("feed_date").alias("last_listed"),
        )
    )
    last_seen = F.max("last_listed").over(Window.partitionBy("s_id"))
    return listings.withColumn("is_current", col("last_listed") == last_seen).filter(
        is_filled(col("service"))
    )


def standardise_brand_spellings(station_infos: DataFrame) -> DataFrame:
    """Map each brand spelling to the most frequent spelling with the same alphanumeric key."""
    spellings = (
        station_infos.groupBy("marque")
        .agg(count("*").alias("n_stations"))
        .withColumn("brand_key", brand_key(col("marque")))
    )
    most_frequent = F.min(struct(-col("n_stations"), "marque"))["marque"]
    canonical_brands = (
        spellings.filter(col("brand_key") != "")
        .groupBy("brand_key")
        .agg(most_frequent.alias("standard_marque"))
    )
    return spellings.join(canonical_brands, "brand_key", "left").select(
        "marque", "brand_key", "standard_marque", "n_stations"
    )


def compute_market_concentration(
    prices: DataFrame, station_infos: DataFrame, today: date
) -> DataFrame:
    """Compute the Herfindahl-Hirschman index of each department's active stations.

    Each unbranded station counts as a separate owner.
    """
    recent_prices = prices.filter(
        (col("p_maj_date") >= recent_months_start(today)) & col("s_cp").isNotNull()
    )
    stations = join_station_infos(
        get_max_row_per_group(recent_prices, ["s_id"], ["p_maj", "s_cp"]), station_infos
    )
    known_brand = when(~col("marque").isin("", DEFAULT_BRAND), col("marque"))
    station_count = col("count")
    is_branded = col("marque").isNotNull()
    squared_counts = when(
        is_branded, station_count.cast("double") * station_count
    ).otherwise(station_count)
    return (
        stations.groupBy(department(), known_brand.alias("marque"))
        .count()
        .groupBy("department")
        .agg(
            F.sum(station_count).alias("n_stations"),
            F.sum(when(is_branded, 1).otherwise(station_count)).alias("n_owners"),
            (10_000 * F.sum(squared_counts) / F.sum(station_count) ** 2).alias("hhi"),
            F.min(when(is_branded, struct(-station_count, "marque")))["marque"].alias(
                "top_marque"
            ),
        )
    )
