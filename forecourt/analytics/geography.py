"""Geospatial reports: station coordinate validation, proximity to communes and map grid aggregation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    struct,
    when,
)

from forecourt.functions.geo import (
    AXES,
    chord_distance_km,
    great_circle_km,
    to_cartesian,
)
from forecourt.functions.parsing import COORDINATE_SCALE
from forecourt.operators.prices import (
    current_prices,
    get_station_points,
    get_station_positions,
)
from forecourt.operators.proximity import join_nearest_place, join_places_within

# A station is flagged as mislocated if it is farther than this from every commune in its postal code.
MAX_COMMUNE_DISTANCE_KM = 30

_LOCATION_COLUMNS = ("s_id", "s_cp", "s_latitude", "s_longitude")
_CENTRE_COLUMNS = ("latitude_centre", "longitude_centre")


def _get_commune_points(communes: DataFrame, key: str, prefix: str = "") -> DataFrame:
    return communes.dropna(subset=list(_CENTRE_COLUMNS)).select(
        key, *to_cartesian(*_CENTRE_COLUMNS, prefix)
    )


def _get_postal_centres(communes: DataFrame) -> DataFrame:
    return _get_commune_points(communes, "code_postal", "other_").withColumnRenamed(
        "code_postal", "s_cp"
    )


def _is_valid_position(latitude: Column, longitude: Column) -> Column:
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def audit_locations(
    prices: DataFrame, communes: DataFrame, max_km: float = MAX_COMMUNE_DISTANCE_KM
) -> DataFrame:
    """Validate each reported station location by its distance to the nearest commune in its postal code."""
    latitude = col("s_latitude")
    longitude = col("s_longitude")
    distance = col("distance_km")
    is_valid = _is_valid_position(latitude, longitude)
    status = (
        when(latitude.isNull() | longitude.isNull(), "missing")
        .when(~is_valid, "invalid")
        .when(distance.isNull(), "unknown_postcode")
        .when(distance > max_km, "far")
        .otherwise("ok")
    )
    return (
        prices.select(*_LOCATION_COLUMNS)
        .distinct()
        .select("*", *to_cartesian("s_latitude", "s_longitude"))
        .join(_get_postal_centres(communes), "s_cp", "left")
        .groupBy(*_LOCATION_COLUMNS)
        .agg(
            great_circle_km(F.min(when(is_valid, chord_distance_km()))).alias(
                "distance_km"
            )
        )
        .select(*_LOCATION_COLUMNS, status.alias("verdict"), distance)
    )


def repair_positions(
    prices: DataFrame, communes: DataFrame, max_km: float = MAX_COMMUNE_DISTANCE_KM
) -> DataFrame:
    """Return corrected coordinates for locations with swapped axes, a wrong longitude sign or a scaling error.

    A correction is accepted if it puts the station within `max_km` of a commune in its postal code.
    """
    latitude = col("s_latitude")
    longitude = col("s_longitude")
    corrections = {
        "swapped": (longitude, latitude),
        "wrong_sign": (latitude, -longitude),
    }
    for factor in (10, 100, COORDINATE_SCALE):
        corrections[f"times_{factor}"] = (latitude / factor, longitude / factor)
        corrections[f"over_{factor}"] = (latitude * factor, longitude * factor)
    candidates = (
        struct(
            lit(error_type).alias("slip"), lat.alias("latitude"), lon.alias("longitude")
        )
        for error_type, (lat, lon) in corrections.items()
    )
    best_match = F.min(struct("distance_km", "slip", "latitude", "longitude"))
    return (
        audit_locations(prices, communes, max_km)
        .filter(col("verdict").isin("invalid", "far"))
        .select(*_LOCATION_COLUMNS, inline(array(*candidates)))
        .filter(_is_valid_position(col("latitude"), col("longitude")))
        .select("*", *to_cartesian("latitude", "longitude"))
        .join(_get_postal_centres(communes), "s_cp")
        .withColumn("distance_km", great_circle_km(chord_distance_km()))
        .filter(col("distance_km") <= max_km)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(
            *(
                best_match[column].alias(column)
                for column in ("slip", "latitude", "longitude", "distance_km")
            )
        )
    )


def find_nearest_communes(prices: DataFrame, communes: DataFrame) -> DataFrame:
    """Find the nearest commune centre for each geolocated station, with no distance limit."""
    return join_nearest_place(
        get_station_points(prices),
        _get_commune_points(communes, "code_insee"),
        "code_insee",
    ).drop(*AXES)


def find_cheapest_near_communes(
    prices: DataFrame, communes: DataFrame, today: date, km: float = 15
) -> DataFrame:
    """Return the station count and cheapest station within `km` of each commune centre, per fuel."""
    offers = (
        current_prices(prices, today)
        .join(get_station_points(prices), "s_id")
        .groupBy(*AXES, "p_carburant")
        .agg(count("*").alias("n"), F.min(struct("p_prix", "s_id")).alias("offer"))
    )
    return (
        join_places_within(offers, _get_commune_points(communes, "code_insee"), km)
        .groupBy("code_insee", "p_carburant")
        .agg(
            F.sum("n").alias("n_stations"),
            F.min(struct("offer.p_prix", "offer.s_id", "distance_km")).alias("best"),
        )
        .select(
            "code_insee",
            "p_carburant",
            "n_stations",
            "best.s_id",
            "best.p_prix",
            "best.distance_km",
        )
    )


def aggregate_map_cells(
    prices: DataFrame, today: date, zoom_levels: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Aggregate current prices by fuel and latitude/longitude grid cell at each zoom level (cells per degree)."""
    zoom = col("cells_per_degree")
    return (
        current_prices(prices, today)
        .join(get_station_positions(prices), "s_id")
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .groupBy(
            zoom,
            floor(col("s_latitude") * zoom).cast("int").alias("cell_y"),
            floor(col("s_longitude") * zoom).cast("int").alias("cell_x"),
            "p_carburant",
        )
        .agg(
            count("*").alias("n_stations"),
            F.min("p_prix").alias("min_price"),
            avg("p_prix").alias("mean_price"),
        )
    )
