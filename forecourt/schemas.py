"""Schemas of the input and lake tables. Readers always pass an explicit schema to avoid schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def struct_of(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
# Stations report local wall-clock times without a time zone.
TIMESTAMP_NTZ = TimestampNTZType()

PRICES = struct_of(
    s_id=LONG,
    s_latitude=DOUBLE,
    s_longitude=DOUBLE,
    s_cp=STRING,
    s_pop=STRING,
    s_adresse=STRING,
    s_ville=STRING,
    p_carburant_id=LONG,
    p_carburant=STRING,
    p_prix=DOUBLE,
    p_maj=TIMESTAMP_NTZ,
    p_maj_date=DATE,
    p_year=LONG,
    p_month=LONG,
    p_day=LONG,
)
STATION_ATTRIBUTES = (
    "s_latitude",
    "s_longitude",
    "s_cp",
    "s_pop",
    "s_adresse",
    "s_ville",
)
# The columns that come from the feed; the others are derived from p_maj.
FEED_COLUMNS = (
    "s_id",
    *STATION_ATTRIBUTES,
    "p_carburant_id",
    "p_carburant",
    "p_prix",
    "p_maj",
)

# A series is the price history of one fuel at one station; an update is one data point in a series.
SERIES_KEY = ("s_id", "p_carburant")
UPDATE_KEY = (*SERIES_KEY, "p_maj")
UPDATES = struct_of(s_id=LONG, p_carburant=STRING, p_maj=TIMESTAMP_NTZ, p_prix=DOUBLE)

FEED_ARCHIVES = struct_of(
    archive_id=LONG,
    url=STRING,
    feed_kind=STRING,
    feed_date=DATE,
    fetched_at=TIMESTAMP_NTZ,
    http_status=INT,
    payload=BINARY,
)

# One raw station element of the feed. All values are strings, which preserves leading zeros in postal codes.
STATION_RECORD = struct_of(
    pdv_id=STRING,
    latitude=STRING,
    longitude=STRING,
    cp=STRING,
    pop=STRING,
    adresse=ArrayType(STRING),
    ville=ArrayType(STRING),
    prix=ArrayType(struct_of(nom=STRING, id=STRING, maj=STRING, valeur=STRING)),
)
FEED_RECORDS = StructType(
    [
        *struct_of(record_id=LONG, feed_date=DATE, received_at=TIMESTAMP_NTZ),
        *STATION_RECORD,
    ]
)

STATION_INFOS = struct_of(
    id_pdv=LONG, nom_station=STRING, marque=STRING, date_scraping=TIMESTAMP_NTZ
)
STATION_PAGES = struct_of(
    fetch_id=LONG, s_id=LONG, fetched_at=TIMESTAMP_NTZ, http_status=INT, html=STRING
)

# The numeric columns of the municipality list; all its other columns are strings.
COMMUNE_NUMERIC_COLUMNS = (
    "population",
    "superficie_hectare",
    "superficie_km2",
    "densite",
    "altitude_moyenne",
    "altitude_minimale",
    "altitude_maximale",
    "latitude_mairie",
    "longitude_mairie",
    "latitude_centre",
    "longitude_centre",
)
COMMUNES = struct_of(
    code_insee=STRING,
    nom=STRING,
    code_postal=STRING,
    dep_code=STRING,
    reg_nom=STRING,
    **dict.fromkeys(COMMUNE_NUMERIC_COLUMNS, DOUBLE),
)
COMMUNE_FILES = struct_of(file_name=STRING, csv_text=STRING)

# Maps each ticker to its column suffix in the downloaded quotes.
TICKER_SUFFIXES = {"BZ=F": "bz", "XA=F": "xa", "XB=F": "xb"}
CRUDE_TICKER = "BZ=F"

QUOTES = struct_of(
    quote_date=DATE,
    ticker=STRING,
    close_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    open_price=DOUBLE,
    volume=LONG,
)
# Maps each column prefix in the downloaded quotes to its column in the stored table.
QUOTE_FIELDS = {
    "close": "close_price",
    "high": "high_price",
    "low": "low_price",
    "open": "open_price",
    "volume": "volume",
}
WIDE_QUOTES = struct_of(
    quote_date=DATE,
    **{
        f"{prefix}_{suffix}": QUOTES[column].dataType
        for suffix in TICKER_SUFFIXES.values()
        for prefix, column in QUOTE_FIELDS.items()
    },
)

LAKE_FILES = struct_of(file_path=STRING, size_bytes=LONG, modified_at=TIMESTAMP_NTZ)
