"""Parse raw station records into typed price rows.

Archives and live polls share the same record schema and validation rules. The jobs differ only in how they
handle an invalid entry: fail, quarantine it or drop it.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    posexplode,
    raise_error,
    struct,
    to_json,
    when,
)

from forecourt.functions.calendar import date_parts
from forecourt.functions.parsing import (
    first_child_text,
    is_filled,
    parse_decimal,
    parse_integer,
    parse_update_time,
    scale_coordinate,
)
from forecourt.functions.structs import unpack_once
from forecourt.schemas import PRICES

INCOMPLETE = "incomplete"
BAD_TIME = "bad_time"
STALE = "stale"
BAD_NUMBER = "bad_number"
KEPT = "kept"

# Maps each numeric feed field to its typed column in the price table.
_NUMERIC_COLUMNS = {
    "pdv_id": "s_id",
    "latitude": "s_latitude",
    "longitude": "s_longitude",
    "id": "p_carburant_id",
    "valeur": "p_prix",
}


def explode_prices(records: DataFrame) -> DataFrame:
    """Explode records into one row per price entry, with entry_no, the raw fields and the price table's columns.

    Values that cannot be parsed become null. Stations without entries produce no rows.
    """
    station_cols = _evaluate_once(
        s_id=parse_integer(col("pdv_id")),
        s_latitude=scale_coordinate(col("latitude")),
        s_longitude=scale_coordinate(col("longitude")),
        s_cp=col("cp"),
        s_pop=col("pop"),
        s_adresse=first_child_text(col("adresse")),
        s_ville=first_child_text(col("ville")),
    )
    entry_cols = _evaluate_once(
        p_carburant_id=parse_integer(col("entry.id")),
        p_carburant=col("entry.nom"),
        p_prix=parse_decimal(col("entry.valeur")),
        p_maj=parse_update_time(col("entry.maj")),
    )
    return (
        records.select("*", station_cols)
        .select("*", posexplode("prix").alias("entry_no", "entry"))
        .select("*", "entry.*", entry_cols)
        .withColumns({"entry_no": col("entry_no") + 1, **date_parts("p_maj")})
        .drop("prix", "entry")
    )


def _evaluate_once(**columns: Column) -> Column:
    return unpack_once(
        struct(*(column.alias(name) for name, column in columns.items()))
    )


def is_complete() -> Column:
    """Check that an entry has a fuel name, a price and a timestamp. The fuel id is optional."""
    return is_filled(col("nom")) & is_filled(col("valeur")) & is_filled(col("maj"))


def is_stale() -> Column:
    """Check whether an entry predates its feed. Feeds repeat unchanged prices that an earlier feed has delivered."""
    return col("p_maj_date") < col("feed_date")


def _has_unreadable_number(is_given: Callable[[Column], Column] = is_filled) -> Column:
    return reduce(
        or_,
        (
            is_given(col(raw)) & col(typed).isNull()
            for raw, typed in _NUMERIC_COLUMNS.items()
        ),
    )


def outcome() -> Column:
    """Return the first validation rule that an entry fails, or `kept` if it passes them all."""
    return (
        when(~is_complete(), INCOMPLETE)
        .when(col("p_maj").isNull(), BAD_TIME)
        .when(is_stale(), STALE)
        .when(col("s_id").isNull() | _has_unreadable_number(), BAD_NUMBER)
        .otherwise(KEPT)
    )


def _raise_entry_error(reason: str) -> Column:
    entry_json = to_json(
        struct("pdv_id", "latitude", "longitude", "nom", "id", "maj", "valeur")
    )
    return raise_error(concat(lit(f"{reason} in feed entry "), entry_json))


def is_fresh() -> Column:
    """Check that an entry is complete and not stale. Future dates are allowed; a malformed timestamp fails the job."""
    is_malformed = col("p_maj").isNull()
    return (
        when(~is_complete(), False)
        .when(is_malformed, _raise_entry_error("Unreadable time"))
        .otherwise(~is_stale())
    )


def parse_prices_strict(
    records: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse fresh entries into price rows. A malformed or empty number fails the job; a missing one becomes null.

    The rules are combined into one predicate because Spark may reorder separate filters, which could silently drop
    an invalid entry or fail on a stale one. Validating in a filter also keeps column pruning from removing the check.
    """
    is_malformed = _has_unreadable_number(is_given=isnotnull)
    is_valid = (
        when(~is_fresh(), False)
        .when(is_malformed, _raise_entry_error("Unreadable number"))
        .otherwise(True)
    )
    return (
        explode_prices(records)
        .filter(is_valid)
        .select(*passthrough_cols, *PRICES.names)
    )


def parse_valid_updates(records: DataFrame) -> DataFrame:
    """Return entries with a valid station id, fuel, timestamp and price, regardless of age. Drop the rest."""
    return (
        explode_prices(records)
        .filter(is_complete())
        .dropna(subset=["s_id", "p_prix", "p_maj"])
    )


def parse_polled_updates(records: DataFrame) -> DataFrame:
    """Return valid updates from polled records, excluding those timestamped after the record was received."""
    return parse_valid_updates(records).filter(col("p_maj") <= col("received_at"))
