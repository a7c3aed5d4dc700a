"""Date and time expressions. None of them depends on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    expr,
    floor,
    lpad,
    month,
    sequence,
    to_date,
    trunc,
    when,
    year,
)

from forecourt.schemas import TIMESTAMP_NTZ


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before `date_col`."""
    return trunc(date_col, "week")


def midnight(date_col: Column) -> Column:
    return date_col.cast(TIMESTAMP_NTZ)


def date_parts(timestamp_col: Column | str) -> dict[str, Column]:
    """Derive the price table's date columns from an update timestamp."""
    return {
        "p_maj_date": to_date(timestamp_col),
        "p_year": year(timestamp_col).cast("long"),
        "p_month": month(timestamp_col).cast("long"),
        "p_day": dayofmonth(timestamp_col).cast("long"),
    }


def partition_labels(date_col: Column | str) -> dict[str, Column]:
    """Return zero-padded partition values for the `year=YYYY/month=MM/day=DD` layout."""
    return {
        "year": lpad(year(date_col).cast("string"), 4, "0"),
        "month": lpad(month(date_col).cast("string"), 2, "0"),
        "day": lpad(dayofmonth(date_col).cast("string"), 2, "0"),
    }


def date_series(start: Column, end: Column, step: str = "day") -> Column:
    """Return the dates from `start` to `end` inclusive, in steps of a day, month or year; null if `end` < `start`."""
    return when(start <= end, sequence(start, end, expr(f"INTERVAL 1 {step}")))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed wall-clock seconds, treating every day as 86400 seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def time_slot(timestamp_col: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    seconds = (col(timestamp_col) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "long"
    )
    return floor(seconds / width.total_seconds())
