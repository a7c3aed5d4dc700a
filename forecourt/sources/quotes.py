"""Reshape oil futures quotes, which arrive in wide format with one column per field and ticker."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, col, inline, lit, struct, when

from forecourt.schemas import CRUDE_TICKER, QUOTE_FIELDS, TICKER_SUFFIXES

HISTORY_YEARS = 5


def stack_quotes(
    wide_df: DataFrame, suffixes: Mapping[str, str] = TICKER_SUFFIXES
) -> DataFrame:
    """Unpivot to one row per date and ticker, dropping rows where all quote fields are null."""
    ticker_structs = [
        struct(
            lit(ticker).alias("ticker"),
            *(
                col(f"`{prefix}_{suffix}`").alias(column)
                for prefix, column in QUOTE_FIELDS.items()
            ),
        )
        for ticker, suffix in suffixes.items()
    ]
    return wide_df.select("quote_date", inline(array(*ticker_structs))).dropna(
        "all", subset=[*QUOTE_FIELDS.values()]
    )


def unstack_quotes(
    quotes: DataFrame, suffixes: Mapping[str, str] = TICKER_SUFFIXES
) -> DataFrame:
    """Pivot stored quotes back to the wide source format."""
    agg_exprs = (
        F.max(when(col("ticker") == ticker, col(column))).alias(f"{prefix}_{suffix}")
        for ticker, suffix in suffixes.items()
        for prefix, column in QUOTE_FIELDS.items()
    )
    return quotes.groupBy("quote_date").agg(*agg_exprs)


def get_crude_quotes(wide_df: DataFrame) -> DataFrame:
    return stack_quotes(wide_df, {CRUDE_TICKER: TICKER_SUFFIXES[CRUDE_TICKER]})


def get_recent_crude_quotes(
    wide_df: DataFrame, today: date, years: int = HISTORY_YEARS
) -> DataFrame:
    """Return the crude quotes within the lake's retention period."""
    return get_crude_quotes(wide_df).filter(
        col("quote_date") >= add_months(lit(today), -12 * years)
    )
