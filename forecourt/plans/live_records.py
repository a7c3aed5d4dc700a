"""Batch ingestion of polled live records. Malformed records are common and must not fail a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructField, StructType

from forecourt import schemas
from forecourt.operators import entries
from forecourt.operators.grouping import get_max_row_per_group
from forecourt.schemas import BOOLEAN, DATE, INT, LONG, STRING, UPDATE_KEY, struct_of
from forecourt.session import run_concurrently
from forecourt.storage.dated import DailyTable, DatePartitionedTable, MonthlyTable

_ENTRY_KEY = struct_of(record_id=LONG, entry_no=INT)

VALID_ENTRIES_SCHEMA = StructType([*_ENTRY_KEY, *schemas.PRICES])
QUARANTINE_SCHEMA = StructType(
    [
        *_ENTRY_KEY,
        *struct_of(outcome=STRING, feed_date=DATE),
        *(field for field in schemas.STATION_RECORD if field.name != "prix"),
        *schemas.STATION_RECORD["prix"].dataType.elementType,
    ]
)

# Price history with a flag that distinguishes recovered updates from those loaded from the daily feeds.
MERGED_UPDATES_SCHEMA = StructType([*schemas.UPDATES, StructField("inserted", BOOLEAN)])


class RecordStore:
    """Stores valid prices from polled records, and quarantines invalid entries with their raw text."""

    def __init__(self, spark: SparkSession, root: str):
        self.prices = DailyTable(spark, f"{root}/prices", VALID_ENTRIES_SCHEMA)
        self.quarantine = MonthlyTable(
            spark, f"{root}/quarantine", QUARANTINE_SCHEMA, dated_by="feed_date"
        )

    def ingest(self, records: DataFrame) -> DataFrame:
        """Append entries not already stored, and return each entry's outcome, with values for valid entries only."""
        outcome = col("outcome")
        classified = entries.explode_prices(records).withColumn(
            "outcome", entries.outcome()
        )
        is_valid = outcome == entries.KEPT
        is_invalid = outcome.isin(entries.BAD_TIME, entries.BAD_NUMBER)
        run_concurrently(
            records.sparkSession,
            lambda: self.prices.append_missing(
                classified.filter(is_valid), _ENTRY_KEY.names
            ),
            lambda: self.quarantine.append_missing(
                classified.filter(is_invalid), _ENTRY_KEY.names
            ),
        )
        values = (
            when(is_valid, col(column)).alias(column) for column in schemas.FEED_COLUMNS
        )
        return classified.select(*_ENTRY_KEY.names, outcome, *values)


def merge_updates(table: DatePartitionedTable, records: DataFrame) -> None:
    """Insert polled updates missing from `table`, such as late-arriving ones that the daily refresh drops as stale.

    Duplicates resolve to the most recently received update. Existing rows never change, and days without inserts
    are not written. The table may have any of the price table's columns, plus `inserted`.
    """
    extra_cols = [
        column for column in table.schema.names if column not in schemas.UPDATES.names
    ]
    updates = entries.parse_polled_updates(records).withColumn("inserted", lit(True))
    table.append_missing(
        get_max_row_per_group(
            updates, UPDATE_KEY, ["received_at", "p_prix", *extra_cols]
        ),
        UPDATE_KEY,
    )
