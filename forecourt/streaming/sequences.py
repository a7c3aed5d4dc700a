"""Streaming jobs that depend on event-time order, so late-arriving rows can change earlier results.

Their tables are partitioned by week and station bucket. Each micro-batch looks up the stored rows it overlaps and
rewrites only the partitions that hold those rows or receive new ones. A single late row therefore affects only one or
two weeks of one bucket.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    flatten,
    lit,
    size,
)
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.calendar import midnight, time_slot, week_start
from forecourt.functions.prices import mills
from forecourt.operators.prices import with_previous_price
from forecourt.schemas import (
    DOUBLE,
    LONG,
    SERIES_KEY,
    STRING,
    TIMESTAMP_NTZ,
    UPDATE_KEY,
    UPDATES,
    struct_of,
)
from forecourt.session import cached, materialize
from forecourt.storage.versioned import VersionedTable
from forecourt.streaming.job import StreamJob, station_bucket

JUMP_PERCENT = 10
SESSION_GAP = timedelta(minutes=30)


def _part(time_col: str) -> Column:
    return concat_ws("_", week_start(time_col), station_bucket())


def _get_overlapping_rows(
    table: VersionedTable,
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Return the stored rows that overlap their key's `first` to `last` span. A null start is treated as unbounded."""
    min_week_by_bucket = dict(
        spans.groupBy(station_bucket().cast("string"))
        .agg(week_start(F.min("first")))
        .collect()
    )
    parsed_partitions = ((part, *part.split("_")) for part in table.parts())
    candidate_partitions = {
        part
        for part, week, bucket in parsed_partitions
        if bucket in min_week_by_bucket and week >= str(min_week_by_bucket[bucket])
    }
    overlaps = (col(end_col) >= col("first")) & (
        col(start_col).isNull() | (col(start_col) <= col("last"))
    )
    return (
        table.read(candidate_partitions)
        .join(spans, list(keys))
        .filter(overlaps)
        .drop("first", "last")
    )


class JumpAlerts(StreamJob):
    """Emit an alert for each update whose price differs from the previous price by more than ten percent.

    The job also stores each pair of consecutive updates as a step, plus a final sentinel step per series that ends
    at `date.max`. Every new update therefore falls within a stored step, which can be split using only its two
    endpoints, regardless of their age.
    """

    _SCHEMA = StructType(
        [*UPDATES, *struct_of(previous_maj=TIMESTAMP_NTZ, previous_prix=DOUBLE)]
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._steps = VersionedTable(
            spark, f"{self.root}/steps", self._SCHEMA, part=_part("p_maj")
        )
        self._alerts = VersionedTable(
            spark, f"{self.root}/alerts", self._SCHEMA, part=_part("p_maj")
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*UPDATES.names).writeStream.foreachBatch(self._correct)

    def _correct(self, updates: DataFrame, batch_id: int) -> None:
        """Update the steps and alerts. This is idempotent, so a batch interrupted between the two writes can be replayed."""
        bounds = F.min("p_maj").alias("first"), F.max("p_maj").alias("last")
        with cached(updates.groupBy(*SERIES_KEY).agg(*bounds)) as spans:
            if spans.isEmpty():
                return
            overlapping_steps = materialize(
                _get_overlapping_rows(
                    self._steps, spans, SERIES_KEY, "previous_maj", "p_maj"
                )
            )
            new_series = spans.join(overlapping_steps, list(SERIES_KEY), "left_anti")
            step_ends = updates.union(overlapping_steps.select(*UPDATES.names))
            step_ends = step_ends.union(
                new_series.select(*SERIES_KEY, midnight(lit(date.max)), lit(None))
            )
            step_starts = overlapping_steps.select(
                *SERIES_KEY, "previous_maj", "previous_prix"
            ).dropna(subset="previous_maj")
            new_steps = (
                with_previous_price(step_ends.union(step_starts))
                .join(spans, list(SERIES_KEY))
                .filter("p_maj >= first")
            )

            affected_partitions = self._steps.parts_of(step_ends)
            unchanged_steps = self._steps.read(affected_partitions).join(
                overlapping_steps, list(UPDATE_KEY), "left_anti"
            )
            self._steps.replace(
                unchanged_steps.unionByName(new_steps.drop("first", "last")),
                affected_partitions,
            )

        price, previous_price = (
            mills(column).cast("double") for column in ("p_prix", "previous_prix")
        )
        jumps = self._steps.read(affected_partitions).filter(
            100 * F.abs(price - previous_price) > JUMP_PERCENT * F.abs(previous_price)
        )
        self._alerts.replace(jumps, affected_partitions)


class RepricingSessions(StreamJob):
    """Sessionize each station's updates; an inactivity gap of more than 30 minutes ends a session.

    Rows in the same half-hour slot always belong to the same session, so they are pre-aggregated. The number of
    rows sorted per station is then bounded by the number of slots, even for a station that updates continuously.
    """

    _SCHEMA = struct_of(
        s_id=LONG,
        first_update=TIMESTAMP_NTZ,
        last_update=TIMESTAMP_NTZ,
        n_updates=LONG,
        n_fuels=LONG,
        fuels=ArrayType(STRING),
    )

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = VersionedTable(
            spark, f"{self.root}/sessions", self._SCHEMA, part=_part("last_update")
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("fuels")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*UPDATE_KEY).writeStream.foreachBatch(self._extend)

    def _extend(self, updates: DataFrame, batch_id: int) -> None:
        if self._table.has_batch(batch_id):
            return
        slot_aggregates = updates.groupBy(
            *SERIES_KEY, time_slot("p_maj", SESSION_GAP).alias("slot")
        ).agg(
            F.min("p_maj").alias("first_update"),
            F.max("p_maj").alias("last_update"),
            count("*").alias("n_updates"),
            array("p_carburant").alias("fuels"),
        )
        with cached(slot_aggregates):
            gap = lit(SESSION_GAP)
            bounds = (F.min("first_update") - gap).alias("first"), (
                F.max("last_update") + gap
            ).alias("last")
            overlapping_sessions = _get_overlapping_rows(
                self._table,
                slot_aggregates.groupBy("s_id").agg(*bounds),
                ["s_id"],
                "first_update",
                "last_update",
            )
            affected_partitions = self._table.parts_of(
                slot_aggregates.unionByName(
                    overlapping_sessions, allowMissingColumns=True
                )
            )
            spans = slot_aggregates.unionByName(
                self._table.read(affected_partitions), allowMissingColumns=True
            )
            self._table.replace(
                _merge_spans_into_sessions(spans), affected_partitions, batch_id
            )


def _merge_spans_into_sessions(spans: DataFrame) -> DataFrame:
    station_window = Window.partitionBy("s_id").orderBy("first_update")
    previous_max_end = F.max("last_update").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "follows_pause", col("first_update") - previous_max_end > lit(SESSION_GAP)
        )
        .withColumn("session", count_if("follows_pause").over(station_window))
        .groupBy("s_id", "session")
        .agg(
            F.min("first_update").alias("first_update"),
            F.max("last_update").alias("last_update"),
            F.sum("n_updates").alias("n_updates"),
            array_distinct(flatten(collect_set("fuels"))).alias("fuels"),
        )
        .withColumn("n_fuels", size("fuels").cast("long"))
    )
