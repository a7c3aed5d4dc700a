"""Skew-aware window operations on station time series.

A typical station's series fits in one window partition, which costs a single shuffle. A hot station would turn
that partition's task into a straggler, so hot keys are detected first and processed separately: their rows are
deduplicated by timestamp, split into time slices, and merged using one or two boundary rows per slice. Timestamps
have one-second precision, so a slice has at most 1.2 million rows, and the date range bounds the number of slices.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from forecourt.functions.calendar import time_slot
from forecourt.operators.grouping import get_max_row_per_group, find_hot_keys
from forecourt.session import materialize

# A station with more rows than this is treated as a hot key.
FLOOD_ROWS = 100_000
SLICE_DURATION = timedelta(days=14)


class TimeSeries:
    """Time series per `keys` (which include s_id), ordered by p_maj. Timestamp ties keep the greatest `values`."""

    def __init__(self, df: DataFrame, keys: Sequence[str], values: Sequence[str]):
        self._keys = list(keys)
        self._values = list(values)
        self._slice_keys = [*keys, "_slice"]
        df = df.select(*keys, "p_maj", *values)
        hot_station_ids = [
            row.s_id for row in find_hot_keys(df, ["s_id"], FLOOD_ROWS).collect()
        ]
        is_hot = col("s_id").isin(hot_station_ids).eqNullSafe(True)

        next_time = lead("p_maj").over(
            Window.partitionBy(*keys).orderBy("p_maj", *values)
        )
        self._whole = (
            df.filter(~is_hot)
            .withColumn("_wins", ~next_time.eqNullSafe(col("p_maj")))
            .filter("_wins")
            .drop("_wins")
        )
        self._sliced = None
        if hot_station_ids:
            deduplicated = get_max_row_per_group(
                df.filter(is_hot), [*keys, "p_maj"], values
            )
            self._sliced = materialize(
                deduplicated.withColumn("_slice", time_slot("p_maj", SLICE_DURATION))
            )

    def with_previous(self, **previous: str) -> DataFrame:
        """Add values from the previous row, regardless of its age, specified as `new_column="source_column"`."""
        return self.with_neighbours(previous, {})

    def with_neighbours(
        self, previous: Mapping[str, str], following: Mapping[str, str]
    ) -> DataFrame:
        """Add lag (`previous`) and lead (`following`) columns. Both map new column names to source columns."""

        def add_lag_lead(df: DataFrame, partition_cols: list[str]) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy("p_maj")
            lag_cols = {
                name: lag(source).over(window) for name, source in previous.items()
            }
            lead_cols = {
                name: lead(source).over(window) for name, source in following.items()
            }
            return df.withColumns(lag_cols | lead_cols)

        unsliced = add_lag_lead(self._whole, self._keys)
        if self._sliced is None:
            return unsliced
        slice_window, df = (
            Window.partitionBy(*self._keys).orderBy("_slice"),
            self._sliced,
        )
        for mapping, get_boundary, shift in (
            (previous, _get_last_per_slice, lead),
            (following, _get_first_per_slice, lag),
        ):
            if mapping:
                boundary_rows = get_boundary(
                    self._sliced, self._keys, self._values
                ).withColumns(
                    {
                        "_slice": shift("_slice").over(slice_window),
                        "_carried": lit(True),
                    }
                )
                df = df.unionByName(
                    boundary_rows.filter(col("_slice").isNotNull()),
                    allowMissingColumns=True,
                )
        return unsliced.union(
            add_lag_lead(df, self._slice_keys)
            .filter(col("_carried").isNull())
            .select(*unsliced.columns)
        )

    def runs(self, number: str | None = None) -> DataFrame:
        """Collapse consecutive equal values (null-safe) into one row per run, with valid_from, valid_to and n_updates.

        A run is valid until the next one starts, so valid_to is null for the last run. `number` names an optional
        column that numbers the runs of each series, starting at 1.
        """
        unsliced = self._runs_within(self._whole, self._keys)
        if number:
            unsliced = unsliced.withColumn(
                number,
                row_number().over(Window.partitionBy(*self._keys).orderBy("p_maj")),
            )
        columns = [
            *self._keys,
            "_state.*",
            col("p_maj").alias("valid_from"),
            "valid_to",
            "n_updates",
        ]
        columns += [number] if number else []
        if self._sliced is None:
            return unsliced.select(*columns)
        sliced = self._join_up(self._runs_within(self._sliced, self._slice_keys))
        return unsliced.select(*columns).union(
            (self._numbered(sliced, number) if number else sliced).select(*columns)
        )

    def _runs_within(self, df: DataFrame, partition_cols: list[str]) -> DataFrame:
        """Return the first row of each run in a window partition; valid_to is null for the partition's last run."""
        window = Window.partitionBy(*partition_cols).orderBy("p_maj")
        state = struct(*self._values)
        flagged = df.withColumns(
            {
                "_position": row_number().over(window),
                "_size": count("*").over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
                "_repeats": lag(state).over(window).eqNullSafe(state),
            }
        )
        next_position = coalesce(lead("_position").over(window), col("_size") + 1)
        return flagged.filter(~col("_repeats")).select(
            *self._keys,
            state.alias("_state"),
            "p_maj",
            lead("p_maj").over(window).alias("valid_to"),
            (next_position - col("_position")).alias("n_updates"),
            (col("_position") == 1).alias("_is_first"),
        )

    def _join_up(self, partial_runs: DataFrame) -> DataFrame:
        """Merge runs that span slice boundaries. Only the first and last run of each slice are candidates."""
        is_boundary = col("_is_first") | col("valid_to").isNull()
        window = Window.partitionBy(*self._keys).orderBy("p_maj")
        continues_run = col("_is_first") & lag("_state").over(window).eqNullSafe(
            col("_state")
        )
        merged = (
            partial_runs.filter(is_boundary)
            .withColumns(
                {
                    "_starts": ~continues_run,
                    "valid_to": coalesce("valid_to", lead("p_maj").over(window)),
                }
            )
            .withColumn("_run", count_if("_starts").over(window))
            .groupBy(*self._keys, "_run", "_state")
            .agg(
                F.min("p_maj").alias("p_maj"),
                max_by("valid_to", "p_maj").alias("valid_to"),
                F.sum("n_updates").alias("n_updates"),
            )
        )
        return (
            partial_runs.filter(~is_boundary)
            .drop("_is_first")
            .unionByName(merged.drop("_run"))
        )

    def _numbered(self, runs: DataFrame, name: str) -> DataFrame:
        sliced = materialize(
            runs.withColumn("_slice", time_slot("p_maj", SLICE_DURATION))
        )
        running_count = F.sum("count").over(
            Window.partitionBy(*self._keys).orderBy("_slice")
        )
        offsets = (
            sliced.groupBy(*self._slice_keys)
            .count()
            .withColumn("_offset", running_count - col("count"))
        )
        position = row_number().over(
            Window.partitionBy(*self._slice_keys).orderBy("p_maj")
        )
        return sliced.join(offsets, self._slice_keys).withColumn(
            name, col("_offset") + position
        )


def _get_first_per_slice(
    sliced: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    first_values = (min_by(value, "p_maj").alias(value) for value in values)
    return sliced.groupBy(*keys, "_slice").agg(
        F.min("p_maj").alias("p_maj"), *first_values
    )


def _get_last_per_slice(
    sliced: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    last_values = (max_by(value, "p_maj").alias(value) for value in values)
    return sliced.groupBy(*keys, "_slice").agg(
        F.max("p_maj").alias("p_maj"), *last_values
    )


def join_as_of(
    df: DataFrame, series: DataFrame, keys: Sequence[str], tolerance: timedelta
) -> DataFrame:
    """As-of join each row of `df` to the latest `series` row at or before its p_maj.

    Rows with no match within `tolerance` are dropped. Both inputs must be deduplicated. They are unioned and
    forward-filled within each time slice, so each row matches at most once and there is no join fan-out.
    """
    values = [column for column in series.columns if column not in (*keys, "p_maj")]
    slice_id = time_slot("p_maj", max(SLICE_DURATION, tolerance))
    sliced = series.withColumn("_slice", slice_id)
    boundary_rows = _get_last_per_slice(sliced, keys, values).withColumn(
        "_slice", col("_slice") + 1
    )
    match = struct("p_maj", *values).alias("_match")
    candidates = sliced.unionByName(boundary_rows).select(
        *keys, "_slice", "p_maj", match
    )
    fill_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("p_maj", asc_nulls_first("_asks"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumns({"_slice": slice_id, "_asks": lit(True)})
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("_match", last("_match", ignorenulls=True).over(fill_window))
        .filter(col("_asks") & (col("p_maj") - col("_match.p_maj") <= lit(tolerance)))
        .select(*df.columns, *(col("_match")[value].alias(value) for value in values))
    )
