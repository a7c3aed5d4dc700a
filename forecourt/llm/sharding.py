"""Hilbert curve sharding, so that a filter on any of the clustering columns reads only a few shards.

Each column is quantised into equal-frequency cells, a row's cells determine its position on the curve, and the sorted
rows are split into contiguous ranges of equal weight. Only built-in Spark operations are used.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    get,
    getbit,
    greatest,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    when,
)

from forecourt.llm.frames import (
    checkpoint_and_free_shuffle,
    text_or_empty,
    unpack_row,
    pack_row,
    with_prefix_sums,
)

# Storage overhead per document, excluding its text.
ROW_OVERHEAD_BYTES = 8


def stored_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null or empty) plus the per-row overhead."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add or replace the curve_index, shard and slot (consecutive from 0 within each shard) columns of `df`.

    A shard's total `weight` differs from the mean by at most the largest row weight; without a weight, row counts
    differ by at most one. Null weights and weights below 1 count as 1. Rows with the same curve index are ordered by
    doc_id and may span shards, so a large source or duplicate group does not cause skew. Duplicate rows each get their
    own slot. Null dimension values map to the lowest cell. Some shards stay empty if rows are few or very heavily
    weighted, and empty input returns no rows.
    """
    if not 0 < bits * len(dimensions) < 64 or n_shards < 1:
        raise ValueError(
            "There must be at least one shard, and 1 to 63 bits over all dimensions."
        )
    weight = lit(1) if weight is None else greatest(weight.cast("long"), lit(1))
    cells = [
        _find_cell_index(col(name), _compute_cell_bounds(df, name, bits), bits)
        for name in dimensions
    ]
    axes = [f"axis_{i}" for i in range(len(cells))]
    points = df.select(
        pack_row(),
        "doc_id",
        weight.alias("weight"),
        *(cell.alias(axis) for cell, axis in zip(cells, axes)),
    )
    ordered = with_prefix_sums(
        with_hilbert_index(points, axes, bits).drop(*axes),
        ["curve_index", "doc_id", "weight"],
        rank=lit(1),
        weight_before=col("weight"),
    )

    # Assign each row to the shard containing the midpoint of its cumulative weight range.
    total_weight = df.agg(F.sum(weight)).first()[0] or 1
    twice_midpoint = (2 * col("weight_before") + col("weight")).cast("decimal(20)")
    sharded = checkpoint_and_free_shuffle(
        ordered.withColumn(
            "shard",
            call_function("div", twice_midpoint * n_shards, lit(2 * total_weight)),
        )
    )
    first_ranks = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return unpack_row(
        sharded.join(broadcast(first_ranks), "shard"),
        curve_index=col("curve_index"),
        shard=col("shard").cast("int"),
        slot=col("rank") - col("first_rank"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Files hold consecutive slots to keep min/max statistics tight."""
    range_partitioned = sharded.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    range_partitioned.write.partitionBy("shard").parquet(path)


def compute_shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute per-shard statistics for data skipping: n_rows, and min_ and max_ columns for each dimension."""
    bounds = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def with_hilbert_index(points: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Add curve_index, computed from the `bits`-bit coordinates in the `axes` columns. Those columns are overwritten.

    The axes are reflected and swapped level by level, interleaved, and decoded as a Gray code (Skilling, "Programming
    the Hilbert curve", 2004).
    """
    first_axis = col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = getbit(axis, lit(level)) == 1
            swap_mask = first_axis.bitwiseXOR(col(axis)).bitwiseAND(low_bits_mask)
            xor_masks = {
                axis: when(should_reflect, 0),
                axes[0]: when(should_reflect, low_bits_mask),
            }
            points = points.withColumns(
                {
                    name: col(name).bitwiseXOR(mask.otherwise(swap_mask))
                    for name, mask in xor_masks.items()
                }
            )

    interleaved_bits = [
        getbit(axis, lit(level)).cast("long")
        for level in range(bits)
        for axis in reversed(axes)
    ]
    shifted_bits = (
        shiftleft(bit, position) for position, bit in enumerate(interleaved_bits)
    )
    points = points.withColumn(
        "curve_index", reduce(lambda a, b: a.bitwiseOR(b), shifted_bits)
    )
    for shift in (1, 2, 4, 8, 16, 32):
        points = points.withColumn(
            "curve_index",
            col("curve_index").bitwiseXOR(shiftright("curve_index", shift)),
        )
    return points


def _compute_cell_bounds(df: DataFrame, col_name: str, bits: int) -> Column:
    """Return the exact quantiles that separate a column's cells, as an array of at most 2 ** bits - 1 values."""
    counts = (
        df.select(col(col_name).alias("value"))
        .filter(col("value").isNotNull())
        .groupBy("value")
        .count()
    )
    cumulative_counts = with_prefix_sums(counts, ["value"], before=col("count"))
    total = df.agg(count(col_name)).first()[0] or 1
    start_cell, stop_cell = (
        ceil(rank * 2**bits / total)
        for rank in (col("before"), col("before") + col("count"))
    )
    boundary_rows = (
        cumulative_counts.select("before", "value", stop_cell - start_cell)
        .filter(stop_cell > start_cell)
        .collect()
    )
    bounds = [
        value for _, value, n_cells in sorted(boundary_rows) for _ in range(n_cells)
    ]
    return lit(bounds[1:]).cast(f"array<{df.schema[col_name].dataType.simpleString()}>")


def _find_cell_index(value: Column, bounds: Column, bits: int) -> Column:
    """Return the number of bounds less than `value`, using binary search."""
    steps = lit([1 << level for level in reversed(range(bits))])
    return aggregate(
        steps,
        lit(0),
        lambda cell, step: when(
            get(bounds, cell + step - 1) < value, cell + step
        ).otherwise(cell),
    )
