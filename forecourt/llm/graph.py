"""Local and distributed connected-component helpers for grouping near duplicates."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sequence

from forecourt.llm.frames import checkpoint_and_free_shuffle
from forecourt.operators.components import connected_components


def with_components(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add component_id, the smallest id reachable via `edges` (node, other), and flag rows with that id as `kept`."""
    labels = checkpoint_and_free_shuffle(connected_components(edges))
    min_ids = checkpoint_and_free_shuffle(
        labels.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    components = labels.join(min_ids, "component").select(
        col("node").alias(id_column), "component_id"
    )
    return (
        df.join(components, id_column, "left")
        .withColumn("component_id", coalesce("component_id", id_column))
        .withColumn("kept", col(id_column).eqNullSafe(col("component_id")))
    )


def index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place. Each node points directly to the smallest index in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
