"""Array expressions whose cost stays close to linear on very long documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array with an associative `combine`, in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    return bind(
        values,
        lambda v: aggregate(
            sequence(lit(0), log2(size(v) + 1).cast("int")), v, scan_step
        ),
    )
