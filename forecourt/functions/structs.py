"""Column expressions for structs."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline


def unpack_once(struct: Column) -> Column:
    """Expand an expensive struct expression into columns in a `select`, evaluating it only once.

    Uses a single-row generator because Spark would inline a plain projection into every filter that references it.
    """
    return inline(array(struct))
