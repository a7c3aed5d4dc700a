"""Column expressions for the price table."""

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, floor, substring, when

# Euros per litre. Posted prices outside this range are placeholders or data entry errors.
PLAUSIBLE_PRICE_RANGE = (0.5, 3.0)


def is_plausible_price() -> Column:
    return col("p_prix").between(*PLAUSIBLE_PRICE_RANGE)


def mills(price_col: str) -> Column:
    """Convert a price to integer thousandths of a euro so that differences are exact. Ties round away from zero.

    Plain arithmetic avoids the BigDecimal that Spark's built-in rounding allocates for every row.
    """
    scaled = col(price_col) * 1000
    return when(scaled < 0, ceil(scaled - 0.5)).otherwise(floor(scaled + 0.5))


def department() -> Column:
    """Return the department code: the first two characters of the postal code."""
    return substring("s_cp", 1, 2).alias("department")
