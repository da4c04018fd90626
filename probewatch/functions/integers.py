"""Integer arithmetic that avoids conversion to double."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round down, including for negative dividends."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide and round up."""
    return -floor_div(-dividend, divisor)


def bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at `position` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))
