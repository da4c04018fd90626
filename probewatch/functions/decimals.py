"""Exact arithmetic on measurements with two decimal places."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_divide

Limit = Column | Decimal | float | int


def decimal_literal(limit: Limit) -> Column:
    """Convert a numeric limit to a decimal literal. Columns are returned unchanged.

    Comparing a decimal column with a float casts the column, which prevents predicate pushdown
    to Parquet.
    """
    return limit if isinstance(limit, Column) else lit(Decimal(str(limit)))


def to_hundredths(value: Column) -> Column:
    """Convert a scale-2 decimal to integer hundredths so it can be summed without rounding."""
    return (value * 100).cast("bigint")


def exact_mean(value: Column) -> Column:
    """Compute the mean of a scale-2 decimal column as a double, rounding only in the division."""
    return try_divide(F.sum(to_hundredths(value)), count(value) * 100)
