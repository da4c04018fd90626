"""Row-level quality predicates, and the counts and states derived from the flags."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from probewatch.functions.decimals import Limit, decimal_literal
from probewatch.rules import Rules
from probewatch.schema import (
    BATTERY,
    DROPOUT_FLAG,
    FROZEN_FLAG,
    INVALID_FLAG,
    MEASURES,
    MOISTURE,
)

# Maps each issue to its flag column, in descending order of severity.
ISSUE_FLAGS = {"dropout": DROPOUT_FLAG, "frozen": FROZEN_FLAG, "invalid": INVALID_FLAG}

# Maps each flag column to its count column, in report order.
FLAG_COUNTS = {
    INVALID_FLAG: "invalid_moisture_rows",
    DROPOUT_FLAG: "battery_dropout_rows",
    FROZEN_FLAG: "frozen_temp_rows",
}
QA_COUNT_COLUMNS = ("total_rows", *FLAG_COUNTS.values())


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return coalesce(condition, lit(False))


def is_out_of_range(value: Column, lo: Limit, hi: Limit) -> Column:
    """Return whether `value` is strictly outside the bounds, or null if `value` is null."""
    return (value < decimal_literal(lo)) | (value > decimal_literal(hi))


def lost_to_battery(
    threshold: Limit, health: str = BATTERY, measures: Sequence[str] = MEASURES
) -> Column:
    """Return whether the voltage is strictly below `threshold` and every measure is null."""
    null_checks = (col(measure).isNull() for measure in measures)
    return reduce(and_, null_checks, col(health) < decimal_literal(threshold))


def is_valid_moisture(rules: Rules) -> Column:
    """Return whether the raw moisture is physically possible, or null if it is missing."""
    return col(MOISTURE).between(
        decimal_literal(rules.moisture_min), decimal_literal(rules.moisture_max)
    )


def low_battery(rules: Rules) -> Column:
    """Return whether the voltage is below the low-battery threshold, regardless of the measures."""
    return col(BATTERY) < decimal_literal(rules.low_battery_v)


def has_any_flag() -> Column:
    """Return whether a reading has at least one quality flag set."""
    return col(INVALID_FLAG) | col(DROPOUT_FLAG) | col(FROZEN_FLAG)


def quality_state() -> Column:
    """Return a reading's most severe issue, or 'ok' if no flag is set."""
    issues = (when(col(flag), issue) for issue, flag in ISSUE_FLAGS.items())
    return coalesce(*issues, lit("ok"))


def qa_counts(flags: Sequence[str] = tuple(FLAG_COUNTS)) -> list[Column]:
    """Build aggregate expressions for the total row count and the row count per flag."""
    count_exprs = (count_if(flag).alias(FLAG_COUNTS[flag]) for flag in flags)
    return [count("*").alias("total_rows"), *count_exprs]
