"""The three quality rules and the clean view. Rules add columns; raw values never change.

Elsewhere in the library, "flagged readings" are the output of `apply_rules`.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from probewatch.functions.decimals import Limit
from probewatch.functions.flags import is_true, lost_to_battery, is_out_of_range
from probewatch.operators.runs import mark_long_runs
from probewatch.operators.series import SLICE, Series
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import (
    BATTERY,
    CLEAN_MOISTURE,
    CLEAN_VIEW_COLUMNS,
    DROPOUT_FLAG,
    FROZEN_FLAG,
    INVALID_FLAG,
    MEASURES,
    MOISTURE,
    TEMP,
)

CLEAN_VIEW = "clean_telemetry"


def clean_range(
    readings: DataFrame,
    col: str = MOISTURE,
    out: str = CLEAN_MOISTURE,
    lo: Limit = DEFAULT_RULES.moisture_min,
    hi: Limit = DEFAULT_RULES.moisture_max,
) -> DataFrame:
    """Add a copy of `col` that is null outside the inclusive bounds. Nothing is clamped."""
    return readings.withColumn(
        out, when(~is_out_of_range(F.col(col), lo, hi), F.col(col))
    )


def invalidated_flag(
    readings: DataFrame,
    raw: str = MOISTURE,
    clean: str = CLEAN_MOISTURE,
    out: str = INVALID_FLAG,
) -> DataFrame:
    """Flag values that cleaning removed, as opposed to values that never arrived."""
    return readings.withColumn(out, F.col(clean).isNull() & F.col(raw).isNotNull())


def dropout_flag(
    readings: DataFrame,
    health: str = BATTERY,
    measures: Sequence[str] = MEASURES,
    threshold: Limit = DEFAULT_RULES.low_battery_v,
    out: str = DROPOUT_FLAG,
) -> DataFrame:
    """Flag readings whose raw measures are all missing while the voltage is low."""
    return readings.withColumn(
        out, is_true(lost_to_battery(threshold, health, measures))
    )


def apply_row_rules(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add clean moisture and the invalid and dropout flags. This also works on a stream."""
    return (
        readings.transform(clean_range, lo=rules.moisture_min, hi=rules.moisture_max)
        .transform(invalidated_flag)
        .transform(dropout_flag, threshold=rules.low_battery_v)
    )


def sample_frozen_series(
    readings: DataFrame, rules: Rules = DEFAULT_RULES, count: int | None = None
) -> Series:
    """Sample the readings for cuts across which the frozen rule stays exact."""
    return Series.of(readings, reach=rules.frozen_run_rows - 1, count=count)


def apply_rules(
    readings: DataFrame, rules: Rules = DEFAULT_RULES, series: Series | None = None
) -> DataFrame:
    """Add clean moisture and all three flags, which are never null.

    Given a ready `series`, such as that of `frozen_series`, this starts no job.
    """
    series = series or sample_frozen_series(readings, rules)
    mark = partial(mark_frozen, rules=rules)
    return series.look_around(apply_row_rules(readings, rules), mark).drop(SLICE)


def mark_frozen(rows: DataFrame, window: WindowSpec, rules: Rules) -> DataFrame:
    """Add the frozen flag inside `Series.look_around`, for jobs that reuse its sort."""
    return mark_long_runs(
        rows, window, {FROZEN_FLAG: F.col(TEMP)}, rules.frozen_run_rows
    )


def clean_view(
    readings: DataFrame, rules: Rules = DEFAULT_RULES, series: Series | None = None
) -> DataFrame:
    """The analytical view: each raw reading with clean moisture, dropout and frozen flags."""
    return apply_rules(readings, rules, series).select(*CLEAN_VIEW_COLUMNS)
