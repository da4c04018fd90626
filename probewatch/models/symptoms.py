"""Anomaly symptoms in readings that the three quality rules do not cover."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, unix_date

from probewatch.functions.flags import low_battery
from probewatch.operators.cleaning import apply_row_rules, mark_frozen
from probewatch.operators.series import SLICE, Series
from probewatch.operators.trusted import trusted_value
from probewatch.rules import Rules
from probewatch.schema import MOISTURE, PROBE_ID, TEMP

SYMPTOMS = (
    "moisture_jump",
    "temp_jump",
    "moisture_stuck",
    "temp_flicker",
    "unexplained_gap",
)

_MOISTURE_JUMP_PCT = 8
_TEMP_JUMP_C = 5
_FLICKER_C = Decimal("0.02")

# A value must stay within tolerance for this many steps to count as stuck or flickering.
_STEADY_STEPS = 4


def with_symptoms(readings: DataFrame, rules: Rules) -> DataFrame:
    """Return flagged readings with a boolean per symptom, plus `moisture_step` and `temp_step`.

    Differences use trusted values only. A symptom is null where it cannot be evaluated.
    """

    def add_symptom_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        def abs_diff(measure: str, offset: int = 1) -> Column:
            return F.abs(
                trusted_value(measure)
                - lag(trusted_value(measure), offset).over(window)
            )

        def is_steady(measure: str, tolerance: Decimal | int) -> Column:
            checks = (
                abs_diff(measure, n + 1) <= tolerance for n in range(_STEADY_STEPS)
            )
            return sum(check.cast("int") for check in checks) == _STEADY_STEPS

        is_missing = col(MOISTURE).isNull() | col(TEMP).isNull()
        return mark_frozen(df, window, rules).withColumns(
            {
                "moisture_step": abs_diff(MOISTURE),
                "temp_step": abs_diff(TEMP),
                "moisture_jump": abs_diff(MOISTURE) > _MOISTURE_JUMP_PCT,
                "temp_jump": abs_diff(TEMP) > _TEMP_JUMP_C,
                "moisture_stuck": is_steady(MOISTURE, 0),
                "temp_flicker": is_steady(TEMP, _FLICKER_C),
                "unexplained_gap": is_missing & ~low_battery(rules),
            }
        )

    series = Series.of(readings, reach=rules.frozen_run_rows - 1 + _STEADY_STEPS)
    return series.look_around(
        apply_row_rules(readings, rules), add_symptom_columns
    ).drop(SLICE)


def rolling_days_window(days_before: int, days_after: int) -> WindowSpec:
    """Return a per-probe range window over the calendar days around each row's `day`."""
    return (
        Window.partitionBy(PROBE_ID)
        .orderBy(unix_date("day"))
        .rangeBetween(-days_before, days_after)
    )
