"""Remaining-life forecasts for each probe's current battery."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    max_by,
    regr_slope,
    struct,
    when,
)

from probewatch.functions.times import days_between, to_micros, micros_between
from probewatch.operators.battery import assign_battery_cycles
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import BATTERY, PROBE_ID, TIMESTAMP

# Discharge rate, in volts per day, at or below which no forecast is made.
_NEGLIGIBLE_DRAIN = 0.001


def battery_life_forecast(
    readings: DataFrame,
    min_rows: int = 12,
    min_span: timedelta = timedelta(hours=2),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fit a line to each probe's latest battery cycle and extrapolate to the low-voltage limit.

    `fitted_v` is the fitted voltage at the cycle's last reading, and `days_left` is measured from
    that reading. Probes whose latest cycle is shorter than `min_rows` or `min_span` are excluded.
    """
    voltage = col(BATTERY).cast("double")
    age_days = days_between("cycle_start", TIMESTAMP)
    cycles = (
        assign_battery_cycles(readings, rules=rules)
        .groupBy(PROBE_ID, "cycle_no")
        .agg(
            count("*").alias("fit_rows"),
            F.max(micros_between("cycle_start", TIMESTAMP)).alias("span"),
            regr_slope(voltage, age_days).alias("slope_v_per_day"),
            avg(voltage).alias("mean_v"),
            (F.max(age_days) - avg(age_days)).alias("days_past_middle"),
        )
    )
    slope = col("slope_v_per_day")
    headroom = greatest(col("fitted_v") - float(rules.low_battery_v), lit(0.0))
    return (
        cycles.groupBy(PROBE_ID)
        .agg(max_by(struct("*"), "cycle_no").alias("last"))
        .select("last.*")
        .filter((col("fit_rows") >= min_rows) & (col("span") >= to_micros(min_span)))
        .withColumn("fitted_v", col("mean_v") + slope * col("days_past_middle"))
        .withColumn("days_left", when(slope < -_NEGLIGIBLE_DRAIN, headroom / -slope))
        .select(PROBE_ID, "fit_rows", "slope_v_per_day", "fitted_v", "days_left")
    )
