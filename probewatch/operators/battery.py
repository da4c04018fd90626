"""Battery outages and discharge cycles."""

from decimal import Decimal

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, try_divide, when

from probewatch.functions.decimals import Limit, decimal_literal
from probewatch.functions.flags import is_true, low_battery
from probewatch.functions.times import days_between
from probewatch.operators.cleaning import dropout_flag
from probewatch.operators.runs import ends_run, starts_run
from probewatch.operators.series import SLICE, Series, last_before, running_count
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import BATTERY, DROPOUT_FLAG, INGESTION_ID, PROBE_ID, TIMESTAMP

# Minimum voltage increase between consecutive readings that indicates a battery change.
BATTERY_CHANGE_V = Decimal("0.5")


def dropout_episodes(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per run of consecutive dropout readings.

    `battery_before_v` and `recovered_at` come from the readings just before and after the run.
    `episode_id` is the ingestion id of its first reading and is unique across probes.
    """

    def mark_boundaries(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_start = starts_run(col(DROPOUT_FLAG), window)
        is_end = ends_run(col(DROPOUT_FLAG), window)
        return df.withColumns(
            {
                "opens": is_start,
                "voltage_before": when(is_start, lag(BATTERY).over(window)),
                "time_after": when(is_end, lead(TIMESTAMP).over(window)),
            }
        )

    series = Series.of(readings, reach=1)
    marked_df = series.look_around(
        dropout_flag(readings, threshold=rules.low_battery_v), mark_boundaries
    )
    return (
        series.accumulate(
            marked_df.filter(col(DROPOUT_FLAG)), episode_no=running_count(col("opens"))
        )
        .groupBy(PROBE_ID, "episode_no")
        .agg(
            count("*").alias("dropout_rows"),
            F.min(TIMESTAMP).alias("dropout_start"),
            F.max(TIMESTAMP).alias("dropout_end"),
            F.min(BATTERY).alias("min_battery_v"),
            F.max("voltage_before").alias("battery_before_v"),
            F.max("time_after").alias("recovered_at"),
            F.max(when(col("opens"), col(INGESTION_ID))).alias("episode_id"),
        )
    )


def assign_battery_cycles(
    readings: DataFrame,
    change_v: Limit = BATTERY_CHANGE_V,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign a battery cycle to each reading with a healthy voltage.

    Adds `cycle_no`, `cycle_start`, and `opens` and `closes` on a cycle's first and last reading.
    Low-voltage readings are excluded so that dropout recovery is not mistaken for a new battery.
    """

    def mark_boundaries(df: DataFrame, window: WindowSpec) -> DataFrame:
        prev_delta = col(BATTERY) - lag(BATTERY).over(window)
        next_delta = lead(BATTERY).over(window) - col(BATTERY)
        return df.withColumns(
            {
                "opens": ~is_true(prev_delta < decimal_literal(change_v)),
                "closes": ~is_true(next_delta < decimal_literal(change_v)),
            }
        )

    healthy_df = readings.filter(~low_battery(rules))
    series = Series.of(healthy_df, reach=1)
    start_ts = when(col("opens"), col(TIMESTAMP))
    return (
        series.accumulate(
            series.look_around(healthy_df, mark_boundaries),
            cycle_no=running_count(col("opens")),
            cycle_start=last_before(start_ts),
        )
        .withColumn("cycle_start", coalesce(start_ts, "cycle_start"))
        .drop(SLICE)
    )


def battery_cycles(
    readings: DataFrame,
    change_v: Limit = BATTERY_CHANGE_V,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Split each probe's history at battery changes and compute each cycle's discharge rate."""
    voltage_drop = (col("start_v") - col("end_v")).cast("double")
    elapsed_days = days_between("cycle_start", "cycle_end")
    return (
        assign_battery_cycles(readings, change_v, rules)
        .groupBy(PROBE_ID, "cycle_no")
        .agg(
            count("*").alias("cycle_rows"),
            F.min(TIMESTAMP).alias("cycle_start"),
            F.max(TIMESTAMP).alias("cycle_end"),
            F.max(when(col("opens"), col(BATTERY))).alias("start_v"),
            F.max(when(col("closes"), col(BATTERY))).alias("end_v"),
        )
        .withColumn("drain_v_per_day", try_divide(voltage_drop, elapsed_days))
    )
