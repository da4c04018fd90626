"""Unsupervised anomaly scoring for faults not covered by the three quality rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    greatest,
    lit,
    percentile,
    regr_slope,
    when,
)

from probewatch.functions.decimals import exact_mean
from probewatch.functions.records import make_struct
from probewatch.functions.times import micros_of_day, utc_day
from probewatch.models.symptoms import SYMPTOMS, rolling_days_window, with_symptoms
from probewatch.operators.joins import skew_safe_join
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import CLEAN_MOISTURE, PROBE_ID, TIMESTAMP
from probewatch.storage.scratch import materialize

# Lower bound on each signal's robust standard deviation. Rare symptoms are zero for most probes,
# so without a floor a single occurrence would have an infinite z-score.
_MIN_SPREADS = {
    "moisture_jump": 0.004,
    "temp_jump": 0.004,
    "moisture_stuck": 0.015,
    "temp_flicker": 0.015,
    "unexplained_gap": 0.03,
    "moisture_noise": 0.1,
    "temp_noise": 0.1,
    "moisture_trend": 0.5,
    "moisture_shift": 1.0,
}

# In a normal distribution, the upper quartile is this many standard deviations above the median.
_MAD_PER_STDDEV = 0.6745


def unknown_fault_scores(
    readings: DataFrame, threshold: float = 4.0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute an anomaly score per probe and UTC day, relative to the fleet on that day.

    Each signal is converted to a robust z-score against the daily fleet median, which cancels out
    fleet-wide weather effects. `score` is the highest z-score and `main_signal` names its signal.
    Values already flagged by a rule are excluded from all signals.
    """
    mean_moisture = exact_mean(col(CLEAN_MOISTURE)).alias("level")
    weekly_shift = F.abs(
        col("level") - first("level", True).over(rolling_days_window(7, 0))
    )
    signals = (value.alias(name) for name, value in _daily_signals().items())
    probe_days = materialize(
        with_symptoms(readings, rules)
        .groupBy(PROBE_ID, utc_day(TIMESTAMP).alias("day"))
        .agg(count("*").alias("total_rows"), mean_moisture, *signals)
        .withColumn("moisture_shift", weekly_shift)
        # Round to limit the cardinality of the input to the exact percentiles.
        .withColumns({name: F.round(name, 3) for name in _MIN_SPREADS})
    )
    fleet_percentiles = probe_days.groupBy("day").agg(
        *(percentile(name, [0.5, 0.75]).alias(f"usual_{name}") for name in _MIN_SPREADS)
    )
    z_scores = (
        make_struct(score=_robust_z_score(name), signal=lit(name))
        for name in _MIN_SPREADS
    )
    score = F.round(greatest(col("worst.score"), lit(0.0)), 3)
    return (
        skew_safe_join(probe_days, fleet_percentiles, ["day"])
        .withColumn("worst", greatest(*z_scores))
        .select(
            PROBE_ID,
            "day",
            "total_rows",
            score.alias("score"),
            when(score > 0, col("worst.signal")).alias("main_signal"),
            (score >= threshold).alias("is_unusual"),
        )
    )


def _daily_signals() -> dict[str, Column]:
    """Return non-negative aggregates per probe and day, where higher is more anomalous."""
    time_of_day = when(col(CLEAN_MOISTURE).isNotNull(), micros_of_day(TIMESTAMP))
    fitted_change = regr_slope(CLEAN_MOISTURE, time_of_day) * (
        F.max(time_of_day) - F.min(time_of_day)
    )
    return {
        **{symptom: count_if(symptom) / count("*") for symptom in SYMPTOMS},
        "moisture_noise": exact_mean(when(~col("moisture_jump"), col("moisture_step"))),
        "temp_noise": exact_mean(when(~col("temp_jump"), col("temp_step"))),
        "moisture_trend": F.abs(fitted_change),
    }


def _robust_z_score(signal: str) -> Column:
    median, upper_quartile = (col(f"usual_{signal}")[i] for i in (0, 1))
    spread = greatest(
        (upper_quartile - median) / _MAD_PER_STDDEV, lit(_MIN_SPREADS[signal])
    )
    return (col(signal) - median) / spread
