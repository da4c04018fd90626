"""Harmonic regression of each probe's daily temperature: a constant plus a 24-hour sinusoid."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    count_if,
    covar_pop,
    greatest,
    hypot,
    lit,
    sin,
    sqrt,
)

from probewatch.functions.integers import bit_mask
from probewatch.functions.times import DAY, hour_of_day, to_micros, micros_of_day
from probewatch.operators.joins import join_by_probe
from probewatch.operators.series import Series
from probewatch.operators.trusted import trusted_value
from probewatch.schema import PROBE_ID, TEMP, TIMESTAMP


def fit_daily_cycles(flagged: DataFrame, min_hours: int = 12) -> DataFrame:
    """Fit `level_c + sine_c * sin + cosine_c * cos` to each probe's trusted temperatures.

    The closed-form least-squares solution uses only means and covariances, so the fit is a single
    aggregation. Probes covering fewer than `min_hours` distinct hours of the day are excluded.
    """
    temp, (sine, cosine) = col(TEMP).cast("double"), _harmonic_terms()
    moments = (
        flagged.filter(trusted_value(TEMP).isNotNull())
        .select(
            PROBE_ID, TIMESTAMP, temp.alias("t"), sine.alias("s"), cosine.alias("c")
        )
        .groupBy(PROBE_ID)
        .agg(
            count("*").alias("fit_rows"),
            bit_count(bit_or(bit_mask(hour_of_day(TIMESTAMP)))).alias("hours"),
            *(avg(name).alias(name) for name in "tsc"),
            *(
                covar_pop(*pair).alias(pair)
                for pair in ("ss", "sc", "cc", "ts", "tc", "tt")
            ),
        )
        .filter(col("hours") >= min_hours)
    )
    t, s, c, ss, sc, cc, ts, tc, tt = map(col, "t s c ss sc cc ts tc tt".split())
    determinant = ss * cc - sc * sc
    sine_coef = (ts * cc - tc * sc) / determinant
    cosine_coef = (tc * ss - ts * sc) / determinant
    residual_variance = greatest(tt - sine_coef * ts - cosine_coef * tc, lit(0.0))
    return moments.select(
        PROBE_ID,
        "fit_rows",
        (t - sine_coef * s - cosine_coef * c).alias("level_c"),
        sine_coef.alias("sine_c"),
        cosine_coef.alias("cosine_c"),
        hypot(sine_coef, cosine_coef).alias("amplitude_c"),
        sqrt(residual_variance).alias("rmse_c"),
    )


def count_cycle_outliers(
    readings: DataFrame,
    curves: DataFrame,
    max_residual_c: float = 3.0,
    series: Series | None = None,
) -> DataFrame:
    """Count temperatures over `max_residual_c` from each probe's curve, including frozen values."""
    sine, cosine = _harmonic_terms()
    expected = col("level_c") + col("sine_c") * sine + col("cosine_c") * cosine
    return (
        join_by_probe(readings.filter(col(TEMP).isNotNull()), curves, series)
        .groupBy(PROBE_ID, "fit_rows", "level_c", "amplitude_c", "rmse_c")
        .agg(
            count_if(F.abs(col(TEMP) - expected) > max_residual_c).alias("outlier_rows")
        )
    )


def _harmonic_terms() -> tuple[Column, Column]:
    angle = micros_of_day(TIMESTAMP) * (math.tau / to_micros(DAY))
    return sin(angle), cos(angle)
