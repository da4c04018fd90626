"""Imputation of missing or out-of-range soil moisture.

The model uses hourly aggregates, so series length is bounded by the time span at any sampling rate.
Missing hours are interpolated from the probe's nearest observed hours, then adjusted by the rest of
the plot's deviation from a linear trend over the same gap. The weight of this adjustment is fitted
by predicting each observed hour from its neighbours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    lag,
    least,
    lit,
    max_by,
    median,
    min_by,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from probewatch.functions.flags import is_true, is_valid_moisture
from probewatch.functions.times import HOUR, hour_of_day, to_micros, period_index
from probewatch.operators.joins import skew_safe_join
from probewatch.operators.series import Series, first_after, last_before
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import INGESTION_ID, MOISTURE, PROBE_ID, SERIES_ORDER, TIMESTAMP
from probewatch.storage.scratch import materialize

# Ridge penalty, which shrinks the weight towards zero when there is little training signal.
_RIDGE_PENALTY = 10.0


def impute_moisture(
    readings: DataFrame,
    probes: DataFrame,
    hidden_hour: int | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Impute missing or invalid moisture readings for probes with at least one valid value.

    If `hidden_hour` is set, valid values in that UTC hour of every day are held out and imputed
    too, so the model's error can be measured using `held_out` and `true_moisture`.
    """
    is_valid = is_true(is_valid_moisture(rules))
    is_held_out = is_valid & hour_of_day(TIMESTAMP).eqNullSafe(hidden_hour)
    with_hour = readings.withColumn("hour", period_index(TIMESTAMP, HOUR))
    observed = when(is_valid & ~is_held_out, col(MOISTURE).cast("double"))
    sort_key = when(observed.isNotNull(), struct(*SERIES_ORDER))
    hourly = materialize(
        with_hour.groupBy(PROBE_ID, "hour")
        .agg(
            median(observed).alias("level"),
            min_by(observed, sort_key).alias("first"),
            max_by(observed, sort_key).alias("last"),
        )
        .join(probes.select(PROBE_ID, "plot_id"), PROBE_ID, "left")
    )
    with_anchors = materialize(_with_interpolation_anchors(_with_peer_level(hourly)))
    adjustment = col("plot_departure") * _fit_plot_weight(with_anchors)
    estimate = coalesce(
        "level",
        _interpolate_moisture(unix_micros(TIMESTAMP) / to_micros(HOUR)) + adjustment,
    )
    clamped = _clamp(estimate, float(rules.moisture_min), float(rules.moisture_max))
    return skew_safe_join(
        with_hour.filter(~is_valid | is_held_out), with_anchors, [PROBE_ID, "hour"]
    ).select(
        INGESTION_ID,
        PROBE_ID,
        TIMESTAMP,
        is_held_out.alias("held_out"),
        when(is_held_out, col(MOISTURE)).alias("true_moisture"),
        F.round(clamped, 6).alias("estimate"),
    )


def _with_peer_level(hourly: DataFrame) -> DataFrame:
    """Add `peer_level`: the running sum of the mean hourly change of the plot's other probes.

    Unlike averaging levels, summing changes is robust to probes that report intermittently.
    """
    probe_window = Window.partitionBy(PROBE_ID).orderBy("hour")
    plot_window = Window.partitionBy("plot_id").orderBy("hour")
    is_consecutive = lag("hour").over(probe_window) == col("hour") - 1
    change = when(is_consecutive, col("level") - lag("level").over(probe_window))
    changes = hourly.withColumn("change", change.cast("decimal(8,3)"))

    total = col("total").cast("double")
    count = col("count")
    plot_change = try_divide(total, count)
    plot_hourly = (
        changes.dropna(subset="plot_id")
        .groupBy("plot_id", "hour")
        .agg(F.sum("change").alias("total"), F.count("change").alias("count"))
        .withColumn("plot_level", F.sum(plot_change).over(plot_window))
    )
    peer_change = _or_zero(try_divide(total - col("change"), count - 1))
    probe_contribution = when(col("change").isNotNull(), plot_change - peer_change)
    return skew_safe_join(changes, plot_hourly, ["plot_id", "hour"], "left").withColumn(
        "peer_level",
        _or_zero(col("plot_level"))
        - _or_zero(F.sum(probe_contribution).over(probe_window)),
    )


def _with_interpolation_anchors(hourly: DataFrame) -> DataFrame:
    """Add `left` and `right`, the nearest observed hours on either side, and `plot_departure`.

    Probes with no observed values are excluded.
    """
    summary = struct("hour", "level", "first", "last", "peer_level")
    anchor = when(col("level").isNotNull(), summary)
    fraction = _gap_fraction(col("hour") + 0.5)
    return (
        Series(order=["hour"])
        .accumulate(hourly, before=last_before(anchor), after=first_after(anchor))
        .withColumn("left", coalesce("before", "after", anchor))
        .withColumn("right", coalesce("after", "before", anchor))
        .dropna(subset="left")
        .withColumn(
            "plot_departure",
            col("peer_level") - _interpolate_linear("peer_level", fraction),
        )
        .select(PROBE_ID, "hour", "level", "left", "right", "plot_departure")
    )


def _gap_fraction(epoch_hours: Column) -> Column:
    """Return the position of `epoch_hours` in the gap between the anchors, from 0 to 1."""
    gap_start = col("left.hour") + 1
    gap_end = col("right.hour")
    return _clamp(
        _or_zero(try_divide(epoch_hours - gap_start, gap_end - gap_start)), 0.0, 1.0
    )


def _interpolate_linear(field: str, fraction: Column) -> Column:
    left = col("left")[field]
    right = col("right")[field]
    return left + (right - left) * fraction


def _interpolate_moisture(epoch_hours: Column) -> Column:
    """Interpolate moisture between the anchors at `epoch_hours`.

    A single reading may be a spike, and an hourly median misses a step change late in the hour.
    The median of several candidate estimates is robust to both.
    """
    linear_estimate = _interpolate_linear("level", _gap_fraction(epoch_hours))
    candidates = (
        "left.last",
        "right.first",
        "left.level",
        "right.level",
        linear_estimate,
    )
    return sort_array(array(*candidates))[len(candidates) // 2]


def _fit_plot_weight(with_anchors: DataFrame) -> float:
    """Return the ridge regression coefficient of interpolation residuals on `plot_departure`."""
    departure = col("plot_departure")
    residual = col("level") - _interpolate_moisture(col("hour") + 0.5)
    weight = F.sum(departure * residual) / (
        F.sum(departure * departure) + _RIDGE_PENALTY
    )
    return (
        with_anchors.dropna(subset="level").agg(F.round(_or_zero(weight), 6)).first()[0]
    )


def _or_zero(value: Column) -> Column:
    return coalesce(value, lit(0.0))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
