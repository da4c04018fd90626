"""Detection and correction of calibration drift in moisture sensors.

Rain and irrigation affect a whole plot, so subtracting the plot median cancels them out. The
difference is constant for a healthy probe, and constant followed by a linear trend for a drifting
one. A probe with too few peers in its plot falls back to its farm, then to the fleet. These peers
share its weather but not its irrigation, so the result is less reliable.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    max_by,
    median,
    struct,
    try_divide,
    var_pop,
    when,
)

from probewatch.functions.decimals import decimal_literal
from probewatch.functions.times import days_between
from probewatch.operators.joins import skew_safe_join, union_all
from probewatch.operators.moisture import compute_hourly_medians, with_plot_medians
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import CLEAN_MOISTURE, PROBE_ID, TIMESTAMP
from probewatch.storage.scratch import materialize

# Minimum peer group size needed to attribute drift to a specific probe.
_MIN_PEERS = 3

_PEERS_NEAREST_FIRST = ["plot", "farm", "fleet"]
_CHANGE_POINT_COLUMNS = ("drift_start", "hours_drifting", "drift_pct_per_day", "fit")


def drift_change_points(
    readings: DataFrame,
    probes: DataFrame,
    min_hours: int = 12,
    min_error_pct: float = 3.0,
    min_fit: float = 0.8,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each reporting probe's `status` and the onset, rate and magnitude of any drift.

    A probe is 'drifting' if a hinge model of its peer difference, with a change point at
    `drift_start`, has an R-squared of at least `min_fit` and no lower than any single-step model;
    `min_hours` follow the change point; and the error has reached `min_error_pct`. Adding
    `correction_pct` corrects the reading at `last_hour`. Other probes are 'steady', or 'unjudged'
    if no peer group overlaps them for more than `min_hours`. `compared_with` names the peer group.
    """
    probe_registry = probes.select(PROBE_ID, "plot_id", "farm_id")
    hourly = compute_hourly_medians(readings, rules).join(
        probe_registry, PROBE_ID, "left"
    )
    probe_baseline = F.round(avg("probe_median").over(Window.partitionBy(PROBE_ID)), 2)
    hourly = materialize(
        hourly.withColumn("above_usual", col("probe_median") - probe_baseline)
    )

    sort_key = when(col("hours_drifting") >= min_hours, struct("fit", "drift_start"))
    correction = -col("drift_pct_per_day") * days_between("drift_start", "last_hour")
    best_fits = (
        _fit_change_point_candidates(_peer_differences(hourly, min_hours))
        .groupBy(PROBE_ID, "compared_with")
        .agg(
            max_by(struct(*_CHANGE_POINT_COLUMNS), sort_key).alias("best"),
            F.max("jump_fit").alias("jump_fit"),
            F.max("drift_start").alias("last_hour"),
        )
        .select("*", "best.*")
        .withColumn("correction_pct", correction)
    )
    fits_hinge = col("fit") >= greatest("jump_fit", lit(min_fit))
    is_drifting = fits_hinge & (F.abs("correction_pct") >= min_error_pct)
    status = when(is_drifting, "drifting").when(col("last_hour").isNotNull(), "steady")
    reporting_probes = (
        readings.select(PROBE_ID).distinct().join(probe_registry, PROBE_ID, "left")
    )
    return reporting_probes.join(best_fits, PROBE_ID, "left").select(
        PROBE_ID,
        "plot_id",
        status.otherwise("unjudged").alias("status"),
        "compared_with",
        *(
            when(is_drifting, col(name)).alias(name)
            for name in (*_CHANGE_POINT_COLUMNS, "correction_pct")
        ),
        "last_hour",
    )


def correct_drift(
    clean: DataFrame, drifts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the drift-adjusted `corrected_moisture_pct` and the probe's `drift_status`.

    The correction is held constant after `last_hour`, and results are clamped to the valid range.
    """
    rates = drifts.select(
        PROBE_ID, "status", "drift_start", "drift_pct_per_day", "last_hour"
    )
    drift_days = greatest(
        days_between("drift_start", least(TIMESTAMP, "last_hour")), lit(0.0)
    )
    corrected = col(CLEAN_MOISTURE) - coalesce(
        col("drift_pct_per_day") * drift_days, lit(0.0)
    )
    clamped = least(
        greatest(corrected, decimal_literal(rules.moisture_min)),
        decimal_literal(rules.moisture_max),
    )
    return skew_safe_join(clean, materialize(rates), [PROBE_ID], "left").select(
        *clean.columns,
        when(corrected.isNotNull(), clamped).alias("corrected_moisture_pct"),
        coalesce("status", lit("unjudged")).alias("drift_status"),
    )


def _peer_differences(hourly: DataFrame, min_hours: int) -> DataFrame:
    """Compute each probe's hourly `difference` from the nearest peer group with enough overlap."""
    plot_hourly = with_plot_medians(hourly.dropna(subset="plot_id"))
    baselines = (
        plot_hourly.withColumnRenamed("plot_median", "level"),
        _with_peer_baseline(hourly.dropna(subset="farm_id"), "farm_id"),
        _with_peer_baseline(
            hourly.withColumn("fleet", col(PROBE_ID).isNotNull()), "fleet"
        ),
    )
    difference = (col("probe_median") - col("level")).cast("double").alias("difference")
    candidates = union_all(
        df.filter(col("peer_probes") >= _MIN_PEERS).select(
            PROBE_ID, "hour_start", difference, lit(distance).alias("distance")
        )
        for distance, df in enumerate(baselines)
    )
    has_enough_hours = (
        count("*").over(Window.partitionBy(PROBE_ID, "distance")) > min_hours
    )
    return (
        candidates.withColumn("usable", when(has_enough_hours, col("distance")))
        .withColumn("nearest", F.min("usable").over(Window.partitionBy(PROBE_ID)))
        .filter(col("distance") == col("nearest"))
        .withColumn("compared_with", lit(_PEERS_NEAREST_FIRST)[col("distance")])
    )


def _with_peer_baseline(hourly: DataFrame, group_key: str) -> DataFrame:
    """Add `level`, the median deviation of peers from their own means, to control for soil type."""
    baseline = hourly.groupBy(group_key, "hour_start").agg(
        count("*").alias("peer_probes"), median("above_usual").alias("level")
    )
    return skew_safe_join(hourly, baseline, [group_key, "hour_start"])


def _fit_change_point_candidates(hourly: DataFrame) -> DataFrame:
    """Fit hinge and step models at each hour in closed form, using reverse cumulative sums."""
    probe_window = Window.partitionBy(PROBE_ID)
    reverse_window = probe_window.orderBy(desc("hour_start"))
    difference, t, y, n = map(col, ("difference", "t", "y", "size"))
    centred = hourly.select(
        PROBE_ID,
        "compared_with",
        "hour_start",
        days_between(F.max("hour_start").over(probe_window), "hour_start").alias("t"),
        (difference - avg(difference).over(probe_window)).alias("y"),
        count("*").over(probe_window).alias("size"),
        var_pop(difference).over(probe_window).alias("variance"),
    )
    n_tail, sum_t, sum_tt, sum_y, sum_ty = (
        F.sum(term).over(reverse_window) for term in (lit(1), t, t * t, y, t * y)
    )
    # For change point t0, the hinge model regresses y on x = max(t - t0, 0), and the step model
    # on the indicator t >= t0.
    sum_x = sum_t - n_tail * t
    sum_xy = sum_ty - t * sum_y
    ss_x = sum_tt - 2 * t * sum_t + n_tail * t * t - sum_x * sum_x / n
    ss_step = n_tail - n_tail * n_tail / n
    ss_y = col("variance") * n
    return centred.select(
        PROBE_ID,
        "compared_with",
        col("hour_start").alias("drift_start"),
        (n_tail - 1).alias("hours_drifting"),
        try_divide(sum_xy, ss_x).alias("drift_pct_per_day"),
        try_divide(sum_xy * sum_xy, ss_x * ss_y).alias("fit"),
        try_divide(sum_y * sum_y, ss_step * ss_y).alias("jump_fit"),
    )
