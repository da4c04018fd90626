"""Cross-calibration of temperature sensors.

Hourly mean temperature is modelled as a plot-hour fixed effect plus a constant per-probe offset,
fitted by least squares. Comparing simple averages would bias the offset of a probe that was
offline at night.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide, when

from probewatch.functions.decimals import exact_mean
from probewatch.functions.times import HOUR, period_index
from probewatch.operators.components import connected_components
from probewatch.operators.joins import skew_safe_join
from probewatch.operators.trusted import trusted_value
from probewatch.schema import PROBE_ID, TEMP, TIMESTAMP
from probewatch.storage.scratch import RollingTable, materialize

_PLOT_HOUR_KEYS = ["plot_id", "hour"]

# Convergence tolerance, in degrees, on the hour-weighted RMS of the probes' mean residuals.
_TOLERANCE_C = 1e-9


def probe_offsets(flagged: DataFrame, probes: DataFrame) -> DataFrame:
    """Estimate each probe's temperature offset relative to its plot.

    Probes linked by overlapping hours form a connected component whose offsets sum to zero.
    All plots are solved in parallel with iterative joins, so no plot's data is ever collected.
    """
    hourly_means = materialize(
        flagged.filter(trusted_value(TEMP).isNotNull())
        .groupBy(PROBE_ID, period_index(TIMESTAMP, HOUR).alias("hour"))
        .agg(exact_mean(col(TEMP)).alias("value"))
        .join(
            probes.filter(col("plot_id").isNotNull()).select(PROBE_ID, "plot_id"),
            PROBE_ID,
        )
    )
    return _centre_groups(_solve_conjugate_gradient(hourly_means), hourly_means)


def _sum_hourly_deviations(hourly: DataFrame) -> DataFrame:
    """Sum the deviations of each probe's `value` from its plot's hourly mean."""
    plot_means = hourly.groupBy(*_PLOT_HOUR_KEYS).agg(avg("value").alias("level"))
    return (
        skew_safe_join(hourly, plot_means, _PLOT_HOUR_KEYS)
        .groupBy(PROBE_ID, "plot_id")
        .agg(
            count("*").alias("hours_used"),
            F.sum(col("value") - col("level")).alias("excess"),
        )
    )


def _solve_conjugate_gradient(hourly_means: DataFrame) -> DataFrame:
    """Solve the normal equations for the offsets, preconditioned by each probe's hour count."""
    checkpoint = RollingTable()
    initial_columns = {
        "offset_c": lit(0.0),
        "direction": col("residual") / col("hours_used"),
        "moving": lit(True),
    }
    residuals = _sum_hourly_deviations(hourly_means).withColumnRenamed(
        "excess", "residual"
    )
    state = checkpoint.save(residuals.withColumns(initial_columns))
    while not (unconverged := state.filter("moving")).isEmpty():
        directions = unconverged.select(PROBE_ID, col("direction").alias("value"))
        matvec = _sum_hourly_deviations(
            hourly_means.drop("value").join(directions, PROBE_ID)
        )
        updated = _step(unconverged.join(matvec.select(PROBE_ID, "excess"), PROBE_ID))
        state = checkpoint.save(
            state.filter("NOT moving").unionByName(updated.select(state.columns))
        )
    return state


def _step(state: DataFrame) -> DataFrame:
    """Run one iteration with a per-plot step size, clearing `moving` for converged plots."""
    residual = col("residual")
    direction = col("direction")
    excess = col("excess")
    hours, error = col("hours_used"), col("error")
    plot_stats = state.groupBy("plot_id").agg(
        F.sum(residual * residual / hours).alias("error"),
        F.sum(direction * excess).alias("curvature"),
        F.sum(residual * excess / hours).alias("overlap"),
        F.sum(excess * excess / hours).alias("effect"),
        (F.sum(hours) * _TOLERANCE_C**2).alias("good_enough"),
    )
    is_unconverged = (error > col("good_enough")) & (col("curvature") > 0)
    step_size = when(is_unconverged, error / col("curvature")).otherwise(0.0)
    next_error = (
        error - 2 * step_size * col("overlap") + step_size * step_size * col("effect")
    )
    next_residual = residual - step_size * excess
    return skew_safe_join(state, plot_stats, ["plot_id"]).withColumns(
        {
            "offset_c": col("offset_c") + step_size * direction,
            "residual": next_residual,
            "direction": next_residual / hours
            + try_divide(next_error, error) * direction,
            "moving": is_unconverged,
        }
    )


def _centre_groups(offsets: DataFrame, hourly_means: DataFrame) -> DataFrame:
    """Centre the offsets so they sum to zero within each connected component."""
    anchors = hourly_means.groupBy(*_PLOT_HOUR_KEYS).agg(
        F.min(PROBE_ID).alias("anchor")
    )
    components = connected_components(
        skew_safe_join(hourly_means, anchors, _PLOT_HOUR_KEYS), PROBE_ID, "anchor"
    )
    with_component = offsets.join(
        components.withColumnRenamed("node", PROBE_ID), PROBE_ID, "left"
    ).withColumn("root", coalesce("root", PROBE_ID))
    component_stats = with_component.groupBy("root").agg(
        count("*").alias("group_probes"), avg("offset_c").alias("centre")
    )
    centred = (col("offset_c") - col("centre")).alias("offset_c")
    return skew_safe_join(with_component, component_stats, ["root"]).select(
        PROBE_ID, "plot_id", "hours_used", "group_probes", centred
    )
