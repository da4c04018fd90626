"""Apply column overrides for a probe and time range without modifying the source readings."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, struct, when

from probewatch.functions.flags import is_true, lost_to_battery, is_out_of_range
from probewatch.operators.intervals import flatten_intervals_by_max
from probewatch.operators.joins import skew_safe_join
from probewatch.operators.runs import mark_long_runs
from probewatch.operators.series import Series, last_before
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import (
    BATTERY,
    MEASURES,
    METRICS,
    MOISTURE,
    PROBE_ID,
    TELEMETRY_TYPES,
    TEMP,
    TIMESTAMP,
)
from probewatch.storage.scratch import materialize

# Up to this many steps, broadcast each probe's patched time range so that readings outside it
# skip the sort. Above this limit, the prefilter would need its own shuffle.
MAX_STEPS_TO_PREFILTER = 1_000_000

_PATCHED_COLUMNS = {metric: f"patched_{metric}" for metric in METRICS}


def patch_readings(readings: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply patches to the readings and add a `changed` flag for rows whose values differ.

    A patch sets its `metric` to `new_value`, which may be null, from `start_utc` to `end_utc`.
    Where patches overlap, the highest `patch_id` takes precedence. Patches with an unknown metric
    or a voltage that does not fit the staging schema are ignored.
    """
    is_unchanged = struct(*METRICS).eqNullSafe(struct(*_PATCHED_COLUMNS.values()))
    return _with_patched_values(readings, patches).select(
        *(
            col(_PATCHED_COLUMNS.get(name, name)).alias(name)
            for name in readings.columns
        ),
        (~is_unchanged).alias("changed"),
    )


def compute_patch_impact(
    readings: DataFrame, patches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute QA counts before and after patching for each probe that has a patch."""
    patched_probes = patches.select(PROBE_ID).distinct()
    affected_readings = materialize(
        skew_safe_join(readings, patched_probes, [PROBE_ID], "left_semi")
    )
    versions = {
        "before": {metric: metric for metric in METRICS},
        "after": _PATCHED_COLUMNS,
    }

    def add_frozen_flags(df: DataFrame, window: WindowSpec) -> DataFrame:
        temperatures = {
            f"frozen_{version}": col(column_map[TEMP])
            for version, column_map in versions.items()
        }
        return mark_long_runs(df, window, temperatures, rules.frozen_run_rows)

    row_flags = {}
    for version, column_map in versions.items():
        moisture = col(column_map[MOISTURE])
        measures = [column_map[name] for name in MEASURES]
        row_flags[f"invalid_{version}"] = is_out_of_range(
            moisture, rules.moisture_min, rules.moisture_max
        )
        row_flags[f"dropout_{version}"] = lost_to_battery(
            rules.low_battery_v, column_map[BATTERY], measures
        )

    flag_cols = [
        f"{issue}_{version}"
        for issue in ("invalid", "dropout", "frozen")
        for version in versions
    ]
    return (
        Series.of(affected_readings, reach=rules.frozen_run_rows - 1)
        .look_around(
            _with_patched_values(affected_readings, patches).withColumns(row_flags),
            add_frozen_flags,
        )
        .groupBy(PROBE_ID)
        .agg(*(count_if(name).alias(name) for name in flag_cols))
    )


def _with_patched_values(readings: DataFrame, patches: DataFrame) -> DataFrame:
    """Resolve overlapping patches, then add a patched copy of each metric column."""
    voltage = col("new_value").try_cast(TELEMETRY_TYPES[BATTERY])
    valid_patches = patches.filter(
        col("metric").isin(*MEASURES)
        | ((col("metric") == BATTERY) & voltage.isNotNull())
    ).withColumn("patch", struct("patch_id", "new_value"))
    steps = materialize(
        flatten_intervals_by_max(
            valid_patches, "start_utc", "end_utc", "patch", [PROBE_ID, "metric"]
        )
    )
    if steps.count() > MAX_STEPS_TO_PREFILTER:
        return _forward_fill_steps(readings, steps)

    patch_ranges = steps.groupBy(PROBE_ID).agg(
        F.min(TIMESTAMP).alias("_from"), F.max(TIMESTAMP).alias("_to")
    )
    joined = readings.join(broadcast(patch_ranges), PROBE_ID, "left")
    in_range = is_true(col(TIMESTAMP).between(col("_from"), col("_to")))
    candidates, unaffected = (
        joined.filter(predicate).select(readings.columns)
        for predicate in (in_range, ~in_range)
    )
    passthrough_cols = {
        patched_name: col(metric) for metric, patched_name in _PATCHED_COLUMNS.items()
    }
    return _forward_fill_steps(candidates, steps).unionByName(
        unaffected.withColumns(passthrough_cols)
    )


def _forward_fill_steps(readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Add patched values by forward-filling each metric's latest step onto the readings."""
    # Steps have a null ingestion id, so they sort before readings with the same timestamp.
    timeline = readings.unionByName(
        steps.select(PROBE_ID, TIMESTAMP, struct("metric", "patch").alias("_step")),
        allowMissingColumns=True,
    )
    step = col("_step")
    last_steps, patched_cols = {}, []
    for metric in METRICS:
        last_steps[f"_step_{metric}"] = last_before(
            when(step["metric"] == metric, step)
        )
        patch = col(f"_step_{metric}")["patch"]
        new_value = patch["new_value"].cast(readings.schema[metric].dataType)
        value = when(patch.isNotNull(), new_value).otherwise(col(metric))
        patched_cols.append(value.alias(_PATCHED_COLUMNS[metric]))

    series = Series.of(timeline)
    return (
        series.accumulate(series.split(timeline), **last_steps)
        .filter(step.isNull())
        .select(*readings.columns, *patched_cols)
    )
