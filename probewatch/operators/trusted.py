"""Analysis of trusted values: in-range moisture and temperatures not flagged as frozen."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    sequence,
    stddev_pop,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from probewatch.functions.decimals import exact_mean
from probewatch.functions.integers import floor_div
from probewatch.functions.records import explode_structs, make_struct
from probewatch.functions.times import (
    HOUR,
    NOMINAL_CADENCE,
    to_micros,
    period_index,
    utc_hour,
)
from probewatch.operators.cleaning import apply_row_rules, apply_rules, mark_frozen
from probewatch.operators.joins import union_all
from probewatch.operators.series import Series, last_before
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import (
    CLEAN_MOISTURE,
    FROZEN_FLAG,
    INGESTION_ID,
    MEASURES,
    MOISTURE,
    PROBE_ID,
    TEMP,
    TIMESTAMP,
)


def trusted_value(measure: str) -> Column:
    """Return the value of `measure` for a flagged reading, or null if it is untrusted."""
    return {MOISTURE: col(CLEAN_MOISTURE), TEMP: when(~col(FROZEN_FLAG), col(TEMP))}[
        measure
    ]


def compute_trusted_hourly_stats(flagged_df: DataFrame) -> DataFrame:
    """Compute the count, mean, min and max of trusted values per probe and UTC hour."""

    def build_aggregates(measure: str, name: str) -> list[Column]:
        value = trusted_value(measure)
        return [
            count(value).alias(f"{name}_rows"),
            exact_mean(value).alias(f"mean_{name}"),
            F.min(value).alias(f"min_{name}"),
            F.max(value).alias(f"max_{name}"),
        ]

    return flagged_df.groupBy(PROBE_ID, utc_hour(TIMESTAMP).alias("hour_start")).agg(
        count("*").alias("total_rows"),
        *build_aggregates(MOISTURE, "moisture"),
        *build_aggregates(TEMP, "temp"),
    )


def compare_raw_to_trusted(flagged_df: DataFrame) -> DataFrame:
    """Compute the raw and trusted count, mean and standard deviation per probe and measure."""

    def build_aggregates(value: Column, prefix: str) -> dict[str, Column]:
        is_constant = F.min(value) == F.max(value)
        return {
            f"{prefix}_rows": count(value),
            f"{prefix}_mean": exact_mean(value),
            f"{prefix}_stddev": when(is_constant, 0.0).otherwise(stddev_pop(value)),
        }

    measure_structs = (
        make_struct(
            metric=lit(measure),
            **build_aggregates(col(measure), "raw"),
            **build_aggregates(trusted_value(measure), "trusted"),
        )
        for measure in MEASURES
    )
    return flagged_df.groupBy(PROBE_ID).agg(explode_structs(measure_structs))


def get_last_trusted_values(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the probe's last trusted value, of any age, for each missing or untrusted value."""
    series = Series.of(readings, reach=rules.frozen_run_rows - 1)
    flagged_df = series.look_around(
        apply_row_rules(readings, rules), partial(mark_frozen, rules=rules)
    )
    forward_filled_df = series.accumulate(
        flagged_df,
        **{
            f"last_{measure}": last_before(
                when(trusted_value(measure).isNotNull(), struct(measure, TIMESTAMP))
            )
            for measure in MEASURES
        },
    )
    measure_structs = (
        make_struct(
            metric=lit(measure),
            needed=trusted_value(measure).isNull(),
            last_value=col(f"last_{measure}")[measure],
            last_value_at=col(f"last_{measure}")[TIMESTAMP],
        )
        for measure in MEASURES
    )
    return (
        forward_filled_df.select(
            INGESTION_ID, PROBE_ID, TIMESTAMP, explode_structs(measure_structs)
        )
        .filter(col("needed"))
        .select(
            INGESTION_ID, "metric", PROBE_ID, TIMESTAMP, "last_value", "last_value_at"
        )
    )


def build_trusted_grid(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply the rules and then `regular_grid_fill`, shuffling the readings once.

    Each probe is flagged and resampled in the same task. Only probes whose history is split into
    slices are shuffled again, after aggregation to one row per grid step.
    """
    subsets = Series.of(readings, reach=rules.frozen_run_rows - 1, sized=True).apart(
        readings
    )
    return union_all(
        regular_grid_fill(apply_rules(rows, rules, series)) for rows, series in subsets
    )


def regular_grid_fill(
    flagged_df: DataFrame, step: timedelta = NOMINAL_CADENCE, max_gap: timedelta = HOUR
) -> DataFrame:
    """Resample trusted values to a regular grid, linearly interpolating gaps up to `max_gap`.

    For duplicate timestamps, the most recently ingested trusted value is used. Each grid step is
    reduced to its first and last point, as only those can affect the result. This bounds a probe's
    series length by its time span, regardless of sampling rate.
    """
    epoch_micros = unix_micros(TIMESTAMP)
    step_micros = to_micros(step)

    def get_endpoint(measure: str, direction: int) -> Column:
        sort_key = when(
            trusted_value(measure).isNotNull(),
            struct(direction * epoch_micros, INGESTION_ID),
        )
        return max_by(
            make_struct(at=epoch_micros, value=col(measure).cast("double")), sort_key
        )

    endpoints_df = flagged_df.groupBy(
        PROBE_ID, period_index(TIMESTAMP, step).alias("step")
    ).agg(
        *(get_endpoint(measure, -1).alias(f"first_{measure}") for measure in MEASURES),
        *(get_endpoint(measure, 1).alias(f"last_{measure}") for measure in MEASURES),
    )
    with_previous_df = Series(order=["step"]).accumulate(
        endpoints_df,
        **{f"before_{name}": last_before(col(f"last_{name}")) for name in MEASURES},
    )
    segments = (
        make_struct(
            metric=lit(name), left=col(f"before_{name}"), right=col(f"first_{name}")
        )
        for name in MEASURES
    )

    left = col("left")
    right = col("right")
    grid_micros = col("grid_step") * step_micros
    within_max_gap = right["at"] - left["at"] <= to_micros(max_gap)
    first_step = when(within_max_gap, floor_div(left["at"], step_micros) + 1).otherwise(
        col("step")
    )
    is_interpolated = grid_micros != right["at"]
    weight = (grid_micros - left["at"]) / (right["at"] - left["at"])
    interpolated_value = left["value"] + (right["value"] - left["value"]) * weight
    return (
        with_previous_df.select(PROBE_ID, "step", explode_structs(segments))
        .withColumn("grid_step", explode(sequence(first_step, col("step"))))
        .filter(within_max_gap | ~is_interpolated)
        .select(
            PROBE_ID,
            "metric",
            timestamp_micros(grid_micros).alias("grid_time"),
            when(is_interpolated, interpolated_value)
            .otherwise(right["value"])
            .alias("value"),
            is_interpolated.alias("interpolated"),
        )
    )
