"""Diagnostic queries for investigating quality flags and confirming each type of fault."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_if,
    lit,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, TimestampNTZType

from probewatch.functions.decimals import Limit, decimal_literal
from probewatch.functions.flags import low_battery, is_out_of_range, quality_state
from probewatch.functions.records import explode_structs, make_struct
from probewatch.operators.ordering import sort_by_count, sort_readings
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import (
    BATTERY,
    DROPOUT_FLAG,
    FROZEN_FLAG,
    INGESTION_ID,
    INVALID_FLAG,
    METRICS,
    MOISTURE,
    PROBE_ID,
    READING_COLUMNS,
    SERIES_KEYS,
    TELEMETRY_COLUMNS,
    TEMP,
    TIMESTAMP,
)


def range_violations(
    readings: DataFrame,
    col: str = MOISTURE,
    lo: Limit = DEFAULT_RULES.moisture_min,
    hi: Limit = DEFAULT_RULES.moisture_max,
) -> DataFrame:
    """Return values strictly outside the bounds, sorted by probe and time. Nulls are ignored."""
    return sort_readings(readings.filter(is_out_of_range(F.col(col), lo, hi))).select(
        PROBE_ID, TIMESTAMP, col
    )


def probe_time_slice(
    readings: DataFrame,
    probe_id: int,
    start: datetime | str,
    end: datetime | str,
    cols: Sequence[str] = (TEMP,),
) -> DataFrame:
    """Return one probe's values from `start` to `end` inclusive, sorted by timestamp.

    Bounds are datetimes or ISO 8601 strings, treated as UTC unless they specify a time zone.
    """
    ts_type = readings.schema[TIMESTAMP].dataType
    in_range = F.col(TIMESTAMP).between(
        _to_timestamp_literal(start, ts_type), _to_timestamp_literal(end, ts_type)
    )
    filtered_df = readings.filter((F.col(PROBE_ID) == probe_id) & in_range)
    return sort_readings(filtered_df, [TIMESTAMP]).select(PROBE_ID, TIMESTAMP, *cols)


def low_battery_summary(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    threshold: Limit = DEFAULT_RULES.low_battery_v,
) -> DataFrame:
    """Summarise each probe's low-voltage readings, whether or not their measures are missing."""
    summary = (
        readings.filter(F.col(BATTERY) < decimal_literal(threshold))
        .groupBy(*keys)
        .agg(
            count("*").alias("low_battery_rows"),
            count_if(F.col(MOISTURE).isNull()).alias("missing_moisture_rows"),
            count_if(F.col(TEMP).isNull()).alias("missing_temp_rows"),
            F.min(TIMESTAMP).alias("dropout_start"),
            F.max(TIMESTAMP).alias("dropout_end"),
            F.min(BATTERY).alias("min_battery_v"),
            F.max(BATTERY).alias("max_battery_v"),
        )
    )
    return sort_readings(summary, keys)


def repeated_values(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    value_col: str = TEMP,
    min_count: int = DEFAULT_RULES.frozen_run_rows,
) -> DataFrame:
    """Find values that a probe reports at least `min_count` times, consecutively or not."""
    value_counts = (
        readings.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(
            count("*").alias("repeated_value_count"),
            F.min(TIMESTAMP).alias("first_seen"),
            F.max(TIMESTAMP).alias("last_seen"),
        )
        .filter(F.col("repeated_value_count") >= min_count)
    )
    return sort_by_count(value_counts, "repeated_value_count", [*keys, value_col])


def frozen_summary(
    clean_df: DataFrame, keys: Sequence[str] = SERIES_KEYS, value_col: str = TEMP
) -> DataFrame:
    """Count frozen readings per probe and value, combining separate runs of the same value."""
    summary = (
        clean_df.filter(F.col(FROZEN_FLAG))
        .groupBy(*keys, value_col)
        .agg(
            count("*").alias("flagged_rows"),
            F.min(TIMESTAMP).alias("flag_start"),
            F.max(TIMESTAMP).alias("flag_end"),
        )
    )
    return sort_by_count(summary, "flagged_rows", [*keys, value_col])


def flagged_sample(
    clean_df: DataFrame, flag_col: str = DROPOUT_FLAG, n: int = 20
) -> DataFrame:
    """Return the earliest `n` readings with `flag_col` set across all probes, for manual review."""
    flagged_df = clean_df.filter(F.col(flag_col)).select(*TELEMETRY_COLUMNS, flag_col)
    return sort_readings(flagged_df, [TIMESTAMP, PROBE_ID, *METRICS]).limit(n)


def sample_by_quality_state(
    flagged_df: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of `sample_size` readings per quality state, with state row counts.

    Rows are ranked by a hash of the ingestion id, so the sample is stable across row orders and
    retries. Each task shuffles only its top `sample_size` rows per state; above 1,000, raise
    `spark.sql.optimizer.windowGroupLimitThreshold` to keep this optimisation.
    """
    states = flagged_df.select(INGESTION_ID, quality_state().alias("state"))
    sample_window = Window.partitionBy("state").orderBy(
        xxhash64(INGESTION_ID, lit(seed)), INGESTION_ID
    )
    state_counts = states.groupBy("state").agg(count("*").alias("state_rows"))
    sampled_df = (
        states.withColumn("_draw", row_number().over(sample_window))
        .filter(F.col("_draw") <= sample_size)
        .join(state_counts, "state")
        .select(INGESTION_ID, "state", "state_rows")
    )
    # There are four states, so at most 4 * `sample_size` rows are broadcast.
    return flagged_df.select(*READING_COLUMNS).join(broadcast(sampled_df), INGESTION_ID)


def explain_missing_values(
    flagged_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per missing or untrusted measure value, with a reason code."""
    missing_reason = (
        when(F.col(DROPOUT_FLAG), "battery_dropout")
        .when(low_battery(rules), "low_battery")
        .otherwise("unexplained")
    )
    faults = {MOISTURE: (INVALID_FLAG, "impossible"), TEMP: (FROZEN_FLAG, "frozen")}
    measure_structs = (
        make_struct(
            metric=lit(measure),
            raw_value=F.col(measure),
            reason=when(F.col(measure).isNull(), missing_reason).when(
                F.col(flag_col), fault
            ),
        )
        for measure, (flag_col, fault) in faults.items()
    )
    unpivoted_df = flagged_df.select(
        INGESTION_ID, PROBE_ID, TIMESTAMP, explode_structs(measure_structs)
    )
    return unpivoted_df.filter(F.col("reason").isNotNull())


def _to_timestamp_literal(value: datetime | str, ts_type: DataType) -> Column:
    ts = datetime.fromisoformat(value) if isinstance(value, str) else value
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    tz_suffix = "" if isinstance(ts_type, TimestampNTZType) else "Z"
    return lit(ts.isoformat() + tz_suffix).cast(ts_type)
