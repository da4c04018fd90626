"""Data quality reports: flagged reading counts per rule and their sensitivity to thresholds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from probewatch.functions.decimals import decimal_literal
from probewatch.functions.flags import (
    FLAG_COUNTS,
    QA_COUNT_COLUMNS,
    lost_to_battery,
    low_battery,
    is_out_of_range,
    qa_counts,
)
from probewatch.functions.records import explode_structs, make_struct
from probewatch.operators.cleaning import invalidated_flag
from probewatch.operators.joins import skew_safe_join
from probewatch.operators.ordering import sort_report
from probewatch.operators.runs import (
    RUN_LENGTH,
    attach_run_length,
    attach_capped_run_length,
)
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import (
    BATTERY,
    DROPOUT_FLAG,
    FROZEN_FLAG,
    INVALID_FLAG,
    MEASURES,
    MOISTURE,
    PROBE_ID,
    SERIES_KEYS,
    TEMP,
)

# Thresholds to evaluate per rule: maximum moisture, low voltage and minimum frozen run length.
SWEEP_THRESHOLDS = {
    "invalid": (60, 80, 90, 100, 110),
    "dropout": (2.4, 2.6, 2.8, 3.0, 3.2),
    "frozen": (3, 6, 12, 24, 72),
}

_MODEL_LIMITS = ("moisture_min", "moisture_max", "low_battery_v", "frozen_run_rows")


def aggregate_qa_counts(
    clean_readings: DataFrame, keys: Sequence[str | Column]
) -> DataFrame:
    """Count total, invalid, dropout and frozen readings per group of the clean view.

    A reading can count under several rules. Also accepts flagged readings as input.
    """
    flagged_readings = (
        clean_readings
        if INVALID_FLAG in clean_readings.columns
        else invalidated_flag(clean_readings)
    )
    return flagged_readings.groupBy(*keys).agg(*qa_counts())


def qa_overall(clean_readings: DataFrame) -> DataFrame:
    """Return a single row of QA counts for the whole table, with zeros if it is empty."""
    return aggregate_qa_counts(clean_readings, ())


def qa_by_probe(
    clean_readings: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return QA counts per probe, sorted by probe. Healthy probes appear with zero flag counts."""
    return sort_report(
        aggregate_qa_counts(clean_readings, keys), [asc_nulls_last(key) for key in keys]
    )


def sum_qa_counts(report: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Roll up a grouped report into overall totals without rescanning the readings."""
    return report.agg(
        *(F.sum(name).alias(name) for name in (*also, *QA_COUNT_COLUMNS))
    ).fillna(0)


def count_flag_overlap(
    flagged_readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count readings and probes per combination of low voltage, missing measures and faults."""
    return flagged_readings.groupBy(
        low_battery(rules).alias("low_battery"),
        col(MOISTURE).isNull().alias("moisture_missing"),
        col(TEMP).isNull().alias("temp_missing"),
        col(INVALID_FLAG).alias("moisture_invalid"),
        col(FROZEN_FLAG).alias("temp_frozen"),
    ).agg(count("*").alias("total_rows"), count_distinct(PROBE_ID).alias("probe_count"))


def sweep_thresholds(
    readings: DataFrame,
    thresholds: Mapping[str, Sequence[float]] = SWEEP_THRESHOLDS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the readings and probes that each rule would flag at each threshold, in one pass."""
    conditions = {
        "invalid": lambda limit: is_out_of_range(
            col(MOISTURE), rules.moisture_min, limit
        ),
        "dropout": lost_to_battery,
        "frozen": lambda limit: col(RUN_LENGTH) >= limit,
    }
    sweep_cases = {
        f"{rule}_{index}": (rule, limit)
        for rule, limits in thresholds.items()
        for index, limit in enumerate(limits)
    }
    counts_by_probe = (
        attach_capped_run_length(readings, max(thresholds.get("frozen", ()), default=1))
        .groupBy(PROBE_ID)
        .agg(
            *(
                count_if(conditions[rule](limit)).alias(name)
                for name, (rule, limit) in sweep_cases.items()
            )
        )
    )
    results = (
        make_struct(
            rule=lit(rule),
            threshold=decimal_literal(limit).cast("decimal(5,2)"),
            flagged_rows=coalesce(F.sum(name), lit(0)),
            flagged_probes=count_if(col(name) > 0),
        )
        for name, (rule, limit) in sweep_cases.items()
    )
    return counts_by_probe.agg(explode_structs(results))


def compute_qa_by_model_limits(
    readings: DataFrame,
    probes: DataFrame,
    models: DataFrame,
    default_rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute QA counts per probe using the limits of each probe's hardware model.

    Null limits and unknown models fall back to `default_rules`. Before the join to the probe
    registry, readings are pre-aggregated by the few values that could violate any limit.
    """
    default_limits = {
        name: decimal_literal(getattr(default_rules, name)) for name in _MODEL_LIMITS
    }
    limits = {name: coalesce(name, default_limits[name]) for name in _MODEL_LIMITS}
    strictest_bounds = (
        models.agg(
            greatest(F.max("moisture_min"), default_limits["moisture_min"])
        ).scalar(),
        models.agg(
            least(F.min("moisture_max"), default_limits["moisture_max"])
        ).scalar(),
    )
    reading_counts = (
        attach_run_length(readings)
        .select(
            PROBE_ID,
            RUN_LENGTH,
            when(
                is_out_of_range(col(MOISTURE), *strictest_bounds), col(MOISTURE)
            ).alias("doubtful"),
            when(coalesce(*MEASURES).isNull(), col(BATTERY)).alias(
                "volts_without_measures"
            ),
        )
        .groupBy(PROBE_ID, RUN_LENGTH, "doubtful", "volts_without_measures")
        .count()
    )
    conditions = {
        "total_rows": lit(True),
        FLAG_COUNTS[INVALID_FLAG]: is_out_of_range(
            col("doubtful"), limits["moisture_min"], limits["moisture_max"]
        ),
        FLAG_COUNTS[DROPOUT_FLAG]: col("volts_without_measures")
        < limits["low_battery_v"],
        FLAG_COUNTS[FROZEN_FLAG]: col(RUN_LENGTH) >= limits["frozen_run_rows"],
    }
    count_exprs = (
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    probe_registry = skew_safe_join(probes, models, ["model_id"], "left")
    counts_with_limits = skew_safe_join(
        reading_counts, probe_registry, [PROBE_ID], "left"
    )
    return counts_with_limits.groupBy(PROBE_ID, "model_id").agg(*count_exprs)
