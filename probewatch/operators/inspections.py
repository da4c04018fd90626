"""Join readings to inspections: time windows of a probe's history that a technician reviewed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    greatest,
    lit,
    lower,
    trim,
    when,
)

from probewatch.functions.flags import FLAG_COUNTS, ISSUE_FLAGS, is_true
from probewatch.functions.records import explode_structs, make_struct
from probewatch.functions.times import TICK, add_duration
from probewatch.operators.intervals import (
    as_of_join,
    range_join,
    prefilter_by_intervals,
    sum_over_intervals,
)
from probewatch.operators.ordering import sort_readings
from probewatch.schema import INGESTION_ID, PROBE_ID, SERIES_ORDER, TEMP, TIMESTAMP
from probewatch.storage.scratch import materialize

INSPECTION_ID = "inspection_id"
_WINDOW_BOUNDS = ("window_start", "window_end")


def verdict_label() -> Column:
    """Return the trimmed, lowercased verdict, or null if the inspection is still open."""
    label = lower(trim("verdict"))
    return when(label != "", label)


def get_inspected_readings(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return the temperature readings in each inspection window, sorted by inspection and time."""
    points = readings.select(INGESTION_ID, PROBE_ID, TIMESTAMP, TEMP)
    joined = range_join(
        points,
        inspections.select(INSPECTION_ID, PROBE_ID, *_WINDOW_BOUNDS),
        *_WINDOW_BOUNDS,
    )
    return sort_readings(
        joined.select(INSPECTION_ID, INGESTION_ID, PROBE_ID, TIMESTAMP, TEMP),
        [INSPECTION_ID, TIMESTAMP],
    )


def add_inspection_totals(
    readings: DataFrame,
    inspections: DataFrame,
    measures: Mapping[str, Column],
    count: int | None = None,
) -> DataFrame:
    """Add `window_rows` and the sums of `measures` over the readings in each window.

    Totals are null for windows with reversed or null bounds. See `sum_over_intervals` for `count`.
    """
    measures = {"window_rows": lit(1), **measures}
    totals = sum_over_intervals(
        readings, inspections, INSPECTION_ID, *_WINDOW_BOUNDS, measures, count
    )
    return inspections.join(totals, INSPECTION_ID, "left")


def explode_inspection_bounds(inspections: DataFrame) -> DataFrame:
    """Return one row per inspection and `edge` ('start' or 'end'), with that bound as `lookup_time`."""
    bounds = (
        make_struct(edge=lit(e), lookup_time=col(f"window_{e}"))
        for e in ("start", "end")
    )
    return inspections.select(INSPECTION_ID, PROBE_ID, explode_structs(bounds)).select(
        INSPECTION_ID, "edge", PROBE_ID, "lookup_time"
    )


def summarize_inspection_windows(
    flagged: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Return the quality counts and the first and last reading IDs for each inspection window.

    `flagged` is evaluated once, and only the readings near a window are kept for the lookups.
    """
    num_windows, num_ids = inspections.agg(
        F.count("*"), count_distinct(INSPECTION_ID)
    ).first()
    # Prefilter only if IDs are unique. First and last readings are aggregated across windows that
    # share an ID, and an empty window contributes the nearest readings outside it, however distant.
    candidates = (
        prefilter_by_intervals(flagged, inspections, *_WINDOW_BOUNDS)
        if num_ids == num_windows
        else flagged
    )
    candidates = materialize(candidates.select(PROBE_ID, *SERIES_ORDER, *FLAG_COUNTS))
    row_count = candidates.count() + 2 * num_windows

    measures = {name: col(flag) for flag, name in FLAG_COUNTS.items()}
    is_start = col("edge") == "start"
    lookup_time = col("lookup_time")
    bounds = explode_inspection_bounds(inspections).withColumn(
        "lookup_time",
        when(is_start, add_duration(lookup_time, -TICK)).otherwise(lookup_time),
    )
    edge_ids = (
        as_of_join(
            bounds,
            "lookup_time",
            candidates,
            SERIES_ORDER,
            col(INGESTION_ID),
            count=row_count,
        )
        .groupBy(INSPECTION_ID)
        .agg(
            F.max(when(is_start, col("after"))).alias("first_id"),
            F.max(when(~is_start, col("before"))).alias("last_id"),
        )
    )
    totals = add_inspection_totals(
        candidates, inspections, measures, count=row_count
    ).join(edge_ids, INSPECTION_ID)
    return totals.select(
        INSPECTION_ID,
        PROBE_ID,
        col("window_rows").alias("total_rows"),
        *measures,
        *(
            when(col("window_rows") > 0, col(name)).alias(name)
            for name in ("first_id", "last_id")
        ),
    ).fillna(0, ["total_rows", *measures])


def compare_rules_to_verdicts(flagged: DataFrame, inspections: DataFrame) -> DataFrame:
    """Count, per verdict, the inspections that triggered each rule, no rule, or had no readings."""
    closed_inspections = inspections.withColumn("verdict", verdict_label()).dropna(
        subset="verdict"
    )
    issues = {issue: col(flag) for issue, flag in ISSUE_FLAGS.items()}
    has_readings = is_true(col("window_rows") > 0)
    return (
        add_inspection_totals(flagged, closed_inspections, issues)
        .groupBy("verdict")
        .agg(
            F.count("*").alias("inspection_count"),
            count_if(~has_readings).alias("without_readings"),
            count_if(has_readings & (greatest(*issues) == 0)).alias("unflagged"),
            *(
                count_if(col(issue) > 0).alias(f"with_{issue}")
                for issue in ("invalid", "dropout", "frozen")
            ),
        )
    )
