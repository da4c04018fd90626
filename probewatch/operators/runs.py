"""Detect runs: maximal sequences of consecutive rows with the same non-null value.

A null ends a run. A time gap does not, because runs are measured in rows.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    struct,
    when,
)

from probewatch.functions.flags import is_true
from probewatch.operators.series import SLICE, Series, next_non_null, running_sum
from probewatch.rules import DEFAULT_RULES
from probewatch.schema import FROZEN_FLAG, SERIES_KEYS, SERIES_ORDER, TEMP

RUN_START = "new_temp_run_flag"
RUN_ID = "temp_run_id"
RUN_LENGTH = "temp_run_length"

_RUN_END = "_run_end"


def starts_run(value: Column, window: WindowSpec) -> Column:
    """Return whether a row starts a new run. Always true for a null value."""
    return ~is_true(value == lag(value).over(window))


def ends_run(value: Column, window: WindowSpec) -> Column:
    """Return whether a row is the last in its run."""
    return ~is_true(value == lead(value).over(window))


def position_in_run(value: Column, window: WindowSpec) -> Column:
    """Return a row's 1-based position in its run, within the window partition."""
    row_number = F.row_number().over(window)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        row_number
        - F.max(when(starts_run(value, window), row_number)).over(running_window)
        + 1
    )


def measure_runs(
    rows: DataFrame, window: WindowSpec, values: Mapping[str, Column]
) -> DataFrame:
    """Add a run length column for each entry in `values`, measured within the window partition.

    Null values get a null length. Each row looks up the start and end of its run, so any number
    of columns can be measured without an extra sort.
    """
    row_number = F.row_number().over(window)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    boundaries, lengths = {}, {}
    for name, value in values.items():
        start_col = f"_first_of_{name}"
        end_col = f"_last_of_{name}"
        boundaries[start_col] = when(starts_run(value, window), row_number)
        boundaries[end_col] = when(ends_run(value, window), row_number)
        end_offset = coalesce(end_col, next_non_null(end_col, window)) - F.max(
            start_col
        ).over(running_window)
        lengths[name] = when(value.isNotNull(), end_offset + 1)
    return rows.withColumns(boundaries).withColumns(lengths).drop(*boundaries)


def mark_long_runs(
    rows: DataFrame, window: WindowSpec, values: Mapping[str, Column], min_run: int
) -> DataFrame:
    """Add a flag for each entry in `values`, true throughout runs of at least `min_run` rows.

    The flags are exact for rows whose window includes `min_run - 1` neighbours on each side.
    """
    flags = {name: is_true(col(name) >= min_run) for name in values}
    return measure_runs(rows, window, values).withColumns(flags)


def add_frozen_flag(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
    value_col: str = TEMP,
    min_run: int = DEFAULT_RULES.frozen_run_rows,
    out: str = FROZEN_FLAG,
) -> DataFrame:
    """Flag every row in a run of at least `min_run` rows, including its first rows.

    The flag depends on both earlier and later rows, so apply time filters only after adding it.
    """
    series = Series.of(readings, keys, order, reach=min_run - 1)
    add_flag = partial(mark_long_runs, values={out: col(value_col)}, min_run=min_run)
    return series.look_around(readings, add_flag).drop(SLICE)


def mark_run_starts(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
    value_col: str = TEMP,
) -> DataFrame:
    """Add `new_temp_run_flag`: 0 if the value is non-null and equals the previous one, else 1."""
    series = Series.of(readings, keys, order, reach=1, sized=True)
    return _mark_run_boundaries(series, readings, value_col).select(
        *readings.columns, RUN_START
    )


def assign_run_ids(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
    value_col: str = TEMP,
) -> DataFrame:
    """Add the start flag and `temp_run_id`, numbered from 1 per series. Each null gets a new id."""
    series = Series.of(readings, keys, order, reach=1, sized=True)
    return _number_runs(series, readings, value_col).select(
        *readings.columns, RUN_START, RUN_ID
    )


def compute_run_lengths(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
    value_col: str = TEMP,
) -> DataFrame:
    """Return one row per run with its id, value, length and range of the first order column.

    Runs are aggregated within their existing partitions. Only runs that cross a slice boundary
    are shuffled again.
    """
    series = Series.of(readings, keys, order, reach=1, sized=True)
    run_keys = [*keys, RUN_ID, value_col]
    run_segments = (
        _number_runs(series, readings, value_col)
        .filter(col(value_col).isNotNull())
        .groupBy(*series.partition, RUN_ID, value_col)
        .agg(
            count("*").alias(RUN_LENGTH),
            F.min(order[0]).alias("run_start"),
            F.max(order[0]).alias("run_end"),
            _is_complete_run().alias("_whole"),
        )
    )
    if not series.cuts:
        return run_segments.drop("_whole")
    merge_funcs = {RUN_LENGTH: F.sum, "run_start": F.min, "run_end": F.max}
    cross_slice_runs = (
        run_segments.filter(series.cuts.applies & ~col("_whole"))
        .groupBy(*run_keys)
        .agg(*(merge(name).alias(name) for name, merge in merge_funcs.items()))
    )
    return (
        run_segments.filter("_whole")
        .select(cross_slice_runs.columns)
        .unionByName(cross_slice_runs)
    )


def attach_run_length(
    readings: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
    value_col: str = TEMP,
) -> DataFrame:
    """Add the run start flag, id and length to every row. Null values get a null length.

    Runs are measured within their existing partitions. Only runs that cross a slice boundary,
    at most one per boundary, are aggregated separately and joined back.
    """
    series = Series.of(readings, keys, order, reach=1, sized=True)
    with_runs = _number_runs(series, readings, value_col)
    if series.cuts:
        cross_slice_runs = (
            with_runs.filter(series.cuts.applies)
            .groupBy(*series.partition, RUN_ID)
            .agg(count("*").alias("_rows"), _is_complete_run().alias("_whole"))
            .filter(~col("_whole"))
            .groupBy(struct(*keys, RUN_ID).alias("_run"))
            .agg(F.sum("_rows").alias("_rows"))
        )
        with_runs = with_runs.join(
            broadcast(cross_slice_runs), struct(*keys, RUN_ID) == col("_run"), "left"
        ).withColumn(RUN_LENGTH, coalesce("_rows", RUN_LENGTH))
    return with_runs.select(
        *readings.columns, RUN_START, RUN_ID, col(RUN_LENGTH).cast("bigint")
    )


def attach_capped_run_length(
    readings: DataFrame,
    max_length: int,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
    value_col: str = TEMP,
) -> DataFrame:
    """Add `temp_run_length`, capped at `max_length`.

    The capped length takes a single pass and supports any threshold up to `max_length`.
    """
    with_lengths = Series.of(readings, keys, order, reach=max_length - 1).look_around(
        readings, partial(measure_runs, values={RUN_LENGTH: col(value_col)})
    )
    capped_length = when(col(RUN_LENGTH) > max_length, max_length).otherwise(
        col(RUN_LENGTH)
    )
    return with_lengths.select(*readings.columns, capped_length.alias(RUN_LENGTH))


def _is_complete_run() -> Column:
    """Return an aggregate that is true if the group contains its run's first and last rows."""
    return (F.max(RUN_START) == 1) & bool_or(_RUN_END)


def _mark_run_boundaries(
    series: Series, readings: DataFrame, value_col: str
) -> DataFrame:
    """Split readings into slices and add run boundary flags and run lengths.

    A length is exact unless the run crosses a slice boundary.
    """

    def add_run_columns(rows: DataFrame, window: WindowSpec) -> DataFrame:
        boundary_flags = {
            RUN_START: starts_run(col(value_col), window).cast("int"),
            _RUN_END: ends_run(col(value_col), window),
        }
        return measure_runs(
            rows.withColumns(boundary_flags), window, {RUN_LENGTH: col(value_col)}
        )

    return series.look_around(readings, add_run_columns)


def _number_runs(series: Series, readings: DataFrame, value_col: str) -> DataFrame:
    with_boundaries = _mark_run_boundaries(series, readings, value_col)
    return series.accumulate(with_boundaries, **{RUN_ID: running_sum(col(RUN_START))})
