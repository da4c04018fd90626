"""Exact window functions over arbitrarily long, skewed series.

A window partitioned by probe sorts each probe's full history in one task, and a single probe can
account for a third of a table. `Series.of` samples the rows and splits any series that would skew
a shuffle partition into consecutive slices of roughly equal size. Split points are positions in
the full sort order, so bursts and large groups of duplicate timestamps can be split too.

Two kinds of window remain exact across slice boundaries:

* `look_around` handles bounded row frames. Rows near a boundary are replicated to the adjacent
  slice and the copies are dropped afterwards, with no extra scan or shuffle.
* `accumulate` handles unbounded preceding or following frames. Each slice is aggregated to one
  summary row, and the summaries are merged into the results of the other slices.

If no series needs splitting, both use ordinary windows partitioned by the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegralType, StringType, StructType

from probewatch.functions.flags import is_true
from probewatch.operators.grouping import choose_task_count
from probewatch.schema import SERIES_KEYS, SERIES_ORDER
from probewatch.storage.scratch import materialize, scratch_scope

SLICE = "_slice"

# Session config that forces a fixed number of rows per slice, regardless of table size.
SLICE_ROWS_SETTING = "spark.probewatch.sliceRows"

# Split points are embedded in the query plan and slice summaries are broadcast. The slice size
# grows as needed to keep both within this many entries, regardless of table size.
MAX_SLICES = 200_000

# Split a series only if it exceeds both this share of an average partition and this row count.
_UNSPLIT_PARTITION_SHARE = 0.25
_UNSPLIT_ROWS = 50_000

# Slices are smaller than the split threshold by this factor, as several can hash to one partition.
_SLICES_PER_UNSPLIT_SERIES = 4

# More samples give more even slices and reduce the share of rows replicated across boundaries.
_MIN_SAMPLES_PER_SLICE = 128
_SAMPLES_PER_NEIGHBOUR = 32

# Approximate limit on the sampled rows sorted per task. Larger samples are split recursively.
_SAMPLES_PER_TASK = 500_000

_SLICE_OFFSET = "_moved_by"
_LOSSLESS_JSON = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class CumulativeWindow:
    """A window function over all preceding or all following rows, mergeable across slices.

    Attributes:
        value: The input expression for each row.
        scan: Evaluates a named column over a window, excluding the current row.
        summarise: Aggregates a slice's values, given each row's sort position.
        merge: Combines the result within a slice with the result over other slices' summaries.
        inclusive: Whether to include the current row's value.
    """

    value: Column
    scan: Callable[[str, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    inclusive: bool = False


def running_sum(value: Column) -> CumulativeWindow:
    """Sum `value` up to and including the current row, treating null as 0."""
    return CumulativeWindow(
        value,
        scan=lambda name, window: F.sum(name).over(_preceding_frame(window)),
        summarise=lambda column, position: F.sum(column),
        merge=lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
        inclusive=True,
    )


def running_count(condition: Column) -> CumulativeWindow:
    """Count the rows matching `condition`, up to and including the current row."""
    return running_sum(condition.cast("bigint"))


def max_before(value: Column) -> CumulativeWindow:
    """Find the maximum `value` over all preceding rows."""
    return CumulativeWindow(
        value,
        scan=lambda name, window: F.max(name).over(_preceding_frame(window)),
        summarise=lambda column, position: F.max(column),
        merge=greatest,
    )


def last_before(value: Column) -> CumulativeWindow:
    """Find the last non-null `value` before the current row."""
    return CumulativeWindow(
        value,
        scan=lambda name, window: last(name, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarise=lambda column, position: max_by(
            column, when(column.isNotNull(), position)
        ),
        merge=coalesce,
    )


def first_after(value: Column) -> CumulativeWindow:
    """Find the first non-null `value` after the current row."""
    return CumulativeWindow(
        value,
        scan=next_non_null,
        summarise=lambda column, position: min_by(
            column, when(column.isNotNull(), position)
        ),
        merge=coalesce,
    )


def next_non_null(name: str, window: WindowSpec) -> Column:
    """Return the next non-null value of a column within its window partition.

    This runs in linear time, whereas Spark recomputes `first` over a following frame for each row.
    """
    return expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SplitPoints:
    """Slice boundaries for oversized series.

    Attributes:
        marks: Three ascending JSON-encoded positions per split: the start of the overlap copied
            to the next slice, the split point, and the end of the overlap copied to the previous.
        position_type: The schema of a position: the key columns, then the order columns.
        applies: Predicate matching the rows of any series that is split.
    """

    marks: Sequence[str]
    position_type: StructType
    applies: Column

    def assign(self, rows: DataFrame, lend: bool) -> DataFrame:
        """Add `SLICE` (null for unsplit series). With `lend`, copy overlap rows to both slices."""
        marks_passed = col("_marks_passed")
        offsets = lit([0])
        if lend:
            before_split = marks_passed % 3 == 1
            after_split = marks_passed % 3 == 2
            offsets = when(before_split, lit([0, 1])).when(after_split, lit([0, -1]))
            offsets = offsets.otherwise(lit([0]))
        return (
            self._count_marks_passed(rows)
            # The explode also prevents Spark from inlining the binary search into later filters.
            .withColumn(_SLICE_OFFSET, explode(offsets))
            .withColumn(SLICE, floor((marks_passed + 1) / 3) + col(_SLICE_OFFSET))
            .drop("_marks_passed")
        )

    def _count_marks_passed(self, rows: DataFrame) -> DataFrame:
        """Binary search `marks`, using one projection per step to stay within codegen."""
        marks_passed = col("_marks_passed")
        rows = rows.withColumns(
            {
                "_position": when(self.applies, struct(*self.position_type.names)),
                "_marks_passed": when(self.applies, 0),
            }
        )
        for bit in reversed(range(len(self.marks).bit_length())):
            step = 1 << bit
            marks_json = f"[{','.join(self.marks[step - 1 :: 2 * step])}]"
            midpoints = from_json(
                lit(marks_json), ArrayType(self.position_type), _LOSSLESS_JSON
            )
            next_bit = when(
                get(midpoints, marks_passed) <= col("_position"), 1
            ).otherwise(0)
            rows = rows.withColumn("_marks_passed", 2 * marks_passed + next_bit)
        return rows.drop("_position")


@dataclass(frozen=True)
class Series:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group.

    Use `Series.of` for input of unknown size. The constructor does not compute split points and is
    intended for naturally bounded series, such as one row per hour. If `tasks` is not set, Spark
    chooses the number of sort tasks.
    """

    keys: Sequence[str] = SERIES_KEYS
    order: Sequence[str] = SERIES_ORDER
    cuts: SplitPoints | None = None
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str] = SERIES_KEYS,
        order: Sequence[str] = SERIES_ORDER,
        reach: int = 0,
        table_rows: int = 0,
        sized: bool = False,
        count: int | None = None,
    ) -> Series:
        """Count and sample `rows` to choose split points.

        `reach` is the number of preceding and following rows available to `look_around`. This is
        guaranteed for `rows` and any superset of them; `split` and `accumulate` accept any rows.
        If `rows` is a subset of a table, pass `table_rows` to size the slices for the full table.

        With `sized`, the data is repartitioned to bound the rows sorted per task. Spark cannot
        optimize that shuffle away when the window columns are unused, so avoid it in views.

        Passing a known row `count` saves a scan. It is only used to size slices and tasks, so an
        estimate does not affect correctness.
        """
        positions = rows.select(*keys, *order)
        row_count = positions.count() if count is None else count
        series = cls(
            keys,
            order,
            tasks=choose_task_count(rows.sparkSession, row_count) if sized else None,
        )
        return replace(
            series,
            cuts=_choose_split_points(positions, row_count, series, reach, table_rows),
        )

    @property
    def partition(self) -> list[str]:
        """The partition columns of a slice. Grouping by a superset of them needs no shuffle."""
        return [*self.keys, SLICE] if self.cuts else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one slice."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def apart(self, rows: DataFrame) -> list[tuple[DataFrame, Series]]:
        """Return separate `(rows, Series)` pairs for the unsplit series and any split series.

        Unsplit series stay partitioned by their keys, so later operations by key need no shuffle.
        """
        if not self.cuts:
            return [(rows, self)]
        unsplit_df = rows.filter(~is_true(self.cuts.applies))
        return [
            (unsplit_df, replace(self, cuts=None)),
            (rows.filter(self.cuts.applies), self),
        ]

    def split(self, rows: DataFrame) -> DataFrame:
        """Add the `SLICE` column required by `accumulate`."""
        return (
            self.cuts.assign(rows, lend=False).drop(_SLICE_OFFSET)
            if self.cuts
            else rows
        )

    def look_around(
        self, rows: DataFrame, transform: Callable[[DataFrame, WindowSpec], DataFrame]
    ) -> DataFrame:
        """Apply `transform(rows, window)`, which may use up to `reach` rows on either side.

        The result is already split and can be passed directly to `accumulate`.
        """
        if not self.cuts:
            return transform(self._in_tasks(rows), self.window)
        padded_df = self._in_tasks(self.cuts.assign(rows, lend=True))
        return (
            transform(padded_df, self.window)
            .filter(col(_SLICE_OFFSET) == 0)
            .drop(_SLICE_OFFSET)
        )

    def accumulate(self, rows: DataFrame, **specs: CumulativeWindow) -> DataFrame:
        """Add one column per cumulative window to the output of `split` or `look_around`."""
        rows = rows.withColumns(
            {_local_column_name(name): spec.value for name, spec in specs.items()}
        )
        result_df = self._in_tasks(rows).withColumns(
            {
                name: spec.scan(_local_column_name(name), self.window)
                for name, spec in specs.items()
            }
        )
        if self.cuts:
            result_df = self._carry_across_cuts(result_df, rows, specs)
        inclusive_columns = {
            name: spec.merge(col(name), col(_local_column_name(name)))
            for name, spec in specs.items()
            if spec.inclusive
        }
        return result_df.withColumns(inclusive_columns).drop(
            *map(_local_column_name, specs)
        )

    def _in_tasks(self, rows: DataFrame) -> DataFrame:
        """Repartition into `tasks` partitions. Spark skips the shuffle if it is redundant."""
        if not self.tasks or not self.partition:
            return rows
        return rows.repartition(self.tasks, *self.partition)

    def _carry_across_cuts(
        self, partial_df: DataFrame, rows: DataFrame, specs: dict[str, CumulativeWindow]
    ) -> DataFrame:
        position = struct(*self.order)
        summaries = (
            rows.filter(self.cuts.applies)
            .groupBy(*self.partition)
            .agg(
                *(
                    spec.summarise(col(_local_column_name(name)), position).alias(name)
                    for name, spec in specs.items()
                )
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        window_exprs = (
            spec.scan(name, summary_window).alias(name) for name, spec in specs.items()
        )
        cross_slice_df = summaries.select(
            struct(*self.partition).alias("_carried_to"),
            struct(*window_exprs).alias("_carried"),
        )
        merged_columns = {
            name: spec.merge(col(name), col("_carried")[name])
            for name, spec in specs.items()
        }
        return (
            partial_df.join(
                broadcast(cross_slice_df),
                struct(*self.partition) == col("_carried_to"),
                "left",
            )
            .withColumns(merged_columns)
            .drop("_carried_to", "_carried")
        )


def number_rows(
    rows: DataFrame,
    out: str,
    order: Sequence[str],
    keys: Sequence[str] = (),
    count: int | None = None,
) -> DataFrame:
    """Assign consecutive row numbers starting at 1, per group of `keys` or globally."""
    series = Series.of(rows, keys, order, sized=True, count=count)
    return series.accumulate(
        series.split(rows), **{out: running_count(lit(True))}
    ).drop(SLICE)


def _local_column_name(name: str) -> str:
    return f"_own_{name}"


def rows_per_task(spark: SparkSession, total: int, tasks: int | None = None) -> int:
    """Return the target number of rows per sort task for a table of `total` rows."""
    return int(_size_limits(spark, total, tasks)[0] / _UNSPLIT_PARTITION_SHARE)


def max_unsplit_rows(spark: SparkSession, total: int) -> int:
    """Return the row count above which a series is split, for a table of `total` rows."""
    return _size_limits(spark, total)[0]


def _size_limits(
    spark: SparkSession, total: int, tasks: int | None = None
) -> tuple[int, int]:
    """Return the split threshold and the target slice size, both in rows."""
    if configured_size := spark.conf.get(SLICE_ROWS_SETTING, None):
        return int(configured_size), int(configured_size)
    partition_rows = total / (
        tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    split_threshold = max(_UNSPLIT_ROWS, int(partition_rows * _UNSPLIT_PARTITION_SHARE))
    return split_threshold, split_threshold // _SLICES_PER_UNSPLIT_SERIES


def _choose_split_points(
    positions: DataFrame, row_count: int, series: Series, reach: int, table_rows: int
) -> SplitPoints | None:
    """Split each series at every n-th row of a sample whose size does not grow with the table.

    The sample is a subset of the input, so `reach` samples from a split point span at least `reach`
    input rows. An unrepresentative sample can make slices uneven but cannot affect correctness.
    """
    total = max(row_count, table_rows)
    split_threshold, slice_rows = _size_limits(
        positions.sparkSession, total, series.tasks
    )
    if total <= split_threshold:
        return None

    slice_rows = max(slice_rows, total // MAX_SLICES + 1, 2 * reach)
    scaled_threshold = split_threshold * row_count / total
    with scratch_scope():
        return _sample_split_points(
            positions, row_count, series, reach, slice_rows, scaled_threshold
        )


def _sample_split_points(
    rows: DataFrame,
    count: int,
    series: Series,
    reach: int,
    slice_rows: int,
    threshold: float,
) -> SplitPoints | None:
    """Pick a split point about every `slice_rows` rows in each series longer than `threshold`."""
    stride = min(
        slice_rows, max(_MIN_SAMPLES_PER_SLICE, _SAMPLES_PER_NEIGHBOUR * reach)
    )
    fraction = stride / slice_rows
    sample = rows.sample(fraction, seed=0)
    task_rows = max(_SAMPLES_PER_TASK, 8 * stride)
    if count * fraction > task_rows:
        sample = materialize(sample)
        coarse_splits = _sample_split_points(
            sample, sample.count(), series, 0, task_rows, task_rows
        )
        series = replace(series, cuts=coarse_splits)

    keys = series.keys
    order = series.order
    window = series.window
    needs_split = (
        F.count("*").over(Window.partitionBy(*series.partition)) > threshold * fraction
    )
    if series.cuts:
        needs_split |= series.cuts.applies
    position = struct(*keys, *order)
    series_hash = xxhash64(*keys) if keys else lit(0)
    pushdown_types = (IntegralType, StringType)
    pushdown_keys = [
        key for key in keys if isinstance(rows.schema[key].dataType, pushdown_types)
    ]
    marks = (to_json(mark, _LOSSLESS_JSON) for mark in ("before", "cut", "after"))
    splits = (
        series.split(sample)
        .select(
            series_hash.alias("series"),
            needs_split.alias("is_long"),
            (row_number().over(window) - 1).alias("rank"),
            lag(position, reach).over(window).alias("before"),
            position.alias("cut"),
            lead(position, reach).over(window).alias("after"),
        )
        .filter(col("is_long"))
        .filter(
            (col("rank") > 0) & (col("rank") % stride == 0) & col("after").isNotNull()
        )
        .orderBy("cut")
        .select(
            "series",
            *(f"cut.{key}" for key in pushdown_keys),
            array(*marks).alias("marks"),
        )
        .take(MAX_SLICES)
    )
    if not splits:
        return None
    is_split = series_hash.isin(sorted({split.series for split in splits}))
    for key in pushdown_keys:
        # Unlike the hash filter, a filter on the key column can be pushed down to the scan.
        if None not in (values := {split[key] for split in splits}):
            is_split &= col(key).isin(sorted(values))
    return SplitPoints(
        [mark for split in splits for mark in split.marks], rows.schema, is_split
    )
