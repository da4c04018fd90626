"""Range joins, as-of joins and interval operations that avoid a cross join.

Interval bounds are inclusive. An interval with reversed or null bounds is treated as empty.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    shiftright,
    struct,
    unix_micros,
    when,
)

from probewatch.functions.flags import is_true
from probewatch.functions.records import explode_structs, make_struct
from probewatch.functions.times import TICK, to_micros, micros_between, add_duration
from probewatch.operators.joins import skew_safe_join
from probewatch.operators.series import (
    SLICE,
    Series,
    first_after,
    last_before,
    max_before,
    running_sum,
)
from probewatch.operators.sieve import (
    USEFUL_KEYS_PER_WORD,
    BLOOM_FILTER_WORDS,
    may_match,
)
from probewatch.schema import SERIES_KEYS, SERIES_ORDER, TIMESTAMP
from probewatch.storage.scratch import materialize

# Bin sizes in `range_join` grow by a factor of 2**6 from one scale to the next.
_BITS_PER_SCALE = 6

# Spark estimates an exploded table at the size of its input, so automatic broadcasting is unsafe.
# Count the interval bins explicitly and broadcast them only up to this limit.
MAX_BROADCAST_CELLS = 1_000_000

# Above that limit, prefilter points on coarse bins of 2**3 bins each, which yields fewer keys.
_BITS_PER_COARSE_BIN = 3


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    start: str,
    end: str,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIMESTAMP,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join each point to the intervals that share its key, contain it and satisfy `condition`.

    Implemented as an equi-join on time bins. Each interval uses the largest bin size that does
    not exceed its length, so it covers at most 65 bins and at most three times its own duration.
    Points are looked up once per bin size in use. If there are too many bins to broadcast, points
    are prefiltered so that only those near a bin are shuffled. `intervals` is evaluated up to
    three times. With `how="left_semi"` a point can appear once per bin size.
    """
    length = micros_between(start, end) + 1
    scale = (floor(log2(length) / _BITS_PER_SCALE) * _BITS_PER_SCALE).cast("int")
    scaled_intervals = intervals.filter(col(start) <= col(end)).withColumn(
        "_scale", scale
    )
    scales_in_use, bin_count, coarse_bin_count = scaled_intervals.agg(
        collect_set("_scale"),
        F.sum(_time_bin(end) - _time_bin(start) + 1),
        F.sum(_coarse_bin(_time_bin(end)) - _coarse_bin(_time_bin(start)) + 1),
    ).first()
    can_broadcast = (bin_count or 0) <= MAX_BROADCAST_CELLS

    interval_bins = scaled_intervals.withColumn(
        "_cell", explode(sequence(_time_bin(start), _time_bin(end)))
    )
    binned_points = points.withColumn(
        "_scale", explode(lit(sorted(scales_in_use)).cast("array<int>"))
    ).withColumn("_cell", _time_bin(time_col))
    if (
        not can_broadcast
        and coarse_bin_count <= USEFUL_KEYS_PER_WORD * MAX_BROADCAST_CELLS
    ):
        bloom_keys = [*keys, "_scale", _coarse_bin(col("_cell"))]
        binned_points = materialize(
            may_match(
                binned_points, interval_bins, bloom_keys, words=MAX_BROADCAST_CELLS
            )
        )
    interval_bins = interval_bins.hint("broadcast" if can_broadcast else "merge")
    join_condition = col(time_col).between(col(start), col(end))
    if condition is not None:
        join_condition &= condition
    joined = skew_safe_join(
        binned_points, interval_bins, [*keys, "_scale", "_cell"], how, join_condition
    )
    return joined.drop("_scale", "_cell")


def prefilter_by_intervals(
    readings: DataFrame, intervals: DataFrame, start: str, end: str
) -> DataFrame:
    """Return a superset of the readings that fall within an interval of their probe.

    Readings are neither duplicated nor shuffled. They pass through a Bloom filter on time bins
    close to the mean interval length, so there are only a few bins per interval and one filter
    word per interval is enough.
    """
    valid_intervals, length = (
        intervals.filter(col(start) <= col(end)),
        micros_between(start, end) + 1,
    )
    # An interval's bins must fit in a single array, which sets a lower bound on the bin size.
    bin_size = greatest(avg(length), F.max(length) / MAX_BROADCAST_CELLS)
    interval_count, scale = valid_intervals.agg(
        F.count("*"), floor(log2(bin_size))
    ).first()
    valid_intervals, readings = (
        df.withColumn("_scale", lit(scale or 0)) for df in (valid_intervals, readings)
    )
    interval_bins = valid_intervals.withColumn(
        "_cell", explode(sequence(_time_bin(start), _time_bin(end)))
    )
    binned_readings = readings.withColumn("_cell", _time_bin(TIMESTAMP))
    candidates = may_match(
        binned_readings,
        interval_bins,
        [*SERIES_KEYS, "_cell"],
        words=min(interval_count or 1, BLOOM_FILTER_WORDS),
    )
    return candidates.drop("_scale", "_cell")


def sum_over_intervals(
    readings: DataFrame,
    intervals: DataFrame,
    interval_id: str,
    start: str,
    end: str,
    amounts: Mapping[str, Column],
    count: int | None = None,
) -> DataFrame:
    """Sum integer `amounts` over the probe's readings in each valid interval.

    Each total is the difference between the running sums at the interval's endpoints. This takes
    one pass over the readings, regardless of interval length or overlap. If known, pass the
    combined number of readings and endpoints as `count` to avoid counting them.
    """
    endpoints = (
        make_struct(**{TIMESTAMP: col(start), "_sign": lit(-1)}),
        make_struct(**{TIMESTAMP: add_duration(end, TICK), "_sign": lit(1)}),
    )
    # Endpoint rows have a null ingestion id, so they sort before readings with the same timestamp.
    endpoint_rows = intervals.filter(col(start) <= col(end)).select(
        *SERIES_KEYS, interval_id, explode_structs(endpoints)
    )
    timeline = readings.select(
        *SERIES_KEYS,
        *SERIES_ORDER,
        *(amount.cast("bigint").alias(name) for name, amount in amounts.items()),
    ).unionByName(endpoint_rows, allowMissingColumns=True)

    series = Series.of(timeline, order=(*SERIES_ORDER, interval_id), count=count)
    running_sums = {name: running_sum(col(name)) for name in amounts}
    return (
        series.accumulate(series.split(timeline), **running_sums)
        .filter(col("_sign").isNotNull())
        .groupBy(interval_id)
        .agg(*(F.sum(col("_sign") * col(name)).alias(name) for name in amounts))
    )


def as_of_join(
    lookups: DataFrame,
    time_col: str,
    events: DataFrame,
    order: Sequence[str],
    value: Column,
    count: int | None = None,
) -> DataFrame:
    """Add the `value` of the probe's previous and next events as `before` and `after`.

    The previous event is the last one at or before `time_col`; a null time precedes every event.
    `order` sorts a probe's events and must start with their timestamp column. Lookups and events
    are unioned and sorted, so this takes one pass over both. If known, pass their combined row
    count as `count` to avoid counting them.
    """
    timeline = events.select(
        *SERIES_KEYS,
        col(order[0]).alias("_time"),
        struct(*order).alias("_event"),
        value.alias("_value"),
    ).unionByName(
        lookups.select(
            *SERIES_KEYS, col(time_col).alias("_time"), struct("*").alias("_lookup")
        ),
        allowMissingColumns=True,
    )
    # Events have a null `_lookup`, so they sort before lookups with the same timestamp.
    series = Series.of(timeline, order=("_time", "_lookup", "_event"), count=count)
    nearest_values = {
        "before": last_before(col("_value")),
        "after": first_after(col("_value")),
    }
    filled = series.accumulate(series.split(timeline), **nearest_values)
    return filled.filter(col("_lookup").isNotNull()).select(
        "_lookup.*", *nearest_values
    )


def flatten_intervals_by_max(
    intervals: DataFrame, start: str, end: str, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Flatten overlapping intervals into steps, one at each start and one just after each end.

    Each step holds the maximum `value_col` in effect from its `timestamp_utc`, or null if no
    interval is active. Each interval is decomposed into at most two aligned bins per power-of-two
    size, and the maximum is computed per bin. A step looks up its containing bin at each size,
    so the cost is linear in the number of intervals even if they all overlap.
    """
    valid_intervals = intervals.filter(col(start) <= col(end)).withColumn(
        "_stop", add_duration(end, TICK)
    )
    max_length = (
        valid_intervals.agg(F.max(micros_between(start, "_stop"))).first()[0] or 1
    )
    all_scales = explode(sequence(lit(0), lit(max_length.bit_length() - 1)))

    first_bin = _time_bin(add_duration(start, -TICK)) + 1
    stop_bin = _time_bin("_stop")
    # As in a segment tree, use a bin if it lies inside the interval and its sibling does not.
    boundary_bins = array(
        when(first_bin % 2 != 0, first_bin), when(stop_bin % 2 != 0, stop_bin - 1)
    )
    max_per_bin = (
        valid_intervals.withColumn("_scale", all_scales)
        .filter(first_bin < stop_bin)
        .withColumn("_cell", explode(boundary_bins))
        .filter(col("_cell").isNotNull())
        .groupBy(*keys, "_scale", "_cell")
        .agg(F.max(value_col).alias(value_col))
    )
    steps = (
        valid_intervals.select(*keys, explode(array(start, "_stop")).alias(TIMESTAMP))
        .distinct()
        .withColumn("_scale", all_scales)
        .withColumn("_cell", _time_bin(TIMESTAMP))
    )
    return (
        skew_safe_join(
            steps, max_per_bin.hint("merge"), [*keys, "_scale", "_cell"], "left"
        )
        .groupBy(*keys, TIMESTAMP)
        .agg(F.max(value_col).alias(value_col))
    )


def label_overlaps(
    series: Series,
    intervals: DataFrame,
    end: str,
    label: str,
    out: str,
    max_gap: timedelta = timedelta(0),
) -> DataFrame:
    """Group intervals that overlap or are within `max_gap`, using one sweep in start order.

    The first order column of `series` must be the interval start. `out` is set to the `label` of
    the first interval in each group.
    """
    with_max_end = series.accumulate(
        series.split(intervals), _reached=max_before(col(end))
    )
    continues_group = is_true(
        micros_between("_reached", series.order[0]) <= to_micros(max_gap)
    )
    group_start_label = when(~continues_group, col(label))
    return (
        series.accumulate(with_max_end, _last_opener=last_before(group_start_label))
        .withColumn(out, coalesce(group_start_label, "_last_opener"))
        .drop("_reached", "_last_opener", SLICE)
    )


def _time_bin(timestamp: Column | str) -> Column:
    """Return the index of the bin containing `timestamp`, for bins of 2**`_scale` microseconds."""
    return call_function("shiftright", unix_micros(timestamp), col("_scale"))


def _coarse_bin(bin_index: Column) -> Column:
    return shiftright(bin_index, _BITS_PER_COARSE_BIN)
