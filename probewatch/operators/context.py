"""Read only the history needed to detect runs on selected days.

Runs are measured in rows, so adjacent readings can be any number of days apart. Row counts per
probe and day identify the days that contain them, and the rest of the history is pruned.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    timestamp_micros,
    unix_micros,
    when,
)

from probewatch.functions.times import DAY, micros_between, add_duration
from probewatch.operators.joins import skew_safe_join, union_all
from probewatch.operators.series import (
    Series,
    first_after,
    last_before,
    max_unsplit_rows,
    running_sum,
)
from probewatch.operators.sieve import may_match
from probewatch.schema import PROBE_ID, SERIES_ORDER, TIMESTAMP
from probewatch.storage.scratch import materialize

# History is stored in this order so that a selective probe filter skips most of each file.
PROBE_TIME_ORDER = (PROBE_ID, TIMESTAMP)

MAX_IN_LIST_PROBES = 100
MAX_BROADCAST_PROBES = 1_000_000


def collect_distinct_days(df: DataFrame, day_col: Column | str = "day") -> list[date]:
    """Collect the sorted distinct days in `df`, for use as literals in partition pruning."""
    return sorted(df.agg(collect_set(day_col)).first()[0])


def build_probe_pushdown_filter(df: DataFrame) -> Column:
    """Build a pushdown predicate for the probes in `df`, or match all rows if there are too many."""
    probe_ids = [
        row[0] for row in df.select(PROBE_ID).distinct().take(MAX_IN_LIST_PROBES + 1)
    ]
    return (
        col(PROBE_ID).isin(probe_ids)
        if len(probe_ids) <= MAX_IN_LIST_PROBES
        else lit(True)
    )


def filter_by_probes(readings: DataFrame, probes: DataFrame) -> DataFrame:
    """Return all readings whose probe id appears in `probes`."""
    probe_ids = materialize(probes.select(PROBE_ID).distinct())
    return skew_safe_join(
        readings.filter(build_probe_pushdown_filter(probe_ids)),
        probe_ids,
        [PROBE_ID],
        "left_semi",
    )


def get_day_bounds(start_day: date, end_day: date) -> tuple[datetime, datetime]:
    """Return the first and last timestamps of an inclusive range of UTC days."""
    return datetime.combine(start_day, time.min, UTC), datetime.combine(
        end_day, time.max, UTC
    )


def filter_range_with_context(
    readings: DataFrame, start: datetime, end: datetime, reach: int
) -> DataFrame:
    """Return readings from `start` to `end`, plus each probe's `reach` nearest rows on either side.

    Context rows are nearly always within a day. Only probes with too few there are searched further.
    """
    ts = col(TIMESTAMP)
    start_ts = lit(start)
    end_ts = lit(end)
    in_range_df = readings.filter(ts.between(start_ts, end_ts))
    probe_ids = materialize(in_range_df.select(PROBE_ID).distinct())
    sides = (
        (ts < start_ts, ts < add_duration(start_ts, -DAY), desc),
        (ts > end_ts, ts > add_duration(end_ts, DAY), asc),
    )
    dfs = [in_range_df]
    for is_outside, is_distant, direction in sides:
        nearest_first = [direction(column) for column in SERIES_ORDER]
        nearby_df = materialize(
            _take_first_per_probe(
                readings.filter(is_outside & ~is_distant), nearest_first, reach
            )
        )
        incomplete_probes = probe_ids.join(
            nearby_df.filter(col("_place") == reach), PROBE_ID, "left_anti"
        )
        distant_df = _take_first_per_probe(
            filter_by_probes(readings.filter(is_distant), incomplete_probes),
            nearest_first,
            reach,
        )
        dfs += [nearby_df, materialize(distant_df)]
    return union_all(dfs).drop("_place")


def get_batch_history(history: DataFrame, batch: DataFrame, reach: int) -> DataFrame:
    """Return each probe's `history` over its time span in `batch`, padded by at least `reach` rows.

    Rows on either side of a span are counted in log2 buckets of time distance, and the span is
    extended by as many buckets as needed. This scans the history twice but avoids sorting it.
    """
    start_ts = col("_first")
    end_ts = col("_last")
    ts = col(TIMESTAMP)
    span_aggs = F.min(TIMESTAMP).alias("_first"), F.max(TIMESTAMP).alias("_last")
    spans = materialize(batch.groupBy(PROBE_ID).agg(*span_aggs))
    join_hint = "broadcast" if spans.count() <= MAX_BROADCAST_PROBES else "merge"
    history = history.filter(build_probe_pushdown_filter(spans))

    distance = greatest(micros_between(ts, start_ts), micros_between(end_ts, ts))
    bucket_window = Window.partitionBy(PROBE_ID, "_later").orderBy("_ring")
    buckets = (
        skew_safe_join(
            history, spans.hint(join_hint), [PROBE_ID], condition=distance > 0
        )
        .groupBy(
            PROBE_ID,
            (ts > end_ts).alias("_later"),
            floor(log2(distance)).alias("_ring"),
        )
        .agg(count("*").alias("_rows"), *span_aggs)
        .withColumn("_nearer", F.sum("_rows").over(bucket_window) - col("_rows"))
    )
    padded_spans = materialize(
        union_all([spans, buckets.filter(col("_nearer") < reach)])
        .groupBy(PROBE_ID)
        .agg(F.min(start_ts).alias("_first"), F.max(end_ts).alias("_last"))
    )
    min_micros, max_micros = padded_spans.agg(
        unix_micros(F.min(start_ts)), unix_micros(F.max(end_ts))
    ).first()
    bounds = (
        timestamp_micros(lit(micros).cast("bigint"))
        for micros in (min_micros, max_micros)
    )
    history = history.filter(ts.between(*bounds))
    in_span = ts.between(start_ts, end_ts)
    return skew_safe_join(
        history, padded_spans.hint(join_hint), [PROBE_ID], "left_semi", in_span
    )


def count_by_day(readings: DataFrame) -> DataFrame:
    """Count readings per probe and `day` as `day_rows`."""
    return readings.groupBy(PROBE_ID, "day").agg(count("*").alias("day_rows"))


def select_context_days(day_counts: DataFrame, reach: int) -> DataFrame:
    """Filter `day_counts` to the probe days marked `wanted` and their surrounding context days.

    Whole days are added in order on either side of a `wanted` day until they contain `reach`
    readings or the probe's history ends. `day_counts` must include every day for these probes.
    """
    is_target = col("wanted")
    end_offset = col("rows_through")
    start_offset = end_offset - col("day_rows")
    series = Series(order=["day"])
    day_offsets = series.accumulate(
        series.accumulate(day_counts, rows_through=running_sum(col("day_rows"))),
        wanted_ended=last_before(when(is_target, end_offset)),
        wanted_begins=first_after(when(is_target, start_offset)),
    )
    rows_to_target = least(
        start_offset - col("wanted_ended"), col("wanted_begins") - end_offset
    )
    return materialize(
        day_offsets.filter(is_target | (rows_to_target < reach)).select(
            day_counts.columns
        )
    )


def get_context_readings(
    readings: DataFrame,
    day_counts: DataFrame,
    reach: int,
    context_days: DataFrame | None = None,
) -> DataFrame:
    """Return the readings on `context_days`, computed with `select_context_days` if not given."""
    if context_days is None:
        context_days = select_context_days(day_counts, reach)
    pruned_df = readings.filter(_build_day_filter(collect_distinct_days(context_days)))
    candidates = may_match(pruned_df, context_days, [PROBE_ID, "day"])
    return skew_safe_join(candidates, context_days, [PROBE_ID, "day"], "left_semi")


def build_context_series(
    readings: DataFrame, context_days: DataFrame, reach: int
) -> Series:
    """Build the `Series` for the readings on the days returned by `select_context_days`.

    The day counts identify probes large enough to need splitting, so only those are read and sampled.
    """
    total_rows = context_days.agg(F.sum("day_rows")).first()[0] or 0
    skewed_probes = (
        context_days.groupBy(PROBE_ID)
        .agg(F.sum("day_rows").alias("rows"), collect_set("day").alias("days"))
        .filter(col("rows") > max_unsplit_rows(readings.sparkSession, total_rows))
        .collect()
    )
    probe_ids = [probe[PROBE_ID] for probe in skewed_probes]
    days = sorted({day for probe in skewed_probes for day in probe.days})
    is_skewed = col(PROBE_ID).isin(probe_ids) | (
        col(PROBE_ID).isNull() & lit(None in probe_ids)
    )
    skewed_df = readings.filter(is_skewed & _build_day_filter(days))
    return Series.of(
        skewed_df,
        reach=reach,
        table_rows=total_rows,
        count=sum(probe.rows for probe in skewed_probes),
    )


def _build_day_filter(days: Sequence[date]) -> Column:
    """Build a filter that prunes day partitions, or row groups by timestamp if unpartitioned."""
    if not days:
        return lit(False)
    return col("day").isin(days) & col(TIMESTAMP).between(
        *get_day_bounds(days[0], days[-1])
    )


def _take_first_per_probe(
    readings: DataFrame, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return each probe's first rows, numbered as `_place`. Tasks apply `limit` before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(PROBE_ID).orderBy(*order_by))
    return readings.withColumn("_place", row_number).filter(col("_place") <= limit)
