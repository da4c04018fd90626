"""Stuck sensor analysis: individual frozen episodes, and flatlines that the frozen rule misses."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
)

from probewatch.functions.decimals import Limit, decimal_literal
from probewatch.functions.flags import is_true
from probewatch.functions.records import explode_structs, make_struct
from probewatch.functions.times import HOUR, to_micros, micros_between, add_duration
from probewatch.operators.cleaning import mark_frozen
from probewatch.operators.intervals import range_join
from probewatch.operators.runs import (
    RUN_LENGTH,
    RUN_START,
    attach_run_length,
    ends_run,
    mark_long_runs,
    starts_run,
)
from probewatch.operators.series import (
    SLICE,
    Series,
    first_after,
    last_before,
    running_count,
)
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import (
    FROZEN_FLAG,
    INGESTION_ID,
    METRICS,
    PROBE_ID,
    SERIES_ORDER,
    TEMP,
    TIMESTAMP,
)
from probewatch.storage.scratch import materialize


def get_episode_rows(
    readings: DataFrame, rules: Rules = DEFAULT_RULES, also: Column | bool = False
) -> DataFrame:
    """Return the frozen readings, with `episode_no` numbering each probe's flatlines from 1.

    Readings matching the `also` predicate are included, for jobs that need them in the same pass.
    """
    series, marked = _mark_episodes(readings, rules)
    filtered = marked.filter(col(FROZEN_FLAG) | lit(also))
    numbered = series.accumulate(filtered, episode_no=running_count(col("_opens")))
    return numbered.drop(SLICE, "_opens")


def find_frozen_episodes(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each flatline with its time range and the first different temperature after it."""
    series, marked = _mark_episodes(readings, rules)
    is_episode_start = col("_opens")
    temp = col(TEMP)
    with_previous = series.accumulate(
        marked.filter(temp.isNotNull()),
        episode_no=running_count(is_episode_start),
        previous=last_before(temp),
        stuck_at=last_before(when(is_episode_start, temp)),
    )
    # Nulls and more readings of the stuck value may occur between an episode and its recovery.
    is_recovery = (col("previous") == col("stuck_at")) & (temp != col("previous"))
    with_recovery = series.accumulate(
        with_previous.filter(col(FROZEN_FLAG) | is_recovery),
        resumed=first_after(when(is_recovery, struct(TIMESTAMP, TEMP))),
    )
    return (
        with_recovery.filter(col(FROZEN_FLAG))
        .groupBy(PROBE_ID, "episode_no", TEMP)
        .agg(
            count("*").alias("flagged_rows"),
            F.min(TIMESTAMP).alias("flag_start"),
            F.max(TIMESTAMP).alias("flag_end"),
            F.max(col("resumed")[TIMESTAMP]).alias("resumed_at"),
            F.max(col("resumed")[TEMP]).alias("resumed_temp_c"),
        )
    )


def frozen_transitions(
    readings: DataFrame, episode_rows: DataFrame, margin: timedelta = HOUR
) -> DataFrame:
    """Return the readings within `margin` of each flatline's start and end.

    `episode_rows` is the output of `get_episode_rows`.
    """
    sort_key = struct(*SERIES_ORDER)
    bounds = episode_rows.groupBy(PROBE_ID, "episode_no").agg(
        F.min(sort_key).alias("start"), F.max(sort_key).alias("end")
    )
    edges = (
        make_struct(
            edge=lit(edge),
            look_from=add_duration(col(edge)[TIMESTAMP], -margin),
            look_to=add_duration(col(edge)[TIMESTAMP], margin),
        )
        for edge in ("start", "end")
    )
    windows = materialize(bounds).select("*", explode_structs(edges))
    in_episode = sort_key.between(col("start"), col("end"))
    return range_join(readings, windows, "look_from", "look_to").select(
        PROBE_ID,
        "episode_no",
        "edge",
        INGESTION_ID,
        TIMESTAMP,
        TEMP,
        in_episode.alias("in_episode"),
    )


def compare_repeated_to_frozen(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the readings inside and outside frozen runs for each probe's frequent temperatures."""
    is_frozen = col(RUN_LENGTH) >= rules.frozen_run_rows
    return (
        attach_run_length(readings)
        .filter(col(TEMP).isNotNull())
        .groupBy(PROBE_ID, TEMP)
        .agg(
            count("*").alias("repeated_value_count"),
            F.sum(RUN_START).alias("run_count"),
            F.max(RUN_LENGTH).alias("longest_run"),
            count_if(is_frozen).alias("frozen_rows"),
            count_if(~is_frozen).alias("stray_rows"),
        )
        .filter(col("repeated_value_count") >= rules.frozen_run_rows)
    )


def find_flatlines_by_duration(
    readings: DataFrame,
    min_duration: timedelta = timedelta(hours=2),
    max_gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Find flatlines lasting at least `min_duration`, regardless of the probe's sampling rate.

    A gap longer than `max_gap` ends a flatline.
    """

    def mark_run_bounds(df: DataFrame, window: WindowSpec) -> DataFrame:
        gap_before = is_true(
            micros_between(lag(TIMESTAMP).over(window), TIMESTAMP) > to_micros(max_gap)
        )
        gap_after = is_true(
            micros_between(TIMESTAMP, lead(TIMESTAMP).over(window)) > to_micros(max_gap)
        )
        return df.withColumns(
            {
                "opens": starts_run(col(TEMP), window) | gap_before,
                "closes": ends_run(col(TEMP), window) | gap_after,
            }
        )

    series = Series.of(readings, reach=1)
    run_rows = series.look_around(readings, mark_run_bounds).filter(
        ~(col("opens") & col("closes"))
    )
    return (
        series.accumulate(run_rows, stretch=running_count(col("opens")))
        .groupBy(PROBE_ID, "stretch", TEMP)
        .agg(
            F.min(TIMESTAMP).alias("flag_start"),
            F.max(TIMESTAMP).alias("flag_end"),
            count("*").alias("flagged_rows"),
        )
        .filter(micros_between("flag_start", "flag_end") >= to_micros(min_duration))
        .select(PROBE_ID, "flag_start", "flag_end", TEMP, "flagged_rows")
    )


def find_stuck_channels(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply the frozen rule to each channel, and to all three combined as channel 'all'."""
    all_present = sum(col(metric).isNull().cast("int") for metric in METRICS) == 0
    channels = {metric: col(metric) for metric in METRICS}
    channels["all"] = when(all_present, struct(*METRICS))

    def mark_stuck_runs(df: DataFrame, window: WindowSpec) -> DataFrame:
        run_starts = {
            f"starts_{name}": starts_run(value, window)
            for name, value in channels.items()
        }
        values_by_flag = {f"stuck_{name}": value for name, value in channels.items()}
        return mark_long_runs(
            df.withColumns(run_starts), window, values_by_flag, rules.frozen_run_rows
        )

    series = Series.of(readings, reach=rules.frozen_run_rows)
    any_stuck = greatest(*(f"stuck_{name}" for name in channels))
    numbered = series.accumulate(
        series.look_around(readings, mark_stuck_runs).filter(any_stuck),
        **{
            f"episode_{name}": running_count(
                col(f"stuck_{name}") & col(f"starts_{name}")
            )
            for name in channels
        },
    )
    channel_structs = (
        make_struct(
            channel=lit(name),
            stuck=col(f"stuck_{name}"),
            episode_no=col(f"episode_{name}"),
            stuck_value=(col(name) if name in METRICS else lit(None)).cast(
                "decimal(5,2)"
            ),
        )
        for name in channels
    )
    return (
        numbered.select(PROBE_ID, TIMESTAMP, explode_structs(channel_structs))
        .filter(col("stuck"))
        .groupBy(PROBE_ID, "channel", "episode_no", "stuck_value")
        .agg(
            count("*").alias("run_rows"),
            F.min(TIMESTAMP).alias("run_start"),
            F.max(TIMESTAMP).alias("run_end"),
        )
    )


def find_near_flatlines(
    readings: DataFrame,
    tolerance: Limit = Decimal("0.02"),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find readings in any window of `frozen_run_rows` rows that varies by at most `tolerance`."""
    window_size = rules.frozen_run_rows

    def add_min_spread(df: DataFrame, window: WindowSpec) -> DataFrame:
        leading = window.rowsBetween(0, window_size - 1)
        trailing = window.rowsBetween(1 - window_size, 0)
        spread = F.max(TEMP).over(leading) - F.min(TEMP).over(leading)
        return df.withColumn(
            "spread", when(count(TEMP).over(leading) == window_size, spread)
        ).withColumn("tightest", F.min("spread").over(trailing))

    return (
        Series.of(readings, reach=window_size - 1)
        .look_around(readings, add_min_spread)
        .filter(col("tightest") <= decimal_literal(tolerance))
        .select(
            INGESTION_ID,
            PROBE_ID,
            TIMESTAMP,
            TEMP,
            (col("tightest") == 0).alias(FROZEN_FLAG),
        )
    )


def _mark_episodes(readings: DataFrame, rules: Rules) -> tuple[Series, DataFrame]:
    """Slice the readings, add the frozen flag, and set `_opens` on each flatline's first row."""

    def add_episode_flags(df: DataFrame, window: WindowSpec) -> DataFrame:
        with_starts = df.withColumn("_opens", starts_run(col(TEMP), window))
        return mark_frozen(with_starts, window, rules).withColumn(
            "_opens", col("_opens") & col(FROZEN_FLAG)
        )

    series = Series.of(readings, reach=rules.frozen_run_rows)
    return series, series.look_around(readings, add_episode_flags)
