"""Delivery faults that row-level rules cannot detect: gaps, duplicates and late arrivals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    unix_date,
    unix_micros,
    when,
)

from probewatch.functions.flags import low_battery
from probewatch.functions.integers import bit_mask, ceil_div, floor_div
from probewatch.functions.times import (
    DAY,
    HOUR,
    NOMINAL_CADENCE,
    to_micros,
    micros_between,
    micros_of_day,
    utc_day,
)
from probewatch.operators.context import collect_distinct_days
from probewatch.operators.series import Series, max_before
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import INGESTION_ID, METRICS, MOISTURE, PROBE_ID, TEMP, TIMESTAMP
from probewatch.storage.scratch import materialize

_SLOTS_PER_DAY = DAY // NOMINAL_CADENCE

# A day's slots are stored as a bitmap, in words small enough to shift within a signed bigint.
_SLOTS_PER_WORD = 48
_WORD_OFFSETS = range(0, _SLOTS_PER_DAY, _SLOTS_PER_WORD)


def find_reporting_gaps(
    readings: DataFrame,
    max_gap: timedelta = timedelta(minutes=30),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find gaps longer than `max_gap` between a probe's consecutive readings.

    `low_battery_before` is true if any reading at the start of the gap has a low voltage.
    """

    def add_gap_end(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("gap_end", lead("gap_start").over(window))

    reading_times = readings.select(
        PROBE_ID,
        INGESTION_ID,
        col(TIMESTAMP).alias("gap_start"),
        low_battery(rules).alias("low_battery_before"),
    )
    # Only the last row for a timestamp can start a gap, so sort low-battery readings last.
    order_by = ("gap_start", "low_battery_before", INGESTION_ID)
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        Series.of(reading_times, order=order_by, reach=1)
        .look_around(reading_times, add_gap_end)
        .filter(gap_micros > to_micros(max_gap))
        .withColumn(
            "missed_readings", floor_div(gap_micros, to_micros(NOMINAL_CADENCE)) - 1
        )
        .select(
            PROBE_ID, "gap_start", "gap_end", "missed_readings", "low_battery_before"
        )
    )


def compute_daily_completeness(readings: DataFrame, probes: DataFrame) -> DataFrame:
    """Count expected, received and complete ten-minute slots per registered probe and day.

    A slot is expected if it starts while the probe is in service, on a day when any probe
    reported. A slot is complete if one of its readings has both measures.
    """
    slot_bitmaps = materialize(_build_slot_bitmaps(readings))
    reporting_days = lit(collect_distinct_days(slot_bitmaps)).cast("array<date>")

    def count_slots_before(ts_col: str) -> Column:
        midnight = unix_date("day").cast("bigint") * to_micros(DAY)
        return ceil_div(unix_micros(ts_col) - midnight, to_micros(NOMINAL_CADENCE))

    expected_df = (
        probes.withColumn("day", explode(reporting_days))
        .withColumn("first_slot", greatest(count_slots_before("installed_at"), lit(0)))
        .withColumn(
            "stop_slot", least(count_slots_before("retired_at"), lit(_SLOTS_PER_DAY))
        )
        .filter(col("first_slot") < col("stop_slot"))
    )
    return expected_df.join(slot_bitmaps, [PROBE_ID, "day"], "left").select(
        PROBE_ID,
        "day",
        (col("stop_slot") - col("first_slot")).alias("expected_slots"),
        _count_filled_slots("received").alias("received_slots"),
        _count_filled_slots("complete").alias("complete_slots"),
    )


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Find duplicate readings by probe and timestamp, and report whether their values conflict.

    When `temp_conflict` is true, ingestion order can determine whether a run counts as frozen.
    """
    variants = readings.groupBy(PROBE_ID, TIMESTAMP, *METRICS).agg(
        count("*").alias("copies"),
        F.min(INGESTION_ID).alias("first_id"),
        F.max(INGESTION_ID).alias("last_id"),
    )
    is_partly_null = (count(TEMP) > 0) & (count(TEMP) < count("*"))
    return (
        variants.groupBy(PROBE_ID, TIMESTAMP)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            (is_partly_null | ~F.min(TEMP).eqNullSafe(F.max(TEMP))).alias(
                "temp_conflict"
            ),
            F.min("first_id").alias("first_id"),
            F.max("last_id").alias("last_id"),
        )
        .filter(col("copies") > 1)
    )


def summarize_late_arrivals(readings: DataFrame) -> DataFrame:
    """Summarise lateness per probe, relative to the latest event time ingested before each reading."""
    series = Series.of(readings, order=[INGESTION_ID])
    lateness = greatest(micros_between(TIMESTAMP, "newest"), lit(0))
    return (
        series.accumulate(series.split(readings), newest=max_before(col(TIMESTAMP)))
        .groupBy(PROBE_ID)
        .agg(
            count("*").alias("total_rows"),
            count_if(lateness > 0).alias("late_rows"),
            count_if(lateness > to_micros(HOUR)).alias("over_hour_rows"),
            floor_div(F.max(lateness), to_micros(timedelta(seconds=1))).alias(
                "max_late_seconds"
            ),
        )
    )


def _build_slot_bitmaps(readings: DataFrame) -> DataFrame:
    """Build bitmaps of received and complete slots, with one row per probe and day."""
    slot = floor_div(micros_of_day(TIMESTAMP), to_micros(NOMINAL_CADENCE))
    conditions = {
        "received": lit(True),
        "complete": col(MOISTURE).isNotNull() & col(TEMP).isNotNull(),
    }
    bitmap_aggs = (
        bit_or(
            when(
                condition & slot.between(offset, offset + _SLOTS_PER_WORD - 1),
                bit_mask(slot - offset),
            )
        ).alias(f"{kind}_{offset}")
        for kind, condition in conditions.items()
        for offset in _WORD_OFFSETS
    )
    return readings.groupBy(PROBE_ID, utc_day(TIMESTAMP).alias("day")).agg(*bitmap_aggs)


def _count_filled_slots(kind: str) -> Column:
    """Count the set bits of the `kind` bitmap in the range [`first_slot`, `stop_slot`)."""

    def clamp_to_word(slot_col: str, offset: int) -> Column:
        return least(greatest(col(slot_col) - offset, lit(0)), lit(_SLOTS_PER_WORD))

    def count_set_bits(offset: int) -> Column:
        mask = bit_mask(clamp_to_word("stop_slot", offset)) - bit_mask(
            clamp_to_word("first_slot", offset)
        )
        return coalesce(bit_count(col(f"{kind}_{offset}").bitwiseAND(mask)), lit(0))

    return sum(map(count_set_bits, _WORD_OFFSETS)).cast("bigint")
