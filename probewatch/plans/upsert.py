"""Upserts into the current readings table, which keeps the latest row per probe and timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, nvl2, struct, when

from probewatch.functions.times import HOUR, period_index, utc_day
from probewatch.operators.context import (
    PROBE_TIME_ORDER,
    collect_distinct_days,
    build_probe_pushdown_filter,
)
from probewatch.operators.grouping import merge_duplicates
from probewatch.operators.sieve import may_match
from probewatch.schema import (
    INGESTION_ID,
    METRICS,
    PROBE_ID,
    TELEMETRY_COLUMNS,
    TIMESTAMP,
)
from probewatch.storage.keyed import KeyedTable
from probewatch.storage.scratch import materialize, scratch_scope
from probewatch.storage.store import Store

_UPSERT_KEY = [PROBE_ID, TIMESTAMP]
_CURRENT_TABLE = KeyedTable(
    "current_readings", _UPSERT_KEY, ["day"], PROBE_TIME_ORDER, compact_after=None
)


class CurrentReadings:
    """Deduplicated readings, updated by upserting later deliveries.

    `outcome` compares a row with the initial load: 'inserted', 'updated' or 'unchanged'. To track
    this, a merged row stores its `starting_values` and the sort key of its latest `delivery`.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path)

    def rebuild(self, readings: DataFrame) -> None:
        """Rebuild the table from staged readings, keeping the last ingested row per key."""
        initial_metadata = {
            "outcome": lit("unchanged"),
            "delivery": lit(None).cast("array<bigint>"),
            "starting_values": when(lit(False), struct(*METRICS)),
        }
        rows = _get_latest_records(
            readings, col(INGESTION_ID), in_ranges=True
        ).withColumns(initial_metadata)
        with self.store.commit() as commit:
            commit.clear()
            _CURRENT_TABLE.insert(commit, rows, clustered=True)

    @scratch_scope()
    def merge(
        self, updates: DataFrame, order: Sequence[str] = ("file_id", "line_no")
    ) -> None:
        """Upsert the latest row per key by `order`, overwriting all three metrics, even with nulls.

        `order` names integer columns and applies across merges, so an older row never overwrites a
        newer one. Only the probes and days in `updates` are read, and only its hours are joined.
        """
        days = collect_distinct_days(updates, utc_day(TIMESTAMP))
        pushdown_filter = col("day").isin(days) & build_probe_pushdown_filter(updates)
        values = struct(*METRICS)
        baseline = col("starting_values")
        outcome = when(baseline.isNull(), "inserted").when(
            baseline == values, "unchanged"
        )
        with self.store.commit() as commit:
            probe_hour = [PROBE_ID, period_index(TIMESTAMP, HOUR)]
            existing = may_match(
                _CURRENT_TABLE.read(commit, pushdown_filter), updates, probe_hour
            ).select(
                *_UPSERT_KEY,
                lit(True).alias("known"),
                col("delivery").alias("held"),
                nvl2("delivery", baseline, values).alias("starting_values"),
            )
            changes = materialize(
                _get_latest_records(updates, array(*order).cast("array<bigint>"))
                .join(existing, _UPSERT_KEY, "left")
                .filter(col("held").isNull() | (col("delivery") > col("held")))
                .withColumn("outcome", outcome.otherwise("updated"))
                .drop("held")
            )
            _CURRENT_TABLE.insert(
                commit, changes.filter(col("known").isNull()).drop("known")
            )
            if not (matched := changes.filter("known").drop("known")).isEmpty():
                _CURRENT_TABLE.upsert(commit, matched)

    def read(self) -> DataFrame:
        """Return the current readings."""
        return _CURRENT_TABLE.read(self.store.snapshot()).select(
            *TELEMETRY_COLUMNS, "outcome"
        )

    def compact(self) -> None:
        """Rewrite the table with all upserts applied to make reads cheaper."""
        with self.store.commit() as commit:
            _CURRENT_TABLE.compact(commit)


def _get_latest_records(
    df: DataFrame, sort_key: Column, in_ranges: bool = False
) -> DataFrame:
    record = when(sort_key.isNotNull(), struct(sort_key.alias("delivery"), *METRICS))
    with_day = df.select(
        utc_day(TIMESTAMP).alias("day"), *_UPSERT_KEY, record.alias("winner")
    )
    latest = merge_duplicates(
        with_day, ["day", *_UPSERT_KEY], {"winner": F.max}, df.count(), in_ranges
    )
    return latest.select(
        *_UPSERT_KEY, *(f"winner.{name}" for name in (*METRICS, "delivery")), "day"
    )
