"""Streaming dashboard tables: status per probe and recent fault counts per farm."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, struct, window

from probewatch.functions.flags import FLAG_COUNTS, low_battery, qa_counts
from probewatch.functions.records import make_struct
from probewatch.functions.times import to_micros, period_start
from probewatch.operators.cleaning import apply_row_rules
from probewatch.operators.joins import skew_safe_join
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import (
    BATTERY,
    DROPOUT_FLAG,
    INVALID_FLAG,
    MOISTURE,
    PROBE_ID,
    SERIES_ORDER,
    TEMP,
    TIMESTAMP,
)
from probewatch.storage.keyed import KeyedTable
from probewatch.storage.store import Commit
from probewatch.streaming.base import StreamingJob

_ROW_FLAGS = (INVALID_FLAG, DROPOUT_FLAG)


class ProbeStatus(StreamingJob):
    """Maintains each probe's latest reading and running fault counts.

    State is bounded to one row per probe, so this uses a streaming aggregation, and each
    micro-batch upserts the probes that changed.
    """

    output_mode = "update"
    _table = KeyedTable("probe_status", [PROBE_ID])

    def prepare(self, readings: DataFrame) -> DataFrame:
        reading = make_struct(
            last_seen=col(TIMESTAMP),
            last_moisture_pct=col(MOISTURE),
            last_temp_c=col(TEMP),
            last_battery_v=col(BATTERY),
        )
        return (
            apply_row_rules(readings, self.rules)
            .groupBy(PROBE_ID)
            .agg(
                max_by(reading, struct(*SERIES_ORDER)).alias("latest"),
                struct(*qa_counts(_ROW_FLAGS)).alias("counts"),
            )
            .select(PROBE_ID, "latest.*", "counts.*")
        )

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        self._table.upsert(commit, batch)

    def read(self) -> DataFrame:
        return self._table.read(self.store.snapshot())


class FarmWindowCounts(StreamingJob):
    """Maintains fault counts per farm and sliding window. Unregistered probes get a null farm.

    Each batch is pre-aggregated by probe and slide interval before the join to the probe
    registry. Its counts are then added to the matching stored windows, regardless of their age.
    """

    _table = KeyedTable("farm_windows", ["farm_id", "window_start", "window_end"])
    _counts = (
        "total_rows",
        *(FLAG_COUNTS[flag] for flag in _ROW_FLAGS),
        "low_battery_rows",
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        probes: DataFrame,
        length: timedelta = timedelta(hours=2),
        slide: timedelta = timedelta(minutes=30),
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        if length % slide:
            raise ValueError("the window length must be a multiple of the slide")
        super().__init__(spark, path, rules)
        self._farms = probes.select(PROBE_ID, "farm_id")
        self._length, self._slide = length, slide

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        batch_counts = self._count_windows(batch)
        key = self._table.key
        stored_counts = (
            self._table.read_or_empty(commit, like=batch_counts)
            .filter(col("window_end") > batch.agg(F.min(TIMESTAMP)).scalar())
            .select(*key, struct(*self._counts).alias("stored"))
        )
        totals = {
            name: col(name) + coalesce(col("stored")[name], lit(0))
            for name in self._counts
        }
        updated = skew_safe_join(batch_counts, stored_counts, key, "left").withColumns(
            totals
        )
        self._table.upsert(commit, updated.drop("stored"))

    def read(self) -> DataFrame:
        return self._table.read(self.store.snapshot())

    def _count_windows(self, batch: DataFrame) -> DataFrame:
        length, slide = (
            f"{to_micros(span)} microseconds" for span in (self._length, self._slide)
        )
        low_battery_count = count_if(low_battery(self.rules)).alias("low_battery_rows")
        return (
            apply_row_rules(batch, self.rules)
            .groupBy(
                PROBE_ID, period_start(TIMESTAMP, self._slide).alias("slide_start")
            )
            .agg(*qa_counts(_ROW_FLAGS), low_battery_count)
            .join(self._farms, PROBE_ID, "left")
            .groupBy("farm_id", window("slide_start", length, slide))
            .agg(*(F.sum(name).alias(name) for name in self._counts))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .select(*self._table.key, *self._counts)
        )
