"""Streaming jobs that sessionize each probe's readings by inactivity gap.

Spark's session windows either drop late rows or re-emit every session in every batch. Sessions
are stored in a table instead, so a late reading can extend or merge adjacent sessions.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
)

from probewatch.functions.flags import lost_to_battery
from probewatch.functions.times import period_index, add_duration
from probewatch.operators.context import filter_by_probes
from probewatch.operators.fleet import SILENCE_LIMIT
from probewatch.operators.intervals import label_overlaps
from probewatch.operators.joins import union_all
from probewatch.operators.series import Series
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import BATTERY, PROBE_ID, TIMESTAMP
from probewatch.storage.keyed import KeyedTable
from probewatch.storage.store import Commit
from probewatch.streaming.base import StreamingJob

_START, _END = "session_start", "session_end"
_SESSIONS = KeyedTable("sessions", [PROBE_ID, _START], sort_by=[PROBE_ID])


class DropoutSessions(StreamingJob):
    """Tracks battery outages as sessions of dropout readings at most `max_gap` apart."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_gap: timedelta = timedelta(minutes=30),
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, path, rules)
        self._max_gap = max_gap

    def prepare(self, readings: DataFrame) -> DataFrame:
        return readings.filter(lost_to_battery(self.rules.low_battery_v)).select(
            PROBE_ID,
            TIMESTAMP,
            lit(1).alias("dropout_rows"),
            col(BATTERY).alias("min_battery_v"),
        )

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        _merge_sessions(
            commit, batch, self._max_gap, dropout_rows=F.sum, min_battery_v=F.min
        )

    def read(self) -> DataFrame:
        return _SESSIONS.read(self.store.snapshot())


class SilenceAlerts(StreamingJob):
    """Raises an alert when a probe is silent for over `timeout`, and closes it when data resumes.

    The clock is the fleet's latest event time, so other probes' readings trigger the alert for
    a probe that never resumes. A late reading can shorten or retract an alert.
    """

    _alerts = KeyedTable("alerts", [PROBE_ID, "last_seen"], sort_by=[PROBE_ID])

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = SILENCE_LIMIT
    ) -> None:
        super().__init__(spark, path)
        self._limit = timeout

    def prepare(self, readings: DataFrame) -> DataFrame:
        return readings.select(PROBE_ID, TIMESTAMP)

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        _merge_sessions(commit, batch, self._limit)
        previous_clock = commit.state.get("clock")
        clock = greatest(unix_micros(F.max(TIMESTAMP)), lit(previous_clock))
        commit.state["clock"] = batch.agg(clock).first()[0]

        def is_expired_at(clock_micros: int | None) -> Column:
            now = timestamp_micros(lit(clock_micros).cast("bigint"))
            return col(_END) < add_duration(now, -self._limit)

        sessions = _SESSIONS.read(commit)
        resumed_at = lead(_START).over(Window.partitionBy(PROBE_ID).orderBy(_START))
        is_expired = is_expired_at(commit.state["clock"])
        affected = filter_by_probes(sessions, batch).withColumn(
            "resumed_at", resumed_at
        )
        # For probes outside the batch, a session that had not yet expired must be the latest,
        # because any later reading would have extended it.
        newly_expired = sessions.filter(is_expired & ~is_expired_at(previous_clock))
        others = newly_expired.join(
            batch.select(PROBE_ID).distinct(), PROBE_ID, "left_anti"
        )
        alerting = union_all(
            [affected.filter(col("resumed_at").isNotNull() | is_expired), others]
        )
        alerts = alerting.select(
            PROBE_ID,
            col(_END).alias("last_seen"),
            add_duration(_END, self._limit).alias("alert_time"),
            "resumed_at",
        )
        stored = self._alerts.read_or_empty(commit, like=alerts)
        self._alerts.revise(commit, filter_by_probes(stored, batch), alerts)

    def read(self) -> DataFrame:
        return self._alerts.read(self.store.snapshot())


def _merge_sessions(
    commit: Commit,
    batch: DataFrame,
    max_gap: timedelta,
    **aggregations: Callable[[str], Column]
) -> None:
    """Merge a batch into the stored sessions of its probes, aggregating the named columns.

    Readings in the same time bucket of length `max_gap` always share a session. Pre-aggregating
    each bucket leaves at most two rows per probe and bucket to sort, regardless of sampling rate.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    partial_sessions = (
        batch.groupBy(PROBE_ID, period_index(TIMESTAMP, max_gap).alias("period"))
        .agg(F.min(TIMESTAMP).alias(_START), F.max(TIMESTAMP).alias(_END), *agg_exprs)
        .drop("period")
    )
    stored = filter_by_probes(
        _SESSIONS.read_or_empty(commit, like=partial_sessions), batch
    )
    by_start = Series(order=[_START, _END])
    labeled = label_overlaps(
        by_start,
        stored.unionByName(partial_sessions),
        _END,
        label=_START,
        out=_START,
        max_gap=max_gap,
    )
    merged = labeled.groupBy(PROBE_ID, _START).agg(F.max(_END).alias(_END), *agg_exprs)
    _SESSIONS.revise(commit, stored, merged)
