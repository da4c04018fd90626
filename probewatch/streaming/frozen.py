"""Streaming alerts for frozen (stuck-value) temperature sensors."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import bool_or, col, lag

from probewatch.functions.times import utc_day
from probewatch.operators.context import PROBE_TIME_ORDER, build_context_series
from probewatch.operators.runs import position_in_run
from probewatch.plans.incremental import IS_NEW, build_batch_context
from probewatch.schema import INGESTION_ID, PROBE_ID, TEMP, TIMESTAMP
from probewatch.storage.compaction import append_to_history
from probewatch.storage.keyed import KeyedTable
from probewatch.storage.scratch import materialize
from probewatch.storage.store import Commit
from probewatch.streaming.base import StreamingJob


class FrozenAlerts(StreamingJob):
    """Raises one alert per run of equal temperatures, on the reading that reaches the threshold.

    A late reading can fall inside any earlier run, so temperature history is partitioned by day
    and each batch re-evaluates the rows just after its own. Alerts that it invalidates or moves
    are retracted.
    """

    _alerts = KeyedTable("alerts", [INGESTION_ID], sort_by=[PROBE_ID])

    def prepare(self, readings: DataFrame) -> DataFrame:
        return readings.select(
            INGESTION_ID, PROBE_ID, TIMESTAMP, TEMP, utc_day(TIMESTAMP).alias("day")
        )

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        run_length = self.rules.frozen_run_rows
        history = (
            commit.read("temperatures")
            if commit.versions("temperatures")
            else batch.limit(0)
        )
        appended = append_to_history(
            commit, "temperatures", batch, ["day"], PROBE_TIME_ORDER
        )
        context = build_batch_context(commit, appended, history, reach=run_length)

        reevaluated = materialize(
            build_context_series(
                history.unionByName(appended), context.days, reach=run_length
            )
            .look_around(context.rows, self._judge)
            .filter(col("follows_new") & (col("alerts") | ~col(IS_NEW)))
        )
        alerts = reevaluated.filter("alerts").select(
            INGESTION_ID,
            PROBE_ID,
            TEMP,
            "run_start",
            col(TIMESTAMP).alias("alert_time"),
        )
        stored = self._alerts.read_or_empty(commit, alerts, context.touched)
        self._alerts.revise(
            commit, stored.join(reevaluated, INGESTION_ID, "left_semi"), alerts
        )

    def read(self) -> DataFrame:
        return self._alerts.read(self.store.snapshot())

    def _judge(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        run_length = self.rules.frozen_run_rows
        reaches_threshold = position_in_run(col(TEMP), window) == run_length
        return df.withColumns(
            {
                "alerts": reaches_threshold & col(TEMP).isNotNull(),
                "run_start": lag(TIMESTAMP, run_length - 1).over(window),
                "follows_new": bool_or(IS_NEW).over(window.rowsBetween(-run_length, 0)),
            }
        )
