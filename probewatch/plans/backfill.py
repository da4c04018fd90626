"""Daily data quality report for scheduled runs, backfills and reruns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from probewatch.functions.times import utc_day
from probewatch.operators.cleaning import apply_rules
from probewatch.operators.context import (
    get_day_bounds,
    collect_distinct_days,
    filter_range_with_context,
)
from probewatch.operators.reports import aggregate_qa_counts
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import PROBE_ID, TIMESTAMP
from probewatch.storage.scratch import scratch_scope
from probewatch.storage.store import Store

_TABLE = "daily_qa"


class DailyReport:
    """Data quality counts per UTC day and probe, partitioned by day.

    Frozen runs are detected over a probe's full history, so a day's counts do not depend on which
    other days were processed, or when.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.store = Store(spark, path)
        self.rules = rules

    @scratch_scope()
    def run(
        self,
        readings: DataFrame,
        first_day: date,
        last_day: date,
        only_missing: bool = False,
        days_per_commit: int = 31,
    ) -> list[date]:
        """Overwrite the partitions in an inclusive date range and return the days processed.

        Set `only_missing` to skip completed days and resume an interrupted backfill.
        """
        in_range_df = readings.filter(
            col(TIMESTAMP).between(*get_day_bounds(first_day, last_day))
        )
        source_days = set(collect_distinct_days(in_range_df, utc_day(TIMESTAMP)))
        finished_days = self.finished_days()
        candidate_days = (
            source_days - finished_days if only_missing else source_days | finished_days
        )
        days = sorted(day for day in candidate_days if first_day <= day <= last_day)
        for start in range(0, len(days), days_per_commit):
            self._fill(readings, days[start : start + days_per_commit])
        if not self.store.snapshot().versions(_TABLE):
            self._fill(readings, days=[])
        return days

    def finished_days(self) -> set[date]:
        """Return the days that have already been processed."""
        return set(map(date.fromisoformat, self.store.snapshot().state.get("days", {})))

    def read(self) -> DataFrame:
        """Read the latest report rows for each day."""
        return self.store.read(_TABLE)

    @scratch_scope()
    def _fill(self, readings: DataFrame, days: Sequence[date]) -> None:
        context_df = readings.limit(0)
        reach = self.rules.frozen_run_rows - 1
        if days:
            context_df = filter_range_with_context(
                readings, *get_day_bounds(days[0], days[-1]), reach
            )
        flagged_df = apply_rules(context_df, self.rules).withColumn(
            "day", utc_day(TIMESTAMP)
        )
        report_df = aggregate_qa_counts(
            flagged_df.filter(col("day").isin(days)), ["day", PROBE_ID]
        )
        with self.store.commit() as commit:
            commit.replace_days(_TABLE, report_df, days)
            finished_days = {*commit.state.get("days", ()), *map(date.isoformat, days)}
            commit.state["days"] = sorted(finished_days)
