"""Streaming jobs that flag readings or deduplicate retransmissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from probewatch.functions.times import HOUR, period_index, utc_day
from probewatch.operators.cleaning import apply_row_rules
from probewatch.operators.context import (
    PROBE_TIME_ORDER,
    collect_distinct_days,
    build_probe_pushdown_filter,
)
from probewatch.operators.grouping import merge_duplicates
from probewatch.operators.joins import skew_safe_join
from probewatch.operators.sieve import may_match
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import (
    DROPOUT_FLAG,
    INGESTION_ID,
    INVALID_FLAG,
    PROBE_ID,
    READING_COLUMNS,
    TELEMETRY_COLUMNS,
    TIMESTAMP,
)
from probewatch.storage.compaction import append_to_history
from probewatch.storage.store import Commit
from probewatch.streaming.base import StreamingJob


class RowFlags(StreamingJob):
    """Stores each reading with its farm and row-level flags, and copies faulty ones to alerts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        probes: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, path, rules)
        self._farms = probes.select(PROBE_ID, "farm_id")

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        enriched = skew_safe_join(batch, self._farms, [PROBE_ID], "left")
        flagged = append_to_history(
            commit, "readings", apply_row_rules(enriched, self.rules)
        )
        append_to_history(
            commit, "alerts", flagged.filter(col(INVALID_FLAG) | col(DROPOUT_FLAG))
        )

    def read(self) -> DataFrame:
        return self.store.read("readings")

    def alerts(self) -> DataFrame:
        """Return the readings with invalid moisture or a battery dropout."""
        return self.store.read("alerts")


class Deduplicator(StreamingJob):
    """Deduplicates readings on probe, timestamp and all values, keeping the first."""

    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        """Deduplicate within the batch and against stored rows, clustering in the same shuffle."""
        incoming = batch.select(*READING_COLUMNS, utc_day(TIMESTAMP).alias("day"))
        key = ["day", *TELEMETRY_COLUMNS]
        aggregations = {INGESTION_ID: F.min, "stored": bool_or}
        df = incoming.withColumn("stored", lit(False))
        if commit.versions("readings"):
            predicate = col("day").isin(
                collect_distinct_days(incoming)
            ) & build_probe_pushdown_filter(batch)
            candidates = may_match(
                commit.read("readings", predicate), incoming, [PROBE_ID, "day"]
            )
            candidates = may_match(
                candidates, incoming, [PROBE_ID, period_index(TIMESTAMP, HOUR)]
            )
            stored_keys = candidates.select(*key, lit(True).alias("stored"))
            df = df.unionByName(stored_keys, allowMissingColumns=True)
        distinct = merge_duplicates(
            df, key, aggregations, batch.count(), in_ranges=True
        )
        new_rows = distinct.filter(~col("stored")).select(
            *TELEMETRY_COLUMNS, INGESTION_ID, "day"
        )
        append_to_history(
            commit, "readings", new_rows, ["day"], PROBE_TIME_ORDER, clustered=True
        )

    def read(self) -> DataFrame:
        return self.store.read("readings").select(*READING_COLUMNS)
