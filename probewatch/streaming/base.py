"""Base class for streaming jobs, with one commit per micro-batch and safe restarts.

Loggers upload their backlog whenever they reconnect, so any watermark would drop late readings
and produce incorrect results. State that grows with the history is therefore kept in stored
tables, which each batch reads selectively, rather than in Spark's state store.
"""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.storage.scratch import scratch_scope
from probewatch.storage.store import Commit, Store


class StreamingJob(ABC):
    """Processes a stream of readings into tables in the store at `path`."""

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.store = Store(spark, path)
        self.rules = rules

    def start(self, readings: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job. Without a `trigger`, process available data and stop."""
        return (
            self.prepare(readings)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.path}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._commit_once)
            .start()
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return readings

    @abstractmethod
    def absorb(self, batch: DataFrame, commit: Commit) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last committed micro-batch."""

    def _commit_once(self, batch: DataFrame, batch_id: int) -> None:
        """Commit idempotently by tracking the batch ID, since Spark replays interrupted batches."""
        last_batch_id = self.store.snapshot().state.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint in {self.store.path} is behind the tables"
            )
        if batch_id == last_batch_id:
            # Stateful operators save their state only when the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), self.store.commit() as commit:
            self.absorb(batch, commit)
            commit.state["batch_id"] = batch_id
