"""Incremental flag updates. A new or late-arriving reading can complete or split a frozen run."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, lit, size

from probewatch.functions.times import utc_day
from probewatch.operators.cleaning import apply_row_rules, mark_frozen
from probewatch.operators.context import (
    PROBE_TIME_ORDER,
    select_context_days,
    count_by_day,
    build_probe_pushdown_filter,
    get_context_readings,
)
from probewatch.operators.grouping import choose_task_count
from probewatch.operators.runs import add_frozen_flag
from probewatch.operators.series import Series
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import (
    CLEAN_VIEW_COLUMNS,
    FROZEN_FLAG,
    INGESTION_ID,
    PROBE_ID,
    READING_COLUMNS,
    TEMP,
    TIMESTAMP,
)
from probewatch.storage.keyed import KeyedTable
from probewatch.storage.scratch import materialize, scratch_scope
from probewatch.storage.store import Commit, Store

IS_NEW = "is_new"

_CLEAN_COLUMNS = (INGESTION_ID, *CLEAN_VIEW_COLUMNS)
_CLEAN_TABLE = KeyedTable(
    "clean", [INGESTION_ID], ["day"], PROBE_TIME_ORDER, compact_after=None
)
_DAY_COUNTS_TABLE = KeyedTable("day_counts", [PROBE_ID, "day"], sort_by=[PROBE_ID])

# Large batches of up to this many days are written by the flagging tasks, one file per task per day.
_FEW_DAYS_THRESHOLD = 32


class BatchContext(NamedTuple):
    """A batch combined with its surrounding historical readings.

    Attributes:
        rows: The batch and its context readings. Not materialized, so each use rereads them.
        days: The probe-days covered, as returned by `select_context_days`.
        touched: A pushdown filter that matches at least the probes in the batch.
    """

    rows: DataFrame
    days: DataFrame
    touched: Column


def build_batch_context(
    commit: Commit, batch: DataFrame, history: DataFrame, reach: int
) -> BatchContext:
    """Flag a batch as `is_new` and add at least `reach` rows of `history` on each side of its rows.

    Both inputs need a `day` column. The lookup relies on counts per probe and day, which are also
    updated in `commit`, so this must be called exactly once for every batch in the history.
    """
    batch_counts = materialize(count_by_day(batch))
    probe_filter = build_probe_pushdown_filter(batch_counts)
    day_counts = _merge_day_counts(
        _DAY_COUNTS_TABLE.read_or_empty(commit, batch_counts, probe_filter),
        batch_counts,
    )
    context_days = select_context_days(day_counts, reach)
    context_df = get_context_readings(
        history.filter(probe_filter), day_counts, reach, context_days
    )
    _DAY_COUNTS_TABLE.upsert(commit, context_days.filter("wanted").drop("wanted"))
    rows = batch.withColumn(IS_NEW, lit(True)).unionByName(
        context_df.withColumn(IS_NEW, lit(False)), allowMissingColumns=True
    )
    return BatchContext(rows, context_days, probe_filter)


class IncrementalCleanTable:
    """The clean view, materialized as a table and updated incrementally.

    An update reads only the probes and days around the new readings, and writes only those
    readings and the existing rows whose frozen flag changes. Create a new table after changing
    the rules or resetting staging.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.store = Store(spark, path)
        self.rules = rules

    @scratch_scope()
    def update(self, readings: DataFrame) -> None:
        """Idempotently load readings with new ids, including ids below the high-water mark."""
        last_id = self.store.snapshot().state.get("last_id")
        agg_exprs = (
            F.min(INGESTION_ID),
            F.max(INGESTION_ID),
            size(collect_set(utc_day(TIMESTAMP))),
        )
        row_count, min_id, max_id, num_days = readings.agg(
            count("*"), *agg_exprs
        ).first()
        if last_id is not None:
            if min_id is None:
                return
            if min_id <= last_id:
                existing_df = self.store.snapshot().read(
                    _CLEAN_TABLE.name, col(INGESTION_ID) >= min_id
                )
                readings = materialize(
                    readings.join(existing_df, INGESTION_ID, "left_anti")
                )
                if readings.isEmpty():
                    return
            max_id = max(max_id, last_id)
        with self.store.commit() as commit:
            changes_df = self._changed_rows(commit, readings)
            if (
                choose_task_count(commit.spark, row_count)
                and num_days <= _FEW_DAYS_THRESHOLD
            ):
                _CLEAN_TABLE.upsert_clustered(commit, changes_df, IS_NEW)
            else:
                changes_df = materialize(changes_df)
                _CLEAN_TABLE.insert(commit, changes_df.filter(IS_NEW).drop(IS_NEW))
                if not (
                    updates_df := changes_df.filter(~col(IS_NEW)).drop(IS_NEW)
                ).isEmpty():
                    _CLEAN_TABLE.upsert(commit, updates_df)
            commit.state["last_id"] = max_id

    def catch_up(self, staged_df: DataFrame) -> None:
        """Load only staged rows above the high-water mark, as staging ids always increase."""
        last_id = self.store.snapshot().state.get("last_id")
        self.update(
            staged_df
            if last_id is None
            else staged_df.filter(col(INGESTION_ID) > last_id)
        )

    def read(self) -> DataFrame:
        """Return one row per reading, equivalent to applying the rules in a full refresh."""
        return _CLEAN_TABLE.read(self.store.snapshot()).select(*_CLEAN_COLUMNS)

    def compact(self) -> None:
        """Rewrite the table with its updates merged in to make reads cheaper."""
        with self.store.commit() as commit:
            _CLEAN_TABLE.compact(commit)

    def _changed_rows(self, commit: Commit, new_readings: DataFrame) -> DataFrame:
        reach = self.rules.frozen_run_rows - 1
        batch = (
            apply_row_rules(new_readings, self.rules)
            .withColumn(FROZEN_FLAG, lit(False))
            .select(*_CLEAN_COLUMNS, utc_day(TIMESTAMP).alias("day"))
        )
        # Flags can change within `reach` rows of a new row, and depend on another `reach` rows.
        context = build_batch_context(
            commit, batch, _CLEAN_TABLE.read_or_empty(commit, batch), 2 * reach
        )
        rows = materialize(context.rows)

        def recompute_frozen_flag(rows: DataFrame, window: WindowSpec) -> DataFrame:
            is_near_new = bool_or(IS_NEW).over(window.rowsBetween(-reach, reach))
            annotated_df = rows.withColumn("near_new", is_near_new).withColumnRenamed(
                FROZEN_FLAG, "was_frozen"
            )
            return mark_frozen(annotated_df, window, self.rules)

        flag_changed = col("near_new") & (col(FROZEN_FLAG) != col("was_frozen"))
        # Row-level derived columns are cheaper to recompute than to shuffle.
        raw_df = rows.select(*READING_COLUMNS, FROZEN_FLAG, IS_NEW)
        flagged_df = Series.of(raw_df, reach=reach, sized=True).look_around(
            raw_df, recompute_frozen_flag
        )
        changes_df = apply_row_rules(
            flagged_df.filter(col(IS_NEW) | flag_changed), self.rules
        )
        return changes_df.withColumn("day", utc_day(TIMESTAMP)).select(
            *batch.columns, IS_NEW
        )


def frozen_flag_revisions(
    readings: DataFrame, pending_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the staged readings whose frozen flag would change if `pending_df` were appended.

    `pending_df` must have `file_id`, `line_no` and the telemetry columns. This is a dry run.
    """
    staged_df = readings.select(
        INGESTION_ID, PROBE_ID, TIMESTAMP, TEMP, utc_day(TIMESTAMP).alias("day")
    )
    batch = pending_df.select(
        "file_id", "line_no", PROBE_ID, TIMESTAMP, TEMP, utc_day(TIMESTAMP).alias("day")
    )
    day_counts = _merge_day_counts(count_by_day(staged_df), count_by_day(batch))
    # Flags at the context boundary may be wrong, but are the same before and after the append.
    before_df = materialize(
        get_context_readings(staged_df, day_counts, 2 * (rules.frozen_run_rows - 1))
    )
    after_df = before_df.unionByName(batch, allowMissingColumns=True)

    def get_frozen_rows(rows: DataFrame, order: list[str], sign: int) -> DataFrame:
        flagged_df = add_frozen_flag(rows, order=order, min_run=rules.frozen_run_rows)
        return flagged_df.filter(
            col(FROZEN_FLAG) & col(INGESTION_ID).isNotNull()
        ).select(INGESTION_ID, PROBE_ID, TIMESTAMP, TEMP, lit(sign).alias("vote"))

    # Staged rows have a null `file_id`, so they sort before pending rows with the same timestamp.
    return (
        get_frozen_rows(before_df, [TIMESTAMP, INGESTION_ID], -1)
        .unionByName(
            get_frozen_rows(
                after_df, [TIMESTAMP, "file_id", "line_no", INGESTION_ID], 1
            )
        )
        .groupBy(INGESTION_ID, PROBE_ID, TIMESTAMP, TEMP)
        .agg(F.sum("vote").alias("change"))
        .filter(col("change") != 0)
        .select(
            INGESTION_ID,
            PROBE_ID,
            TIMESTAMP,
            TEMP,
            (col("change") > 0).alias("frozen_after"),
        )
    )


def _merge_day_counts(existing_counts: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Sum both inputs' counts per probe and day, setting `wanted` where the batch has rows."""
    return (
        existing_counts.withColumn("wanted", lit(False))
        .unionByName(batch_counts.withColumn("wanted", lit(True)))
        .groupBy(PROBE_ID, "day")
        .agg(F.sum("day_rows").alias("day_rows"), bool_or("wanted").alias("wanted"))
    )
