"""The staging table: raw readings retained for auditing, append-only except for a full reset."""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, replace
from datetime import datetime
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StructType

from probewatch.errors import ConstraintError, ReconciliationError
from probewatch.operators.cleaning import CLEAN_VIEW, apply_rules
from probewatch.operators.constraints import enforce_constraints
from probewatch.operators.context import filter_by_probes, filter_range_with_context
from probewatch.operators.grouping import choose_task_count
from probewatch.operators.ordering import assign_ingestion_ids, sort_readings
from probewatch.operators.series import Series, rows_per_task
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import (
    CLEAN_VIEW_COLUMNS,
    INGESTION_ID,
    PROBE_ID,
    READING_COLUMNS,
    READING_SCHEMA,
    REQUIRED_COLUMNS,
    TIMESTAMP,
)
from probewatch.sources import stored_cuts
from probewatch.storage.compaction import LARGE_WRITE_BYTES, compact_small_writes
from probewatch.storage.store import Commit, Store

_SORT_COLUMNS = (PROBE_ID, TIMESTAMP, INGESTION_ID)

_FILE_SCHEMA = "file_name string, file_id bigint"
_SCHEMAS = {
    # Readings loaded from a logger file keep their source file and row number for lineage.
    "readings": f"{READING_SCHEMA}, {_FILE_SCHEMA}, row_no bigint",
    "ledger": (
        f"{_FILE_SCHEMA}, status string, data_lines bigint, bad_lines bigint, first_id bigint, "
        "last_id bigint, first_bad_line bigint"
    ),
    "quarantine": f"{_FILE_SCHEMA}, line_no bigint, line_text string, reason string, bad_column string",
}


class _View(NamedTuple):
    table_path: str
    # None for a clean view, whose rules are persisted with the table.
    definition: Callable[[DataFrame], DataFrame] | None


# A Spark view's file list is fixed at creation, so views are recreated after each append.
_VIEWS: WeakKeyDictionary[SparkSession, dict[str, _View]] = WeakKeyDictionary()


class StagingTable:
    """Typed raw readings, a ledger of their source files, and the views defined over them.

    Parquet enforces no constraints, so `append` validates them before committing. Ingestion ids
    increase monotonically, so downstream jobs can read incrementally by id. Files are sorted by
    probe and timestamp to enable data skipping on those columns. Opening the table registers its
    persisted clean views.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.store = Store(spark, path)
        self._session_views = _VIEWS.setdefault(spark, {})
        self._register_stored_views()

    def exists(self) -> bool:
        """Return whether a reset or append has created the table. Until then it reads as empty."""
        return bool(self.store.snapshot().versions("readings"))

    def stored_columns(self) -> list[str]:
        """Return the column names in the merged schema of the table's data files."""
        folders = self.store.snapshot().folders("readings")
        return self.spark.read.parquet(*folders, mergeSchema=True).columns

    def scan(self, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
        """Return the staged readings. `file_name`, `file_id` and `row_no` can also be selected."""
        return self._read("readings").select(*columns)

    def row_count(self) -> int:
        """Return the number of staged readings from metadata, without scanning the table."""
        return self.store.snapshot().state.get("rows", 0)

    def sized_series(self, reach: int) -> Series:
        """Return a sized `Series`, sampling only if the stored split points are insufficient."""
        snapshot = self.store.snapshot()
        row_count = self.row_count()
        num_tasks = choose_task_count(self.spark, row_count)
        task_rows = rows_per_task(self.spark, row_count, num_tasks)
        if (
            reach <= stored_cuts.MAX_CONTEXT_ROWS
            and stored_cuts.has_sufficient_split_points(snapshot, task_rows)
        ):
            return replace(stored_cuts.load_stored_series(snapshot), tasks=num_tasks)
        return Series.of(self.scan(), reach=reach, sized=True, count=row_count)

    def flagged(
        self, rules: Rules = DEFAULT_RULES, probes: DataFrame | None = None
    ) -> DataFrame:
        """Return readings with quality flags, for all probes (lazily) or only for `probes`."""
        readings = (
            self.scan() if probes is None else filter_by_probes(self.scan(), probes)
        )
        if rules.frozen_run_rows - 1 > stored_cuts.MAX_CONTEXT_ROWS:
            return apply_rules(readings, rules)
        return apply_rules(
            readings, rules, stored_cuts.load_stored_series(self.store.snapshot())
        )

    def time_slice(
        self,
        probe_id: int,
        start: datetime,
        end: datetime,
        rules: Rules = DEFAULT_RULES,
    ) -> DataFrame:
        """Return one probe's clean view rows from `start` to `end` inclusive, in time order."""
        history = self.scan().filter(col(PROBE_ID) == probe_id)
        context_df = filter_range_with_context(
            history, start, end, rules.frozen_run_rows - 1
        )
        in_range_df = apply_rules(context_df, rules).filter(
            col(TIMESTAMP).between(start, end)
        )
        return sort_readings(in_range_df).select(*CLEAN_VIEW_COLUMNS)

    def data_files(self) -> list[str]:
        """Return the paths of the data files for the staged readings."""
        return self.scan().inputFiles()

    def ledger(self) -> DataFrame:
        """Return one row per logger file that was 'loaded' or 'refused' since the last reset."""
        return self._read("ledger")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return self._read("quarantine")

    def reset(self) -> None:
        """Drop the views, truncate the tables keeping their schemas, and restart ids at 1."""
        for name in self._own_views():
            self.drop_view(name)
        with self.store.commit() as commit:
            commit.clear()
            commit.append("readings", self.scan().limit(0))

    def append(
        self,
        readings: DataFrame,
        ledger: DataFrame | None = None,
        quarantine: DataFrame | None = None,
        gather_probes: bool = True,
    ) -> None:
        """Atomically append readings and, for a file load, its ledger and quarantine rows.

        If `gather_probes` is False, each task sorts and writes its own partition without a shuffle.

        Raises:
            ConstraintError: A required value is null, or an id is duplicated or not greater than
                all staged ids.
            ReconciliationError: Staged plus quarantined rows differ from the loaded files' data
                line count.
        """
        with self.store.commit() as commit:
            actual_count = _append_checked(commit, readings, gather_probes)
            if quarantine is not None:
                actual_count += _append(commit, "quarantine", quarantine).count()
            if ledger is not None:
                loaded_files = _append(commit, "ledger", ledger).filter(
                    col("status") == "loaded"
                )
                expected_count = loaded_files.agg(F.sum("data_lines")).first()[0] or 0
                if actual_count != expected_count:
                    raise ReconciliationError(
                        f"{expected_count} data lines gave {actual_count} rows"
                    )
        self.refresh_views()

    def append_new(self, df: DataFrame, order: Sequence[str]) -> None:
        """Append telemetry with new consecutive ingestion ids, ordered by the `order` columns.

        Assigning ids already balances the partitions, so the write needs no further shuffle.
        """
        self.append(
            assign_ingestion_ids(df, order, self.next_id()), gather_probes=False
        )

    def next_id(self) -> int:
        """Return the next ingestion id to assign."""
        return self.store.snapshot().state.get("last_id", 0) + 1

    def compact(self, large_bytes: int = LARGE_WRITE_BYTES) -> list[str]:
        """Compact writes smaller than `large_bytes`, and return the superseded file paths.

        The new files replace the old ones only after they are verified to contain the same rows.
        """
        with self.store.commit() as commit:

            def rewrite(df: DataFrame, size_bytes: int) -> DataFrame:
                partitioned_df = df.repartitionByRange(
                    math.ceil(size_bytes / large_bytes / 2), *_SORT_COLUMNS
                )
                return commit.append("readings", partitioned_df, sort_by=_SORT_COLUMNS)

            superseded_files = compact_small_writes(
                commit, "readings", rewrite, large_bytes=large_bytes
            )
        self.refresh_views()
        return superseded_files

    def define_clean_view(
        self, name: str = CLEAN_VIEW, rules: Rules = DEFAULT_RULES
    ) -> None:
        """Persist a clean view's name and rules for this session and any that opens the table."""
        with self.store.commit() as commit:
            thresholds = {key: str(value) for key, value in asdict(rules).items()}
            commit.state.setdefault("views", {})[name] = thresholds
        self._register_stored_views()

    def create_view(
        self, name: str, definition: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Register `definition(readings)` as temp view `name`, replacing any view of that name."""
        self._forget_stored_view(name)
        definition(self.scan()).createOrReplaceTempView(name)
        self._session_views[name] = _View(self.store.path, definition)

    def drop_view(self, name: str) -> None:
        """Drop a view and its persisted definition, if they exist. The data is not affected."""
        self._forget_stored_view(name)
        self._session_views.pop(name, None)
        self.spark.catalog.dropTempView(name)

    def refresh_views(self) -> None:
        """Recreate the views on the current files. Needed only after another process writes."""
        self._register_stored_views()
        for name in self._own_views():
            if definition := self._session_views[name].definition:
                self.create_view(name, definition)

    def _register_stored_views(self) -> None:
        stored_views = self.store.snapshot().state.get("views", {})
        for name in self._own_views():
            if name not in stored_views and not self._session_views[name].definition:
                self.drop_view(name)
        for name, thresholds in stored_views.items():
            rules = Rules(
                **{
                    field.name: field.type(thresholds[field.name])
                    for field in fields(Rules)
                }
            )
            self.flagged(rules).select(*CLEAN_VIEW_COLUMNS).createOrReplaceTempView(
                name
            )
            self._session_views[name] = _View(self.store.path, None)

    def _forget_stored_view(self, name: str) -> None:
        if name in self.store.snapshot().state.get("views", {}):
            with self.store.commit() as commit:
                del commit.state["views"][name]

    def _own_views(self) -> list[str]:
        views = self._session_views.items()
        return [name for name, view in views if view.table_path == self.store.path]

    def _read(self, table: str) -> DataFrame:
        """Read a table with all declared columns, filling any that were never written with nulls."""
        snapshot = self.store.snapshot()
        df = (
            snapshot.read(table)
            if snapshot.versions(table)
            else self.spark.range(1).limit(0)
        )
        types = _column_types(table)
        missing_columns = {
            name: lit(None).cast(types[name]) for name in types.keys() - df.columns
        }
        return df.withColumns(missing_columns).select(*types)


def _append_checked(commit: Commit, readings: DataFrame, gather_probes: bool) -> int:
    """Write readings, validate constraints on the written rows, and return the row count."""
    df = _conform_to_schema("readings", readings)
    if gather_probes:
        df = df.hint("rebalance", PROBE_ID)
    written_df = commit.append("readings", df, sort_by=_SORT_COLUMNS)
    row_count, min_id, max_id = enforce_constraints(
        written_df, INGESTION_ID, REQUIRED_COLUMNS
    )
    if row_count:
        last_id = commit.state.get("last_id")
        if last_id is not None and min_id <= last_id:
            raise ConstraintError(
                f"ingestion id {min_id} is not above the staged id {last_id}"
            )
        commit.state.update(
            last_id=max_id, rows=commit.state.get("rows", 0) + row_count
        )
        stored_cuts.extend_split_points(commit, "readings")
    return row_count


def _append(commit: Commit, table: str, df: DataFrame) -> DataFrame:
    return commit.append(table, _conform_to_schema(table, df))


def _conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select the columns of `df` that are in the table's schema, cast to their declared types."""
    declared_types = _column_types(table).items()
    return df.select(
        *(
            col(name).cast(data_type)
            for name, data_type in declared_types
            if name in df.columns
        )
    )


def _column_types(table: str) -> dict[str, DataType]:
    return {field.name: field.dataType for field in StructType.fromDDL(_SCHEMAS[table])}
