"""Merge-on-read upserts whose cost scales with the size of the change, not of the table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from probewatch.storage.store import DELETED, Commit, Snapshot


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Changes are appended, and reads return the latest version.

    Attributes:
        name: The table's name in its store.
        key: Primary key columns, compared with null-safe equality.
        partition_by: Partition columns, whose values must never change for a given key.
        sort_by: Sort order within files, which enables data skipping on filtered reads.
        compact_after: Number of versions allowed before automatic compaction, or None to
            compact only when `compact` is called.
    """

    name: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    compact_after: int | None = 24

    def read(self, snapshot: Snapshot, predicate: Column | bool = True) -> DataFrame:
        """Return the current rows matching `predicate`, which must be constant for each key."""
        return snapshot.read(self.name, predicate)

    def read_or_empty(
        self, snapshot: Snapshot, like: DataFrame, predicate: Column | bool = True
    ) -> DataFrame:
        """Read the table with the columns of `like`, returning no rows if it was never written."""
        if not snapshot.versions(self.name):
            return like.limit(0)
        return self.read(snapshot, predicate).select(like.columns)

    def insert(self, commit: Commit, df: DataFrame, clustered: bool = False) -> None:
        """Append rows whose keys are known to be new, adding no merge cost to later reads."""
        inserts = df.withColumn(DELETED, lit(False))
        self._append(commit, inserts, revises=False, clustered=clustered)

    def upsert(self, commit: Commit, df: DataFrame) -> None:
        """Insert or replace rows by key. `df` must have one row per key."""
        self._append(commit, df.withColumn(DELETED, lit(False)))

    def upsert_clustered(self, commit: Commit, df: DataFrame, is_new_col: str) -> None:
        """Upsert rows with mostly new keys, flagged by `is_new_col`, without a shuffle.

        `df` is evaluated once. Rows with existing keys are first written as soft-deleted rows,
        which readers never see, and are then read back and upserted.
        """
        flagged = df.withColumn(DELETED, ~col(is_new_col)).drop(is_new_col)
        written = commit.append(
            self.name, flagged, self.partition_by, self.sort_by, clustered=True
        )
        commit.set_key(self.name, self.key, last_write_revises=False)
        if not (updates := written.filter(DELETED)).isEmpty():
            self.upsert(commit, updates)

    def revise(self, commit: Commit, before: DataFrame, after: DataFrame) -> None:
        """Diff the stored rows `before` against `after`, and write only the changes."""
        value_cols = [column for column in after.columns if column not in self.key]
        row = struct(*value_cols)
        is_old = col(DELETED)
        pairs = (
            before.withColumn(DELETED, lit(True))
            .unionByName(after.withColumn(DELETED, lit(False)))
            .groupBy(*self.key)
            .agg(
                F.max(when(is_old, row)).alias("old"),
                F.max(when(~is_old, row)).alias("new"),
            )
        )
        changes = pairs.filter(~col("old").eqNullSafe(col("new"))).withColumns(
            {column: coalesce("new", "old")[column] for column in value_cols}
        )
        self._append(
            commit, changes.select(*after.columns, col("new").isNull().alias(DELETED))
        )

    def compact(self, commit: Commit) -> None:
        """Compact all versions into one, which can then be read without a join."""
        current = self.read(commit).withColumn(DELETED, lit(False))
        commit.replace(self.name, current, self.partition_by, self.sort_by)
        commit.set_key(self.name, self.key, last_write_revises=False)

    def _append(
        self,
        commit: Commit,
        changes: DataFrame,
        revises: bool = True,
        clustered: bool = False,
    ) -> None:
        commit.append(self.name, changes, self.partition_by, self.sort_by, clustered)
        commit.set_key(self.name, self.key, revises)
        if self.compact_after and len(commit.versions(self.name)) > self.compact_after:
            self.compact(commit)
