"""A versioned table store with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing its replacement, and two writes cannot be
committed atomically. Here every write goes to a new partition, and a small manifest, written
last, records which partitions are current:

    <path>/<table>/table_version=<n>/part-*.parquet
    <path>/_manifests/<m>.json

An interrupted job therefore leaves the previous state readable and is safe to rerun.
Nothing is ever deleted; `Store.expired_folders` lists what a retention policy may remove. The
store assumes a single writer, and a concurrent writer fails on commit.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from probewatch.operators.sieve import cannot_match, may_match
from probewatch.storage.filesystem import (
    create_text,
    exists,
    get_folder_size,
    list_names,
    read_text,
)
from probewatch.storage.formats import CSV_OPTIONS, write_csv, write_parquet

VERSION = "table_version"
DELETED = "is_deleted"

# At or above this size, scanning a keyed table twice is cheaper than shuffling it.
SIFT_FROM_BYTES = 16 * 2**20


class Snapshot:
    """A point-in-time view of a store's tables.

    Attributes:
        state: Small JSON values that were committed with the tables, such as high-water marks.
    """

    def __init__(
        self, spark: SparkSession, path: str, manifest: dict[str, Any]
    ) -> None:
        self.spark = spark
        self._path = path
        self._tables: dict[str, dict[str, Any]] = manifest["tables"]
        self.state: dict[str, Any] = manifest["state"]

    def versions(self, name: str) -> list[int]:
        """Return a table's active versions, oldest first, or an empty list if never written."""
        return list(self._tables[name]["versions"]) if name in self._tables else []

    def folders(self, name: str) -> list[str]:
        """Return the folders that contain a table's data files."""
        table = self._tables.get(name, {})
        if "parts" not in table:
            return [self.folder(name, version) for version in self.versions(name)]
        return [
            f"{self.folder(name, version)}/{part}"
            for part, version in table["parts"].items()
        ]

    def folder(self, name: str, version: int) -> str:
        """Return the path of one table version."""
        return f"{self._base(name)}/{VERSION}={version}"

    def read(self, name: str, predicate: Column | bool = True) -> DataFrame:
        """Return the current rows matching `predicate`, which must be constant for each key.

        In a keyed table, later revisions of a key supersede earlier rows. Only the revision keys
        are aggregated, and large tables are prefiltered so only potential matches are shuffled.
        """
        if name not in self._tables:
            raise LookupError(f"{self._path} holds no table {name!r}")
        table = self._tables[name]
        df = self._load(name, self.folders(name)).filter(lit(predicate))
        if "key" not in table:
            return df.drop(VERSION)
        if table["revisions"]:
            key = table["key"]
            folders = [self.folder(name, v) for v in table["revisions"]]
            revisions = self._load(name, folders).filter(lit(predicate))
            by_key = revisions.groupBy(struct(*key).alias("_key"))
            latest = by_key.agg(F.max(VERSION).alias("_latest"))
            is_stale = (struct(*key) == col("_key")) & (col(VERSION) < col("_latest"))
            if (
                sum(get_folder_size(self.spark, path) for path in self.folders(name))
                < SIFT_FROM_BYTES
            ):
                df = df.join(latest, is_stale, "left_anti")
            else:
                deduplicated = may_match(df, revisions, key).join(
                    latest, is_stale, "left_anti"
                )
                df = cannot_match(df, revisions, key).unionByName(deduplicated)
        return df.filter(~col(DELETED)).drop(VERSION, DELETED)

    def read_versions(self, name: str, versions: Iterable[int]) -> DataFrame:
        """Read the rows written in the given versions of a table."""
        return self._load(name, [self.folder(name, v) for v in versions]).drop(VERSION)

    def _load(self, name: str, folders: list[str]) -> DataFrame:
        table = self._tables[name]
        columns = {**table["columns"], VERSION: "bigint"}
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in columns.items())
        if not folders:
            return self.spark.createDataFrame([], schema)
        options = CSV_OPTIONS if table["format"] == "csv" else {}
        return self.spark.read.load(
            folders, table["format"], schema, basePath=self._base(name), **options
        ).select(*columns)

    def _base(self, name: str) -> str:
        return f"{self._path}/{self._tables.get(name, {}).get('stored_as', name)}"


class Commit(Snapshot):
    """An open transaction. It reads its own writes; others see them only after it commits."""

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        clustered: bool = False,
    ) -> DataFrame:
        """Append `df` to a Parquet table, creating it if needed, and read back the new rows.

        A column present in only some versions reads as null in the others.
        """
        version = self._unused_version(name)
        write_parquet(df, self.folder(name, version), partition_by, sort_by, clustered)
        table = self._tables.setdefault(name, _build_table_metadata("parquet", df, []))
        table["columns"].update(df.dtypes)
        table["versions"].append(version)
        return self.read_versions(name, [version]).select(df.columns)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a Parquet table with `df` and read it back."""
        version = self._unused_version(name)
        write_parquet(df, self.folder(name, version), partition_by, sort_by)
        self._tables[name] = _build_table_metadata("parquet", df, [version])
        return self.read(name)

    def replace_days(
        self, name: str, df: DataFrame, days: Iterable[date] = ()
    ) -> DataFrame:
        """Overwrite the `day` partitions in `df`, drop the rest of `days`, and return the table."""
        self.append(name, df, partition_by=["day"])
        table = self._tables[name]
        version = table["versions"][-1]
        dropped = set(map(_day_partition_dir, days))
        written = list_names(self.spark, self.folder(name, version))
        retained = {
            part: v for part, v in table.get("parts", {}).items() if part not in dropped
        }
        table["parts"] = retained | {
            part: version for part in written if part.startswith("day=")
        }
        self.keep_versions(name, {version, *table["parts"].values()})
        return self.read(name)

    def select_days(
        self, name: str, source: str, days: Iterable[date], columns: Sequence[str]
    ) -> DataFrame:
        """Define `name` as a zero-copy view of some days and columns of a `replace_days` table."""
        table = self._tables[source]
        self._tables[name] = {
            **table,
            "stored_as": source,
            "columns": {column: table["columns"][column] for column in columns},
            "parts": {
                part: table["parts"][part] for part in map(_day_partition_dir, days)
            },
        }
        return self.read(name)

    def set_key(self, name: str, key: Sequence[str], last_write_revises: bool) -> None:
        """Record a table's primary key and whether its last write may contain existing keys."""
        table = self._tables[name]
        table["key"], revisions = list(key), table.setdefault("revisions", [])
        if last_write_revises and len(table["versions"]) > 1:
            revisions.append(table["versions"][-1])

    def replace_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a CSV table with `df` and read it back."""
        version = self._unused_version(name)
        write_csv(df, self.folder(name, version))
        self._tables[name] = _build_table_metadata("csv", df, [version])
        return self.read(name)

    def keep_versions(self, name: str, versions: Iterable[int]) -> None:
        """Set a table's active versions to exactly `versions`."""
        self._tables[name]["versions"] = sorted(versions)

    def clear(self) -> None:
        """Remove all tables and state from the manifest."""
        self._tables.clear()
        self.state.clear()

    def _unused_version(self, name: str) -> int:
        candidates = count(max(self.versions(name), default=0) + 1)
        return next(
            v for v in candidates if not exists(self.spark, self.folder(name, v))
        )


class Store:
    """A folder of tables on any Hadoop file system. The first commit creates it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def snapshot(self) -> Snapshot:
        """Return a snapshot as of the last successful commit."""
        return Snapshot(self.spark, self.path, self._manifest(self._last_commit()))

    def read(self, name: str) -> DataFrame:
        """Read a table from the current snapshot. Later commits do not affect the result."""
        return self.snapshot().read(name)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically commit everything written inside the block, unless the block raises."""
        commit_id = self._last_commit()
        manifest = self._manifest(commit_id)
        yield Commit(self.spark, self.path, manifest)
        create_text(
            self.spark, self._manifest_path(commit_id + 1), json.dumps(manifest)
        )

    def expired_folders(self) -> list[str]:
        """List folders orphaned by overwrites or failed jobs. Call only while no job is writing."""
        snapshot, expired = self.snapshot(), []
        for name in sorted(list_names(self.spark, self.path)):
            active_folders = set(snapshot.folders(name))
            for version in _list_stored_versions(self.spark, f"{self.path}/{name}"):
                folder = f"{self.path}/{name}/{VERSION}={version}"
                if version not in snapshot.versions(name):
                    expired.append(folder)
                elif folder not in active_folders:
                    days = (
                        part for part in list_names(self.spark, folder) if "=" in part
                    )
                    expired += sorted(
                        {f"{folder}/{day}" for day in days} - active_folders
                    )
        return expired

    def _last_commit(self) -> int:
        """Find the last commit ID by exponential search. IDs are contiguous, so need no listing."""

        def is_missing(commit_id: int) -> bool:
            return not exists(self.spark, self._manifest_path(commit_id))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _manifest(self, commit_id: int) -> dict[str, Any]:
        if commit_id == 0:
            return {"tables": {}, "state": {}}
        return json.loads(read_text(self.spark, self._manifest_path(commit_id)))

    def _manifest_path(self, commit_id: int) -> str:
        return f"{self.path}/_manifests/{commit_id}.json"


def publish(df: DataFrame, path: str, name: str) -> DataFrame:
    """Overwrite one Parquet table in the store at `path` and read it back."""
    with Store(df.sparkSession, path).commit() as commit:
        return commit.replace(name, df)


def publish_csv(df: DataFrame, path: str, name: str) -> DataFrame:
    """Overwrite one CSV table in the store at `path` and read it back."""
    with Store(df.sparkSession, path).commit() as commit:
        return commit.replace_csv(name, df)


def _day_partition_dir(day: date) -> str:
    return f"day={day.isoformat()}"


def _build_table_metadata(
    file_format: str, df: DataFrame, versions: list[int]
) -> dict[str, Any]:
    return {"format": file_format, "columns": dict(df.dtypes), "versions": versions}


def _list_stored_versions(spark: SparkSession, table_folder: str) -> list[int]:
    prefix = f"{VERSION}="
    names = list_names(spark, table_folder)
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )
