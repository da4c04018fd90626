"""Parquet and CSV writers with the library's default options."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Spark's default CSV timestamp format drops microseconds and uses the session time zone.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

# Spark exposes these only as session settings, not as writer options.
_WRITE_SETTINGS = {
    # The default INT96 timestamps have no statistics, which prevents row group skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Without this, shuffle files from completed queries remain until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass
class _ActiveWrites:
    """A session's count of in-progress writes and the settings to restore when they finish."""

    previous: dict[str, str]
    running: int = 0


_ACTIVE_WRITES: dict[str, _ActiveWrites] = {}
_ACTIVE_WRITES_LOCK = Lock()

_PARQUET_OPTIONS: ContextVar[Mapping[str, str]] = ContextVar("parquet_options")


@contextmanager
def parquet_options(options: Mapping[str, str]) -> Iterator[None]:
    """Apply extra writer options to `write_parquet` calls within this context."""
    token = _PARQUET_OPTIONS.set({**_PARQUET_OPTIONS.get({}), **options})
    try:
        yield
    finally:
        _PARQUET_OPTIONS.reset(token)


def write_parquet(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    clustered: bool = False,
) -> None:
    """Write a new Parquet folder partitioned by `partition_by`, with files sorted by `sort_by`.

    Set `clustered` to skip the shuffle when each task already has rows for few output partitions.
    """
    if partition_by and not clustered:
        # Rebalance to avoid one small file per task per partition. Large partitions are split.
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.options(**_PARQUET_OPTIONS.get({}))
    with _write_settings(df.sparkSession):
        writer.parquet(
            folder, partitionBy=list(partition_by) or None, compression="zstd"
        )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a new folder of CSV files with headers, UTC timestamps and nulls as empty fields."""
    df.write.options(**CSV_OPTIONS).csv(folder)


@contextmanager
def _write_settings(spark: SparkSession) -> Iterator[None]:
    """Apply `_WRITE_SETTINGS` until the session's last concurrent write finishes."""
    session_id = spark._jsparkSession.sessionUUID()
    with _ACTIVE_WRITES_LOCK:
        if session_id not in _ACTIVE_WRITES:
            _ACTIVE_WRITES[session_id] = _ActiveWrites(
                {name: spark.conf.get(name) for name in _WRITE_SETTINGS}
            )
            _configure(spark, _WRITE_SETTINGS)
        _ACTIVE_WRITES[session_id].running += 1
    try:
        yield
    finally:
        with _ACTIVE_WRITES_LOCK:
            _ACTIVE_WRITES[session_id].running -= 1
            if not _ACTIVE_WRITES[session_id].running:
                _configure(spark, _ACTIVE_WRITES.pop(session_id).previous)


def _configure(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)
