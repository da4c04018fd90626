"""Intermediate results materialized on shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from probewatch.storage.filesystem import TemporaryFolder
from probewatch.storage.formats import write_parquet

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir`.

    It lasts as long as the enclosing `scratch_scope` or, without one, the application.
    """
    return _create_temp_folder(spark).location


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate `rows` once by writing it to a scratch table and reading it back.

    Besides truncating the lineage, this gives Spark accurate size statistics, so a later join
    broadcasts the result only if it is below the broadcast threshold.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


def make_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` bound to the current scope, so its tables outlive nested scopes."""
    return partial(copy_context().run, materialize)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and clean up its intermediate scratch tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_read(build_df(), folder)


class RollingTable:
    """A checkpoint for iterative algorithms that retains only the latest version."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, invalidating the DataFrame returned by the previous call."""
        folder = _create_temp_folder(rows.sparkSession)
        saved = _write_and_read(rows, folder.location)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return saved


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove a block's or function's scratch folders on exit. Results must be stored elsewhere."""
    with ExitStack() as stack:
        stack.callback(_SCOPE.reset, _SCOPE.set(stack))
        yield


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    if scope := _SCOPE.get():
        scope.callback(folder.remove)
    return folder


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    write_parquet(rows, f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()
