"""Small-file compaction for tables with frequent appends."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from probewatch.errors import ReconciliationError
from probewatch.storage.filesystem import get_folder_size
from probewatch.storage.store import Commit

LARGE_WRITE_BYTES = 64 * 2**20
MAX_SMALL_WRITES = 24


def compact_small_writes(
    commit: Commit,
    table: str,
    rewrite: Callable[[DataFrame, int], DataFrame],
    max_small_writes: int = 1,
    large_bytes: int = LARGE_WRITE_BYTES,
) -> list[str]:
    """Compact writes smaller than `large_bytes`, and return the superseded file paths.

    Compaction runs only if there are more than `max_small_writes` such writes. `rewrite` receives
    their rows and total size in bytes, and must append the rows and return them as read back.

    Raises:
        ReconciliationError: The new files do not contain the same rows as the old ones.
    """
    versions = commit.versions(table)
    if len(versions) <= max_small_writes:
        return []
    sizes = {
        version: get_folder_size(commit.spark, commit.folder(table, version))
        for version in versions
    }
    small_versions = [version for version, size in sizes.items() if size < large_bytes]
    if len(small_versions) <= max_small_writes:
        return []
    source_df = commit.read_versions(table, small_versions)
    if _fingerprint(
        rewrite(source_df, sum(map(sizes.get, small_versions)))
    ) != _fingerprint(source_df):
        raise ReconciliationError(f"merging the files of {table} changed its rows")
    commit.keep_versions(table, set(commit.versions(table)).difference(small_versions))
    return source_df.inputFiles()


def append_to_history(
    commit: Commit,
    table: str,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    clustered: bool = False,
) -> DataFrame:
    """Append a batch with `Commit.append`, compacting first if there are too many small writes."""

    def rewrite(source_df: DataFrame, _: int) -> DataFrame:
        return commit.append(table, source_df.hint("rebalance"), partition_by, sort_by)

    compact_small_writes(commit, table, rewrite, MAX_SMALL_WRITES)
    return commit.append(table, df, partition_by, sort_by, clustered)


def _fingerprint(df: DataFrame) -> Row:
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first()
