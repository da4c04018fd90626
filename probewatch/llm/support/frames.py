"""DataFrame helpers for avoiding column name collisions and reading query sets in blocks."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, lit, sha2, unhex


class AliasedInput:
    """An operator's input, aliased so that its columns cannot collide with the operator's own.

    Attributes:
        rows: The aliased input, plus the `needed` columns under their original names.
    """

    def __init__(self, rows: DataFrame, *needed: str) -> None:
        self._names = {f"_carried_{i}": name for i, name in enumerate(rows.columns)}
        self.rows = rows.select("*", *needed).toDF(*self._names, *needed)

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the input columns and append `results`, which replace columns of the same name."""
        retained = {
            alias: name
            for alias, name in self._names.items()
            if name.lower() not in results
        }
        return rows.select(*retained, *results.values()).toDF(
            *retained.values(), *results
        )


def or_empty(text_col: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(text_col, lit(""))


def content_digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text or binary column."""
    return unhex(sha2(content, 256))


def iter_query_blocks(
    queries: DataFrame, size_fn: Callable[[Row], int], max_block_bytes: int
) -> Iterator[list[Row]]:
    """Yield queries in blocks small enough to broadcast, fetching one partition at a time.

    A block exceeds `max_block_bytes` only if it consists of a single row.
    """
    block, block_bytes = [], 0
    for row in queries.toLocalIterator():
        row_bytes = size_fn(row)
        if block and block_bytes + row_bytes > max_block_bytes:
            yield block
            block, block_bytes = [], 0
        block.append(row)
        block_bytes += row_bytes
    if block:
        yield block
