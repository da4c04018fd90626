"""Helpers for unions and for joins on skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from probewatch.operators.series import Series
from probewatch.schema import PROBE_ID


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on `keys`.

    Spark broadcasts a side whose measured size is small. Otherwise adaptive query execution (AQE)
    splits a skewed key across tasks, but only if the join shares its partitioning with no upstream
    or downstream operator. A plain join next to an aggregation on the same key silently loses
    this optimization. The null-safe comparison partitions by derived expressions, so the
    partitioning is not shared and skew handling still applies.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_by_probe(
    readings: DataFrame, probe_lookup: DataFrame, series: Series | None = None
) -> DataFrame:
    """Inner join readings to a table with one row per probe, handling skewed probes separately.

    Skewed probes are taken from `series` or detected by sampling. AQE measures skew in compressed
    bytes, so it misses large groups of rows that are identical once their ids are pruned. The
    lookup rows for the few skewed probes are therefore broadcast explicitly.
    """
    cuts = (series or Series.of(readings)).cuts
    if not cuts:
        return readings.join(probe_lookup, PROBE_ID)
    skewed_rows = readings.filter(cuts.applies).join(
        broadcast(probe_lookup.filter(cuts.applies)), PROBE_ID
    )
    return skewed_rows.unionByName(
        readings.filter(~cuts.applies).join(probe_lookup, PROBE_ID)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
