"""Shuffle helpers that keep partition sizes bounded as a table grows."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, xxhash64

# Target number of readings a task sorts or groups in memory. Adaptive query execution sizes by
# compressed bytes instead, and never adds partitions to an aggregate or a window.
TASK_ROWS = 1_000_000

# A key is hot if it has about this share of a task's rows, detected by this many sampled rows.
_HOT_KEY_TASK_SHARE = 0.25
_HOT_KEY_SAMPLES = 25
_MAX_HOT_KEYS = 10_000


def choose_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count for `row_count` rows, rounded up to a multiple of the core count.

    Returns None for small inputs, leaving the partitioning to Spark.
    """
    if row_count <= 2 * TASK_ROWS:
        return None
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(row_count / TASK_ROWS / cores) * cores


def merge_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    agg_fns: Mapping[str, Callable[[str], Column]],
    row_count: int,
    in_ranges: bool = False,
) -> DataFrame:
    """Aggregate about `row_count` rows by mostly unique `keys`, in one shuffle for large inputs.

    `agg_fns` maps each column to an aggregate that can be reapplied to partial results, such as
    a sum. Map-side aggregation would hold a whole input split in memory for little benefit, so
    only hot keys are pre-aggregated. With `in_ranges`, the output is range-partitioned by `keys`.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(
            *(fn(name).alias(name) for name, fn in agg_fns.items())
        )

    df, task_count = df.select(*keys, *agg_fns), choose_task_count(
        df.sparkSession, row_count
    )
    if not task_count:
        return aggregate(df).repartitionByRange(*keys) if in_ranges else aggregate(df)
    key_hash = xxhash64(*keys)
    sample = df.select(*keys).sample(
        min(1.0, _HOT_KEY_SAMPLES / _HOT_KEY_TASK_SHARE / TASK_ROWS), seed=0
    )
    hot_key_counts = (
        sample.groupBy(key_hash).count().filter(col("count") >= _HOT_KEY_SAMPLES)
    )
    if hot_hashes := [
        row[0] for row in hot_key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]:
        df = df.filter(~key_hash.isin(hot_hashes)).unionByName(
            aggregate(df.filter(key_hash.isin(hot_hashes)))
        )
    repartition = df.repartitionByRange if in_ranges else df.repartition
    return aggregate(repartition(task_count, *keys))
