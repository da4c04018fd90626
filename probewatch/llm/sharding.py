"""Size-balanced sharding using the Karmarkar-Karp largest differencing method.

Each indivisible group starts as a partial partition with one non-empty part. The two partitions
with the largest spread are merged repeatedly, pairing the largest part of one with the smallest
part of the other, until a single partition remains.

When there are too many groups for one task, they are hash-partitioned into cells. Each cell
balances its groups into bundles, which become the groups of the next level. One spare cell per
level passes through unbundled, so the final level has groups of every size to balance the bundles.
"""

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from probewatch.llm.support.frames import AliasedInput, or_empty
from probewatch.operators.joins import skew_safe_join
from probewatch.storage.formats import write_parquet
from probewatch.storage.scratch import materialize

# Per-document storage in addition to the text: the document ID.
RECORD_OVERHEAD_BYTES = 8
CELL_GROUPS = 20_000
SLICE_ROWS = 1_000

_SPARE_CELL = 1


def partition_by_differencing(sizes: Sequence[int], parts: int) -> np.ndarray:
    """Return the part index for each of `sizes`. Part 0 is the largest; ties break by position."""
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        # A partition is a list of its non-empty parts as (size, items), largest first.
        (_, tie_breaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        merged = left[: parts - len(right)] + right[: parts - len(left)]
        for i in range(parts - len(right), len(left)):
            (size, items), (right_size, right_items) = left[i], right[parts - 1 - i]
            shorter, longer = sorted((items, right_items), key=len)
            longer += shorter
            merged.append((size + right_size, longer))
        merged.sort(key=itemgetter(0), reverse=True)
        min_size = merged[-1][0] if len(merged) == parts else 0
        heapq.heappush(heap, (min_size - merged[0][0], tie_breaker, merged))

    assignments = np.zeros(len(sizes), np.int64)
    for part, (_, items) in enumerate(heap[0][2] if heap else ()):
        assignments[items] = part
    return assignments


def balance_groups(
    groups: DataFrame, num_shards: int, groups_per_cell: int = CELL_GROUPS
) -> DataFrame:
    """Return a `group` to `shard` mapping, given distinct integer `group` IDs and their `size`."""
    first_level = groups.select("group", "size", lit(False).alias("spare"))
    return _balance_level(
        materialize(first_level), num_shards, max(groups_per_cell, 8 * num_shards)
    )


def _balance_level(
    groups: DataFrame, num_shards: int, groups_per_cell: int
) -> DataFrame:
    num_cells = max(
        1, math.ceil(groups.filter(~col("spare")).count() / groups_per_cell)
    )

    def assign_bundles(key: tuple, members: pa.Table) -> pa.Table:
        cell = key[0].as_py()
        members = members.select(["group", "size"]).sort_by("group")
        if cell == _SPARE_CELL:
            bundle_ids = -1 - np.arange(members.num_rows)
        else:
            bundle_ids = cell * num_shards + partition_by_differencing(
                members["size"].to_numpy().tolist(), num_shards
            )
        return members.append_column("bundle", pa.array(bundle_ids))

    cell_key = when(col("spare"), _SPARE_CELL).otherwise(
        xxhash64("group", lit(num_cells))
    )
    bundled = materialize(
        groups.withColumn("cell", pmod(cell_key, lit(num_cells)))
        .groupBy("cell")
        .applyInArrow(assign_bundles, "group bigint, size bigint, bundle bigint")
    )
    if num_cells == 1:
        return bundled.select("group", col("bundle").cast("int").alias("shard"))
    bundles = bundled.groupBy(col("bundle").alias("group")).agg(
        F.sum("size").alias("size")
    )
    next_level = materialize(bundles.withColumn("spare", col("group") < 0))
    bundle_shards = _balance_level(
        next_level, num_shards, groups_per_cell
    ).withColumnRenamed("group", "bundle")
    return bundled.join(bundle_shards, "bundle").select("group", "shard")


def assign_shards(
    documents: DataFrame, num_shards: int, groups_per_cell: int = CELL_GROUPS
) -> DataFrame:
    """Add `size` in bytes, a zero-based `shard`, and `slot`, the zero-based row index in the shard.

    Identical texts share a shard, and null text is treated as empty. A group larger than the average
    shard gets its own shard. With fewer groups than shards, the last shards stay empty.
    Slots are ordered by a hash of `doc_id` and the text, so each shard has a deterministic
    pseudorandom order. Duplicate rows get consecutive slots.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    aliased = AliasedInput(documents, "doc_id", "text")
    rows = (
        aliased.rows.withColumns(
            {
                "group": xxhash64(or_empty("text")),
                "size": octet_length(or_empty("text")).cast("bigint")
                + RECORD_OVERHEAD_BYTES,
            }
        )
        .withColumn("draw", xxhash64("doc_id", "group"))
        .drop("text")
    )
    row_metadata = materialize(rows.select("group", "size", "draw"))
    groups = row_metadata.groupBy("group").agg(F.sum("size").alias("size"))
    group_shards = materialize(balance_groups(groups, num_shards, groups_per_cell))

    # Number rows within hash-range slices so that no task has to sort a whole shard.
    slice_bits = min(max((row_metadata.count() // SLICE_ROWS).bit_length(), 1), 20)

    def add_shard_and_slice(df: DataFrame) -> DataFrame:
        sharded = skew_safe_join(df, group_shards, ["group"])
        return sharded.withColumn("slice", shiftright("draw", 64 - slice_bits))

    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - col(
        "count"
    )
    slice_counts = add_shard_and_slice(row_metadata).groupBy("shard", "slice").count()
    slice_offsets = materialize(
        slice_counts.select("shard", "slice", offset.alias("start"))
    )
    slice_window = Window.partitionBy("shard", "slice").orderBy(
        "draw", "doc_id", "group"
    )
    row_number = F.row_number().over(slice_window)
    numbered = (
        add_shard_and_slice(rows)
        .withColumn("place", row_number)
        .join(slice_offsets, ["shard", "slice"])
    )
    return aliased.restore(
        numbered,
        size=col("size"),
        shard=col("shard"),
        slot=col("start") + col("place") - 1,
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to `<output_dir>/shard=<n>`, each file sorted by slot."""
    write_parquet(sharded, output_dir, partition_by=["shard"], sort_by=["slot"])
