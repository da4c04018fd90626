"""Build verified connected components from candidate buckets without materialising all pairs.

Buckets with the same minimum node are merged into one *group*, so items that share many buckets are
shuffled and compared roughly once. Each group is hash-partitioned into chunks of bounded size, and
a task compares the items within one chunk or between two. It skips items it has already connected
and returns only a spanning forest, so a million near-duplicates cost about as much as a million
independent pairs.

1. Compare the items within each chunk. Multi-chunk groups are partitioned twice, with different
   salts, which connects any large set of near-duplicates across chunks.
2. In multi-chunk groups, compare the items outside the largest component with all other items.

Any two items that share a bucket are therefore either compared or already connected. Only a large
group of similar items that fail verification takes quadratic work, distributed over many tasks.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from probewatch.llm.support.union_find import LINK_SCHEMA, union_find
from probewatch.operators.joins import skew_safe_join
from probewatch.storage.scratch import materialize

_TILE_KEYS = ("group", "low", "high")


class Comparison(Protocol):
    """Determines which texts in a list are linked. Texts are identified by index."""

    def candidates(self, item: int, stop: int) -> Iterable[int]:
        """Return the indices below `stop` that are candidate matches for `item`."""

    def verify(self, item: int, candidate: int) -> bool:
        """Return whether the two texts are linked."""


@dataclass(frozen=True)
class ChunkSize:
    """Approximate size limits for a chunk. A task holds at most two chunks in memory."""

    items: int = 500
    text_bytes: int = 1_000_000

    def share(self, text_col: str) -> Column:
        """Return the fraction of a chunk's capacity that one item uses."""
        return greatest(lit(1 / self.items), octet_length(text_col) / self.text_bytes)


def linked_components(
    postings: DataFrame,
    load_texts: Callable[[DataFrame], DataFrame],
    make_comparison: Callable[[Sequence[bytes]], Comparison],
    chunk_size: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Map each `node` to its `root`, the minimum node of its component. Roots are omitted.

    Args:
        postings: `bucket` and `node` rows. Nodes that share a bucket are candidate matches.
        load_texts: Returns `node` and `text` for a DataFrame of distinct `node` values.
        make_comparison: Builds a `Comparison` for a list of UTF-8 texts.
        chunk_size: Limits how much data a task compares at a time.
    """
    members = materialize(_candidate_group_members(materialize(postings)))
    texts = load_texts(members.select("node").distinct()).withColumn(
        "share", chunk_size.share("text")
    )
    items = members.join(materialize(texts), "node")

    group_loads = items.groupBy("group").agg(
        F.sum(_to_exact_decimal("share")).alias("load")
    )
    large_groups = materialize(group_loads.filter(col("load") > 1))
    within_chunks = _assign_chunks_twice(
        skew_safe_join(items, large_groups, ["group"], "left")
    )
    forest = union_find(_compare_tiles(within_chunks, make_comparison))

    items_with_roots = (
        skew_safe_join(items, large_groups, ["group"], "semi")
        .join(forest, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    unresolved = materialize(_find_unresolved_groups(items_with_roots))
    if unresolved.isEmpty():
        return forest
    across_chunks = _pair_remaining_chunks(
        skew_safe_join(items_with_roots, unresolved, ["group"])
    )
    new_links = materialize(_compare_tiles(across_chunks, make_comparison))
    return forest if new_links.isEmpty() else union_find(forest.unionByName(new_links))


def _to_exact_decimal(share_col: str) -> Column:
    """Cast to decimal so that sums are order-independent and retried tasks get the same chunks."""
    return col(share_col).cast("decimal(18,9)")


def _candidate_group_members(postings: DataFrame) -> DataFrame:
    """Return the distinct `group` and `node` pairs for buckets with more than one node."""
    groups = (
        postings.groupBy("bucket")
        .agg(F.min("node").alias("group"), F.max("node").alias("last"))
        .filter(col("group") != col("last"))
    )
    return (
        skew_safe_join(postings, groups, ["bucket"]).select("group", "node").distinct()
    )


def _hash_to_chunk(num_chunks: Column, salt: int) -> Column:
    return pmod(xxhash64("group", "node", lit(salt)), num_chunks)


def _assign_chunks_twice(items: DataFrame) -> DataFrame:
    num_chunks = ceil("load").cast("bigint")
    chunk_ids = array(
        _hash_to_chunk(num_chunks, 0), num_chunks + _hash_to_chunk(num_chunks, 1)
    )
    chunked = items.withColumn(
        "chunk", explode(when(num_chunks.isNull(), lit([0])).otherwise(chunk_ids))
    )
    return chunked.withColumns(
        {"low": col("chunk"), "high": col("chunk"), "root": col("node")}
    )


def _find_unresolved_groups(items_with_roots: DataFrame) -> DataFrame:
    """Return the groups that still contain multiple components.

    Each row has the largest component's root, plus the chunk counts for that component and for the
    rest of the group.
    """
    return (
        items_with_roots.groupBy("group", "root")
        .agg(F.sum(_to_exact_decimal("share")).alias("load"))
        .groupBy("group")
        .agg(
            max_by("root", struct("load", "root")).alias("main"),
            ceil(F.max("load")).cast("bigint").alias("main_chunks"),
            ceil(F.sum("load") - F.max("load")).cast("bigint").alias("rest_chunks"),
        )
        .filter(col("rest_chunks") > 0)
    )


def _pair_remaining_chunks(items: DataFrame) -> DataFrame:
    is_main = col("root") == col("main")
    num_rest = col("rest_chunks")
    num_main = col("main_chunks")
    chunk_id = when(is_main, num_rest + _hash_to_chunk(num_main, 2)).otherwise(
        _hash_to_chunk(num_rest, 2)
    )
    partner_ids = sequence(
        lit(0), when(is_main, num_rest).otherwise(num_rest + num_main) - 1
    )
    return (
        items.withColumn("chunk", chunk_id)
        .withColumn("partner", explode(partner_ids))
        .withColumns(
            {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
        )
    )


def _compare_tiles(
    items: DataFrame, make_comparison: Callable[[Sequence[bytes]], Comparison]
) -> DataFrame:
    """Compare chunk `low` with chunk `high` in each group and return the links between roots."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(
                *(c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns)
            )

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for (_, low, high), tile in groupby(
            iter_rows(batches), lambda row: row[: len(_TILE_KEYS)]
        ):
            *_, chunk_ids, roots, texts = zip(*tile)
            split_index = None if low == high else chunk_ids.count(low)
            links += _spanning_links(roots, make_comparison(texts), split_index)
            if len(links) >= 10_000:
                yield _links_to_batch(links)
                links = []
        if links:
            yield _links_to_batch(links)

    return (
        items.select(*_TILE_KEYS, "chunk", "root", col("text").cast("binary"))
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "chunk")
        .mapInArrow(find_links, LINK_SCHEMA)
    )


def _links_to_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(ids, pa.int64()) for ids in zip(*links)], ["node", "root"]
    )


def _spanning_links(
    roots: Sequence[int], comparison: Comparison, split_index: int | None
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest links by comparing each item with earlier items.

    If `split_index` is given, only compare the items from that index on with the items before it.
    """
    parent = {root: root for root in roots}

    def find(root: int) -> int:
        while parent[root] != root:
            parent[root] = root = parent[parent[root]]
        return root

    for item in range(split_index or 1, len(roots)):
        item_root = find(roots[item])
        for candidate in comparison.candidates(
            item, item if split_index is None else split_index
        ):
            candidate_root = find(roots[candidate])
            if candidate_root != item_root and comparison.verify(item, candidate):
                yield item_root, candidate_root
                parent[item_root] = item_root = candidate_root
