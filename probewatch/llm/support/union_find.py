"""Connected components of an edge table using distributed union-find.

The forest is a table of `node` and `root`. Each iteration runs union-find locally within every
partition, attaches each root that still has edges to its smallest neighbour, and compresses paths
by pointer jumping. Edges between different trees carry over to the next iteration. No step requires
all nodes of a component, or all edges of a node, to be collected in one place.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from probewatch.operators.joins import skew_safe_join
from probewatch.storage.scratch import materialize

LINK_SCHEMA = "node bigint, root bigint"
TASK_LINKS = 1_000_000


def union_find(edges: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots are omitted.

    `edges` holds undirected edges between `node` and `root`. Each task processes about `task_links`
    edges at a time.
    """
    pending = materialize(edges.filter(col("node") != col("root")))
    forest = None
    while num_edges := pending.count():
        num_tasks = math.ceil(num_edges / task_links)
        local_roots = pending.coalesce(num_tasks).mapInArrow(
            lambda batches: _union_in_chunks(batches, task_links), LINK_SCHEMA
        )
        star_edges = materialize(local_roots)
        parents = _compress_paths(
            star_edges.groupBy("node").agg(F.min("root").alias("root")), num_tasks
        )
        cross_edges = _replace_with_parent(
            _replace_with_parent(star_edges, "node", parents), "root", parents
        ).filter("node != root")
        pending = materialize(cross_edges.distinct().coalesce(num_tasks))
        if forest is not None:
            parents = materialize(
                _replace_with_parent(forest, "root", parents).unionByName(parents)
            )
        forest = parents
    return pending if forest is None else forest


def _replace_with_parent(
    edges: DataFrame, endpoint_col: str, forest: DataFrame
) -> DataFrame:
    """Replace one endpoint of each edge with its parent in `forest`, if it has one."""
    joined = skew_safe_join(
        edges, forest.toDF(endpoint_col, "parent"), [endpoint_col], "left"
    )
    return joined.withColumn(endpoint_col, coalesce("parent", endpoint_col)).drop(
        "parent"
    )


def _compress_paths(parents: DataFrame, num_tasks: int) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root."""
    while True:
        updated = _replace_with_parent(
            parents.withColumn("before", col("root")), "root", parents
        )
        updated = materialize(updated.coalesce(num_tasks))
        parents = updated.drop("before")
        if updated.filter("root != before").isEmpty():
            return parents


def _union_in_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= chunk_size:
            yield _union_links(pa.Table.from_batches(chunk))
            chunk, num_rows = [], 0
    if chunk:
        yield _union_links(pa.Table.from_batches(chunk))


def _union_links(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find locally, linking each non-root node to the smallest node in its component."""
    endpoints = np.stack([column.to_numpy() for column in edges.columns])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[parent] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )
