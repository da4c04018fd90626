"""Connected components of a graph stored as a DataFrame of edges.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Path lengths shrink geometrically, and every step is a
min aggregation and a join, so a node's adjacency list is never collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from probewatch.functions.records import explode_structs, make_struct
from probewatch.operators.joins import skew_safe_join
from probewatch.storage.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component."""
    directed_edges = materialize(_orient_edges(edges, col(src_col), col(dst_col)))
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Direct each edge from its larger to its smaller node, dropping self-loops and duplicates."""
    return (
        edges.filter(src != dst)
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_safe_join(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = skew_safe_join(edges, _min_neighbours(edges), ["node"])
    return _orient_edges(joined_df, src, col("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = (
        make_struct(id=col(name), points_down=lit(name == "node"))
        for name in ("node", "root")
    )
    return (
        edges.select(explode_structs(endpoints))
        .groupBy("id")
        .agg((bool_or("points_down") & (count("*") > 1)).alias("unsettled"))
        .filter(col("unsettled"))
        .isEmpty()
    )
