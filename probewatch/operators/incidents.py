"""Incidents: battery outages that overlap in time on neighbouring probes.

When a whole farm loses power, listing every pair of neighbours would be quadratic. Instead each
farm is divided into grid cells small enough that all probes in a cell are neighbours. A sweep line
over time merges each cell's overlapping outages into a cluster. An outage's start then falls within
at most one cluster per nearby cell, and a single neighbour in that cluster is enough to link them.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
)

from probewatch.functions.times import TICK, add_duration
from probewatch.operators.battery import dropout_episodes
from probewatch.operators.components import connected_components
from probewatch.operators.intervals import range_join, label_overlaps
from probewatch.operators.joins import skew_safe_join
from probewatch.operators.series import Series
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import PROBE_ID, TIMESTAMP
from probewatch.storage.scratch import materialize

_AXES = ("east_m", "north_m")
_GRID_CELL_KEYS = ("farm_id", "square_east_m", "square_north_m")


def fault_incidents(
    readings: DataFrame,
    probes: DataFrame,
    radius_m: int = 200,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign every battery outage to an incident, and count the incident's probes.

    Outages of different probes are linked if they overlap or touch in time and the probes are
    on the same farm within `radius_m`. An incident is a connected component of these links, and
    its ID is its lowest `episode_id`. Probes without a known position are never linked.
    """
    episodes = materialize(
        skew_safe_join(dropout_episodes(readings, rules), probes, [PROBE_ID], "left")
    )
    outages = _split_same_probe_outages(
        _assign_grid_cells(episodes, radius_m), radius_m
    )
    cell_series = Series.of(
        outages, keys=_GRID_CELL_KEYS, order=("start", "episode_id")
    )
    clustered = materialize(
        label_overlaps(cell_series, outages, "end", "episode_id", out="cluster")
    )
    roots = connected_components(
        _find_cluster_links(clustered, radius_m), "own_cluster", "cluster"
    )

    episode_groups = skew_safe_join(
        clustered, roots.withColumnRenamed("node", "cluster"), ["cluster"], "left"
    ).select("episode_id", coalesce("root", "cluster").alias("group"))
    grouped = episodes.join(episode_groups, "episode_id", "left").withColumn(
        "group", coalesce("group", "episode_id")
    )
    incidents = grouped.groupBy("group").agg(
        F.min("episode_id").alias("incident_id"),
        count_distinct(PROBE_ID).alias("incident_probes"),
    )
    return skew_safe_join(grouped, incidents, ["group"]).select(
        "episode_id",
        PROBE_ID,
        "dropout_start",
        "dropout_end",
        "incident_id",
        "incident_probes",
    )


def _grid_cell_size(radius_m: int) -> int:
    """Return the largest cell size that keeps any two whole-metre positions within `radius_m`."""
    return math.isqrt(radius_m**2 // 2) + 1


def _assign_grid_cells(episodes: DataFrame, radius_m: int) -> DataFrame:
    """Return the outages that have a position, with the south-west corner of their grid cell."""
    coords = {axis: col(axis).cast("bigint") for axis in _AXES}
    cell_size = lit(_grid_cell_size(radius_m))
    return episodes.dropna(subset=["farm_id", *_AXES]).select(
        "episode_id",
        PROBE_ID,
        "farm_id",
        col("dropout_start").alias("start"),
        col("dropout_end").alias("end"),
        *(coord.alias(axis) for axis, coord in coords.items()),
        *(
            (coord - pmod(coord, cell_size)).alias(f"square_{axis}")
            for axis, coord in coords.items()
        ),
    )


def _explode_nearby_cells(events: DataFrame, id_col: str, radius_m: int) -> DataFrame:
    """Explode each row to one per nearby grid cell, keeping `id_col` and its position as `own_*`."""
    cell_size = _grid_cell_size(radius_m)
    max_cells = math.ceil(radius_m / cell_size)
    offsets = [
        [dx * cell_size, dy * cell_size]
        for dx, dy in product(range(-max_cells, max_cells + 1), repeat=2)
    ]
    return events.withColumn("step", explode(lit(offsets))).select(
        "farm_id",
        TIMESTAMP,
        *(col(name).alias(f"own_{name}") for name in (id_col, *_AXES)),
        *(
            (col(f"square_{axis}") + col("step")[axis_index]).alias(f"square_{axis}")
            for axis_index, axis in enumerate(_AXES)
        ),
    )


def _is_within_radius(radius_m: int, dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy <= radius_m**2


def _is_neighbour(radius_m: int) -> Column:
    return _is_within_radius(
        radius_m, *(col(axis) - col(f"own_{axis}") for axis in _AXES)
    )


def _find_cluster_links(clustered: DataFrame, radius_m: int) -> DataFrame:
    """Return pairs of linked clusters, as `own_cluster` and `cluster`.

    Two outages overlap if and only if one starts during the other, so only start times are joined.
    A cluster's bounding box resolves most candidates; the rest use a semi join to find a neighbour.
    """
    bounding_boxes = clustered.groupBy(*_GRID_CELL_KEYS, "cluster").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
    )
    box_deltas = [
        (
            col(f"min_{axis}") - col(f"own_{axis}"),
            col(f"own_{axis}") - col(f"max_{axis}"),
        )
        for axis in _AXES
    ]
    box_intersects = _is_within_radius(
        radius_m, *(greatest(*deltas, lit(0)) for deltas in box_deltas)
    )
    box_contained = _is_within_radius(
        radius_m, *(least(*deltas) for deltas in box_deltas)
    )

    link_keys = ["own_cluster", "cluster"]
    start_events = clustered.withColumn(TIMESTAMP, col("start"))
    cell_lookups = _explode_nearby_cells(start_events, "cluster", radius_m)
    candidates = materialize(
        range_join(
            cell_lookups,
            bounding_boxes,
            "start",
            "end",
            _GRID_CELL_KEYS,
            condition=box_intersects,
        )
        .filter(col("own_cluster") != col("cluster"))
        .select(
            *link_keys,
            TIMESTAMP,
            *(f"own_{axis}" for axis in _AXES),
            box_contained.alias("certain"),
        )
        .distinct()
    )
    certain_links = candidates.filter(col("certain")).select(*link_keys).distinct()
    verified_links = range_join(
        skew_safe_join(candidates, certain_links, link_keys, "left_anti"),
        clustered.select("cluster", "start", "end", *_AXES).distinct(),
        "start",
        "end",
        keys=["cluster"],
        how="left_semi",
        condition=_is_neighbour(radius_m),
    )
    return certain_links.unionByName(verified_links.select(*link_keys))


def _split_same_probe_outages(outages: DataFrame, radius_m: int) -> DataFrame:
    """Prevent the sweep line from linking two outages of the same probe.

    Such outages can share a boundary when the probe reported duplicate timestamps. If a neighbour
    is down at that time, both link to it anyway. Otherwise the timestamp creates no valid link,
    so the outages that share it are trimmed by one tick to exclude it.
    """
    shared_bounds = (
        outages.withColumn(TIMESTAMP, explode(array_distinct(array("start", "end"))))
        .groupBy(PROBE_ID, TIMESTAMP, *_GRID_CELL_KEYS, *_AXES)
        .count()
        .filter(col("count") > 1)
    )
    if shared_bounds.isEmpty():
        return outages

    own_probe = col(f"own_{PROBE_ID}")
    matched_bounds = range_join(
        _explode_nearby_cells(shared_bounds, PROBE_ID, radius_m),
        outages,
        "start",
        "end",
        _GRID_CELL_KEYS,
        how="left_semi",
        condition=(col(PROBE_ID) != own_probe) & _is_neighbour(radius_m),
    ).select(own_probe.alias(PROBE_ID), TIMESTAMP)
    unmatched_bounds = materialize(
        shared_bounds.select(PROBE_ID, TIMESTAMP).subtract(matched_bounds)
    )
    for bound, offset in (("start", TICK), ("end", -TICK)):
        adjustments = unmatched_bounds.select(
            PROBE_ID,
            col(TIMESTAMP).alias(bound),
            add_duration(TIMESTAMP, offset).alias("moved"),
        )
        outages = (
            skew_safe_join(outages, adjustments, [PROBE_ID, bound], "left")
            .withColumn(bound, coalesce("moved", bound))
            .drop("moved")
        )
    return materialize(outages.filter(col("start") <= col("end")))
