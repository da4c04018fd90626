"""K-means clustering of per-probe fault rates to identify common failure patterns.

MLlib's k-means is seeded per partition and may return fewer clusters than requested. This version
uses farthest-first initialisation and decimal aggregation for the means, so the result does not
depend on how the data is partitioned.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, avg, col, count, count_if, lit, sqrt

from probewatch.functions.records import make_struct
from probewatch.schema import DROPOUT_FLAG, FROZEN_FLAG, INVALID_FLAG, PROBE_ID
from probewatch.storage.scratch import materialize

Point = Sequence[float]

_SHARE_FLAGS = {
    "invalid_share": INVALID_FLAG,
    "dropout_share": DROPOUT_FLAG,
    "frozen_share": FROZEN_FLAG,
}

# Maximum centre shift at convergence. A point's distance to its assigned centre then exceeds
# the distance to its nearest centre by at most twice this value.
_CONVERGENCE_TOLERANCE = 0.0004


def probe_health_clusters(flagged: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each probe's fault rate per rule, cluster id and distance to the cluster mean.

    Fewer than `num_clusters` clusters are produced only if there are too few distinct points.
    """
    fault_rates = (
        (count_if(flag) / count("*")).alias(name) for name, flag in _SHARE_FLAGS.items()
    )
    points = materialize(flagged.groupBy(PROBE_ID).agg(*fault_rates))
    centres, means = _run_kmeans(points, num_clusters)
    centre_distance = array(*map(_distance_to_centre, means))[col("cluster_id")]
    return points.withColumn("cluster_id", _nearest_centre_id(centres)).withColumn(
        "centre_distance", centre_distance
    )


def _run_kmeans(
    points: DataFrame, num_clusters: int
) -> tuple[list[Point], list[Point]]:
    """Run Lloyd's algorithm and return the final centres and the means of their assigned points."""
    centres = _seed_centres(points, [], num_clusters)
    while centres:
        means = _cluster_means(points, centres)
        if len(means) < len(centres):
            centres = _seed_centres(points, means, num_clusters)
        elif max(map(math.dist, centres, means)) > _CONVERGENCE_TOLERANCE:
            centres = means
        else:
            return centres, means
    origin = [0.0] * len(_SHARE_FLAGS)
    return [origin], [origin]


def _seed_centres(
    points: DataFrame, centres: list[Point], num_clusters: int
) -> list[Point]:
    """Add centres farthest-first, starting from the lowest total fault rate if none are given."""
    coordinates = points.select(*_SHARE_FLAGS)
    centres = centres or coordinates.orderBy(
        sum(map(col, _SHARE_FLAGS)), *_SHARE_FLAGS
    ).take(1)
    while 0 < len(centres) < num_clusters:
        min_distance = array_min(array(*map(_distance_to_centre, centres)))
        seed = (
            coordinates.filter(min_distance > 0)
            .orderBy(min_distance.desc(), *_SHARE_FLAGS)
            .first()
        )
        if seed is None:
            break
        centres = [*centres, seed]
    return centres


def _cluster_means(points: DataFrame, centres: list[Point]) -> list[Point]:
    means = (
        avg(col(name).cast("decimal(20,18)")).cast("double") for name in _SHARE_FLAGS
    )
    return [
        row[1:]
        for row in sorted(
            points.groupBy(_nearest_centre_id(centres)).agg(*means).collect()
        )
    ]


def _distance_to_centre(centre: Point) -> Column:
    return sqrt(
        sum((col(name) - coord) ** 2 for name, coord in zip(_SHARE_FLAGS, centre))
    )


def _nearest_centre_id(centres: list[Point]) -> Column:
    candidates = (
        make_struct(distance=_distance_to_centre(centre), id=lit(i))
        for i, centre in enumerate(centres)
    )
    return array_min(array(*candidates))["id"]
