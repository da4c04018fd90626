"""Tests for connected components and fault incidents against brute-force results."""

from itertools import pairwise
from random import Random

import pytest

from probewatch.operators.components import connected_components
from probewatch.queries.faults import fault_incidents
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.rows import (
    at,
    create_df,
    assign_reading_ids,
    collect_tuples,
    write_tables,
)


def build_reading(probe, minutes, is_outage):
    return probe, at(minutes), None, None, 2.5 if is_outage else 4


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = list(range(-20, 100))
    Random(5).shuffle(path_nodes)
    edges = [
        *pairwise(path_nodes),
        *((500, leaf) for leaf in range(400, 450)),
        (9, 9),
        (900, 900),
    ]
    roots = collect_tuples(
        connected_components(create_df(spark, "a bigint, b bigint", edges), "a", "b")
    )
    assert sorted(roots) == [
        *((node, -20) for node in range(-19, 100)),
        *((node, 400) for node in [*range(401, 450), 500]),
    ]


@pytest.mark.parametrize(
    ("extent", "down_share", "cells"), [(250, 0.04, 0), (700, 0.3, 10**6)]
)
def test_incidents_match_all_pairs_reference(
    sliced, tmp_path, monkeypatch, extent, down_share, cells
):
    monkeypatch.setattr("probewatch.operators.intervals.MAX_BROADCAST_CELLS", cells)
    rng = Random(extent)
    probes = [
        (
            probe,
            probe % 2,
            None,
            None,
            *(rng.randrange(-extent, extent, 20) for _ in range(2)),
        )
        for probe in range(120)
    ]
    telemetry = [
        build_reading(probe, 10 * rng.randrange(25), rng.random() < down_share)
        for probe in range(121)
        for _ in range(40)
    ]
    data_dir = write_tables(
        tmp_path, {"readings": assign_reading_ids(telemetry), "probes": probes}
    )
    assert_same_rows(
        fault_incidents(sliced, data_dir),
        run_reference_sql("fault_incidents", data_dir),
    )


def test_same_probe_outages_connect_only_through_neighbouring_probe(spark, tmp_path):
    def build_adjacent_outages(probe):
        states = [(0, True), (10, True), (10, False), (10, True), (20, True)]
        return [build_reading(probe, *state) for state in states]

    telemetry = [
        *build_adjacent_outages(1),
        *build_adjacent_outages(2),
        build_reading(3, 10, True),
    ]
    probes = [(1, 1, 1, 1, 0, 0), (2, 1, 1, 1, 321, 160), (3, 1, 1, 1, 201, 0)]
    data_dir = write_tables(
        tmp_path, {"readings": assign_reading_ids(telemetry), "probes": probes}
    )
    actual_df = fault_incidents(spark, data_dir).select(
        "episode_id", "incident_id", "incident_probes"
    )
    assert sorted(collect_tuples(actual_df)) == [
        (1, 1, 1),
        (4, 4, 1),
        (6, 6, 2),
        (9, 6, 2),
        (11, 6, 2),
    ]
