"""Tests that compare query output on small tables with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from probewatch.queries import analysis, faults, files, flags, quality, stored
from probewatch.sources.logger_files import STANDARD_HEADER
from tests.support.rows import (
    at,
    assign_reading_ids,
    build_temperature_telemetry,
    collect_tuples,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *columns, readings=(), **tables):
        input_dir = write_tables(
            tmp_path, {"readings": assign_reading_ids(readings), **tables}
        )
        return sorted(collect_tuples(query(spark, input_dir).select(*columns or "*")))

    return run_query


def test_run_starts_ids_and_lengths(run):
    rows = build_temperature_telemetry(
        [5, 5, None, None, 5, 6, 6, 6]
    ) + build_temperature_telemetry([6], probe=2)

    def collect_column(query, column):
        return [value for _, value in run(query, "ingestion_id", column, readings=rows)]

    assert collect_column(flags.run_starts, "new_temp_run_flag") == [
        1,
        0,
        1,
        1,
        1,
        1,
        0,
        0,
        1,
    ]
    assert collect_column(flags.run_ids, "temp_run_id") == [1, 1, 2, 3, 4, 5, 5, 5, 1]
    lengths = collect_column(flags.attach_run_length, "temp_run_length")
    assert lengths == [2, 2, None, None, 1, 3, 3, 3, 1]
    assert run(flags.run_lengths, readings=rows) == [
        (1, 1, 5, 2, at(0), at(10)),
        (1, 4, 5, 1, at(40), at(40)),
        (1, 5, 6, 3, at(50), at(70)),
        (2, 1, 6, 1, at(0), at(0)),
    ]


def test_frozen_episodes(run):
    rows = build_temperature_telemetry([1, *[5] * 12, None, 7, *[8] * 13])
    assert run(faults.frozen_episodes, readings=rows) == [
        (1, 1, 5, 12, at(10), at(120), at(140), 7),
        (1, 2, 8, 13, at(150), at(270), None, None),
    ]


def test_threshold_series_maps_columns_by_header_and_does_not_round(run):
    lines = [
        (1, 1, STANDARD_HEADER),
        (1, 2, "1,2026-06-01 00:00:00,30.12345,5,4"),
        (1, 3, "1,2026-06-01 00:10:00,1e2147483647,5,4"),
        (1, 4, "2,2026-06-01 00:00:00,31,5,4"),
        (2, 1, "raw_moisture_pct,timestamp_utc,probe_id,raw_temp_c,battery_v"),
        (2, 2, "102.5,2026-06-01 00:20:00,1,,4"),
        (3, 1, "a,b,c,d,e"),
        (3, 2, STANDARD_HEADER),
        (3, 3, "1,2026-06-01 00:30:00,33,5,4"),
    ]
    panels = [(9, 1, "raw_moisture_pct", 0, 100)]
    actual = run(
        analysis.threshold_series,
        "timestamp_utc",
        "value",
        csv_lines=lines,
        chart_panels=panels,
    )
    assert actual == [(at(0), 30.12345), (at(20), 102.5)]


def test_hardware_survival(run):
    last_readings = {1: (90, 101), 2: (100, 30), 3: (180, 101), 4: (300, 30)}
    rows = [(probe, at(0), 30, 1, 4) for probe in last_readings]
    rows += [
        (probe, at(minute), moisture, 2, 4)
        for probe, (minute, moisture) in last_readings.items()
    ]
    actual = run(
        quality.hardware_survival,
        readings=rows,
        probes=[(p, 1, 1, 7) for p in last_readings],
    )
    assert [row[2:] for row in actual if row[:2] == (7, "invalid")] == [
        (1, 4, 1, 1, 0.75),
        (3, 2, 1, 0, 0.375),
        (5, 1, 0, 1, 0.375),
    ]


def test_wetting_event_requires_majority_of_probes(run):
    moisture_by_probe = {
        1: [20, 22, 25, 25, 40, 41],
        2: [20, 21, 23.5, 23, 23, 24],
        3: [20] * 6,
    }
    rows = [
        (p, at(60 * hour), v, 5, 4)
        for p in moisture_by_probe
        for hour, v in enumerate(moisture_by_probe[p])
    ]
    assert run(
        analysis.plot_wetting_events,
        readings=rows,
        probes=[(p, 1, 8) for p in moisture_by_probe],
    ) == [
        (8, at(60), at(180), Decimal("3.5"), Decimal("2.5"), None),
        (8, at(300), at(360), 1, 1, 2),
    ]


def test_inspection_as_of_states_and_window_summaries(run):
    rows = [
        (1, at(minute), v, minute, 4)
        for minute, v in ((0, 30), (10, 30), (10, 101), (20, 30))
    ]
    tables = {
        "readings": rows,
        "inspections": [(1, 1, at(10), at(99)), (2, 1, at(-1), None)],
    }
    assert run(quality.probe_state_at, **tables) == [
        (1, "end", 1, at(99), "ok", at(20), None),
        (1, "start", 1, at(10), "invalid", at(10), at(20)),
        (2, "end", 1, None, None, None, None),
        (2, "start", 1, at(-1), None, None, None),
    ]
    summaries = run(stored.staging_probe_lookup, **tables)
    assert summaries == [(1, 1, 3, 1, 0, 0, 2, 4), (2, 1, 0, 0, 0, 0, None, None)]


def build_csv_line_rows(lines_by_file):
    """Build `csv_lines` rows from each file's lines, using non-consecutive line numbers."""
    return [
        (file_id, 3 * index + file_id, line)
        for file_id, lines in lines_by_file.items()
        for index, line in enumerate(lines)
    ]


def test_column_types_are_inferred_per_file(run):
    lines_by_file = {
        1: [
            'Probe,"at",level,,note',
            "7,2026-06-01 00:00:00,3,,1",
            "-2,2026-06-01T00:10:00Z,2.125,,NaN",
            "   ",
            "too,few",
            " 9 ,,3e1,,",
        ],
        2: ["Probe,at", "9223372036854775808,2026-02-30 00:00:00"],
        3: ["alone"],
    }
    assert run(files.csv_infer, csv_lines=build_csv_line_rows(lines_by_file)) == [
        (1, 1, "Probe", "integer", 0, 3, -2, 9),
        (1, 2, "at", "time", 1, 2, None, None),
        (1, 3, "level", "number", 0, 3, 2.125, 30),
        (1, 4, None, "empty", 3, 0, None, None),
        (1, 5, "note", "string", 1, 2, None, None),
        (2, 1, "Probe", "number", 0, 1, 2.0**63, 2.0**63),
        (2, 2, "at", "string", 0, 1, None, None),
        (3, 1, "alone", "empty", 0, 0, None, None),
    ]


def test_duplicate_files_require_same_data_lines_in_same_order(run):
    lines_by_file = {
        1: ["header", "a", "b"],
        2: ["renamed", "a", " ", "b", ""],
        3: ["header", "b", "a"],
        4: ["header", "a", "b", "b"],
        5: ["header", "a", "b "],
        6: ["header"],
        7: ["a", ""],
    }
    assert run(files.resent_files, csv_lines=build_csv_line_rows(lines_by_file)) == [
        (1, 2, 1, False),
        (2, 2, 1, True),
        (3, 2, 3, False),
        (4, 3, 4, False),
        (5, 2, 5, False),
        (6, 0, 6, False),
        (7, 0, 6, True),
    ]


def test_resampling_interpolates_gaps_up_to_one_hour(run):
    samples = [(5, 99), (5, 10), (5, 101), (30, -1), (65, 70), (130, 50), (191, 40)]
    rows = [(1, at(minute), moisture, None, 4) for minute, moisture in samples]
    interpolated = [
        (at(minute), pytest.approx(minute + 5), True) for minute in range(10, 70, 10)
    ]
    assert run(analysis.regular_grid_fill, readings=rows) == [
        (1, "raw_moisture_pct", *point)
        for point in [*interpolated, (at(130), 50, False)]
    ]


def test_completeness_counts_only_in_service_slots(run):
    probes = [(1, *[None] * 5, at(5), at(40)), (2,), (3, *[None] * 5, at(1440))]
    samples = [(7, 30), (10, None), (19, 30), (20, None), (40, 30)]
    rows = [(1, at(minute), moisture, 5, 4) for minute, moisture in samples] + [
        (9, at(2880), 30, 5, 4)
    ]
    assert run(faults.daily_completeness, readings=rows, probes=probes) == [
        (1, date(2026, 6, 1), 3, 2, 1),
        (2, date(2026, 6, 1), 144, 0, 0),
        (2, date(2026, 6, 3), 144, 0, 0),
        (3, date(2026, 6, 3), 144, 0, 0),
    ]


def test_sensor_health_uses_highest_priority_matching_status(run):
    rows = [
        (2, at(0), 101, 5, 4),
        (3, at(179), None, None, 2),
        (4, at(180), None, None, 2),
        *build_temperature_telemetry([5] * 11, probe=5, start=190),
        (5, at(300), 101, 5, 2),
        (6, at(300), 101, 5, 2),
        (7, at(300), 30, None, 2),
        (8, at(300), 101, 5, 2),
        (8, at(300), 30, 6, 3),
    ]
    probes = [(1,), (2, *[None] * 6, at(300)), (3, *[None] * 6, at(301))]
    assert run(quality.sensor_health_table, readings=rows, probes=probes) == [
        (1, True, 0, 0, None, None, "never_reported"),
        (2, True, 1, 1, at(0), 4, "retired"),
        (3, True, 1, 1, at(179), 2, "silent"),
        (4, False, 1, 1, at(180), 2, "dropout"),
        (5, False, 12, 12, at(300), 2, "frozen"),
        (6, False, 1, 1, at(300), 2, "invalid"),
        (7, False, 1, 0, at(300), 2, "low_battery"),
        (8, False, 2, 1, at(300), 3, "ok"),
    ]
