"""Small synthetic tables that cover the jobs' boundary conditions.

Cases include duplicate timestamps, run lengths of 11, 12 and 13, gaps within a microsecond of each
threshold, late-arriving data, a probe with a stuck clock, pre-1970 timestamps, intervals that end
in year 9999, and deliberately corrupted logger lines.
"""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import islice
from random import Random

from probewatch.schema import METRICS
from probewatch.sources.logger_files import STANDARD_HEADER
from tests.support.rows import START, at

STUCK_CLOCK_PROBE = 77

_TICK = timedelta(microseconds=1)
_PROBES = [-5, 0, 1, 2, 3, 4, 5, 6, 2**62]
_EDGE_CASE_INTERVALS = [
    timedelta(minutes=minutes) + ticks * _TICK
    for minutes in (0, 30, 60, 120)
    for ticks in (0, 1)
]
_RUN_LENGTHS = [1, 2, 3, 6, 11, 12, 13, 24, 30]

_VALID_FIELDS = [
    ['"3"', " +4 ", "0006"],
    [
        "2026-06-01T02:00:00+02",
        "2026-06-01 00:10:00.5Z",
        '" 2026-05-31 21:00:00-03:30"',
    ],
    ["", '""', "100.005", "-0.004", "999.994", ".5", "27.", "2915E-2", "1e-30"],
    ["  ", "12.495", "12.504", "-3e1", "+2.675"],
    ["2.795", "2.794", "99.994", "0"],
]
_INVALID_FIELDS = [
    ["", "1.0", "P-1", "9223372036854775808"],
    [
        "",
        "2026-02-30 00:00:00",
        "2026-06-01",
        "2026-06-01 24:00:00",
        "2026-06-01 00:00:00.1234567",
    ],
    ["999.995", "NaN", '"1,5"', "1.2.3", "4e7", '"7', "１２"],
    ["Infinity", "9.5d", "-", ".", "1e", ' "5" ', "5\t"],
    ["", "100", "99.995", "3.9V"],
]
_MALFORMED_LINES = [
    STANDARD_HEADER,
    "1,2026-06-01 00:00:00,1,2",
    "1;2;3;4;5",
    ",,,,,",
    '#"x' * 3000,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = Random(seed)
    readings = _generate_readings(rng)
    return {
        "readings": readings,
        "csv_lines": _generate_csv_lines(rng, readings),
        "probes": _generate_probes(rng),
        "probe_models": [
            (1, "wide", -50, 110, 3, 24),
            (2, None, None, 55, None, 1),
            (3, "Wide ", 40, 20, 2.5, 0),
            (4, "blank"),
        ],
        "reading_patches": [
            (
                index * 3,
                *_sample_probe_time_range(rng, readings),
                _sample_metric_name(rng),
                value,
            )
            for index, value in enumerate([None, 2.4, 12.5, 999, -99.99, 100] * 12)
        ],
        "chart_panels": [
            (panel_id, rng.choice([*_PROBES, 404]), _sample_metric_name(rng), *limits)
            for panel_id, limits in enumerate(
                [(None, None), (0, 100), (2.8, None), (40, 10)] * 5
            )
        ],
        "inspections": _generate_inspections(rng, readings),
    }


def _generate_sensor_values(rng: Random) -> Iterator[tuple]:
    """Yield (moisture, temperature, voltage) tuples indefinitely, mixing healthy and faulty runs."""
    voltage = 4.1
    while True:
        fault = rng.choice(
            ["none", "frozen", "frozen", "flicker", "hung", "outage", "holes"]
        )
        frozen_temp = rng.choice([12.5, 12.5, 0, -127])
        voltage = (
            voltage - 0.11 if voltage > 3 else voltage + rng.choice([0.49, 0.5, 1.1])
        )
        for _ in range(rng.choice(_RUN_LENGTHS)):
            moisture = rng.uniform(28, 32)
            temp = rng.uniform(8, 16)
            if rng.random() < 0.15:
                moisture = rng.choice([None, 0, 100, -0.01, 100.01, 999, 42.01, 61])
            low_voltage = rng.choice([2.4, 2.79, 2.79, 2.8])
            yield {
                "none": (moisture, temp, voltage),
                "frozen": (moisture, frozen_temp, voltage),
                "flicker": (
                    moisture,
                    frozen_temp + rng.choice([0, 0.01, 0.02]),
                    voltage,
                ),
                "hung": (150, frozen_temp, voltage),
                "outage": (None, None, low_voltage),
                "holes": (
                    moisture,
                    rng.choice([None, frozen_temp]),
                    rng.choice([low_voltage, voltage]),
                ),
            }[fault]


def _generate_readings(rng: Random) -> list[tuple]:
    start_times = {
        **dict.fromkeys(_PROBES, START),
        8: datetime(1969, 12, 31, 20, 0, 7, tzinfo=UTC),
    }
    arrivals = []
    for probe, timestamp in start_times.items():
        for index, values in enumerate(
            islice(_generate_sensor_values(rng), rng.randint(120, 260))
        ):
            delay = rng.uniform(0, 150) if rng.random() < 0.1 else 0
            arrivals.append((index + delay, (probe, timestamp, *values)))
            timestamp += (
                rng.choice(_EDGE_CASE_INTERVALS)
                if rng.random() < 0.1
                else timedelta(minutes=10)
            )
            if rng.random() < 0.004:
                timestamp += timedelta(days=3)
            if rng.random() < 0.3:
                timestamp = timestamp.replace(microsecond=0)
    for index, values in enumerate(islice(_generate_sensor_values(rng), 900)):
        arrivals.append((index / 4, (STUCK_CLOCK_PROBE, at(600), *values)))
    # One reading per day, so that a single run spans many days.
    arrivals += [(day * 15, (9, at(day * 1440), 30, 7, 3.9)) for day in range(14)]
    arrivals.append((0, (10, START, None, None, 3.3)))
    arrivals.sort(key=lambda arrival: arrival[0])
    return [(index * 7 - 50, *row) for index, (_, row) in enumerate(arrivals)]


def _generate_csv_lines(rng: Random, readings: list[tuple]) -> list[tuple]:
    def generate_line(field_variants: list[list[str]] | None = None) -> str:
        _, probe, timestamp, *values = rng.choice(readings)
        metric_fields = ("" if value is None else f"{value:.2f}" for value in values)
        fields = [str(probe), f"{timestamp:%Y-%m-%d %H:%M:%S.%f}", *metric_fields]
        if field_variants:
            index = rng.randrange(len(fields))
            fields[index] = rng.choice(field_variants[index])
        return ",".join(fields)

    valid_lines = [generate_line(rng.choice([None, _VALID_FIELDS])) for _ in range(300)]
    invalid_lines = [generate_line(_INVALID_FIELDS) for _ in range(150)]
    lines_by_file = {
        -3: [STANDARD_HEADER, *valid_lines[:200], "", "   ", *valid_lines[200:]],
        2: ["", *valid_lines[:20]],
        9: [
            "probe_id,timestamp_utc,raw_temp_c,raw_moisture_pct, battery_v",
            *valid_lines[:40],
            *invalid_lines[:20],
        ],
        10: [
            'unit,,"moisture, pct"',
            "1,x,",
            "2,2026-06-01 00:00:00,",
            *valid_lines[:3],
        ],
        11: [STANDARD_HEADER],
        12: ["  ", "", " "],
        13: ["another header", "", *valid_lines[:20]],
        14: [STANDARD_HEADER, *reversed(valid_lines[:20])],
        100: [STANDARD_HEADER, *valid_lines[:9], *invalid_lines, *_MALFORMED_LINES],
        101: [
            "probe_id,probe_id,raw_moisture_pct,raw_temp_c,battery_v",
            *valid_lines[:5],
        ],
        102: ["battery_v,raw_temp_c,raw_moisture_pct,timestamp_utc,probe_id"]
        + [
            ",".join(reversed(line.split(",")))
            for line in valid_lines[:60] + invalid_lines[:40]
        ],
        2**40: [valid_lines[0], *valid_lines[:20]],
    }
    rows = [
        (file_id, index * 1000 - 4, line)
        for file_id, lines in lines_by_file.items()
        for index, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _generate_probes(rng: Random) -> list[tuple]:
    coordinates = [
        (0, 0),
        (200, 0),
        (320, 160),
        (-1, -1),
        (141, 142),
        (None, 5),
        (0, 0),
        (521, 160),
    ]
    service_periods = [
        (None, None),
        (at(5), at(1440)),
        (at(600), at(600) + _TICK),
        (at(9), at(-9)),
    ]
    return [
        (
            probe,
            rng.choice([1, 1, 1, 1, 2, None]),
            rng.choice([1, 1, 1, 1, 2, None]),
            rng.choice([1, 2, 3, 4, 99, None]),
            *rng.choice(coordinates),
            *rng.choice(service_periods),
        )
        for probe in [*_PROBES[1:], STUCK_CLOCK_PROBE, 9, 404]
    ]


def _generate_inspections(rng: Random, readings: list[tuple]) -> list[tuple]:
    verdicts = ["ok", " OK", "power", "Stuck ", "wiring", "", "  ", None]
    rows = [
        (index, *_sample_probe_time_range(rng, readings), rng.choice(verdicts))
        for index in range(80)
    ]
    return [
        *rows,
        (80, 1, None, at(90), "ok"),
        (81, 1, at(0), None),
        (82, 404, at(0), at(9), "ok"),
    ]


def _sample_probe_time_range(rng: Random, readings: list[tuple]) -> tuple:
    """Return a random (probe, start, end) range that starts at one of the probe's readings."""
    _, probe, start, *_ = rng.choice(readings)
    if rng.random() < 0.05:
        return probe, start, datetime(9999, 12, 31, tzinfo=UTC)
    return (
        probe,
        start,
        start + rng.choice([*_EDGE_CASE_INTERVALS, timedelta(hours=9), -_TICK]),
    )


def _sample_metric_name(rng: Random) -> str:
    return rng.choice([*METRICS, *METRICS, "RAW_TEMP_C", "battery_v ", "probe_id"])
