"""Boundary tests for the invalid moisture, dropout and frozen temperature rules."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from probewatch import Rules, apply_rules, clean_view, qa_by_probe
from probewatch.operators.cleaning import apply_row_rules
from probewatch.operators.lines import parse_lines
from probewatch.operators.runs import add_frozen_flag
from probewatch.schema import (
    CLEAN_MOISTURE,
    DROPOUT_FLAG,
    FROZEN_FLAG,
    INVALID_FLAG,
    TIMESTAMP,
)
from tests.support.rows import (
    at,
    create_df,
    create_readings_df,
    build_temperature_telemetry,
    collect_tuples,
)

# Maps raw "moisture,temperature,voltage" to the expected (clean moisture, invalid flag, dropout flag).
ROW_CASES = {
    "0,15,4": (Decimal("0"), False, False),
    "-0.004,15,4": (Decimal("0"), False, False),
    "-0.005,15,4": (None, True, False),
    "100.004,15,4": (Decimal("100"), False, False),
    "100.005,15,4": (None, True, False),
    ",,2.79": (None, False, True),
    ",,2.795": (None, False, False),
    ",15,2.4": (None, False, False),
    "999,,2.4": (None, True, False),
}

# Each case is (temperatures for one probe, expected number of frozen readings).
RUN_CASES = [
    ([5] * 11, 0),
    ([5] * 12, 12),
    ([4] + [5] * 12 + [6], 12),
    ([5] * 6 + [None] + [5] * 6, 0),
    ([None] * 20, 0),
    ([5] * 12 + [None], 12),
    ([5] * 6 + [6] + [5] * 6, 0),
    ([5] * 12 + [6] + [5] * 12, 24),
    ([5] * 6, 0),
    ([5] * 6, 0),
]


def count_frozen_by_probe(readings_df):
    return [row[-1] for row in collect_tuples(qa_by_probe(clean_view(readings_df)))]


def test_row_rules_apply_to_rounded_values(spark):
    lines = [(f"1,2026-06-01 00:00:00,{values}",) for values in ROW_CASES]
    flagged_df = apply_row_rules(
        parse_lines(create_df(spark, "line_text string", lines))
    )
    assert collect_tuples(
        flagged_df.select(CLEAN_MOISTURE, INVALID_FLAG, DROPOUT_FLAG)
    ) == list(ROW_CASES.values())


def test_frozen_run_boundaries(spark):
    rows = [
        row
        for probe, (temps, _) in enumerate(RUN_CASES)
        for row in build_temperature_telemetry(temps, probe)
    ]
    assert count_frozen_by_probe(create_readings_df(spark, rows)) == [
        frozen_count for _, frozen_count in RUN_CASES
    ]


def test_time_gap_does_not_end_run(spark):
    rows = build_temperature_telemetry([5] * 6) + build_temperature_telemetry(
        [5] * 6, start=1440
    )
    assert count_frozen_by_probe(create_readings_df(spark, rows)) == [12]


def test_ingestion_order_breaks_timestamp_ties(spark):
    rows = []
    for probe, tied_temps in enumerate([(5, 6), (6, 5)]):
        rows += build_temperature_telemetry([5] * 11, probe) + [
            (probe, at(110), 30, temp, 4) for temp in tied_temps
        ]
    assert count_frozen_by_probe(create_readings_df(spark, rows)) == [12, 0]


def test_flag_columns_are_not_nullable(spark):
    schema = apply_rules(create_readings_df(spark, [])).schema
    assert not any(
        schema[flag].nullable for flag in (INVALID_FLAG, DROPOUT_FLAG, FROZEN_FLAG)
    )


def test_frozen_rule_supports_custom_columns_and_types(sliced):
    levels = ["low"] * 2 + ["high"] * 40 + ["low", "high"] * 10
    rows = [
        (site, unit, at(step), level)
        for site in ("north", None)
        for unit in (1, 2)
        for step, level in enumerate(levels)
    ]
    gauges_df = create_df(
        sliced, f"site string, unit int, {TIMESTAMP} timestamp, level string", rows
    )
    gauges_df = gauges_df.withColumn(TIMESTAMP, col(TIMESTAMP).cast("timestamp_ntz"))
    flagged_df = add_frozen_flag(
        gauges_df, ["site", "unit"], [TIMESTAMP], "level", min_run=3, out="stuck"
    )
    assert flagged_df.columns == [*gauges_df.columns, "stuck"]
    assert flagged_df.filter("stuck").count() == 4 * 40


@pytest.mark.parametrize("limits", [{"moisture_min": 101}, {"frozen_run_rows": 0}])
def test_invalid_limits_are_rejected(limits):
    with pytest.raises(ValueError):
        Rules(**limits)
