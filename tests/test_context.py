"""Tests for jobs that read only the days around a change, using histories with multi-day runs."""

from random import Random

import pytest
from pyspark.sql import functions as F

from probewatch.functions.times import utc_day
from probewatch.operators.context import (
    build_context_series,
    count_by_day,
    get_context_readings,
)
from probewatch.operators.series import SLICE_ROWS_SETTING
from probewatch.queries import catalog
from probewatch.schema import TIMESTAMP
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.rows import (
    at,
    assign_reading_ids,
    create_readings_df,
    build_temperature_telemetry,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory):
    """Write a dataset with a few readings per day and run lengths near the frozen threshold.

    Some readings arrive weeks late or are still pending in CSV lines.
    """
    rng, arrivals, lines = Random(6), [], ["header"]
    for probe in range(80):
        minutes, temp = 0, 5
        while minutes < 28 * 1440:
            temp = 11 - temp
            for _ in range(rng.randint(5, 14)):
                minutes += rng.choice([0, 60, 240, 600])
                delay = rng.randint(0, 40_000) if rng.random() < 0.02 else 0
                arrivals.append((minutes + delay, (probe, at(minutes), 30, temp, 4)))
                if rng.random() < 0.015:
                    lines.append(f"{probe},{at(minutes)},30,{rng.choice([5, 6, ''])},4")
    # With one reading per day, loading whole days adds no context rows beyond those requested.
    arrivals += [(1440 * day, (-1, at(1440 * day), 30, 5, 4)) for day in range(28)]
    lines.append(f"-1,{at(1440 * 28)},30,5,4")
    tables = {
        "readings": assign_reading_ids(row for _, row in sorted(arrivals)),
        "csv_lines": [(1, line_no, text) for line_no, text in enumerate(lines)],
    }
    return write_tables(tmp_path_factory.mktemp("sparse"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "clean_table_incremental",
        "stream_frozen_alerts",
        "frozen_flag_revisions",
        "daily_qa_backfill",
    ],
)
def test_partial_history_results_match_full_history(spark, sparse_dir, name):
    expected = run_reference_sql(name, sparse_dir)
    assert expected.num_rows
    assert_same_rows(catalog()[name](spark, sparse_dir), expected)


def test_frozen_alerts_match_reference_when_partial_histories_are_sliced(
    sliced, sparse_dir
):
    name = "stream_frozen_alerts"
    assert_same_rows(
        catalog()[name](sliced, sparse_dir), run_reference_sql(name, sparse_dir)
    )


def test_skewed_probes_are_sliced_using_daily_counts(spark):
    spark.conf.set(SLICE_ROWS_SETTING, "50")
    counts_by_probe = {1: 300, 2: 50, None: 200}
    telemetry = [
        row
        for probe, count in counts_by_probe.items()
        for row in build_temperature_telemetry([5] * count, probe)
    ]
    readings_df = create_readings_df(spark, telemetry).withColumn(
        "day", utc_day(TIMESTAMP)
    )
    series = build_context_series(readings_df, count_by_day(readings_df), reach=3)
    slice_counts_df = series.split(readings_df).groupBy(*series.partition).count()
    assert collect_tuples(slice_counts_df.select("count")) == [(50,)] * 11


def test_context_stops_expanding_at_required_row_count(spark):
    counts_by_day = {1: 5, 2: 1, 3: 1, 10: 2, 11: 4, 12: 3, 13: 1}
    telemetry = [
        (1, at(1440 * (day - 1) + n), 30, 5, 4)
        for day, count in counts_by_day.items()
        for n in range(count)
    ]
    readings_df = create_readings_df(spark, telemetry).withColumn(
        "day", utc_day(TIMESTAMP)
    )
    day_counts_df = count_by_day(readings_df).withColumn("wanted", F.day("day") == 11)
    context_counts_df = (
        get_context_readings(readings_df, day_counts_df, reach=3)
        .groupBy(F.day("day"))
        .count()
    )
    assert dict(collect_tuples(context_counts_df)) == {3: 1, 10: 2, 11: 4, 12: 3}
