"""Tests that splitting a series into slices preserves results and bounds slice size."""

from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, when

from probewatch.operators.series import (
    SLICE,
    SLICE_ROWS_SETTING,
    Series,
    first_after,
    last_before,
    max_before,
    number_rows,
    running_sum,
)
from tests.support.rows import create_df, collect_tuples

SCHEMA = "key bigint, place bigint, value bigint"


@pytest.fixture(scope="module")
def series_values():
    """Return random values by key. Some series are all null across many consecutive slices."""
    rng = Random(3)
    series_specs = [(1, 900, 0.7), (2, 400, 0.02), (None, 90, 1), (3, 60, 0), (4, 1, 1)]
    return {
        key: [
            rng.randint(-50, 50) if rng.random() < non_null_rate else None
            for _ in range(length)
        ]
        for key, length, non_null_rate in series_specs
    }


def create_series_df(spark, series_values):
    rows = [
        (key, *item)
        for key, values in series_values.items()
        for item in enumerate(values)
    ]
    Random(4).shuffle(rows)
    return create_df(spark, SCHEMA, rows)


@pytest.mark.parametrize("slice_rows", [1, 7, 200])
def test_cumulative_aggregates_match_sequential_scan(
    new_session, series_values, slice_rows
):
    df = create_series_df(
        new_session({SLICE_ROWS_SETTING: str(slice_rows)}), series_values
    )
    series = Series.of(df, ["key"], ["place"])
    value_col = col("value")
    assert series.cuts
    result_df = series.accumulate(
        series.split(df),
        total=running_sum(value_col),
        highest=max_before(value_col),
        previous=last_before(value_col),
        following=first_after(value_col),
    )

    actual = collect_tuples(result_df.drop(SLICE))
    assert len(actual) == df.count()
    for key, position, current_value, *aggregates in actual:
        preceding = [
            value for value in series_values[key][:position] if value is not None
        ]
        following = [
            value for value in series_values[key][position + 1 :] if value is not None
        ]
        assert aggregates == [
            sum(preceding) + (current_value or 0),
            max(preceding, default=None),
            preceding[-1] if preceding else None,
            following[0] if following else None,
        ]


@pytest.mark.parametrize(("slice_rows", "reach"), [(1, 1), (7, 5), (200, 3)])
def test_each_row_appears_once_with_full_window_frame(
    new_session, series_values, slice_rows, reach
):
    df = create_series_df(
        new_session({SLICE_ROWS_SETTING: str(slice_rows)}), series_values
    )
    series = Series.of(df, ["key"], ["place"], reach)
    assert series.cuts
    result_df = series.look_around(
        df,
        lambda padded_df, window: padded_df.withColumn(
            "seen", collect_list("place").over(window.rowsBetween(-reach, reach))
        ),
    )

    actual = collect_tuples(result_df.select("key", "place", "seen"))
    assert len(actual) == len({row[:2] for row in actual}) == df.count()
    for key, position, frame_positions in actual:
        positions = range(len(series_values[key]))
        assert frame_positions == list(
            positions[max(position - reach, 0) : position + reach + 1]
        )


def test_default_settings_split_only_hot_key_with_tied_timestamps(spark):
    is_hot_key = col("id") < 700_000
    df = spark.range(2_100_000).select(
        when(is_hot_key, -1).otherwise(col("id") % 1000).alias("key"),
        when(is_hot_key, 0).otherwise(col("id")).alias("time"),
        "id",
    )
    series = Series.of(df, ["key"], ["time", "id"])
    slice_sizes = collect_tuples(
        series.split(df).dropna(subset=SLICE).groupBy("key", SLICE).count()
    )
    assert {key for key, _, _ in slice_sizes} == {-1}
    assert max(size for _, _, size in slice_sizes) < 2_100_000 / 10


def test_number_rows_assigns_global_row_numbers(sliced):
    df = create_df(
        sliced, "name string", [(f'é "{number:03}"',) for number in range(200, 0, -1)]
    )
    numbered_rows = sorted(collect_tuples(number_rows(df, "number", ["name"])))
    assert [number for _, number in numbered_rows] == list(range(1, 201))
