"""Tests for computing slice boundaries from a sample too large for a single task."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, when

from probewatch.operators import series
from probewatch.operators.series import SLICE_ROWS_SETTING, Series

ROWS, SLICE_ROWS, REACH = 30_000, 200, 3


@pytest.mark.parametrize("keys", [["key"], []])
def test_slicing_preserves_window_results_and_bounds_partition_size(
    new_session, monkeypatch, keys
):
    monkeypatch.setattr(series, "_SAMPLES_PER_TASK", 2_000)
    max_partition_sizes = []
    original_split = Series.split

    def spy_split(self, sample_df):
        split_df = original_split(self, sample_df)
        max_partition_sizes.append(
            split_df.groupBy(*self.partition).count().agg(F.max("count")).first()[0]
        )
        return split_df

    monkeypatch.setattr(Series, "split", spy_split)
    spark = new_session({SLICE_ROWS_SETTING: str(SLICE_ROWS)})
    skewed_key = when(col("id") % 20 == 0, 1).when(col("id") % 999 == 0, 2)
    input_df = spark.range(ROWS).withColumn("key", skewed_key)
    sliced_series = Series.of(input_df, keys, ["id"], REACH)
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 4_000

    def add_lag_and_lead(df, window):
        lag_id = lag("id", REACH).over(window)
        lead_id = lead("id", REACH).over(window)
        return df.withColumns({"before": lag_id, "after": lead_id})

    actual_df = sliced_series.look_around(input_df, add_lag_and_lead)
    expected_df = add_lag_and_lead(input_df, Series(keys, ["id"]).window)
    assert sorted(actual_df.select(expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )
    assert (
        actual_df.groupBy(*sliced_series.partition)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 3 * SLICE_ROWS
    )
