"""Tests for the physical plan properties that determine job scalability."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from probewatch import clean_view
from probewatch.operators.joins import join_by_probe, skew_safe_join
from probewatch.operators.series import SLICE_ROWS_SETTING
from probewatch.queries import analysis, faults, flags, quality
from probewatch.schema import FROZEN_FLAG
from probewatch.sources.tables import read_readings, read_table
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.rows import collect_tuples


def get_physical_plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize("session", ["spark", "sliced"])
def test_clean_view_uses_one_scan_one_shuffle_and_one_sort(request, session, odd_dir):
    clean_df = clean_view(read_readings(request.getfixturevalue(session), odd_dir))
    plan = get_physical_plan(clean_df)
    assert [plan.count(operator) for operator in ("FileScan", "Exchange", "Sort ")] == [
        1,
        1,
        1,
    ]
    assert not re.search("Python|Pandas|Join", plan)
    assert "EqualTo(probe_id,3)" in get_physical_plan(clean_df.where("probe_id = 3"))
    assert "Exchange" not in get_physical_plan(clean_df.drop(FROZEN_FLAG))


def test_decimal_predicate_pushdown_and_column_pruning(spark, odd_dir):
    assert "LessThan(battery_v,2.80)" in get_physical_plan(
        faults.low_battery_summary(spark, odd_dir)
    )
    violations_plan = get_physical_plan(faults.range_violations(spark, odd_dir))
    assert "GreaterThan(raw_moisture_pct,100.00)" in violations_plan
    assert "raw_temp_c" not in violations_plan


def test_hot_probe_filter_is_pushed_down(sliced, odd_dir):
    assert re.search(
        r"PushedFilters: \[[^\]]*In\(probe_id",
        get_physical_plan(flags.run_ids(sliced, odd_dir)),
    )


def test_top_k_limit_is_applied_before_shuffle(spark, odd_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        faults.flagged_sample(spark, odd_dir)
    )
    for query in (faults.review_sample, quality.worst_probes):
        assert re.search(
            r"WindowGroupLimit .*Partial", get_physical_plan(query(spark, odd_dir))
        )


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "SortMergeJoin"), (10**5, "BroadcastHashJoin")]
)
def test_interval_join_respects_broadcast_threshold(
    spark, odd_dir, monkeypatch, limit, join
):
    monkeypatch.setattr("probewatch.operators.intervals.MAX_BROADCAST_CELLS", limit)
    time_slice_df = faults.probe_time_slice(spark, odd_dir)
    assert re.findall(r"\w+Join", get_physical_plan(time_slice_df)) == [join]
    assert_same_rows(time_slice_df, run_reference_sql("probe_time_slice", odd_dir))


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(new_session):
    spark = new_session(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_key = when(col("id") % 4 > 0, 0).otherwise(col("id")).alias("key")
    facts_df = spark.range(100_000, numPartitions=8).select("id", skewed_key)
    joined_df = skew_safe_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    result_df = joined_df.groupBy("key").agg(F.max(col("id") * col("count")))
    result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_hot_probes_use_broadcast_join_and_others_use_sort_merge_join(
    new_session, odd_dir
):
    spark = new_session(
        {SLICE_ROWS_SETTING: "500", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    readings_df = read_readings(spark, odd_dir)
    probes_df = read_table(spark, odd_dir, "probes")
    joined_df = join_by_probe(readings_df, probes_df)
    assert re.findall(r"\w+Join", get_physical_plan(joined_df)) == [
        "BroadcastHashJoin",
        "SortMergeJoin",
    ]
    assert_same_rows(joined_df, readings_df.join(probes_df, "probe_id"))


@pytest.mark.parametrize(
    ("query", "columns", "descending"),
    [
        (quality.qa_by_probe, ["probe_id"], False),
        (quality.sort_by_count, ["total_rows"], True),
        (analysis.sort_readings, ["probe_id", "timestamp_utc", "ingestion_id"], False),
        (faults.range_violations, ["probe_id", "timestamp_utc"], False),
        (faults.probe_time_slice, ["inspection_id", "timestamp_utc"], False),
        (faults.low_battery_summary, ["probe_id"], False),
        (faults.repeated_values, ["repeated_value_count"], True),
        (faults.frozen_summary, ["flagged_rows"], True),
    ],
)
def test_results_are_sorted(spark, odd_dir, query, columns, descending):
    sort_keys = collect_tuples(query(spark, odd_dir).select(*columns))
    assert sort_keys == sorted(sort_keys, reverse=descending)
