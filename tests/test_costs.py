"""Shuffle cost tests that simulate large tables by lowering the size thresholds."""

import pytest
from pyspark.sql.functions import col, floor, lit, nullif

from probewatch import clean_view
from probewatch.operators.constraints import check_constraints
from probewatch.operators.inspections import (
    get_inspected_readings,
    summarize_inspection_windows,
)
from probewatch.operators.reports import qa_by_probe
from probewatch.operators.series import SLICE_ROWS_SETTING
from probewatch.operators.sieve import cannot_match, may_match
from probewatch.plans.incremental import IncrementalCleanTable
from probewatch.plans.reporting import update_qa_reports
from probewatch.plans.upsert import CurrentReadings
from probewatch.queries import analysis, flags
from probewatch.schema import INGESTION_ID, PROBE_ID, TEMP, TIMESTAMP
from probewatch.sources.staging import StagingTable
from probewatch.streaming.rows import Deduplicator
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.cost import (
    generate_daily_readings,
    reading_at_most,
    receiving_at_most,
    shuffling_at_most,
)
from tests.support.rows import (
    at,
    create_df,
    assign_reading_ids,
    create_readings_df,
    build_temperature_telemetry,
    collect_tuples,
    write_tables,
)

PROBES = 100
DAY_ROWS = 144 * PROBES
TASK_ROWS = 600


@pytest.fixture
def large(new_session, monkeypatch):
    """Create a session that forces the large-table code paths and disables auto broadcast joins."""
    monkeypatch.setattr("probewatch.operators.grouping.TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr("probewatch.storage.store.SIFT_FROM_BYTES", 0)
    return new_session({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    """Write `DAY_ROWS` in-order readings over 36 days, then a skewed probe and two late rows."""
    regular_rows = [
        (
            probe,
            at(2160 * (step // 6) + 7 * (step % 6)),
            step,
            step // (1 + probe % 15),
            4,
        )
        for step in range(144)
        for probe in range(PROBES)
    ]
    skewed_rows = [(PROBES, at(step / 10), 30, step // 13, 4) for step in range(1_000)]
    rows = assign_reading_ids(
        [*regular_rows, *skewed_rows, regular_rows[0], (14, at(2161), 30, None, 4)]
    )
    return write_tables(tmp_path_factory.mktemp("fleet"), {"readings": rows})


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_bloom_filter_has_no_false_negatives(spark, kind):
    df = spark.range(5_000).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key % 100 = 0 OR key IS NULL").select(col("key").cast(kind))
    candidates_df, excluded_df = (
        filter_fn(df, keys_df, ["key"], words=8)
        for filter_fn in (may_match, cannot_match)
    )
    assert keys_df.exceptAll(candidates_df).isEmpty()
    assert candidates_df.count() + excluded_df.count() == 5_000
    assert kind == "int" or candidates_df.count() < 500


def test_readings_far_from_inspection_windows_are_not_shuffled(large, monkeypatch):
    readings_df = generate_daily_readings(large, PROBES)
    windows = [(probe, probe, at(60), at(60 + probe)) for probe in range(PROBES)]
    inspections_df = create_df(large, "inspections", windows)
    expected = collect_tuples(get_inspected_readings(readings_df, inspections_df))
    monkeypatch.setattr("probewatch.operators.intervals.MAX_BROADCAST_CELLS", 100)
    with shuffling_at_most(large, DAY_ROWS / 2):
        assert (
            collect_tuples(get_inspected_readings(readings_df, inspections_df))
            == expected
        )


def test_inspection_summary_scans_staging_once_and_detects_runs_beyond_window(
    spark, tmp_path
):
    staging = StagingTable(spark, str(tmp_path))
    staging.append(
        generate_daily_readings(spark, PROBES).withColumn(TEMP, floor(col(TEMP) / 12))
    )
    windows = [(probe, probe, at(120), at(130)) for probe in range(PROBES)]
    inspections_df = create_df(spark, "inspections", windows)
    with reading_at_most(spark, 1.5 * DAY_ROWS):
        summaries = collect_tuples(
            summarize_inspection_windows(
                staging.flagged(probes=inspections_df), inspections_df
            )
        )
    assert sorted(summaries) == [
        (n, n, 2, 0, 0, 2, 144 * n + 12, 144 * n + 13) for n in range(PROBES)
    ]


def test_qa_update_for_all_probes_does_not_shuffle_full_history(large, tmp_path):
    staging = StagingTable(large, f"{tmp_path}/staging")
    reports_path = f"{tmp_path}/reports"
    # The histories end in runs of 0 to 29 rows, which the new batch extends or splits.
    history = [
        build_temperature_telemetry([*range(300 - probe), *[-5] * probe], probe)
        for probe in range(30)
    ]
    late_telemetry = [
        build_temperature_telemetry([None], probe, 2995 - 5 * probe)
        for probe in range(12, 30, 2)
    ]
    new_telemetry = [
        build_temperature_telemetry([-5], probe, 3000) for probe in range(31)
    ]
    staging.append(create_readings_df(large, sum(history, [])))
    update_qa_reports(staging, reports_path)
    staging.append(
        create_readings_df(
            large, sum(late_telemetry + new_telemetry, []), first_id=10**6
        )
    )
    with shuffling_at_most(large, 30 * 300 / 2):
        reports = update_qa_reports(staging, reports_path)
    assert_same_rows(
        reports.by_probe.drop("appended_rows"), qa_by_probe(staging.flagged())
    )


def test_current_readings_are_deduplicated_before_single_shuffle(large, tmp_path):
    table = CurrentReadings(large, str(tmp_path))
    duplicates_df = create_readings_df(
        large, build_temperature_telemetry([77]) * DAY_ROWS, first_id=10**6
    )
    updates_df = create_readings_df(
        large,
        build_temperature_telemetry([77, 78])
        + build_temperature_telemetry([79], start=5),
    )
    with shuffling_at_most(large, 1.2 * DAY_ROWS):
        table.rebuild(generate_daily_readings(large, PROBES).unionByName(duplicates_df))
        table.merge(updates_df, order=[INGESTION_ID])
        actual = collect_tuples(table.read().select(TEMP, "outcome"))
    assert len(actual) == DAY_ROWS + 1
    changed_rows = sorted(row for row in actual if row[1] != "unchanged")
    assert changed_rows == [(78, "updated"), (79, "inserted")]


def test_resampling_skewed_probe_does_not_reshuffle_other_probes(large, fleet_dir):
    large.conf.set(SLICE_ROWS_SETTING, "800")
    grid_df = analysis.regular_grid_fill(large, fleet_dir)
    with shuffling_at_most(large, 1.2 * DAY_ROWS):
        assert_same_rows(grid_df, run_reference_sql("regular_grid_fill", fleet_dir))


def test_clean_table_shuffles_batch_once_and_limits_history_shuffle(large, tmp_path):
    table = IncrementalCleanTable(large, str(tmp_path))
    history_df = generate_daily_readings(large, 2 * PROBES)
    new_probe_rows = [
        (probe, at(0), 30, 5, 4) for probe in range(1_000, 1_000 + 2 * PROBES)
    ]
    late_df = create_readings_df(
        large,
        new_probe_rows + build_temperature_telemetry([0] * 11, start=-110),
        first_id=10**6,
    )
    with shuffling_at_most(large, 1.5 * 2 * DAY_ROWS):
        table.update(history_df)
    with shuffling_at_most(large, DAY_ROWS / 2):
        table.update(late_df)
    assert_same_rows(
        table.read().drop(INGESTION_ID), clean_view(history_df.unionByName(late_df))
    )


def test_deduplication_shuffles_batch_once_and_limits_history_shuffle(large, tmp_path):
    deduplicator = Deduplicator(large, str(tmp_path))
    readings_df = generate_daily_readings(large, 2 * PROBES)
    is_morning = col(TIMESTAMP) < lit(at(720))
    duplicates_df = readings_df.filter(col(INGESTION_ID) < 144).withColumn(
        INGESTION_ID, lit(10**10)
    )
    with shuffling_at_most(large, 1.5 * 2 * DAY_ROWS):
        for batch_df in (
            readings_df.filter(is_morning),
            readings_df.filter(~is_morning).unionByName(duplicates_df),
        ):
            with deduplicator.store.commit() as commit:
                deduplicator.absorb(batch_df, commit)
    assert_same_rows(deduplicator.read(), readings_df)


def test_uniqueness_check_has_bounded_task_size(large):
    duplicates_df = create_readings_df(
        large,
        build_temperature_telemetry([5]) * 2_000
        + [(1, None)] * 3
        + build_temperature_telemetry([5], 2),
    )
    readings_df = generate_daily_readings(large, PROBES).unionByName(duplicates_df)
    results_df = check_constraints(
        readings_df, unique={"instant": [PROBE_ID, TIMESTAMP]}
    )
    with receiving_at_most(large, TASK_ROWS):
        assert collect_tuples(results_df) == [
            ("unique:instant", DAY_ROWS + 2_004, 2_001)
        ]


@pytest.mark.parametrize("query", [flags.run_lengths, flags.attach_run_length])
def test_run_length_queries_have_bounded_task_size(large, fleet_dir, query):
    large.conf.set(SLICE_ROWS_SETTING, "300")
    runs_df = query(large, fleet_dir)
    with receiving_at_most(large, 1.1 * TASK_ROWS):
        assert_same_rows(runs_df, run_reference_sql(query.__name__, fleet_dir))


def test_assigning_ids_and_staging_new_rows_takes_one_shuffle(large, tmp_path):
    staging = StagingTable(large, str(tmp_path))
    readings_df = generate_daily_readings(large, PROBES)
    with shuffling_at_most(large, 1.2 * DAY_ROWS):
        staging.append_new(
            readings_df.withColumnRenamed(INGESTION_ID, "arrival"), order=["arrival"]
        )
    assert staging.next_id() == DAY_ROWS + 1
    assert_same_rows(
        staging.scan(), readings_df.withColumn(INGESTION_ID, col(INGESTION_ID) + 1)
    )
