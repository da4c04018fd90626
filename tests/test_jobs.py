"""Tests for jobs with persisted output, covering reruns, crash recovery and late-arriving data."""

from datetime import date
from pathlib import Path

from probewatch import Store, clean_view
from probewatch.plans.backfill import DailyReport
from probewatch.plans.gate import publish_passing_days
from probewatch.plans.incremental import IncrementalCleanTable
from probewatch.plans.upsert import CurrentReadings
from probewatch.schema import FROZEN_FLAG, INGESTION_ID, TEMP, TIMESTAMP
from tests.support.compare import assert_same_rows
from tests.support.faults import stopped_after_writing
from tests.support.rows import (
    at,
    create_readings_df,
    build_temperature_telemetry,
    collect_tuples,
)

JUNE_DATES = [date(2026, 6, day) for day in range(1, 15)]


def build_daily_telemetry(values):
    return [(1, at(1440 * day), 30, value, 4) for day, value in enumerate(values)]


def test_backfill_resumes_and_reruns_only_selected_days(spark, tmp_path):
    report = DailyReport(spark, str(tmp_path))
    frozen_df = create_readings_df(spark, build_daily_telemetry([5] * 12 + [6]))

    def get_daily_frozen_counts():
        return [row[-1] for row in sorted(collect_tuples(report.read()))]

    with stopped_after_writing("daily_qa", skip=1):
        report.run(frozen_df, JUNE_DATES[0], JUNE_DATES[-1], days_per_commit=1)
    assert get_daily_frozen_counts() == [1]
    assert (
        report.run(frozen_df, JUNE_DATES[0], JUNE_DATES[-1], only_missing=True)
        == JUNE_DATES[1:13]
    )
    assert get_daily_frozen_counts() == [1] * 12 + [0]

    # The corrected history has no frozen run and no reading on the third day.
    assert (
        report.run(
            create_readings_df(spark, build_daily_telemetry([1, 2])),
            JUNE_DATES[1],
            JUNE_DATES[2],
        )
        == JUNE_DATES[1:3]
    )
    assert get_daily_frozen_counts() == [1, 0] + [1] * 9 + [0]
    latest_version_dir = Path(report.store.snapshot().folders("daily_qa")[-1]).parent
    assert [path.name for path in latest_version_dir.glob("day=*")] == [
        "day=2026-06-02"
    ]


def test_rerun_replaces_day_partition(spark, tmp_path):
    report = DailyReport(spark, str(tmp_path))
    readings_df = create_readings_df(spark, build_daily_telemetry([1, 2, 3]))
    report.run(readings_df, JUNE_DATES[0], JUNE_DATES[2])
    report.run(readings_df, JUNE_DATES[1], JUNE_DATES[1])
    assert (
        sorted(row[0] for row in collect_tuples(report.store.read("daily_qa")))
        == JUNE_DATES[:3]
    )
    assert report.store.expired_folders() == [
        f"{tmp_path}/daily_qa/table_version=1/day={JUNE_DATES[1]}"
    ]


def test_quality_gate_threshold_is_inclusive(spark, tmp_path):
    def build_day_rows(day_offset, invalid_count):
        return [
            (
                1,
                at(1440 * day_offset + step),
                999 if step < invalid_count else 30,
                step,
                4,
            )
            for step in range(100)
        ]

    passing_rows = build_day_rows(0, invalid_count=1)
    failing_rows = build_day_rows(1, invalid_count=2)
    results_df = publish_passing_days(
        create_readings_df(spark, passing_rows + failing_rows), str(tmp_path)
    )

    assert collect_tuples(results_df.filter("NOT passed")) == [
        (JUNE_DATES[1], "invalid", 100, 2, False, False)
    ]
    store = Store(spark, str(tmp_path))
    assert_same_rows(
        store.read("published"), clean_view(create_readings_df(spark, passing_rows))
    )
    assert_same_rows(
        store.read("held_back"), clean_view(create_readings_df(spark, failing_rows))
    )


def test_late_readings_set_and_clear_stored_frozen_flags(spark, tmp_path):
    table = IncrementalCleanTable(spark, str(tmp_path))

    def count_frozen_rows():
        return table.read().filter(FROZEN_FLAG).count()

    def count_last_written_rows():
        insert_and_update_dirs = table.store.snapshot().folders("clean")[-2:]
        return sum(spark.read.parquet(path).count() for path in insert_and_update_dirs)

    table.update(
        create_readings_df(spark, build_daily_telemetry([5] * 11 + list(range(6, 60))))
    )
    assert count_frozen_rows() == 0

    run_completing_df = create_readings_df(
        spark, build_temperature_telemetry([5], start=-10), first_id=100
    )
    with stopped_after_writing("clean"):
        table.update(run_completing_df)
    assert count_frozen_rows() == 0
    for _ in range(2):
        table.update(run_completing_df)
        assert (count_frozen_rows(), count_last_written_rows()) == (12, 12)

    table.update(
        create_readings_df(
            spark, build_temperature_telemetry([None], start=1440 * 9 + 5), first_id=101
        )
    )
    assert (count_frozen_rows(), count_last_written_rows()) == (0, 13)
    before_compaction_df = table.read()
    assert_same_rows(table.store.read("clean").drop("day"), before_compaction_df)
    table.compact()
    assert_same_rows(table.read(), before_compaction_df)


def test_out_of_order_ingestion_id_is_stored_once(spark, tmp_path):
    table = IncrementalCleanTable(spark, str(tmp_path))
    for first_id in (100, 50, 50):
        table.update(
            create_readings_df(spark, build_temperature_telemetry([5]), first_id)
        )
    assert sorted(collect_tuples(table.read().select(INGESTION_ID))) == [(50,), (100,)]


def test_latest_file_takes_precedence_across_merges(spark, tmp_path):
    table = CurrentReadings(spark, str(tmp_path))
    table.rebuild(create_readings_df(spark, build_temperature_telemetry([5])))
    steps = [(1, 6, (6, "updated")), (2, 7, (7, "updated")), (1, 6, (7, "updated"))]
    for file_id, value, expected in [*steps, (3, 5, (5, "unchanged"))]:
        table.merge(
            create_readings_df(
                spark, build_temperature_telemetry([value]), first_id=file_id
            ),
            order=[INGESTION_ID],
        )
        assert collect_tuples(
            table.store.read("current_readings").select(TEMP, "outcome")
        ) == [expected]


def test_merge_is_idempotent_and_recovers_from_crash(spark, tmp_path):
    table = CurrentReadings(spark, str(tmp_path))
    table.rebuild(
        create_readings_df(
            spark,
            build_temperature_telemetry([9]) + build_temperature_telemetry([1, 2, 3]),
        )
    )
    original_rows = build_temperature_telemetry([8, 8, 8], start=10)
    corrected_rows = build_temperature_telemetry([2, None], start=10)
    updates_df = create_readings_df(spark, original_rows + corrected_rows)

    def collect_current_rows():
        return collect_tuples(table.read().orderBy(TIMESTAMP).select(TEMP, "outcome"))

    with stopped_after_writing("current_readings"):
        table.merge(updates_df, order=[INGESTION_ID])
    assert collect_current_rows() == [
        (1, "unchanged"),
        (2, "unchanged"),
        (3, "unchanged"),
    ]
    for _ in range(2):
        table.merge(updates_df, order=[INGESTION_ID])
        assert collect_current_rows() == [
            (1, "unchanged"),
            (2, "unchanged"),
            (None, "updated"),
            (8, "inserted"),
        ]
