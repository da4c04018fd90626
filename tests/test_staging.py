"""Tests for staging views, split points, compaction, time slices and reports across sessions and loads."""

import pytest

from probewatch import Rules, StagingTable, Store, clean_view
from probewatch.cli import main
from probewatch.errors import ReconciliationError
from probewatch.operators.inspections import summarize_inspection_windows
from probewatch.operators.series import SLICE_ROWS_SETTING
from probewatch.plans.backfill import DailyReport
from probewatch.plans.incremental import IncrementalCleanTable
from probewatch.plans.load import csv_load
from probewatch.plans.reporting import refresh_from_csv, update_qa_reports
from probewatch.sources.stored_cuts import load_stored_series
from probewatch.storage.compaction import append_to_history, compact_small_writes
from tests.support.compare import assert_same_rows
from tests.support.cost import generate_daily_readings, reading_at_most
from tests.support.faults import stopped_after_writing
from tests.support.rows import (
    at,
    create_df,
    create_readings_df,
    build_temperature_telemetry,
    collect_tuples,
    write_logger_file,
)


@pytest.fixture
def staging(spark, tmp_path):
    return StagingTable(spark, str(tmp_path / "staging"))


def test_clean_view_persists_across_sessions(new_session, staging):
    def count_frozen_in_new_session():
        session = new_session({})
        StagingTable(session, staging.store.path)
        view_exists = session.catalog.tableExists("clean")
        return (
            session.table("clean").filter("frozen_temp_flag").count()
            if view_exists
            else None
        )

    staging.define_clean_view("clean", Rules(frozen_run_rows=3))
    staging.append(
        create_readings_df(staging.spark, build_temperature_telemetry([1, 2, 2, 2]))
    )
    assert count_frozen_in_new_session() == 3
    staging.reset()
    assert count_frozen_in_new_session() is None


def test_appends_extend_stored_split_points_and_keep_flags_correct(sliced, tmp_path):
    staging = StagingTable(sliced, str(tmp_path))
    split_point_counts = []
    for start, count in ((0, 900), (9000, 300), (5, 200)):
        values = [(start // 10 + step) // 13 % 50 for step in range(count)]
        staging.append(
            create_readings_df(
                sliced,
                build_temperature_telemetry(values, start=start),
                staging.next_id(),
            )
        )
        split_point_counts.append(
            len(load_stored_series(staging.store.snapshot()).cuts.marks)
        )
    assert 0 < split_point_counts[0] < split_point_counts[1]
    staging.define_clean_view("clean")
    assert_same_rows(sliced.table("clean"), clean_view(staging.scan()))


def test_incremental_operations_avoid_full_table_scan(spark, staging, tmp_path):
    staging.append(generate_daily_readings(spark, probes=2000))
    clean_table = IncrementalCleanTable(spark, str(tmp_path / "clean"))
    clean_table.catch_up(staging.scan())
    with reading_at_most(spark, 0):
        staging.define_clean_view()
    with reading_at_most(spark, 2):
        staging.append(
            create_readings_df(
                spark, build_temperature_telemetry([5], probe=700), staging.next_id()
            )
        )
    with reading_at_most(spark, 288_000 // 6):
        clean_table.catch_up(staging.scan())
    for day in (5, 6):
        staging.append(generate_daily_readings(spark, probes=2, day=day))
    with reading_at_most(spark, 5_000):
        last_day = at(1440 * 6).date()
        DailyReport(spark, str(tmp_path / "daily")).run(
            staging.scan(), last_day, last_day
        )


def test_compaction_merges_small_loads_once_and_skips_large_loads(spark, staging):
    staging.append(generate_daily_readings(spark, probes=100))
    large_files = staging.data_files()
    for value in range(3):
        staging.append(
            create_readings_df(
                spark, build_temperature_telemetry([value, None]), staging.next_id()
            )
        )
    before_df = staging.scan()
    small_files = set(staging.data_files()).difference(large_files)

    with stopped_after_writing("readings"):
        staging.compact(large_bytes=20_000)
    assert_same_rows(staging.scan(), before_df)
    assert set(staging.compact(large_bytes=20_000)) == small_files
    assert len(set(staging.data_files()).difference(large_files)) == 1
    assert staging.compact(large_bytes=20_000) == []
    assert_same_rows(staging.scan(), before_df)


def test_history_is_compacted_and_mismatched_rewrite_is_rejected(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("probewatch.storage.compaction.MAX_SMALL_WRITES", 2)
    store = Store(spark, str(tmp_path))
    with store.commit() as commit:
        for value in range(4):
            append_to_history(commit, "rows", spark.range(value, value + 1))
    with pytest.raises(ReconciliationError), store.commit() as commit:
        compact_small_writes(
            commit, "rows", lambda df, _: commit.append("rows", spark.range(1, 5))
        )
    assert len(store.snapshot().versions("rows")) == 2
    assert_same_rows(store.read("rows"), spark.range(4))


def test_slice_command_computes_flags_from_full_history(spark, staging, capsys):
    sparse_rows = [(1, at(2000 * step), 30, 5, 4) for step in range(12)]
    staging.append(
        create_readings_df(
            spark, sparse_rows + build_temperature_telemetry([5] * 300, probe=2)
        )
    )
    main(["slice", staging.store.path, "1", "2026-06-01T00:00:01", "2026-06-03 18:40"])
    assert capsys.readouterr().out.splitlines()[1:] == [
        "1,2026-06-02 09:20:00.000000,30.00,30.00,5.00,4.00,false,true",
        "1,2026-06-03 18:40:00.000000,30.00,30.00,5.00,4.00,false,true",
    ]


@pytest.mark.parametrize(
    ("windows", "expected"),
    [
        ([], []),
        (
            [(1, 1, at(9), at(0)), (2, 1, at(0), None)],
            [(1, 0, None, None), (2, 0, None, None)],
        ),
        (
            [(1, 1, at(10), at(10)), (2, None, at(0), at(0))],
            [(1, 2, 2, 102), (2, 0, None, None)],
        ),
        (
            [(1, 1, at(-5e7), at(5e7)), (2, 1, at(1), at(2))],
            [(1, 200, 1, 200), (2, 0, None, None)],
        ),
        ([(1, 1, at(0), at(0))] * 2 + [(None, 1, at(0), at(0))], [(1, 4, 1, 101)] * 2),
        ([(1, 1, at(0), at(0)), (1, 1, at(505), at(505))], [(1, 2, 52, 151)] * 2),
    ],
    ids=["none", "malformed", "instants", "centuries", "copies", "shared id"],
)
def test_inspection_window_summary_edge_cases(spark, staging, windows, expected):
    staging.append(
        create_readings_df(spark, build_temperature_telemetry([None, *range(99)]) * 2)
    )
    summary_df = summarize_inspection_windows(
        staging.flagged(), create_df(spark, "inspections", windows)
    )
    actual_df = summary_df.select("inspection_id", "total_rows", "first_id", "last_id")
    assert sorted(collect_tuples(actual_df)) == expected


def test_report_refresh_recovers_from_interruption_and_is_idempotent(
    spark, staging, tmp_path
):
    landing_dir = tmp_path / "landing"
    reports_path = str(tmp_path / "reports")
    staging.append(
        create_readings_df(
            spark,
            build_temperature_telemetry([5] * 11)
            + build_temperature_telemetry([1], probe=2),
        )
    )
    write_logger_file(landing_dir / "1.csv", ["made-up junk"])
    assert collect_tuples(
        refresh_from_csv(staging, str(landing_dir), reports_path).overall
    ) == [(0, 12, 0, 0, 0)]

    write_logger_file(landing_dir / "2.csv", ["1,2026-06-02 00:00:00,101,5,4"])
    csv_load(staging, str(landing_dir))
    for _ in range(2):
        reports = refresh_from_csv(staging, str(landing_dir), reports_path)
        assert sorted(collect_tuples(reports.by_probe)) == [
            (1, 1, 12, 1, 0, 12),
            (2, 0, 1, 0, 0, 0),
        ]
    assert Store(spark, reports_path).snapshot().versions("qa_overall") == [2]


def test_load_and_initial_reports_do_not_recount_or_resample_staging(
    spark, staging, tmp_path
):
    spark.conf.set(SLICE_ROWS_SETTING, "200")
    with reading_at_most(spark, 2 * 1_300):
        staging.append(
            create_readings_df(
                spark, build_temperature_telemetry(step // 13 for step in range(1_300))
            )
        )
    with reading_at_most(spark, 1_300 + 1):
        reports = update_qa_reports(staging, str(tmp_path / "reports"))
    assert collect_tuples(reports.by_probe) == [(1, 0, 1_300, 0, 0, 1_300)]


def test_split_points_are_recomputed_when_overlap_slice_size_or_row_count_requires(
    spark, staging
):
    spark.conf.set(SLICE_ROWS_SETTING, "200")
    staging.append(create_readings_df(spark, build_temperature_telemetry([5] * 1_000)))
    stored_split_points = load_stored_series(staging.store.snapshot()).cuts.marks
    assert staging.sized_series(reach=11).cuts.marks == stored_split_points
    assert staging.sized_series(reach=50).cuts.marks != stored_split_points
    spark.conf.set(SLICE_ROWS_SETTING, "50")
    assert len(staging.sized_series(reach=11).cuts.marks) > len(stored_split_points)
    spark.conf.set(SLICE_ROWS_SETTING, "200")
    staging.append(
        create_readings_df(
            spark,
            build_temperature_telemetry([5] * 600, start=10_000),
            staging.next_id(),
        )
    )
    assert len(staging.sized_series(reach=11).cuts.marks) > len(stored_split_points)


def test_reports_count_null_duplicate_and_csv_rows_with_or_without_manifest_row_count(
    spark, staging, tmp_path
):
    landing_dir = tmp_path / "landing"
    reports_path = str(tmp_path / "reports")
    assert collect_tuples(
        update_qa_reports(staging, str(tmp_path / "empty")).overall
    ) == [(0,) * 5]
    staging.append(
        create_readings_df(
            spark,
            build_temperature_telemetry([5]) * 9 + [(2, at(0), None, None, 2)] * 2,
        )
    )
    line = "1,2026-06-01 00:00:00,30,5,4"
    write_logger_file(landing_dir / "1.csv", [line, "", line])
    reports = refresh_from_csv(staging, str(landing_dir), reports_path)
    assert sorted(collect_tuples(reports.by_probe)) == [
        (1, 2, 11, 0, 0, 0),
        (2, 0, 2, 0, 2, 0),
    ]

    with Store(spark, reports_path).commit() as commit:
        commit.state.pop("rows", None)
    staging.append(
        create_readings_df(
            spark,
            build_temperature_telemetry([5]) + build_temperature_telemetry([None], 3),
            first_id=10**12,
        )
    )
    assert sorted(
        collect_tuples(update_qa_reports(staging, reports_path).by_probe)
    ) == [
        (1, 2, 12, 0, 0, 12),
        (2, 0, 2, 0, 2, 0),
        (3, 0, 1, 0, 0, 0),
    ]
