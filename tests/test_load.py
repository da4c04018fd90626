"""Tests for logger file ingestion and staging table guarantees. The bad lines are synthetic."""

import gzip
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from probewatch import OnBadLine, StagingTable, clean_view, csv_load
from probewatch.errors import ConstraintError, ReconciliationError, RejectedFileError
from probewatch.operators.constraints import check_constraints
from probewatch.schema import INGESTION_ID, PROBE_ID, READING_COLUMNS
from probewatch.sources.clustered import clustered_write, with_sort_position
from probewatch.sources.logger_files import STANDARD_HEADER, export_csv
from probewatch.sources.tables import read_readings
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.faults import stopped_after_writing
from tests.support.rows import (
    START,
    at,
    create_df,
    create_readings_df,
    build_temperature_telemetry,
    collect_tuples,
    write_logger_file,
)

# Maps each bad line to its rejection reason and the offending column.
BAD_LINES = {
    ",2026-06-01 00:00:00,1,2,3": ("missing", "probe_id"),
    "1,,1,2,3": ("missing", "timestamp_utc"),
    "1,2026-06-01 00:00:00,1,2,": ("missing", "battery_v"),
    "1,2026-06-01 00:00:00,999.995,2,3": ("overflow", "raw_moisture_pct"),
    "1,2026-06-01 00:00:00,1e2147483647,2,3": ("overflow", "raw_moisture_pct"),
    "1,2026-06-01 00:00:00,1,12e2147483646,3": ("overflow", "raw_temp_c"),
    "1,2026-06-01 00:00:00,1,2,100": ("overflow", "battery_v"),
    '1,2026-06-01 00:00:00,"1,5",2,3': ("malformed", "raw_moisture_pct"),
    "1,2026-06-01 00:00:00,1,NaN,": ("malformed", "raw_temp_c"),
    "1,yesterday,1,2,3": ("malformed", "timestamp_utc"),
    "1,2026-06-01 00:00:00,1,2": ("field_count", None),
    "1,2026-06-01 00:00:00,1,2,3,4": ("field_count", None),
}


def build_valid_line(probe_id):
    return f"{probe_id},2026-06-01 00:00:00,1,2,3"


def get_probes_in_id_order(staging):
    ingestion_ids, probe_ids = zip(
        *sorted(collect_tuples(staging.scan([INGESTION_ID, PROBE_ID])))
    )
    assert ingestion_ids == tuple(range(1, len(ingestion_ids) + 1))
    return list(probe_ids)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "land ing%"


@pytest.fixture
def staging(spark, tmp_path):
    return StagingTable(spark, str(tmp_path / "staging"))


def test_loads_supported_csv_variants(staging, landing):
    lines = [
        '"7",2026-06-01 02:00:00+02,  1.5 ,1e1,4',
        "",
        "  ",
        '8,2026-06-01T00:00:00,"",,.5',
    ]
    write_logger_file(landing / "día 1+2.csv", lines, header="any,names,at,all")
    (landing / "windows.csv").write_bytes(
        f"﻿{STANDARD_HEADER}\r\n{build_valid_line(9)}".encode()
    )
    (landing / "zipped.csv.gz").write_bytes(
        gzip.compress(f"x\n{build_valid_line(10)}\n".encode())
    )
    csv_load(staging, str(landing))

    assert sorted(collect_tuples(staging.scan([*READING_COLUMNS, "file_name"]))) == [
        (1, 7, START, Decimal("1.5"), 10, 4, "día 1+2.csv"),
        (2, 8, START, None, None, Decimal("0.5"), "día 1+2.csv"),
        (3, 9, START, 1, 2, 3, "windows.csv"),
        (4, 10, START, 1, 2, 3, "zipped.csv.gz"),
    ]


def test_single_file_load_is_tracked_by_file_name(staging, landing):
    for probe_id in (1, 2):
        write_logger_file(landing / f"{probe_id}.csv", [build_valid_line(probe_id)])
    csv_load(staging, str(landing / "2.csv"))
    csv_load(staging, str(landing))
    assert get_probes_in_id_order(staging) == [2, 1]


def test_files_in_subdirectories_load_separately(staging, landing):
    for probe_id, file_name in enumerate(["june/a.csv", "june/b.csv", "may/a.csv"]):
        write_logger_file(landing / file_name, [build_valid_line(probe_id)])
    csv_load(staging, str(landing), OnBadLine.FAIL)
    assert get_probes_in_id_order(staging) == [0, 1, 2]


def test_rejects_only_files_with_bad_lines(staging, landing, caplog):
    for file_index, line in enumerate([*BAD_LINES, build_valid_line(2)]):
        write_logger_file(landing / f"{file_index}.csv", [build_valid_line(1), line])
    csv_load(staging, str(landing))

    assert get_probes_in_id_order(staging) == [1, 2]
    ledger_df = (
        staging.ledger()
        .orderBy("file_id")
        .select("status", "first_bad_line", "first_id")
    )
    assert collect_tuples(ledger_df) == [("refused", 3, None)] * len(BAD_LINES) + [
        ("loaded", None, 1)
    ]
    assert f"{len(BAD_LINES)} file(s) have bad lines, first 0.csv:3" in caplog.text


def test_fail_mode_writes_nothing_on_bad_line(staging, landing):
    write_logger_file(landing / "1.csv", [build_valid_line(1)])
    write_logger_file(landing / "2.csv", BAD_LINES)
    with pytest.raises(RejectedFileError, match="2.csv:2"):
        csv_load(staging, str(landing), OnBadLine.FAIL)
    assert not staging.exists()


def test_quarantines_bad_lines_with_rejection_reasons(staging, landing):
    write_logger_file(
        landing / "1.csv", [build_valid_line(1), *BAD_LINES, "", build_valid_line(2)]
    )
    csv_load(staging, str(landing), OnBadLine.QUARANTINE_LINE)

    assert get_probes_in_id_order(staging) == [1, 2]
    assert sorted(
        collect_tuples(staging.quarantine().drop("file_name", "file_id"))
    ) == [
        (line_no, line, *error)
        for line_no, (line, error) in enumerate(BAD_LINES.items(), 3)
    ]


def test_ids_follow_file_order_across_input_splits(sliced, landing, tmp_path):
    sliced.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    for file_name, probe_ids in {
        "10.csv": range(900, 1500),
        "9.csv": range(900),
    }.items():
        write_logger_file(
            landing / file_name,
            (f"{build_valid_line(probe_id)}\n" for probe_id in probe_ids),
        )
    staging = StagingTable(sliced, str(tmp_path / "staging"))
    csv_load(staging, str(landing))
    assert get_probes_in_id_order(staging) == list(range(1500))


def test_load_resumes_after_failure_between_data_and_ledger_writes(staging, landing):
    for file_index in range(3):
        write_logger_file(
            landing / f"{file_index}.csv", [build_valid_line(file_index)] * 2
        )
    with stopped_after_writing("readings", skip=1):
        csv_load(staging, str(landing), files_per_commit=2)
    assert get_probes_in_id_order(staging) == [0, 0, 1, 1]

    for _ in range(2):
        csv_load(staging, str(landing), files_per_commit=2)
        assert get_probes_in_id_order(staging) == [0, 0, 1, 1, 2, 2]
    assert staging.store.snapshot().versions("ledger") == [1, 2]


def test_batch_exceeding_max_named_files_loads_in_one_commit(
    staging, landing, monkeypatch
):
    monkeypatch.setattr("probewatch.plans.load.MAX_NAMED_FILES", 2)
    for file_count in (1, 7):
        for file_index in range(file_count):
            write_logger_file(
                landing / f"{file_index}.csv", [build_valid_line(file_index)]
            )
        csv_load(staging, str(landing))
    assert get_probes_in_id_order(staging) == list(range(7))
    assert staging.store.snapshot().versions("ledger") == [1, 2]


def test_files_in_ledger_are_not_reread(staging, landing):
    landing.mkdir()
    (landing / "old.csv.gz").write_bytes(
        gzip.compress(f"x\n{build_valid_line(1)}\n".encode())
    )
    csv_load(staging, str(landing))
    (landing / "old.csv.gz").write_text("no longer readable")
    write_logger_file(landing / "new.csv", [build_valid_line(2)])
    csv_load(staging, str(landing))
    assert get_probes_in_id_order(staging) == [1, 2]


def test_csv_export_round_trip_is_lossless(new_session, odd_dir, tmp_path):
    spark = new_session({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    original_df = read_readings(spark, odd_dir)
    export_csv(original_df.repartition(3), str(tmp_path / "export"))
    staging = StagingTable(spark, str(tmp_path / "staging"))
    csv_load(staging, str(tmp_path / "export"), OnBadLine.FAIL)

    headers = [
        part_file.read_text().partition("\n")[0]
        for part_file in tmp_path.glob("export/*.csv")
    ]
    assert headers == [STANDARD_HEADER] * 3
    assert_same_rows(staging.scan().drop(INGESTION_ID), original_df.drop(INGESTION_ID))


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([(6, 1, at(0), 1, 2, None)], "not_null:battery_v"),
        ([(6, 1, at(0), 1, 2, 3)] * 2, "unique:ingestion_id"),
        ([(5, 1, at(0), 1, 2, 3)], "not above the staged id 5"),
    ],
)
def test_staging_enforces_constraints(spark, staging, rows, problem):
    staging.append(
        create_readings_df(spark, build_temperature_telemetry([1]), first_id=5)
    )
    with pytest.raises(ConstraintError, match=problem):
        staging.append(create_df(spark, "readings", rows))
    assert (staging.scan().count(), staging.next_id()) == (1, 6)


def test_append_reconciles_row_count_with_ledger(spark, staging):
    ledger_df = create_df(
        spark, "status string, data_lines bigint", [("loaded", 3), ("refused", 9)]
    )
    with pytest.raises(ReconciliationError, match="3 data lines gave 2 rows"):
        staging.append(
            create_readings_df(spark, build_temperature_telemetry([1, 2])), ledger_df
        )


def test_views_are_refreshed_on_append_and_dropped_on_reset(spark, staging):
    frozen_count_sql = "SELECT count_if(frozen_temp_flag) FROM clean"
    staging.append(create_readings_df(spark, build_temperature_telemetry([5] * 11)))
    staging.create_view("clean", clean_view)
    assert collect_tuples(spark.sql(frozen_count_sql)) == [(0,)]
    another_handle = StagingTable(spark, staging.store.path)
    another_handle.append(
        create_readings_df(
            spark, build_temperature_telemetry([5], start=110), first_id=12
        )
    )
    assert collect_tuples(spark.sql(frozen_count_sql)) == [(12,)]

    staging.drop_view("absent")
    staging.drop_view("clean")
    assert staging.scan().count() == 12
    staging.create_view("clean", clean_view)
    staging.reset()
    assert not spark.catalog.tableExists("clean")
    assert staging.next_id() == 1
    assert_same_rows(staging.scan(), create_readings_df(spark, []))


def test_clustered_files_are_sorted_disjoint_and_support_data_skipping(
    new_session, odd_dir, tmp_path
):
    spark = new_session(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "150",
        }
    )
    clustered_df = clustered_write(
        read_readings(spark, odd_dir), str(tmp_path / "table")
    )
    expected = run_reference_sql("clustered_write", odd_dir)
    assert_same_rows(with_sort_position(clustered_df), expected)

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("table/*.parquet"))]
    assert len(files) > 8
    written_ids = [
        ingestion_id
        for file in files
        for ingestion_id in file.read()[INGESTION_ID].to_pylist()
    ]
    assert written_ids == expected.sort_by("sort_position")[INGESTION_ID].to_pylist()
    sort_key_columns = (
        files[0].metadata.row_group(0).column(index) for index in (1, 2)
    )
    assert all(column.statistics.has_min_max for column in sort_key_columns)


def test_unique_constraint_counts_duplicates_exactly_and_ignores_null_keys(spark):
    ids = [None, None, -(2**63), -65, -64, -1, -1, 0, 63, 63, 63, 64, 2**63 - 1]
    input_df = create_df(
        spark, "id bigint, name string", [(row_id, "a") for row_id in ids]
    )
    checks_df = check_constraints(
        input_df, ["id"], {"id": ["id"], "both": ["id", "name"]}
    )
    assert collect_tuples(checks_df) == [
        ("not_null:id", 13, 2),
        ("unique:id", 13, 3),
        ("unique:both", 13, 3),
    ]
