"""End-to-end tests from CSV to findings: three probes, three days, one injected fault per probe."""

from decimal import Decimal

import pytest

from probewatch import (
    StagingTable,
    Store,
    clean_view,
    csv_load,
    qa_overall,
    rebuild_from_csv,
)
from probewatch.cli import main
from probewatch.operators.diagnostics import probe_time_slice
from probewatch.operators.patches import patch_readings
from probewatch.plans.investigation import investigate
from probewatch.schema import BATTERY, CLEAN_VIEW_COLUMNS, FROZEN_FLAG, MOISTURE, TEMP
from probewatch.sources.logger_files import read_inferred
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    at,
    create_df,
    create_readings_df,
    collect_tuples,
    write_logger_file,
    write_tables,
)

# (probe ID, first step, last step, column, injected value); each step is ten minutes.
FAULTS = [
    (101, 150, 258, BATTERY, 2.42),
    (101, 150, 258, MOISTURE, None),
    (101, 150, 258, TEMP, None),
    (102, 50, 50, MOISTURE, 999),
    (102, 232, 232, MOISTURE, -45.2),
    (103, 200, 272, TEMP, 12.5),
    (103, 185, 185, TEMP, 12.5),
]


def generate_telemetry(faults=FAULTS):
    for probe_id in (101, 102, 103):
        for step in range(432):
            values = {
                MOISTURE: 20 + step % 100 * 0.1,
                TEMP: 13 + step % 50 * 0.1,
                BATTERY: 4.1 - step // 10 * 0.01,
            }
            for faulty_probe_id, first_step, last_step, column, value in faults:
                if probe_id == faulty_probe_id and first_step <= step <= last_step:
                    values[column] = value
            yield probe_id, at(10 * step), *values.values()


@pytest.fixture
def landing(tmp_path):
    lines = (
        ",".join("" if field is None else str(field) for field in row)
        for row in generate_telemetry()
    )
    write_logger_file(tmp_path / "landing" / "farm.csv", lines)
    return tmp_path / "landing"


def test_rebuilds_reports_from_csv(spark, landing, tmp_path):
    write_logger_file(landing / "cut_off.csv", ["101,2026-06-04"])
    for _ in range(2):
        reports = rebuild_from_csv(spark, str(landing), str(tmp_path / "out"))
        assert collect_tuples(reports.overall) == [(1296, 2, 109, 73)]
        assert sorted(collect_tuples(reports.by_probe)) == [
            (101, 432, 0, 109, 0),
            (102, 432, 2, 0, 0),
            (103, 432, 0, 0, 73),
        ]

    with pytest.raises(FileNotFoundError):
        rebuild_from_csv(spark, str(tmp_path / "mistyped"), str(tmp_path / "out"))
    assert spark.table("clean_telemetry").columns == list(CLEAN_VIEW_COLUMNS)
    rejected_files_df = Store(spark, str(tmp_path / "out" / "reports")).read(
        "refused_files"
    )
    assert collect_tuples(rejected_files_df) == [
        ("cut_off.csv", None, "refused", 1, 1, 2)
    ]
    (report_path,) = tmp_path.glob("out/reports/qa_overall/table_version=2/*.csv")
    assert report_path.read_text().splitlines() == [
        "total_rows,invalid_moisture_rows,battery_dropout_rows,frozen_temp_rows",
        "1296,2,109,73",
    ]


def test_loading_duplicate_content_doubles_all_counts(spark, landing, tmp_path):
    staging = StagingTable(spark, str(tmp_path / "staging"))
    csv_load(staging, str(landing))
    (landing / "again.csv").write_text((landing / "farm.csv").read_text())
    csv_load(staging, str(landing))

    assert sorted(row[0] for row in collect_tuples(staging.scan())) == list(
        range(1, 2593)
    )
    assert collect_tuples(qa_overall(clean_view(staging.scan()))) == [
        (2592, 4, 218, 146)
    ]


def test_investigation_writes_evidence_tables(spark, tmp_path):
    investigate(create_readings_df(spark, generate_telemetry(faults=[])), str(tmp_path))
    findings_df = investigate(
        create_readings_df(spark, generate_telemetry()), str(tmp_path)
    )

    def read_evidence(table_name):
        return collect_tuples(Store(spark, str(tmp_path)).read(table_name))

    low_voltage = Decimal("2.42")
    frozen_temp = Decimal("12.50")
    assert read_evidence("range_violations") == [
        (102, at(500), Decimal("999.00")),
        (102, at(2320), Decimal("-45.20")),
    ]
    assert read_evidence("low_battery_summary") == [
        (101, 109, 109, 109, at(1500), at(2580), low_voltage, low_voltage)
    ]
    assert read_evidence("flagged_sample") == [
        (101, at(1500 + 10 * step), None, None, low_voltage, True) for step in range(20)
    ]
    assert read_evidence("repeated_values") == [
        (103, frozen_temp, 74, at(1850), at(2720))
    ]
    assert read_evidence("frozen_summary") == [
        (103, frozen_temp, 73, at(2000), at(2720))
    ]
    assert len(read_evidence("frozen_transitions")) == 26
    assert sorted(row[:3] for row in collect_tuples(findings_df)) == [
        (101, "battery_dropout", 109),
        (101, "low_battery", 109),
        (102, "impossible_moisture", 2),
        (103, "frozen_temp", 73),
        (103, "repeated_temp", 74),
    ]


def test_time_slice_preserves_flags_that_depend_on_later_rows(new_session):
    spark = new_session({"spark.sql.session.timeZone": "America/St_Johns"})
    clean_df = clean_view(create_readings_df(spark, generate_telemetry()))
    rows = collect_tuples(
        probe_time_slice(
            clean_df, 103, "2026-06-02 08:30:00", at(2070), [TEMP, FROZEN_FLAG]
        )
    )
    assert [row[1] for row in rows] == [
        at(minutes) for minutes in range(1950, 2071, 10)
    ]
    assert [row[3] for row in rows] == [False] * 5 + [True] * 8


@pytest.mark.parametrize("prefilter_limit", [0, 1000])
def test_patches_inject_faults_and_are_idempotent(spark, monkeypatch, prefilter_limit):
    monkeypatch.setattr(
        "probewatch.operators.patches.MAX_STEPS_TO_PREFILTER", prefilter_limit
    )
    patches_df = create_df(
        spark,
        "reading_patches",
        (
            (patch_id, probe_id, at(10 * first_step), at(10 * last_step), column, value)
            for patch_id, (probe_id, first_step, last_step, column, value) in enumerate(
                FAULTS
            )
        ),
    )
    faulty_df = create_readings_df(spark, generate_telemetry())
    patched_df = patch_readings(
        create_readings_df(spark, generate_telemetry(faults=[])), patches_df
    )
    assert_same_rows(patched_df.drop("changed"), faulty_df)
    assert patch_readings(faulty_df, patches_df).filter("changed").isEmpty()


def test_schema_inference_preserves_numeric_precision(spark, landing):
    inferred_df = read_inferred(spark, str(landing))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "timestamp",
        *["double"] * 3,
    ]
    assert collect_tuples(inferred_df) == list(generate_telemetry())


def test_cli_commands(spark, landing, tmp_path, capsys):
    output_dir = tmp_path / "out"
    staging_dir = tmp_path / "out" / "staging"
    data_dir = write_tables(tmp_path, {"probes": [(104,)]})

    def run_cli(*argv):
        assert main([str(arg) for arg in argv]) == 0
        return capsys.readouterr().out.replace(" ", "")

    assert "|1296|2|109|73|" in run_cli("rebuild", landing, output_dir)
    assert "|loaded|1|1296|0|" in run_cli("load", landing, staging_dir)
    threshold_args = ("--moisture-min", "-50", "--frozen-run-rows", "74")
    assert "|1296|1|109|0|" in run_cli(
        "report", staging_dir, output_dir / "reports", *threshold_args
    )
    assert "|frozen_temp|1|73|" in run_cli(
        "investigate", staging_dir, output_dir / "evidence"
    )
    assert "wrote2day(s)" in run_cli(
        "backfill", staging_dir, output_dir / "daily", "--first-day", "2026-06-02"
    )
    assert "|2026-06-02|dropout|432|109|false|false|" in run_cli(
        "gate", staging_dir, output_dir / "gate"
    )
    assert "|never_reported|1|" in run_cli(
        "health", staging_dir, tmp_path / "probes.parquet", output_dir / "h"
    )
    run_cli("refresh", staging_dir, output_dir / "clean")
    assert Store(spark, str(output_dir / "clean")).read("clean").count() == 1296
    assert "|0|0|0|0|" in run_cli("query", "qa_overall", data_dir)

    write_logger_file(landing / "cut_off.csv", ["101,2026-06-04"])
    assert main(["load", str(landing), str(staging_dir), "--on-bad-line", "fail"]) == 1
    assert "cut_off.csv:2" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="holds no staging table"):
        main(["report", str(tmp_path / "mistyped"), str(output_dir / "reports")])
