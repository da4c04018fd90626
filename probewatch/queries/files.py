"""Queries that validate and load the logger files stored in `csv_lines`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from probewatch.operators import constraints, file_checks, lines, ordering
from probewatch.plans import load, reporting
from probewatch.schema import READING_COLUMNS, TELEMETRY_COLUMNS
from probewatch.sources.logger_files import write_landing_files
from probewatch.sources.staging import StagingTable
from probewatch.sources.tables import read_readings, read_table
from probewatch.storage.scratch import materialize, create_scratch_folder
from probewatch.streaming.feed import split_into_range_batches


def csv_to_qa_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild staging from the files and return the published per-probe and overall reports."""
    reports = reporting.rebuild_from_csv(
        spark, _prepare_landing_folder(spark, data_dir), create_scratch_folder(spark)
    )
    return _union_reports_with_scope(reports)


def scheduled_qa_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the files to staged readings in three batches, refreshing the reports after each."""
    folder = create_scratch_folder(spark)
    staging = StagingTable(spark, f"{folder}/staging")
    staging.append(read_readings(spark, data_dir))
    reports = reporting.update_qa_reports(staging, f"{folder}/reports")
    for batch in split_into_range_batches(
        _read_csv_lines(spark, data_dir), "file_id", 3
    ):
        write_landing_files(batch, f"{folder}/landing")
        reports = reporting.refresh_from_csv(
            staging, f"{folder}/landing", f"{folder}/reports"
        )
    return _union_reports_with_scope(reports)


def csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file atomically into a new staging table and return the staged rows."""
    staging = StagingTable(spark, create_scratch_folder(spark))
    load.csv_load(staging, _prepare_landing_folder(spark, data_dir))
    return staging.scan()


def csv_append_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the files to the staged readings over three runs and return the ledger.

    The first run stops after five files, the second resumes, and the third is a no-op.
    """
    folder = _prepare_landing_folder(spark, data_dir)
    path = create_scratch_folder(spark)
    StagingTable(spark, path).append(read_readings(spark, data_dir))
    load.csv_load(StagingTable(spark, path), folder, files_per_commit=5, max_commits=1)
    load.csv_load(StagingTable(spark, path), folder)
    load.csv_load(StagingTable(spark, path), folder)
    return StagingTable(spark, path).ledger().drop("file_name", "first_bad_line")


def csv_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid lines and return the quarantined lines with their rejection reasons."""
    staging = StagingTable(spark, create_scratch_folder(spark))
    load.load_line_table(
        staging, _read_csv_lines(spark, data_dir), load.OnBadLine.QUARANTINE_LINE
    )
    return staging.quarantine().drop("file_name")


def typed_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line into typed columns and count the fields that fail to parse."""
    return lines.parse_lines(lines.data_lines(_read_csv_lines(spark, data_dir))).select(
        "file_id", "line_no", "field_count", *TELEMETRY_COLUMNS, "failed_fields"
    )


def ingestion_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ingestion id of each line in the accepted files, assuming staging is empty."""
    numbered = ordering.assign_ingestion_ids(
        lines.get_accepted_lines(_read_csv_lines(spark, data_dir))
    )
    return numbered.select("file_id", "line_no", *READING_COLUMNS)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of declared and candidate constraints in staged and incoming rows."""
    incoming = typed_coercion(spark, data_dir).filter(
        col("field_count") == len(TELEMETRY_COLUMNS)
    )
    return constraints.build_constraint_report(
        read_readings(spark, data_dir), materialize(incoming)
    )


def csv_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column names, types and value ranges from its content."""
    return file_checks.profile_csv_columns(_read_csv_lines(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of earlier files, which would be double-counted if loaded."""
    return file_checks.find_duplicate_files(_read_csv_lines(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file against staging, counting matching, conflicting and new lines."""
    return file_checks.reconcile_load(
        _read_csv_lines(spark, data_dir), read_readings(spark, data_dir)
    )


def _union_reports_with_scope(reports: reporting.QaReports) -> DataFrame:
    return (
        reports.by_probe.withColumn("scope", lit("probe"))
        .unionByName(
            reports.overall.withColumn("scope", lit("all")), allowMissingColumns=True
        )
        .select("scope", *reports.by_probe.columns)
    )


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")


def _prepare_landing_folder(spark: SparkSession, data_dir: str) -> str:
    folder = create_scratch_folder(spark)
    write_landing_files(_read_csv_lines(spark, data_dir), folder)
    return folder
