"""Queries that persist readings: staging, views, exports and incrementally updated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from probewatch.functions.flags import FLAG_COUNTS, QA_COUNT_COLUMNS, qa_counts
from probewatch.operators import cleaning
from probewatch.operators.inspections import summarize_inspection_windows
from probewatch.operators.joins import union_all
from probewatch.operators.lines import get_accepted_lines
from probewatch.operators.reports import qa_overall
from probewatch.plans import incremental
from probewatch.plans.upsert import CurrentReadings
from probewatch.rules import Rules
from probewatch.schema import INGESTION_ID, TELEMETRY_COLUMNS
from probewatch.sources import clustered, logger_files
from probewatch.sources.staging import StagingTable
from probewatch.sources.tables import read_readings, read_table
from probewatch.storage.scratch import create_scratch_folder
from probewatch.streaming.feed import split_into_range_batches

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def staging_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings into staging with constraint checks, and read them back."""
    staging = StagingTable(spark, create_scratch_folder(spark))
    staging.append(read_readings(spark, data_dir))
    return staging.scan()


def staging_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, reset and reload staging, summarizing the table's state after each stage."""
    readings = read_readings(spark, data_dir)
    view_name = "staged_telemetry"
    staging = StagingTable(spark, create_scratch_folder(spark))

    def summarize_stage(stage: str) -> DataFrame:
        return staging.scan().agg(
            lit(stage).alias("stage"),
            count("*").alias("row_count"),
            F.min(INGESTION_ID).alias("min_id"),
            F.max(INGESTION_ID).alias("max_id"),
            lit(spark.catalog.tableExists(view_name)).alias("view_exists"),
            lit(",".join(staging.stored_columns())).alias("column_names"),
        )

    staging.reset()
    staging.append(readings)
    staging.create_view(view_name, cleaning.apply_row_rules)
    load_summary = summarize_stage("filled")
    staging.reset()
    reset_summary = summarize_stage("reset")
    staging.append_new(
        readings.withColumnRenamed(INGESTION_ID, "arrival"), order=["arrival"]
    )
    return union_all([load_summary, reset_summary, summarize_stage("reloaded")])


def view_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rules to a named view one at a time, querying it for QA counts at each version.

    The first version is created on an empty table and picks up the readings once they are staged.
    """
    staging = StagingTable(spark, create_scratch_folder(spark))
    view_name = "evolving_telemetry"

    def apply_range_rule(readings: DataFrame) -> DataFrame:
        return cleaning.clean_range(readings.select(*TELEMETRY_COLUMNS))

    def get_view_counts(version: int) -> DataFrame:
        view_df = spark.table(view_name)
        flagged = cleaning.invalidated_flag(view_df)
        return flagged.agg(
            lit(version).alias("version"),
            lit(len(view_df.columns)).alias("column_count"),
            *qa_counts([flag for flag in FLAG_COUNTS if flag in flagged.columns]),
        )

    staging.create_view(view_name, apply_range_rule)
    staging.append(read_readings(spark, data_dir))
    counts = [get_view_counts(1)]
    staging.create_view(
        view_name, lambda readings: cleaning.dropout_flag(apply_range_rule(readings))
    )
    counts.append(get_view_counts(2))
    staging.create_view(view_name, cleaning.clean_view)
    counts.append(get_view_counts(3))
    staging.drop_view(view_name)
    return union_all(counts)


def durable_clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load, replace and drop a persisted view, checking each stage from a new session."""
    path = create_scratch_folder(spark)
    view_name = "durable_telemetry"

    def summarize_stage(stage: str) -> DataFrame:
        session = spark.newSession()
        session.conf.set(_PARTITIONS_SETTING, spark.conf.get(_PARTITIONS_SETTING))
        counts = {"staged_rows": StagingTable(session, path).scan().count()}
        if view_exists := session.catalog.tableExists(view_name):
            counts |= (
                qa_overall(session.sql(f"SELECT * FROM {view_name}")).first().asDict()
            )
        count_names = ("staged_rows", *QA_COUNT_COLUMNS)
        count_columns = (lit(counts.get(name)).cast("bigint") for name in count_names)
        summary = spark.range(1).select(lit(stage), lit(view_exists), *count_columns)
        return summary.toDF("stage", "view_exists", *count_names)

    staging = StagingTable(spark, path)
    staging.reset()
    staging.define_clean_view(view_name)
    summaries = [summarize_stage("defined")]
    staging.append(read_readings(spark, data_dir))
    summaries.append(summarize_stage("loaded"))
    staging.define_clean_view(view_name, Rules(frozen_run_rows=24))
    summaries.append(summarize_stage("replaced"))
    staging.drop_view(view_name)
    return union_all([*summaries, summarize_stage("dropped")])


def staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the readings in eight batches, compact the small files, and read them back."""
    staging = _stage_in_batches(spark, data_dir, 8)
    file_counts = {"files_before": len(staging.data_files())}
    staging.compact()
    file_counts["files_after"] = len(staging.data_files())
    return staging.scan().withColumns(
        {name: lit(n).cast("bigint") for name, n in file_counts.items()}
    )


def staging_probe_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the readings in three batches, and summarize each inspection window from staging."""
    inspections = read_table(spark, data_dir, "inspections")
    flagged = _stage_in_batches(spark, data_dir, 3).flagged(probes=inspections)
    return summarize_inspection_windows(flagged, inspections)


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings clustered by probe, newest first, and read them back with sort positions."""
    folder = f"{create_scratch_folder(spark)}/readings"
    clustered_df = clustered.clustered_write(read_readings(spark, data_dir), folder)
    return clustered.with_sort_position(clustered_df)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings as logger files, and return the data lines that were written."""
    folder = f"{create_scratch_folder(spark)}/export"
    logger_files.export_csv(read_readings(spark, data_dir), folder)
    exported_lines = logger_files.scan_text(spark, folder).select("line_text")
    return exported_lines.filter(col("line_text") != logger_files.STANDARD_HEADER)


def clean_table_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table incrementally from three batches, reopening it for each."""
    path = create_scratch_folder(spark)
    for batch in split_into_range_batches(
        read_readings(spark, data_dir), INGESTION_ID, 3
    ):
        incremental.IncrementalCleanTable(spark, path).update(batch)
    return incremental.IncrementalCleanTable(spark, path).read()


def reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accepted logger files into a table keyed by probe and timestamp."""
    current_readings = CurrentReadings(spark, create_scratch_folder(spark))
    current_readings.rebuild(read_readings(spark, data_dir))
    current_readings.merge(get_accepted_lines(read_table(spark, data_dir, "csv_lines")))
    return current_readings.read()


def frozen_flag_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings whose frozen flag changes once the accepted logger files are appended."""
    pending_lines = get_accepted_lines(read_table(spark, data_dir, "csv_lines"))
    return incremental.frozen_flag_revisions(
        read_readings(spark, data_dir), pending_lines
    )


def _stage_in_batches(
    spark: SparkSession, data_dir: str, num_batches: int
) -> StagingTable:
    staging = StagingTable(spark, create_scratch_folder(spark))
    for batch in split_into_range_batches(
        read_readings(spark, data_dir), INGESTION_ID, num_batches
    ):
        staging.append(batch)
    return staging
