"""Queries that replay the stored tables through a streaming job, restarting it between batches."""

from pyspark.sql import DataFrame, SparkSession

from probewatch.schema import READING_COLUMNS
from probewatch.sources.logger_files import write_landing_files
from probewatch.sources.staging import StagingTable
from probewatch.sources.tables import read_readings, read_table
from probewatch.storage.scratch import create_scratch_folder
from probewatch.streaming.dashboards import FarmWindowCounts, ProbeStatus
from probewatch.streaming.feed import split_into_range_batches, replay
from probewatch.streaming.frozen import FrozenAlerts
from probewatch.streaming.ingest import start_csv_ingest
from probewatch.streaming.rows import Deduplicator, RowFlags
from probewatch.streaming.sessions import DropoutSessions, SilenceAlerts


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the logger files as they arrive in three batches and return the staged rows."""
    folder = create_scratch_folder(spark)
    staging = StagingTable(spark, f"{folder}/staging")
    for batch in split_into_range_batches(
        read_table(spark, data_dir, "csv_lines"), "file_id", 3
    ):
        write_landing_files(batch, f"{folder}/landing")
        start_csv_ingest(
            staging, f"{folder}/landing", f"{folder}/checkpoint"
        ).awaitTermination()
    return staging.scan(["file_id", "row_no", *READING_COLUMNS])


def stream_row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings as they arrive, enrich each with its farm, and route faulty ones to alerts."""
    job = RowFlags(
        spark, create_scratch_folder(spark), read_table(spark, data_dir, "probes")
    )
    return replay(read_readings(spark, data_dir), job)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retransmitted readings in the stream."""
    return replay(
        read_readings(spark, data_dir),
        Deduplicator(spark, create_scratch_folder(spark)),
    )


def stream_frozen_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each run of equal temperatures that reaches 12 readings."""
    return replay(
        read_readings(spark, data_dir),
        FrozenAlerts(spark, create_scratch_folder(spark)),
    )


def stream_dropout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track battery outages as sessions of dropout readings."""
    return replay(
        read_readings(spark, data_dir),
        DropoutSessions(spark, create_scratch_folder(spark)),
    )


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on probes that stop reporting for over two hours and record when they resume."""
    return replay(
        read_readings(spark, data_dir),
        SilenceAlerts(spark, create_scratch_folder(spark)),
    )


def stream_window_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each farm's fault counts over a sliding two-hour window."""
    job = FarmWindowCounts(
        spark, create_scratch_folder(spark), read_table(spark, data_dir, "probes")
    )
    return replay(read_readings(spark, data_dir), job)


def stream_probe_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each probe's latest reading and running fault counts."""
    return replay(
        read_readings(spark, data_dir), ProbeStatus(spark, create_scratch_folder(spark))
    )
