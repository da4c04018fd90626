"""Queries that apply the quality rules, individually and combined."""

from pyspark.sql import DataFrame, SparkSession

from probewatch.operators import cleaning, runs
from probewatch.schema import BATTERY, MOISTURE
from probewatch.sources.tables import read_readings


def clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cleaned readings as the `clean_telemetry` temp view and return it."""
    cleaning.clean_view(read_readings(spark, data_dir)).createOrReplaceTempView(
        cleaning.CLEAN_VIEW
    )
    return spark.table(cleaning.CLEAN_VIEW)


def clean_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a cleaned moisture column with out-of-range values set to null."""
    return cleaning.clean_range(read_readings(spark, data_dir))


def invalidated_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the readings whose moisture was set to null by cleaning."""
    return cleaning.invalidated_flag(clean_range(spark, data_dir))


def dropout_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dropouts caused by a low battery."""
    return cleaning.dropout_flag(read_readings(spark, data_dir))


def frozen_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the readings in long runs of equal temperatures."""
    return runs.add_frozen_flag(read_readings(spark, data_dir))


def run_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark where each run of equal temperatures begins."""
    return runs.mark_run_starts(_read_temperatures(spark, data_dir))


def run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to each probe's runs of equal temperatures."""
    return runs.assign_run_ids(_read_temperatures(spark, data_dir))


def attach_run_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run start, run id and run length to each reading."""
    return runs.attach_run_length(_read_temperatures(spark, data_dir))


def run_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length encode each probe's temperatures."""
    return runs.compute_run_lengths(_read_temperatures(spark, data_dir))


def _read_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_readings(spark, data_dir).drop(MOISTURE, BATTERY)
