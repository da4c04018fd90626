"""Schemas and readers for the Parquet tables in a telemetry data folder."""

from pyspark.sql import DataFrame, SparkSession

from probewatch.schema import READING_SCHEMA

TABLE_SCHEMAS = {
    "readings": READING_SCHEMA,
    "csv_lines": "file_id bigint, line_no bigint, line_text string",
    "probes": (
        "probe_id bigint, farm_id bigint, plot_id bigint, model_id bigint, east_m int, "
        "north_m int, installed_at timestamp, retired_at timestamp"
    ),
    "probe_models": (
        "model_id bigint, model_name string, moisture_min decimal(5,2), "
        "moisture_max decimal(5,2), low_battery_v decimal(4,2), frozen_run_rows int"
    ),
    "reading_patches": (
        "patch_id bigint, probe_id bigint, start_utc timestamp, end_utc timestamp, "
        "metric string, new_value decimal(5,2)"
    ),
    "chart_panels": (
        "panel_id bigint, probe_id bigint, metric string, lower_limit decimal(5,2), "
        "upper_limit decimal(5,2)"
    ),
    "inspections": (
        "inspection_id bigint, probe_id bigint, window_start timestamp, window_end timestamp, "
        "verdict string, note string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw readings table from `data_dir`."""
    return read_table(spark, data_dir, "readings")
