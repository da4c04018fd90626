"""Queries that prepare readings for charts and downstream analysis."""

from pyspark.sql import DataFrame, SparkSession

from probewatch.operators import (
    charts,
    distributions,
    moisture,
    ordering,
    patches,
    trusted,
)
from probewatch.operators.cleaning import apply_rules
from probewatch.sources.logger_files import (
    write_landing_files,
    get_lines_and_headers,
    scan_text,
)
from probewatch.sources.tables import read_readings, read_table
from probewatch.storage.scratch import create_scratch_folder
from probewatch.storage.store import publish


def threshold_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each chart panel's unrounded series and thresholds directly from logger files."""
    folder = create_scratch_folder(spark)
    write_landing_files(read_table(spark, data_dir, "csv_lines"), f"{folder}/landing")
    lines, headers = get_lines_and_headers(scan_text(spark, f"{folder}/landing"))
    panels = read_table(spark, data_dir, "chart_panels")
    series = charts.threshold_series(
        charts.unrounded_telemetry(lines, headers, panels), panels
    )
    return publish(series, f"{folder}/charts", "threshold_series")


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each chart panel to hourly points, preserving spikes and threshold breaches."""
    panels = read_table(spark, data_dir, "chart_panels")
    return charts.chart_downsample(read_readings(spark, data_dir), panels)


def sort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all readings by probe and timestamp."""
    return ordering.sort_readings(read_readings(spark, data_dir))


def patch_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with the requested overrides applied."""
    overrides = read_table(spark, data_dir, "reading_patches")
    return patches.patch_readings(read_readings(spark, data_dir), overrides)


def trusted_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each probe's trusted moisture and temperature by hour."""
    return trusted.compute_trusted_hourly_stats(
        apply_rules(read_readings(spark, data_dir))
    )


def cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each probe's raw and trusted statistics to measure the impact of faults."""
    return trusted.compare_raw_to_trusted(apply_rules(read_readings(spark, data_dir)))


def regular_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample trusted values to a ten-minute grid, filling gaps of up to an hour."""
    return trusted.build_trusted_grid(read_readings(spark, data_dir))


def last_trusted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last trusted value for each missing or unreliable measurement."""
    return trusted.get_last_trusted_values(read_readings(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fleet-wide percentiles to check that the rule thresholds still fit the data."""
    return distributions.compute_daily_quantiles(read_readings(spark, data_dir))


def approx_frequent_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent temperatures across the fleet."""
    frequent = distributions.find_frequent_values(read_readings(spark, data_dir))
    return frequent.withColumnRenamed("value_rows", "approx_rows")


def plot_wetting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each plot's rain or irrigation events from moisture rises shared by its probes."""
    probes = read_table(spark, data_dir, "probes")
    return moisture.find_plot_wetting_events(read_readings(spark, data_dir), probes)
