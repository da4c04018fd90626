"""Queries that investigate the location, duration and context of faults."""

from pyspark.sql import DataFrame, SparkSession

from probewatch.operators import (
    battery,
    cleaning,
    delivery,
    diagnostics,
    flatlines,
    incidents,
    inspections,
    moisture,
)
from probewatch.plans.investigation import investigate
from probewatch.sources.tables import read_readings, read_table
from probewatch.storage.scratch import create_scratch_folder


def fault_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all diagnostic tables and return each probe's findings with their time ranges."""
    return investigate(read_readings(spark, data_dir), create_scratch_folder(spark))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the readings with physically impossible moisture."""
    return diagnostics.range_violations(read_readings(spark, data_dir))


def moisture_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the moisture spikes that stay within the valid range."""
    return moisture.find_moisture_spikes(read_readings(spark, data_dir))


def peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hours in which a probe's moisture deviates from the other probes in its plot."""
    probes = read_table(spark, data_dir, "probes")
    return moisture.find_peer_deviations(read_readings(spark, data_dir), probes)


def missing_value_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason for each missing or unreliable measurement."""
    return diagnostics.explain_missing_values(
        cleaning.apply_rules(read_readings(spark, data_dir))
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 100 readings per quality state."""
    return diagnostics.sample_by_quality_state(
        cleaning.apply_rules(read_readings(spark, data_dir))
    )


def probe_time_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperatures within each inspection window."""
    windows = read_table(spark, data_dir, "inspections")
    return inspections.get_inspected_readings(read_readings(spark, data_dir), windows)


def low_battery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each probe's low-voltage readings."""
    return diagnostics.low_battery_summary(read_readings(spark, data_dir))


def flagged_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's earliest 20 battery dropouts."""
    return diagnostics.flagged_sample(
        cleaning.dropout_flag(read_readings(spark, data_dir))
    )


def dropout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each battery outage with its preceding voltage and recovery time."""
    return battery.dropout_episodes(read_readings(spark, data_dir)).drop("episode_id")


def fault_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping outages on neighboring probes into incidents."""
    probes = read_table(spark, data_dir, "probes")
    return incidents.fault_incidents(read_readings(spark, data_dir), probes)


def battery_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each probe's voltages at battery replacements and compute each cycle's drain rate."""
    return battery.battery_cycles(read_readings(spark, data_dir))


def repeated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the temperatures that a probe reports suspiciously often."""
    return diagnostics.repeated_values(read_readings(spark, data_dir))


def repeated_vs_frozen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish true flatlines from frequently repeated temperatures."""
    return flatlines.compare_repeated_to_frozen(read_readings(spark, data_dir))


def frozen_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frozen readings by probe and stuck temperature."""
    return diagnostics.frozen_summary(
        cleaning.clean_view(read_readings(spark, data_dir))
    )


def frozen_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each flatline with its time range and recovery time."""
    return flatlines.find_frozen_episodes(read_readings(spark, data_dir))


def frozen_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings within an hour of each flatline's start or end."""
    readings = read_readings(spark, data_dir)
    return flatlines.frozen_transitions(readings, flatlines.get_episode_rows(readings))


def frozen_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flatlines by elapsed time instead of by row count."""
    return flatlines.find_flatlines_by_duration(read_readings(spark, data_dir))


def stuck_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flatlines in each channel, and devices with all three channels stuck."""
    return flatlines.find_stuck_channels(read_readings(spark, data_dir))


def near_flatlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature sensors that are stuck apart from noise in the last digit."""
    return flatlines.find_near_flatlines(read_readings(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the intervals in which a probe sent no readings."""
    return delivery.find_reporting_gaps(read_readings(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare received and expected reading counts per registered probe and day."""
    probes = read_table(spark, data_dir, "probes")
    return delivery.compute_daily_completeness(read_readings(spark, data_dir), probes)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings by probe and timestamp, and flag conflicting values."""
    return delivery.find_duplicate_readings(read_readings(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each probe's readings arrive."""
    return delivery.summarize_late_arrivals(read_readings(spark, data_dir))
