"""Queries that fit a model to the readings."""

from pyspark.sql import DataFrame, SparkSession

from probewatch.models import (
    anomalies,
    battery_life,
    clipping,
    clusters,
    daily_cycle,
    drift,
    offsets,
)
from probewatch.models.dropout_risk import dropout_risk
from probewatch.models.imputation import impute_moisture
from probewatch.models.verdicts import classify_inspections
from probewatch.operators.cleaning import apply_rules, clean_range, sample_frozen_series
from probewatch.sources.tables import read_readings, read_table
from probewatch.storage.scratch import create_scratch_folder
from probewatch.storage.store import publish


def clipped_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive per-probe moisture and temperature limits by sigma clipping."""
    return clipping.sigma_clipped_limits(read_readings(spark, data_dir))


def probe_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each probe's constant temperature offset relative to its plot."""
    probes = read_table(spark, data_dir, "probes")
    return offsets.probe_offsets(apply_rules(read_readings(spark, data_dir)), probes)


def battery_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the days until each probe's battery reaches the low-voltage threshold."""
    return battery_life.battery_life_forecast(read_readings(spark, data_dir))


def daily_cycle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and publish each probe's daily temperature curve, then count the outliers."""
    readings = read_readings(spark, data_dir)
    series = sample_frozen_series(readings)
    curves = daily_cycle.fit_daily_cycles(apply_rules(readings, series=series))
    published = publish(curves, create_scratch_folder(spark), "daily_cycles")
    return daily_cycle.count_cycle_outliers(readings, published, series=series)


def dropout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish next-day dropout risk scores and return the scores for the two held-out days."""
    scores = dropout_risk(read_readings(spark, data_dir))
    publish(scores.forecast, create_scratch_folder(spark), "dropout_forecast")
    return scores.held_out


def fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the technicians' verdicts and predict one for each inspection."""
    inspections = read_table(spark, data_dir, "inspections")
    return classify_inspections(read_readings(spark, data_dir), inspections)


def probe_health_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the probes into four groups by fault profile."""
    return clusters.probe_health_clusters(apply_rules(read_readings(spark, data_dir)))


def moisture_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish imputed moisture values, holding out 12:00-13:00 to measure imputation error."""
    probes = read_table(spark, data_dir, "probes")
    estimates = impute_moisture(read_readings(spark, data_dir), probes, hidden_hour=12)
    return publish(estimates, create_scratch_folder(spark), "moisture_estimates")


def unknown_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores per probe and day to detect faults that no rule covers."""
    return anomalies.unknown_fault_scores(read_readings(spark, data_dir))


def drift_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift change points in moisture sensors and estimate the correction for each."""
    probes = read_table(spark, data_dir, "probes")
    return drift.drift_change_points(read_readings(spark, data_dir), probes)


def drift_corrected_moisture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its cleaned moisture corrected for drift."""
    clean = clean_range(read_readings(spark, data_dir))
    return drift.correct_drift(clean, drift_change_points(spark, data_dir))
