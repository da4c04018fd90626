"""Queries that report on data quality: overall, by probe, by day and across the fleet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from probewatch.functions.times import utc_day
from probewatch.operators import (
    distributions,
    fleet,
    inspections,
    ordering,
    patches,
    reports,
)
from probewatch.operators.cleaning import apply_rules
from probewatch.plans.backfill import DailyReport
from probewatch.plans.gate import publish_passing_days
from probewatch.schema import PROBE_ID, TIMESTAMP
from probewatch.sources.tables import read_readings, read_table
from probewatch.storage.scratch import create_scratch_folder
from probewatch.storage.store import publish, publish_csv


def qa_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the overall quality report as CSV and read it back."""
    report = reports.qa_overall(_read_flagged(spark, data_dir))
    return publish_csv(report, create_scratch_folder(spark), "qa_overall")


def qa_by_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-probe quality report as CSV and read it back."""
    report = reports.qa_by_probe(_read_flagged(spark, data_dir))
    return publish_csv(report, create_scratch_folder(spark), "qa_by_probe").orderBy(
        PROBE_ID
    )


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the probes by reading count to reveal any that send excessive data."""
    counts = (
        read_readings(spark, data_dir)
        .groupBy(PROBE_ID)
        .agg(count("*").alias("total_rows"))
    )
    return ordering.sort_by_count(counts, "total_rows", [PROBE_ID])


def qa_by_model_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each probe's quality using the limits for its hardware model."""
    probes, models = (
        read_table(spark, data_dir, name) for name in ("probes", "probe_models")
    )
    return reports.compute_qa_by_model_limits(
        read_readings(spark, data_dir), probes, models
    )


def daily_qa_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily report for the latest day, backfill earlier days, and return the result."""
    readings = read_readings(spark, data_dir)
    last_day = readings.agg(utc_day(F.max(TIMESTAMP))).first()[0] or date.max
    report = DailyReport(spark, create_scratch_folder(spark))
    report.run(readings, last_day, last_day)
    report.run(readings, date.min, last_day, only_missing=True)
    return report.read()


def qa_publish_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the days that pass the quality checks and return the check results for all days."""
    return publish_passing_days(
        read_readings(spark, data_dir), create_scratch_folder(spark)
    )


def sensor_health_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each probe's current status, even if it stopped reporting or never reported."""
    health = fleet.sensor_health(
        read_readings(spark, data_dir), _read_probes(spark, data_dir)
    )
    return publish(health, create_scratch_folder(spark), "sensor_health")


def probe_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each probe's quality states as validity intervals."""
    history = fleet.build_probe_state_history(read_readings(spark, data_dir))
    return publish(history, create_scratch_folder(spark), "probe_state_history")


def probe_state_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each probe's state in the stored history as of each inspection's start and end."""
    bounds = inspections.explode_inspection_bounds(
        read_table(spark, data_dir, "inspections")
    )
    return fleet.join_probe_state_as_of(probe_state_history(spark, data_dir), bounds)


def hardware_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hardware models by time to first occurrence of each fault type."""
    return fleet.estimate_hardware_survival(
        _read_flagged(spark, data_dir), _read_probes(spark, data_dir)
    )


def fleet_qa_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the quality counts to plot, farm and fleet level."""
    return fleet.roll_up_fleet_qa(
        _read_flagged(spark, data_dir), _read_probes(spark, data_dir)
    )


def worst_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three worst probes per farm to prioritize maintenance visits."""
    return fleet.rank_worst_probes(
        _read_flagged(spark, data_dir), _read_probes(spark, data_dir)
    )


def flag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of faults, low voltage and missing measurements."""
    return reports.count_flag_overlap(_read_flagged(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show what each rule would flag under alternative thresholds."""
    return reports.sweep_thresholds(read_readings(spark, data_dir))


def rules_vs_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules against the technicians' verdicts."""
    verdicts = read_table(spark, data_dir, "inspections")
    return inspections.compare_rules_to_verdicts(
        _read_flagged(spark, data_dir), verdicts
    )


def patch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the requested overrides would change each patched probe's counts."""
    overrides = read_table(spark, data_dir, "reading_patches")
    return patches.compute_patch_impact(read_readings(spark, data_dir), overrides)


def approx_faulty_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a sketch per day and issue, and estimate distinct faulty probes per day and week."""
    sketches = distributions.build_daily_fault_sketches(_read_flagged(spark, data_dir))
    published = publish(sketches, create_scratch_folder(spark), "fault_sketches")
    return distributions.estimate_trailing_faulty_probes(published)


def _read_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_rules(read_readings(spark, data_dir))


def _read_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "probes")
