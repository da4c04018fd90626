"""Data quality for soil-probe telemetry on Apache Spark."""

from probewatch.operators.cleaning import apply_rules, clean_view
from probewatch.operators.reports import qa_by_probe, qa_overall
from probewatch.plans.load import OnBadLine, csv_load
from probewatch.plans.reporting import rebuild_from_csv
from probewatch.rules import Rules
from probewatch.session import build_session
from probewatch.sources.staging import StagingTable
from probewatch.storage.store import Store

__all__ = [
    "OnBadLine",
    "Rules",
    "StagingTable",
    "Store",
    "apply_rules",
    "build_session",
    "clean_view",
    "csv_load",
    "qa_by_probe",
    "qa_overall",
    "rebuild_from_csv",
]
