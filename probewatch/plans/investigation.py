"""Run all diagnostic checks in a single job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from probewatch.functions.flags import low_battery
from probewatch.operators import diagnostics
from probewatch.operators.cleaning import apply_row_rules
from probewatch.operators.flatlines import get_episode_rows, frozen_transitions
from probewatch.operators.joins import union_all
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import (
    DROPOUT_FLAG,
    FROZEN_FLAG,
    INVALID_FLAG,
    PROBE_ID,
    TIMESTAMP,
)
from probewatch.storage.scratch import materialize, scratch_scope
from probewatch.storage.store import Store


@scratch_scope()
def investigate(
    readings: DataFrame, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write six diagnostic tables and a summary of findings, overwriting any previous run.

    Returns one row per probe and finding, with the count and time range of the affected readings.
    """
    is_suspect = col(INVALID_FLAG) | low_battery(rules)
    anomalies_df = materialize(
        get_episode_rows(apply_row_rules(readings, rules), rules, also=is_suspect)
    )
    dropouts_df = anomalies_df.filter(DROPOUT_FLAG)
    frozen_df = anomalies_df.filter(FROZEN_FLAG)
    checks = {
        "range_violations": diagnostics.range_violations(
            anomalies_df, lo=rules.moisture_min, hi=rules.moisture_max
        ),
        "low_battery_summary": diagnostics.low_battery_summary(
            anomalies_df, threshold=rules.low_battery_v
        ),
        "flagged_sample": diagnostics.flagged_sample(dropouts_df),
        "repeated_values": diagnostics.repeated_values(
            readings, min_count=rules.frozen_run_rows
        ),
        "frozen_transitions": frozen_transitions(readings, frozen_df),
        "frozen_summary": diagnostics.frozen_summary(frozen_df),
    }
    with Store(readings.sparkSession, path).commit() as commit:
        check_results = {
            name: commit.replace(name, rows) for name, rows in checks.items()
        }
        return commit.replace(
            "findings", _summarize_findings(check_results, dropouts_df)
        )


def _summarize_findings(
    check_results: dict[str, DataFrame], dropouts_df: DataFrame
) -> DataFrame:
    single_row_span = (lit(1), TIMESTAMP, TIMESTAMP)
    spans_by_finding = {
        "impossible_moisture": check_results["range_violations"].select(
            PROBE_ID, *single_row_span
        ),
        "battery_dropout": dropouts_df.select(PROBE_ID, *single_row_span),
        "low_battery": check_results["low_battery_summary"].select(
            PROBE_ID, "low_battery_rows", "dropout_start", "dropout_end"
        ),
        "repeated_temp": check_results["repeated_values"].select(
            PROBE_ID, "repeated_value_count", "first_seen", "last_seen"
        ),
        "frozen_temp": check_results["frozen_summary"].select(
            PROBE_ID, "flagged_rows", "flag_start", "flag_end"
        ),
    }
    finding_dfs = (
        rows.toDF(PROBE_ID, "rows", "start", "end").withColumn("finding", lit(finding))
        for finding, rows in spans_by_finding.items()
    )
    return (
        union_all(finding_dfs)
        .groupBy(PROBE_ID, "finding")
        .agg(
            F.sum("rows").alias("affected_rows"),
            F.min("start").alias("first_seen"),
            F.max("end").alias("last_seen"),
        )
    )
