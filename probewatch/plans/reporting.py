"""Pipelines that build the overall and per-probe quality reports from logger files."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from probewatch.functions.flags import QA_COUNT_COLUMNS
from probewatch.operators.cleaning import CLEAN_VIEW, apply_rules, sample_frozen_series
from probewatch.operators.context import get_batch_history
from probewatch.operators.joins import union_all
from probewatch.operators.reports import qa_by_probe, aggregate_qa_counts, sum_qa_counts
from probewatch.plans.load import OnBadLine, csv_load
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import INGESTION_ID, PROBE_ID
from probewatch.sources.staging import StagingTable
from probewatch.storage.filesystem import exists
from probewatch.storage.scratch import materialize, scratch_scope
from probewatch.storage.store import Store, publish_csv

_APPENDED = "appended_rows"


class QaReports(NamedTuple):
    """The quality reports, as read back from their CSV files."""

    overall: DataFrame
    by_probe: DataFrame


def write_qa_reports(clean: DataFrame, path: str) -> QaReports:
    """Publish the overall and per-probe reports atomically, scanning the clean view once."""
    with Store(clean.sparkSession, path).commit() as commit:
        by_probe = commit.replace_csv("qa_by_probe", qa_by_probe(clean))
        return QaReports(
            commit.replace_csv("qa_overall", sum_qa_counts(by_probe)), by_probe
        )


def rebuild_from_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    on_bad_line: OnBadLine = OnBadLine.REFUSE_FILE,
) -> QaReports:
    """Rebuild `<output_dir>/staging`, define the clean view and write `<output_dir>/reports`.

    The reports include a list of rejected files. Staging is reset first, so reruns are idempotent
    regardless of where the previous run stopped.
    """
    if not exists(spark, input_dir):
        raise FileNotFoundError(input_dir)
    staging = StagingTable(spark, f"{output_dir}/staging")
    staging.reset()
    csv_load(staging, input_dir, on_bad_line)
    rejected = staging.ledger().filter(col("status") == "refused")
    publish_csv(
        rejected.drop("first_id", "last_id"), f"{output_dir}/reports", "refused_files"
    )
    staging.define_clean_view(rules=rules)
    return write_qa_reports(spark.table(CLEAN_VIEW), f"{output_dir}/reports")


@scratch_scope()
def refresh_from_csv(
    staging: StagingTable,
    input_dir: str,
    reports_dir: str,
    rules: Rules = DEFAULT_RULES,
    on_bad_line: OnBadLine = OnBadLine.REFUSE_FILE,
) -> QaReports:
    """Append a folder's new files to staging and incrementally update both reports.

    If a run stops between the two steps, the next run completes the update.
    """
    csv_load(staging, input_dir, on_bad_line)
    return update_qa_reports(staging, reports_dir, rules)


@scratch_scope()
def update_qa_reports(
    staging: StagingTable, path: str, rules: Rules = DEFAULT_RULES
) -> QaReports:
    """Apply the count deltas from new readings and publish both reports atomically.

    `appended_rows` counts the readings loaded from logger files. After changing the rules or
    resetting staging, rebuild the reports from scratch.
    """
    store = Store(staging.spark, path)
    last_id = staging.next_id() - 1
    state = store.snapshot().state
    staged_count = staging.row_count()
    high_water_mark = state.get("last_id")
    if high_water_mark != last_id:
        is_new = lit(high_water_mark is None or col(INGESTION_ID) > high_water_mark)
        new_rows = staging.scan([INGESTION_ID, PROBE_ID, "file_name"]).filter(is_new)
        appended_rows = new_rows.filter(col("file_name").isNotNull())
        partial_counts = [
            appended_rows.groupBy(PROBE_ID).agg(count("*").alias(_APPENDED))
        ]
        if high_water_mark is None:
            series = staging.sized_series(reach=rules.frozen_run_rows - 1)
            partial_counts.append(
                aggregate_qa_counts(
                    apply_rules(staging.scan(), rules, series), [PROBE_ID]
                )
            )
        else:
            new_count = (
                staged_count - state["rows"] if "rows" in state else new_rows.count()
            )
            deltas = _count_changes(staging.scan(), is_new, new_count, rules)
            partial_counts += [store.read("qa_by_probe"), deltas]
        sums = (
            zeroifnull(F.sum(name)).alias(name)
            for name in (_APPENDED, *QA_COUNT_COLUMNS)
        )
        with store.commit() as commit:
            by_probe = commit.replace_csv(
                "qa_by_probe", union_all(partial_counts).groupBy(PROBE_ID).agg(*sums)
            )
            commit.replace_csv("qa_overall", sum_qa_counts(by_probe, also=[_APPENDED]))
            commit.state.update(last_id=last_id, rows=staged_count)
    reports = store.snapshot()
    return QaReports(reports.read("qa_overall"), reports.read("qa_by_probe"))


def _count_changes(
    readings: DataFrame, is_new: Column, new_count: int, rules: Rules
) -> DataFrame:
    """Return rows that sum, per probe, to the QA count deltas from the `new_count` new readings.

    The surrounding history is aggregated with and without the new readings. A run that extends
    beyond this history either touches no new reading or is long enough to be frozen in both cases.
    """
    new_rows = readings.filter(is_new)
    history = materialize(
        get_batch_history(readings.filter(~is_new), new_rows, rules.frozen_run_rows)
    )

    def compute_counts(df: DataFrame, row_count: int) -> DataFrame:
        return aggregate_qa_counts(
            apply_rules(df, rules, sample_frozen_series(df, rules, row_count)),
            [PROBE_ID],
        )

    history_count = history.count()
    before = compute_counts(history, history_count)
    after = compute_counts(history.unionByName(new_rows), history_count + new_count)
    return after.unionByName(
        before.withColumns({name: -col(name) for name in QA_COUNT_COLUMNS})
    )
