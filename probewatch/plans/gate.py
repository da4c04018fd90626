"""Data quality gate that publishes only the days that pass every check."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import array, array_min, col, count, count_if, lit

from probewatch.errors import ReconciliationError
from probewatch.functions.decimals import Limit, decimal_literal
from probewatch.functions.flags import ISSUE_FLAGS
from probewatch.functions.records import explode_structs, make_struct
from probewatch.functions.times import utc_day
from probewatch.operators.cleaning import apply_row_rules, mark_frozen
from probewatch.operators.context import collect_distinct_days
from probewatch.operators.runs import starts_run
from probewatch.operators.series import Series
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import CLEAN_VIEW_COLUMNS, TIMESTAMP
from probewatch.storage.scratch import scratch_scope
from probewatch.storage.store import Store

# Maximum fraction of a day's readings allowed to fail each check.
ALLOWED_SHARES = {
    "invalid": Decimal("0.01"),
    "dropout": Decimal("0.05"),
    "frozen": Decimal("0.05"),
    "repeated": Decimal("0.05"),
}

_TEST_FLAGS = {**ISSUE_FLAGS, "repeated": "repeated_flag"}


@scratch_scope()
def publish_passing_days(
    readings: DataFrame,
    path: str,
    max_failure_rates: Mapping[str, Limit] = ALLOWED_SHARES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Route each UTC day of the clean view to `published` or `held_back`; return check results.

    A reading is 'repeated' if it duplicates the probe and timestamp of one ingested earlier. Both
    tables and `test_results` are committed atomically, and only if input and output row counts
    match. Each reading is written once, to a day partition that the manifest assigns to a table.
    """
    with_day_df = _flag_readings(readings, rules).withColumn("day", utc_day(TIMESTAMP))
    columns = dict.fromkeys([*CLEAN_VIEW_COLUMNS, *_TEST_FLAGS.values(), "day"])
    with Store(readings.sparkSession, path).commit() as commit:
        commit.clear()
        flagged_df = commit.replace_days("flagged", with_day_df.select(*columns))
        results_df = commit.replace(
            "test_results", _run_daily_checks(flagged_df, max_failure_rates)
        )
        output_count = 0
        for table_name, is_published in (("published", True), ("held_back", False)):
            days = collect_distinct_days(
                results_df.filter(col("published") == is_published)
            )
            output_count += commit.select_days(
                table_name, "flagged", days, CLEAN_VIEW_COLUMNS
            ).count()
        if output_count != (input_count := readings.count()):
            raise ReconciliationError(
                f"{input_count} readings gave {output_count} rows"
            )
        return results_df


def _flag_readings(readings: DataFrame, rules: Rules) -> DataFrame:
    def add_window_flags(rows: DataFrame, window: WindowSpec) -> DataFrame:
        flagged_df = rows.withColumn(
            _TEST_FLAGS["repeated"], ~starts_run(col(TIMESTAMP), window)
        )
        return mark_frozen(flagged_df, window, rules)

    series = Series.of(readings, reach=rules.frozen_run_rows)
    return series.look_around(apply_row_rules(readings, rules), add_window_flags)


def _run_daily_checks(
    flagged_df: DataFrame, max_failure_rates: Mapping[str, Limit]
) -> DataFrame:
    pass_conditions = {
        check: col(check) <= col("day_rows") * decimal_literal(max_rate)
        for check, max_rate in max_failure_rates.items()
    }
    result_structs = (
        make_struct(
            test_name=lit(check),
            total_rows=col("day_rows"),
            failing_rows=col(check),
            passed=condition,
            published=array_min(array(*pass_conditions.values())),
        )
        for check, condition in pass_conditions.items()
    )
    failure_counts = (
        count_if(_TEST_FLAGS[check]).alias(check) for check in max_failure_rates
    )
    day_counts = flagged_df.groupBy("day").agg(
        count("*").alias("day_rows"), *failure_counts
    )
    return day_counts.select("day", explode_structs(result_structs))
