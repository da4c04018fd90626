"""Fleet status: per-probe health and state history, and rollups by plot and farm."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    get,
    greatest,
    grouping,
    isnotnull,
    lead,
    lit,
    product,
    row_number,
    struct,
    when,
)

from probewatch.functions.flags import (
    FLAG_COUNTS,
    ISSUE_FLAGS,
    QA_COUNT_COLUMNS,
    has_any_flag,
    low_battery,
    qa_counts,
    quality_state,
)
from probewatch.functions.integers import floor_div
from probewatch.functions.records import explode_structs, make_struct
from probewatch.functions.times import HOUR, to_micros, micros_between
from probewatch.operators.cleaning import apply_row_rules, apply_rules, mark_frozen
from probewatch.operators.intervals import as_of_join
from probewatch.operators.runs import ends_run, starts_run
from probewatch.operators.series import Series, running_count
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import BATTERY, PROBE_ID, SERIES_ORDER, TIMESTAMP

# A probe that has sent nothing for longer than this counts as silent.
SILENCE_LIMIT = timedelta(hours=2)


def sensor_health(
    readings: DataFrame,
    probes: DataFrame,
    silence_limit: timedelta = SILENCE_LIMIT,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the current status of every probe that has readings or is registered.

    "Now" is the fleet's latest reading time, so the result does not depend on the wall clock.
    """
    state = quality_state()
    condition = when((state == "ok") & low_battery(rules), "low_battery").otherwise(
        state
    )
    probe_stats = (
        apply_rules(readings, rules)
        .groupBy(PROBE_ID)
        .agg(
            F.count("*").alias("total_rows"),
            count_if(has_any_flag()).alias("flagged_rows"),
            F.max(struct(*SERIES_ORDER, BATTERY, condition.alias("condition"))).alias(
                "latest"
            ),
        )
    )
    registered_probes = probes.select(
        PROBE_ID, "retired_at", lit(True).alias("registered")
    )
    latest = col("latest")
    now = readings.agg(F.max(TIMESTAMP)).scalar()
    status = (
        when(latest.isNull(), "never_reported")
        .when(col("retired_at") <= now, "retired")
        .when(
            micros_between(latest[TIMESTAMP], now) > to_micros(silence_limit), "silent"
        )
        .otherwise(latest["condition"])
    )
    return (
        probe_stats.join(registered_probes, PROBE_ID, "full")
        .fillna({"registered": False, "total_rows": 0, "flagged_rows": 0})
        .select(
            PROBE_ID,
            "registered",
            "total_rows",
            "flagged_rows",
            latest[TIMESTAMP].alias("last_seen"),
            latest[BATTERY].alias("last_battery_v"),
            status.alias("status"),
        )
    )


def build_probe_state_history(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build an SCD Type 2 history of each probe's quality state. The last interval is open-ended."""

    def mark_state_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
        state = col("state")
        return (
            mark_frozen(df, window, rules)
            .withColumn("state", quality_state())
            .withColumns(
                {
                    "opens": starts_run(state, window),
                    "next_from": when(
                        ends_run(state, window), lead(TIMESTAMP).over(window)
                    ),
                }
            )
        )

    series = Series.of(readings, reach=rules.frozen_run_rows)
    marked = series.look_around(apply_row_rules(readings, rules), mark_state_changes)
    return (
        series.accumulate(marked, interval_no=running_count(col("opens")))
        .groupBy(PROBE_ID, "interval_no", "state")
        .agg(
            F.min(TIMESTAMP).alias("valid_from"),
            F.max("next_from").alias("valid_to"),
            F.count("*").alias("state_rows"),
        )
    )


def join_probe_state_as_of(
    history: DataFrame, lookups: DataFrame, time_col: str = "lookup_time"
) -> DataFrame:
    """Join each lookup to its probe's `build_probe_state_history` interval as of `time_col`.

    `state`, `valid_from` and `valid_to` are null if the lookup time is null or precedes the
    probe's first reading.
    """
    interval = struct("state", "valid_from", "valid_to")
    joined = as_of_join(
        lookups, time_col, history, ("valid_from", "interval_no"), interval
    )
    return joined.select(*lookups.columns, "before.*")


def estimate_hardware_survival(flagged: DataFrame, probes: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve per model and issue, with durations in hours.

    A probe's duration runs from its first reading to the issue's onset, or is censored at its
    last reading. Unregistered probes are grouped under a null model.
    """
    onsets = (
        F.min(when(col(flag), col(TIMESTAMP))).alias(i)
        for i, flag in ISSUE_FLAGS.items()
    )
    outcomes = (
        make_struct(
            issue=lit(issue),
            failed=isnotnull(issue),
            until=coalesce(issue, "last_seen"),
        )
        for issue in ISSUE_FLAGS
    )
    duration_hours = floor_div(micros_between("first_seen", "until"), to_micros(HOUR))
    curve_window = Window.partitionBy("model_id", "issue")
    exit_count = col("failed") + col("censored")
    survival_factor = 1 - col("failed") / col("at_risk")
    return (
        flagged.groupBy(PROBE_ID)
        .agg(
            F.min(TIMESTAMP).alias("first_seen"),
            F.max(TIMESTAMP).alias("last_seen"),
            *onsets
        )
        .join(probes, PROBE_ID, "left")
        .select("model_id", "first_seen", explode_structs(outcomes))
        .groupBy("model_id", "issue", duration_hours.alias("duration_hours"))
        .agg(
            count_if("failed").alias("failed"),
            count_if(~col("failed")).alias("censored"),
        )
        .withColumn(
            "at_risk",
            F.sum(exit_count).over(curve_window.orderBy(desc("duration_hours"))),
        )
        .select("model_id", "issue", "duration_hours", "at_risk", "failed", "censored")
        .withColumn(
            "survival",
            product(survival_factor).over(curve_window.orderBy("duration_hours")),
        )
    )


def roll_up_fleet_qa(flagged: DataFrame, probes: DataFrame) -> DataFrame:
    """Roll up quality counts by plot, farm and fleet. Unregistered probes are grouped under null."""
    count_columns = [*QA_COUNT_COLUMNS, "probe_count", "faulty_probes"]
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_columns]
    scope = get(
        lit(["plot", "farm", "fleet"]), grouping("farm_id") + grouping("plot_id")
    )
    totals = (
        _count_by_probe(flagged)
        .join(probes, PROBE_ID, "left")
        .withColumn("probe_count", lit(1))
        .withColumn("faulty_probes", (col("flagged_rows") > 0).cast("int"))
        .rollup("farm_id", "plot_id")
        .agg(scope.alias("scope"), *sums)
    )
    # A rollup of empty input has no grand total row, but dashboards always need one.
    empty_fleet = flagged.sparkSession.range(1).select(lit("fleet").alias("scope"))
    return (
        totals.unionByName(empty_fleet, allowMissingColumns=True)
        .groupBy("scope", "farm_id", "plot_id")
        .agg(*sums)
    )


def rank_worst_probes(
    flagged: DataFrame, probes: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each farm's `top_n` probes by share of flagged readings, with their main issue."""
    issue_counts = {
        issue: col(FLAG_COUNTS[flag]) for issue, flag in ISSUE_FLAGS.items()
    }
    max_count = greatest(*issue_counts.values())
    main_issue = coalesce(
        *(when(count == max_count, issue) for issue, count in issue_counts.items())
    )
    rank_window = Window.partitionBy("farm_id").orderBy(
        desc("flagged_share"), desc("flagged_rows"), PROBE_ID
    )
    return (
        _count_by_probe(flagged)
        .filter(col("flagged_rows") > 0)
        .join(probes.filter(col("farm_id").isNotNull()), PROBE_ID)
        .withColumn("flagged_share", col("flagged_rows") / col("total_rows"))
        .withColumn("farm_rank", row_number().over(rank_window))
        # Spark also applies this limit before the shuffle, so no task receives all of a large farm.
        .filter(col("farm_rank") <= top_n)
        .select(
            "farm_id",
            "farm_rank",
            PROBE_ID,
            "total_rows",
            "flagged_rows",
            "flagged_share",
            main_issue.alias("main_issue"),
        )
    )


def _count_by_probe(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy(PROBE_ID).agg(
        *qa_counts(), count_if(has_any_flag()).alias("flagged_rows")
    )
