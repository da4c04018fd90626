"""Next-day battery dropout prediction for each probe."""

from typing import NamedTuple

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    desc,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from probewatch.functions.flags import lost_to_battery
from probewatch.functions.times import utc_day
from probewatch.models.logistic import fit_logistic
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import BATTERY, PROBE_ID, SERIES_ORDER, TIMESTAMP
from probewatch.storage.scratch import materialize

# Voltage is only predictive near the limit, so it is encoded as ramp features over these margins.
_MARGINS_V = (0.15, 0.3)


class RiskScores(NamedTuple):
    """Risk scores for the held-out days, with actual outcomes, and the next-day forecast."""

    held_out: DataFrame
    forecast: DataFrame


def dropout_risk(
    readings: DataFrame, held_out_days: int = 2, rules: Rules = DEFAULT_RULES
) -> RiskScores:
    """Predict dropout probability per probe and UTC day from the previous day's battery features.

    The fleet's latest `held_out_days` are excluded from training and used for evaluation.
    """
    features = _build_features(rules)
    examples = materialize(_probe_days(readings, rules).withColumns(features))
    latest_days = (
        examples.select("today").distinct().orderBy(desc("today")).take(held_out_days)
    )
    is_held_out = col("day").isin([row.today for row in latest_days])
    has_label = col("had_dropout").isNotNull()

    training = examples.filter(has_label & ~is_held_out).withColumn(
        "y", col("had_dropout").cast("int")
    )
    row_count, dropout_count = training.agg(count("*"), count_if("had_dropout")).first()
    if 0 < dropout_count < row_count:
        scored = fit_logistic(training, list(features), "y").transform(examples)
        risk = vector_to_array(col("probability"))[1]
    else:
        scored = examples
        risk = lit((dropout_count + 1) / (row_count + 2))
    scored = scored.withColumn("risk", F.round(risk, 6))
    is_latest_day = col("today").isin([row.today for row in latest_days[:1]])
    return RiskScores(
        held_out=scored.filter(has_label & is_held_out).select(
            PROBE_ID, "day", "had_dropout", "risk"
        ),
        forecast=scored.filter(is_latest_day).select(PROBE_ID, "day", "risk"),
    )


def _probe_days(readings: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate battery readings per probe and UTC day (`today`).

    `had_dropout` is the label for the next `day`, or null if the probe did not report that day.
    """
    sort_key = struct(*SERIES_ORDER)
    is_dropout = lost_to_battery(rules.low_battery_v)
    probe_window = Window.partitionBy(PROBE_ID).orderBy("today")
    reported_next_day = lead("today").over(probe_window) == col("day")
    return (
        readings.groupBy(PROBE_ID, utc_day(TIMESTAMP).alias("today"))
        .agg(
            min_by(BATTERY, sort_key).cast("double").alias("first_v"),
            max_by(BATTERY, sort_key).cast("double").alias("last_v"),
            bool_or(is_dropout).alias("dropout_today"),
        )
        .withColumn("day", date_add("today", 1))
        .withColumn(
            "had_dropout",
            when(reported_next_day, lead("dropout_today").over(probe_window)),
        )
    )


def _build_features(rules: Rules) -> dict[str, Column]:
    voltage_drop = greatest(col("first_v") - col("last_v"), lit(0.0))
    voltages = {"now": col("last_v"), "tomorrow": col("last_v") - voltage_drop}

    def ramp(voltage: Column, margin: float) -> Column:
        proximity = 1 - (voltage - float(rules.low_battery_v)) / margin
        return least(greatest(proximity, lit(0.0)), lit(1.0))

    return {
        "failed_today": col("dropout_today").cast("double"),
        **{
            f"low_{horizon}_{i}": ramp(voltage, margin)
            for horizon, voltage in voltages.items()
            for i, margin in enumerate(_MARGINS_V)
        },
    }
