"""Predict inspection verdicts with a classifier trained on labelled inspections' telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    first,
    get,
    lit,
    log1p,
    regr_r2,
    try_divide,
    unix_date,
    when,
)

from probewatch.functions.decimals import exact_mean, to_hundredths
from probewatch.functions.flags import ISSUE_FLAGS, low_battery, is_valid_moisture
from probewatch.functions.times import utc_day
from probewatch.models.logistic import fit_logistic
from probewatch.models.symptoms import SYMPTOMS, rolling_days_window, with_symptoms
from probewatch.operators.inspections import (
    INSPECTION_ID,
    add_inspection_totals,
    verdict_label,
)
from probewatch.operators.joins import skew_safe_join
from probewatch.operators.series import Series, running_count
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import CLEAN_MOISTURE, MOISTURE, PROBE_ID, TIMESTAMP
from probewatch.storage.scratch import materialize

# The latest 1/N of the labelled inspections are held out as the test set.
_TEST_SPLIT_DIVISOR = 5


def classify_inspections(
    readings: DataFrame, inspections: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict a verdict for every inspection with readings in its window.

    `split` is 'open' for unlabelled inspections, 'test' for the latest fifth of the labelled ones,
    and 'train' for the rest. Every training verdict is a class, however rare. Notes are ignored.
    """
    examples, feature_cols = _build_inspection_features(readings, inspections, rules)
    examples = _assign_splits(materialize(examples))
    train_df = examples.filter(col("split") == "train")
    label_counts = train_df.groupBy("label").count().orderBy(desc("count"), "label")
    classes = [row.label for row in label_counts.collect()]
    class_names = lit(classes).cast("array<string>")

    if len(classes) > 1:
        encoded_df = train_df.withColumn(
            "y", array_position(class_names, col("label")) - 1
        )
        predictions = fit_logistic(encoded_df, feature_cols, "y").transform(examples)
    else:
        predictions = examples.withColumn("prediction", lit(0))
    predicted_label = get(class_names, col("prediction").cast("int"))
    return predictions.select(
        INSPECTION_ID, "split", "label", predicted_label.alias("predicted")
    )


def _build_inspection_features(
    readings: DataFrame, inspections: DataFrame, rules: Rules
) -> tuple[DataFrame, list[str]]:
    """Return labels and features for inspections with readings, and the feature column names."""
    flags = {name: col(name) for name in (*ISSUE_FLAGS.values(), *SYMPTOMS)}
    flags["low_battery"] = low_battery(rules)
    moisture = col(CLEAN_MOISTURE)
    sum_inputs = {
        **flags,
        "moisture_sum": to_hundredths(moisture),
        "moisture_rows": moisture.isNotNull(),
    }

    # Drift is too slow to detect within one window, so compare against the probe's earlier level.
    mean_moisture = try_divide("moisture_sum", col("moisture_rows") * 100)
    deviation = coalesce(log1p(F.abs(mean_moisture - col("earlier_level"))), lit(0.0))
    trend_r2 = coalesce("steadiness", lit(0.0))
    features = {
        "departure": deviation,
        "trend": trend_r2,
        "drift": deviation * trend_r2,
    }
    for name in flags:
        features[f"any_{name}"] = (col(name) > 0).cast("double")
        features[f"share_{name}"] = col(name) / col("window_rows")

    window_totals = add_inspection_totals(
        with_symptoms(readings, rules), inspections, sum_inputs
    )
    non_empty_df = window_totals.filter(col("window_rows") > 0).withColumn(
        "day", utc_day("window_start")
    )
    joined_df = skew_safe_join(
        non_empty_df, _moisture_trends(readings, rules), [PROBE_ID, "day"], "left"
    )
    feature_exprs = (expr.alias(name) for name, expr in features.items())
    return (
        joined_df.select(
            INSPECTION_ID,
            "window_start",
            verdict_label().alias("label"),
            *feature_exprs,
        ),
        list(features),
    )


def _moisture_trends(readings: DataFrame, rules: Rules) -> DataFrame:
    """Compute week-earlier moisture and the rolling R-squared of daily means, per probe and day."""
    trend_r2 = regr_r2("level", unix_date("day")).over(rolling_days_window(7, 7))
    return (
        readings.filter(is_valid_moisture(rules))
        .groupBy(PROBE_ID, utc_day(TIMESTAMP).alias("day"))
        .agg(exact_mean(col(MOISTURE)).alias("level"))
        .withColumn("earlier_level", first("level").over(rolling_days_window(7, 0)))
        .withColumn("steadiness", F.round(trend_r2, 4))
    )


def _assign_splits(examples: DataFrame) -> DataFrame:
    has_label = col("label").isNotNull()
    labelled_count = examples.filter(has_label).count()
    split = when(
        col("place") > labelled_count - labelled_count // _TEST_SPLIT_DIVISOR, "test"
    ).otherwise("train")
    series = Series.of(examples, keys=(), order=("window_start", INSPECTION_ID))
    ranked_df = series.accumulate(
        series.split(examples), place=running_count(has_label)
    )
    return materialize(
        ranked_df.withColumn("split", when(has_label, split).otherwise("open"))
    )
