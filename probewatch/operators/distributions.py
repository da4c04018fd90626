"""Fleet-wide summaries whose size does not grow with the fleet.

A two-decimal column has fewer than 200,000 possible values, so its histogram is bounded in size
and gives exact quantiles and frequencies. Probe cardinality is unbounded, so distinct probe
counts are estimated with HyperLogLog sketches.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    when,
)

from probewatch.functions.decimals import Limit, decimal_literal
from probewatch.functions.flags import ISSUE_FLAGS, has_any_flag
from probewatch.functions.times import utc_day
from probewatch.schema import METRICS, PROBE_ID, TEMP, TIMESTAMP

# 2**14 buckets take at most 16 KiB and have a standard error below 1%.
_SKETCH_BITS = 14


def compute_daily_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute exact percentiles of each raw metric per UTC day, without interpolation."""
    metric_window = Window.partitionBy("day", "metric")
    histogram = (
        readings.withColumn("day", utc_day(TIMESTAMP))
        .unpivot("day", list(METRICS), "metric", "value")
        .dropna(subset="value")
        .groupBy("day", "metric", "value")
        .count()
        .withColumns(
            {
                "rows_so_far": F.sum("count").over(metric_window.orderBy("value")),
                "value_rows": F.sum("count").over(metric_window),
            }
        )
    )
    return histogram.groupBy("day", "metric", "value_rows").agg(
        *(
            F.min(
                when(
                    col("rows_so_far") * 100 >= col("value_rows") * percentile,
                    col("value"),
                )
            ).alias(f"p{percentile:02d}")
            for percentile in percentiles
        )
    )


def find_frequent_values(
    readings: DataFrame, column: str = TEMP, min_share: Limit = Decimal("0.002")
) -> DataFrame:
    """Find values in at least `min_share` of a column's non-null rows, such as firmware defaults."""
    histogram = (
        readings.dropna(subset=column)
        .groupBy(column)
        .agg(count("*").alias("value_rows"))
    )
    return histogram.withColumn(
        "total_rows", histogram.agg(F.sum("value_rows")).scalar()
    ).filter(col("value_rows") >= col("total_rows") * decimal_literal(min_share))


def build_daily_fault_sketches(flagged: DataFrame) -> DataFrame:
    """Count flagged readings and build an HLL sketch of their probe IDs per UTC day and issue."""
    issues = array(*(when(col(flag), issue) for issue, flag in ISSUE_FLAGS.items()))
    return (
        flagged.filter(has_any_flag())
        .select(
            PROBE_ID, utc_day(TIMESTAMP).alias("day"), explode(issues).alias("issue")
        )
        .dropna(subset="issue")
        .groupBy("day", "issue")
        .agg(
            count("*").alias("flagged_rows"),
            hll_sketch_agg(PROBE_ID, _SKETCH_BITS).alias("probe_sketch"),
        )
    )


def estimate_trailing_faulty_probes(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct probe counts per issue from daily sketches."""
    past_week = (
        Window.partitionBy("issue").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return sketches.select(
        "day",
        "issue",
        "flagged_rows",
        hll_sketch_estimate("probe_sketch").alias("probes_day"),
        hll_sketch_estimate(hll_union_agg("probe_sketch").over(past_week)).alias(
            "probes_week"
        ),
    )


def estimate_faulty_probes_between(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct probe counts per issue over an inclusive date range from daily sketches."""
    return (
        sketches.filter(col("day").between(first_day, last_day))
        .groupBy("issue")
        .agg(
            F.sum("flagged_rows").alias("flagged_rows"),
            hll_sketch_estimate(hll_union_agg("probe_sketch")).alias("probes"),
        )
    )
