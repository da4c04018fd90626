"""Per-probe plausible value ranges, estimated by iterative sigma clipping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, pandas_udf, sort_array, struct

from probewatch.functions.decimals import to_hundredths
from probewatch.models import kernels
from probewatch.schema import MEASURES, PROBE_ID


def sigma_clipped_limits(readings: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute limits per probe and measure by iteratively clipping at `sigmas` standard deviations.

    Values are first aggregated into a histogram. A two-decimal column has fewer than 200,000
    distinct values at any row count, so all iterations run on it and the data is scanned once.
    """
    if sigmas < 1:
        raise ValueError("sigmas must be at least 1")
    clip_udf = pandas_udf(kernels.clip_histograms, kernels.CLIPPED_SCHEMA)
    clipped = col("clipped")
    return (
        readings.unpivot(PROBE_ID, list(MEASURES), "metric", "raw")
        .dropna(subset="raw")
        .groupBy(PROBE_ID, "metric", to_hundredths(col("raw")).alias("value"))
        .count()
        .groupBy(PROBE_ID, "metric")
        .agg(sort_array(collect_list(struct("value", "count"))).alias("histogram"))
        .withColumn(
            "clipped", clip_udf("histogram.value", "histogram.count", lit(sigmas))
        )
        .select(
            PROBE_ID,
            "metric",
            clipped["kept"].alias("kept_rows"),
            clipped["removed"].alias("removed_rows"),
            clipped["rounds"].alias("rounds"),
            (clipped["low"] / 100).cast("decimal(5,2)").alias("lower_limit"),
            (clipped["high"] / 100).cast("decimal(5,2)").alias("upper_limit"),
            (clipped["mean"] / 100).alias("kept_mean"),
        )
    )
