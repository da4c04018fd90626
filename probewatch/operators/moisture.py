"""Detect spikes, deviations from the plot median and wetting events in valid moisture readings."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lag,
    lead,
    median,
    row_number,
    sort_array,
    when,
)

from probewatch.functions.decimals import Limit, decimal_literal
from probewatch.functions.flags import is_valid_moisture
from probewatch.functions.times import HOUR, period_index, add_duration, utc_hour
from probewatch.operators.joins import skew_safe_join
from probewatch.operators.series import Series
from probewatch.rules import DEFAULT_RULES, Rules
from probewatch.schema import INGESTION_ID, MOISTURE, PROBE_ID, TIMESTAMP
from probewatch.storage.scratch import materialize

# Halving a two-decimal value twice needs four decimals, so this cast restores the exact median.
_MEDIAN_TYPE = "decimal(7,4)"


def find_moisture_spikes(
    readings: DataFrame,
    neighbours: int = 3,
    max_deviation: Limit = 10,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return readings whose moisture is more than `max_deviation` from the centred rolling median.

    Only valid moisture readings are used. Those with fewer than `neighbours` valid readings on
    either side are skipped.
    """

    def add_local_median(df: DataFrame, window: WindowSpec) -> DataFrame:
        window_values = (
            lead(MOISTURE, offset).over(window)
            for offset in range(-neighbours, neighbours + 1)
        )
        sorted_values = col("_nearby")
        # Missing neighbours are null, and nulls sort first.
        return df.withColumn("_nearby", sort_array(array(*window_values))).withColumn(
            "local_median",
            when(sorted_values[0].isNotNull(), sorted_values[neighbours]),
        )

    valid_readings = readings.filter(is_valid_moisture(rules))
    return (
        Series.of(valid_readings, reach=neighbours)
        .look_around(valid_readings, add_local_median)
        .filter(
            F.abs(col(MOISTURE) - col("local_median")) > decimal_literal(max_deviation)
        )
        .select(INGESTION_ID, PROBE_ID, TIMESTAMP, MOISTURE, "local_median")
    )


def compute_hourly_medians(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute `probe_median`, the median valid moisture per probe and `hour_start`.

    Spark's median counts distinct values before shuffling. Two-decimal percentages have about
    ten thousand distinct values, which bounds the aggregation state for any probe or plot.
    """
    return (
        readings.filter(is_valid_moisture(rules))
        .groupBy(PROBE_ID, utc_hour(TIMESTAMP).alias("hour_start"))
        .agg(median(MOISTURE).cast(_MEDIAN_TYPE).alias("probe_median"))
    )


def hourly_change() -> Column:
    """Return the change in `probe_median` since the previous hour, or null if it is missing."""
    probe_window = Window.partitionBy(PROBE_ID).orderBy("hour_start")
    is_consecutive = add_duration(lag("hour_start").over(probe_window), HOUR) == col(
        "hour_start"
    )
    return when(
        is_consecutive, col("probe_median") - lag("probe_median").over(probe_window)
    )


def with_plot_medians(probe_medians: DataFrame) -> DataFrame:
    """Add each plot's hourly probe count and median of probe medians.

    Expects the output of `compute_hourly_medians` with a `plot_id` column added.
    """
    plot_medians = probe_medians.groupBy("plot_id", "hour_start").agg(
        count("*").alias("peer_probes"),
        median("probe_median").cast(_MEDIAN_TYPE).alias("plot_median"),
    )
    return skew_safe_join(
        probe_medians, plot_medians, ["plot_id", "hour_start"]
    ).select(
        PROBE_ID, "hour_start", "plot_id", "peer_probes", "probe_median", "plot_median"
    )


def find_peer_deviations(
    readings: DataFrame,
    probes: DataFrame,
    min_peers: int = 3,
    max_deviation: Limit = 5,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the hours in which a probe deviates from its plot's median.

    Probes in the same plot are comparable because they share weather and irrigation.
    """
    deviation = F.abs(col("probe_median") - col("plot_median"))
    return with_plot_medians(
        materialize(_hourly_medians_with_plot(readings, probes, rules))
    ).filter(
        (col("peer_probes") >= min_peers) & (deviation > decimal_literal(max_deviation))
    )


def find_plot_wetting_events(
    readings: DataFrame,
    probes: DataFrame,
    min_rise: Limit = 1,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Group each plot's consecutive wetting hours into rain or irrigation events.

    An hour counts as wetting if at least two probes, and a majority of those with a non-null
    change, rose by at least `min_rise`, so a single faulty sensor cannot trigger an event. The
    hour's rise is the median of all its changes.
    """
    rising_count = count_if(col("change") >= decimal_literal(min_rise))
    plot_hours = (
        _hourly_medians_with_plot(readings, probes, rules)
        .withColumn("change", hourly_change())
        .groupBy("plot_id", "hour_start")
        .agg(
            median("change").cast(_MEDIAN_TYPE).alias("rise"),
            ((rising_count >= 2) & (2 * rising_count > count("change"))).alias(
                "wetting"
            ),
        )
    )
    plot_window = Window.partitionBy("plot_id")
    event_key = period_index("hour_start", HOUR) - row_number().over(
        plot_window.orderBy("hour_start")
    )
    previous_end = period_index(
        lag("event_end").over(plot_window.orderBy("event_start")), HOUR
    )
    return (
        plot_hours.filter("wetting")
        .withColumn("stretch", event_key)
        .groupBy("plot_id", "stretch")
        .agg(
            F.min("hour_start").alias("event_start"),
            add_duration(F.max("hour_start"), HOUR).alias("event_end"),
            F.sum("rise").cast("decimal(14,4)").alias("total_rise"),
            F.max("rise").alias("peak_rise"),
        )
        .withColumn(
            "hours_since_previous", period_index("event_start", HOUR) - previous_end
        )
        .drop("stretch")
    )


def _hourly_medians_with_plot(
    readings: DataFrame, probes: DataFrame, rules: Rules
) -> DataFrame:
    probe_plots = probes.filter(col("plot_id").isNotNull()).select(PROBE_ID, "plot_id")
    return compute_hourly_medians(readings, rules).join(probe_plots, PROBE_ID)
