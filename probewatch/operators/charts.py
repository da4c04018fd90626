"""Time series for anomaly charts. A panel shows one metric of one probe with its thresholds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from probewatch.functions.csv_fields import try_cast_field
from probewatch.functions.flags import is_out_of_range
from probewatch.functions.times import utc_hour
from probewatch.operators.joins import skew_safe_join
from probewatch.operators.lines import (
    FIELDS,
    convert_fields,
    is_valid_line,
    with_fields,
)
from probewatch.schema import (
    METRICS,
    PROBE_ID,
    SERIES_ORDER,
    TELEMETRY_COLUMNS,
    TIMESTAMP,
)
from probewatch.storage.scratch import materialize


def unrounded_telemetry(
    lines: DataFrame, headers: DataFrame, probes: DataFrame
) -> DataFrame:
    """Parse the valid lines for `probes` using each `file`'s header, with metrics as doubles.

    Files whose header is not a permutation of the standard columns are skipped. Headers and blank
    lines have no probe id, so the probe filter also removes them before type conversion.
    """
    field_indices = array(
        *((array_position(FIELDS, name) - 1) for name in TELEMETRY_COLUMNS)
    )
    has_expected_size = size(FIELDS) == len(TELEMETRY_COLUMNS)
    column_mappings = (
        with_fields(headers)
        .filter(has_expected_size & (array_min(field_indices) >= 0))
        .select("file", field_indices.cast("array<int>").alias("places"))
    )
    probe_id = try_cast_field(
        get(FIELDS, col("places")[TELEMETRY_COLUMNS.index(PROBE_ID)]), "bigint"
    )
    fields_df = with_fields(
        skew_safe_join(lines, materialize(column_mappings), ["file"])
    )
    probe_ids = probes.select(PROBE_ID).distinct()
    matched_df = skew_safe_join(
        fields_df.withColumn(PROBE_ID, probe_id), probe_ids, [PROBE_ID]
    ).drop(PROBE_ID)
    ordered_fields = (
        get(FIELDS, col("places")[i]) for i in range(len(TELEMETRY_COLUMNS))
    )
    typed_df = convert_fields(
        matched_df.withColumn(FIELDS, when(has_expected_size, array(*ordered_fields)))
    )

    def parse_double(metric: str) -> Column:
        return (
            get(FIELDS, TELEMETRY_COLUMNS.index(metric))
            .try_cast("double")
            .alias(metric)
        )

    return typed_df.filter(is_valid_line()).select(
        PROBE_ID, TIMESTAMP, *map(parse_double, METRICS)
    )


def threshold_series(telemetry: DataFrame, panels: DataFrame) -> DataFrame:
    """Return each panel's raw data points with its lower and upper limits."""
    valid_panels = panels.filter(col("metric").isin(*METRICS))
    value = _metric_value().cast("double")
    return skew_safe_join(telemetry, valid_panels, [PROBE_ID]).select(
        "panel_id",
        PROBE_ID,
        TIMESTAMP,
        "metric",
        value.alias("value"),
        "lower_limit",
        "upper_limit",
    )


def chart_downsample(readings: DataFrame, panels: DataFrame) -> DataFrame:
    """Downsample each panel to hourly open, close, min, max and breach counts, preserving spikes.

    Readings are pre-aggregated by value before the join to panels, which limits fan-out when a
    high-frequency probe appears in many panels.
    """
    valid_panels = panels.filter(col("metric").isin(*METRICS))
    probe_metrics = materialize(
        valid_panels.groupBy(PROBE_ID).agg(collect_set("metric").alias("metrics"))
    )
    value = col("value")
    sort_key = when(value.isNotNull(), struct(*SERIES_ORDER))
    histogram = (
        skew_safe_join(readings, probe_metrics, [PROBE_ID])
        .withColumn("metric", explode("metrics"))
        .withColumn("value", _metric_value())
        .groupBy(PROBE_ID, "metric", utc_hour(TIMESTAMP).alias("hour_start"), "value")
        .agg(
            count(value).alias("rows"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )
    is_breach = is_out_of_range(value, col("lower_limit"), col("upper_limit"))
    return (
        skew_safe_join(histogram, valid_panels, [PROBE_ID, "metric"])
        .groupBy("panel_id", "hour_start")
        .agg(
            F.sum("rows").alias("value_rows"),
            min_by(value, "first").alias("open_value"),
            max_by(value, "last").alias("close_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(when(is_breach, col("rows")).otherwise(0)).alias("breach_rows"),
        )
    )


def _metric_value() -> Column:
    """Return the value of the column named by each row's `metric`."""
    return coalesce(*(when(col("metric") == metric, col(metric)) for metric in METRICS))
