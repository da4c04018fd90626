"""Pre-load checks for logger files. Each check takes a DataFrame of raw lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    sha2,
    size,
    substring,
    when,
)

from probewatch.functions import csv_fields
from probewatch.operators.joins import skew_safe_join
from probewatch.operators.lines import (
    FIELDS,
    IS_HEADER,
    data_lines,
    is_data_line,
    is_valid_line,
    mark_headers,
    parse_lines,
    with_fields,
)
from probewatch.operators.series import Series, running_count
from probewatch.schema import METRICS, PROBE_ID, TELEMETRY_COLUMNS, TIMESTAMP
from probewatch.storage.scratch import materialize

# SHA-256 digests are summed in words of 15 hex digits to avoid overflow on large files.
_DIGEST_WORDS = 4
_WORD_DIGITS = 15


def profile_csv_columns(lines: DataFrame) -> DataFrame:
    """Profile each column of each file to detect renamed, swapped or corrupted columns.

    Unlike Spark's schema inference, this infers types per file in a single job. Only data
    lines with as many fields as the header are considered. The type is the first of 'empty',
    'integer', 'number', 'time' and 'string' that fits all values.
    """
    header_fields = csv_fields.split_fields(min_by("line_text", "line_no"))
    headers = lines.groupBy("file_id").agg(
        F.min("line_no").alias("header_line"), size(header_fields).alias("header_width")
    )
    text, value = col("text"), col("value")
    valid_fields = when(size(FIELDS) == col("header_width"), col(FIELDS))
    cells = (
        with_fields(skew_safe_join(lines, materialize(headers), ["file_id"]))
        .withColumn(IS_HEADER, col("line_no") == col("header_line"))
        .filter(col(IS_HEADER) | is_data_line())
        .select("file_id", IS_HEADER, posexplode(valid_fields).alias("pos", "text"))
        .withColumn("value", when(~col(IS_HEADER), text))
        .withColumn("number", csv_fields.to_double(value))
    )
    # Group by the name rather than aggregating it, so Spark can hash-aggregate instead of sorting.
    stats = cells.groupBy(
        "file_id", "pos", when(col(IS_HEADER), text).alias("name")
    ).agg(
        count_if(~col(IS_HEADER) & text.isNull()).alias("nulls"),
        count(value).alias("values"),
        count(csv_fields.to_bigint(value)).alias("integers"),
        count("number").alias("numbers"),
        count(csv_fields.to_instant(value)).alias("times"),
        F.min("number").alias("lowest"),
        F.max("number").alias("highest"),
    )
    value_count = F.sum("values")
    is_numeric = F.sum("numbers") == value_count
    inferred_type = (
        when(value_count == 0, "empty")
        .when(F.sum("integers") == value_count, "integer")
        .when(is_numeric, "number")
        .when(F.sum("times") == value_count, "time")
        .otherwise("string")
    )
    return stats.groupBy("file_id", (col("pos") + 1).alias("position")).agg(
        F.max("name").alias("column_name"),
        inferred_type.alias("inferred_type"),
        F.sum("nulls").alias("null_count"),
        value_count.alias("value_count"),
        when(is_numeric, F.min("lowest")).alias("min_value"),
        when(is_numeric, F.max("highest")).alias("max_value"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Flag files whose data lines duplicate those of an earlier file, in the same order.

    A file's fingerprint is the sum of the SHA-256 digests of its numbered data lines. Sums allow
    partial aggregation, which avoids moving a whole file to one task or comparing files pairwise.
    """
    series = Series.of(lines, keys=["file_id"], order=["line_no"])
    numbered_lines = series.accumulate(
        series.split(mark_headers(lines)), row_no=running_count(is_data_line())
    )
    digest = when(is_data_line(), sha2(concat_ws(":", "row_no", "line_text"), 256))
    words = (
        conv(substring("digest", 1 + word_index * _WORD_DIGITS, _WORD_DIGITS), 16, 10)
        for word_index in range(_DIGEST_WORDS)
    )
    fingerprints = materialize(
        numbered_lines.select("file_id", digest.alias("digest"))
        .groupBy("file_id")
        .agg(
            count("digest").alias("data_lines"),
            array(*(F.sum(word.cast("decimal(28,0)")) for word in words)).alias(
                "fingerprint"
            ),
        )
    )
    content_keys = ["data_lines", "fingerprint"]
    first_files = fingerprints.groupBy(*content_keys).agg(
        F.min("file_id").alias("first_file_id")
    )
    return skew_safe_join(fingerprints, first_files, content_keys).select(
        "file_id",
        "data_lines",
        "first_file_id",
        (col("first_file_id") != col("file_id")).alias("is_resend"),
    )


def reconcile_load(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """Count each file's valid lines that match a staged reading, conflict with one, or are new.

    Only the time range that the files cover is read from `readings`.
    """
    valid_lines = materialize(
        parse_lines(data_lines(lines))
        .filter(is_valid_line())
        .select("file_id", *TELEMETRY_COLUMNS)
    )
    earliest, latest = (
        valid_lines.agg(agg_fn(TIMESTAMP)).scalar() for agg_fn in (F.min, F.max)
    )
    staged = readings.filter(col(TIMESTAMP).between(earliest, latest))
    staged_values = staged.select(
        *TELEMETRY_COLUMNS, lit(True).alias("same_values")
    ).distinct()
    staged_keys = staged.select(
        PROBE_ID, TIMESTAMP, lit(True).alias("same_instant")
    ).distinct()

    joined = skew_safe_join(valid_lines, staged_keys, [PROBE_ID, TIMESTAMP], "left")
    joined = skew_safe_join(
        joined, staged_values, [PROBE_ID, TIMESTAMP, *METRICS], "left"
    )
    counts = joined.groupBy("file_id").agg(
        count("*").alias("good_lines"),
        count("same_values").alias("matched_lines"),
        (count("same_instant") - count("same_values")).alias("differing_lines"),
        (count("*") - count("same_instant")).alias("new_lines"),
    )
    return lines.select("file_id").distinct().join(counts, "file_id", "left").fillna(0)
