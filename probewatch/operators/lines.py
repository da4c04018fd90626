"""Parse logger file lines into typed telemetry.

A file's first line is always treated as the header. Every other non-blank line is a data line.
A data line is valid if it has exactly the expected fields and they all cast successfully. Only
the measures may be empty.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, size, when

from probewatch.functions import csv_fields
from probewatch.functions.records import explode_structs, make_struct
from probewatch.operators.joins import skew_safe_join
from probewatch.schema import REQUIRED_COLUMNS, TELEMETRY_COLUMNS, TELEMETRY_TYPES
from probewatch.storage.scratch import materialize

IS_HEADER = "is_header"
FIELDS = "fields"


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add `is_header`, which is true for the line with the lowest `line_no` in each file."""
    first_lines = materialize(
        lines.groupBy("file_id").agg(F.min("line_no").alias("_first_line"))
    )
    return (
        skew_safe_join(lines, first_lines, ["file_id"])
        .withColumn(IS_HEADER, col("line_no") == col("_first_line"))
        .drop("_first_line")
    )


def is_data_line() -> Column:
    """Return whether a line is neither a header nor blank. Requires the `is_header` column."""
    return ~col(IS_HEADER) & ~csv_fields.is_blank(col("line_text"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines."""
    return mark_headers(lines).filter(is_data_line()).drop(IS_HEADER)


def with_fields(lines: DataFrame) -> DataFrame:
    """Split `line_text` into a `fields` array of strings."""
    return lines.withColumn(FIELDS, csv_fields.split_fields(col("line_text")))


def convert_fields(
    lines: DataFrame,
    column_types: Mapping[str, str] = TELEMETRY_TYPES,
    required_cols: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Cast `fields` by position to the columns in `column_types` and record validation errors.

    Empty fields and failed casts become null, as does every field of a line with the wrong
    `field_count`. `failed_fields` counts the non-empty fields that fail to cast. `reason` is null
    for valid lines; otherwise it is 'field_count' or the error for `bad_column`, the first
    invalid field.
    """
    has_expected_count = size(FIELDS) == len(column_types)
    raw_fields = {
        f"_text_{name}": when(has_expected_count, get(FIELDS, index))
        for index, name in enumerate(column_types)
    }
    typed_values, failure_flags, errors = {}, [], []
    for name, sql_type in column_types.items():
        raw_value = col(f"_text_{name}")
        is_null = col(name).isNull()
        cast_failed = is_null & raw_value.isNotNull()
        error = make_struct(
            reason=csv_fields.failure_reason(raw_value, sql_type), column=lit(name)
        )
        typed_values[name] = csv_fields.try_cast_field(raw_value, sql_type)
        failure_flags.append(cast_failed.cast("int"))
        errors.append(when(is_null if name in required_cols else cast_failed, error))

    first_error = coalesce(*errors)
    return (
        lines.withColumns(raw_fields)
        # Predicate pushdown inlines expressions into filters but stops at a generator.
        # The explode acts as a barrier so that each line is not parsed multiple times.
        .select("*", explode_structs([make_struct(**typed_values)]))
        .withColumns(
            {
                "field_count": size(FIELDS),
                "failed_fields": when(has_expected_count, sum(failure_flags)),
                "reason": when(has_expected_count, first_error["reason"]).otherwise(
                    "field_count"
                ),
                "bad_column": when(has_expected_count, first_error["column"]),
            }
        )
        .drop(*raw_fields)
    )


def parse_lines(
    lines: DataFrame,
    column_types: Mapping[str, str] = TELEMETRY_TYPES,
    required_cols: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Split each `line_text` and cast its fields by position. See `convert_fields`."""
    return convert_fields(with_fields(lines), column_types, required_cols).drop(FIELDS)


def is_valid_line() -> Column:
    """Return whether a parsed line passed validation."""
    return col("reason").isNull()


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return `file_id`, `line_no` and telemetry for data lines in files with no invalid lines."""
    columns = ("file_id", "line_no", *TELEMETRY_COLUMNS)
    parsed_lines = materialize(
        parse_lines(data_lines(lines)).select(*columns, "reason")
    )
    rejected_files = materialize(
        parsed_lines.filter(~is_valid_line()).select("file_id").distinct()
    )
    return skew_safe_join(
        parsed_lines, rejected_files, ["file_id"], "left_anti"
    ).select(*columns)
