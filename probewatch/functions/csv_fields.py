"""Strict parsing and type conversion of logger CSV fields.

Spark's CSV reader is too permissive for an auditable table: it reads `"1,5"` as 15 in a decimal
column, and column pruning hides lines with the wrong number of fields. These expressions accept
only the documented formats and return null for everything else.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    split,
    transform,
    trim,
    when,
)

# Possessive quantifiers keep matching linear, even on malformed lines of many kilobytes.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::\d\d)?)"

# Below this magnitude a number rounds to zero at any decimal scale.
_UNDERFLOW_THRESHOLD = 1e-40
# At or above this magnitude a number overflows every decimal type.
_OVERFLOW_THRESHOLD = 1e38


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return trim(line).eqNullSafe("")


def split_fields(line: Column) -> Column:
    """Split a line into fields on commas outside double quotes.

    Each field is stripped of one pair of enclosing quotes, then trimmed. Empty fields become null.
    """
    quote_aware_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    raw_fields = when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, ",")
    )
    return transform(raw_fields, _parse_field)


def _parse_field(raw_field: Column) -> Column:
    is_quoted = (
        raw_field.startswith('"') & raw_field.endswith('"') & (length(raw_field) > 1)
    )
    unquoted = raw_field.substr(lit(2), length(raw_field) - 2)
    text = trim(when(is_quoted, unquoted).otherwise(raw_field))
    return when(text != "", text)


def is_integer(text: Column) -> Column:
    """Return whether `text` is an optional sign followed by ASCII digits, of any length."""
    return text.rlike(_INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Return whether `text` is a number in plain or scientific notation.

    Any magnitude is accepted. NaN and Infinity are rejected.
    """
    return text.rlike(_NUMBER_PATTERN)


def to_bigint(text: Column) -> Column:
    """Parse `text` as a bigint, returning null if it is malformed or overflows."""
    return when(is_integer(text), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Parse `text` as a double without rounding to a scale, returning null if it is malformed."""
    return when(is_number(text), text.try_cast("double"))


def to_decimal(text: Column, decimal_type: str) -> Column:
    """Parse `text` as a decimal, rounding half away from zero; null if malformed or too large.

    The string is cast directly, because going through a double would round 2.675 to 2.67. Only
    values in scientific notation get a magnitude check first, since the decimal cast cannot handle
    inputs such as `0e99`, `1e-999999999` and `1e2147483647`.
    """
    has_exponent = text.contains("e") | text.contains("E")
    magnitude = F.abs(text.try_cast("double"))
    castable = (
        when(~has_exponent, text)
        .when(magnitude < _UNDERFLOW_THRESHOLD, "0")
        .when(magnitude < _OVERFLOW_THRESHOLD, text)
    )
    return when(is_number(text), castable.try_cast(decimal_type))


def to_instant(text: Column) -> Column:
    """Parse an ISO-style timestamp, assuming UTC if it has no offset; null if malformed."""
    text_with_offset = when(
        text.rlike(_LOCAL_TIME_PATTERN + r"\z"), concat(text, lit("Z"))
    ).when(text.rlike(_LOCAL_TIME_PATTERN + _TIMEZONE_PATTERN + r"\z"), text)
    return text_with_offset.try_cast("timestamp")


def try_cast_field(text: Column, sql_type: str) -> Column:
    """Cast `text` to `bigint`, `timestamp` or a decimal type, returning null on failure."""
    if sql_type == "bigint":
        return to_bigint(text)
    if sql_type == "timestamp":
        return to_instant(text)
    if sql_type.startswith("decimal"):
        return to_decimal(text, sql_type)
    raise ValueError(f"no strict conversion to {sql_type}")


def failure_reason(text: Column, sql_type: str) -> Column:
    """Classify a failed cast of `text` as 'missing', 'overflow' or 'malformed'."""
    reason = when(text.isNull(), "missing")
    if sql_type != "timestamp":
        is_well_formed = is_integer(text) if sql_type == "bigint" else is_number(text)
        reason = reason.when(is_well_formed, "overflow")
    return reason.otherwise("malformed")
