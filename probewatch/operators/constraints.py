"""Not-null and uniqueness constraints, which Spark's file formats do not enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_if,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import LongType

from probewatch.errors import ConstraintError
from probewatch.functions.integers import bit_mask
from probewatch.functions.records import explode_structs, make_struct
from probewatch.operators.grouping import merge_duplicates
from probewatch.operators.joins import union_all
from probewatch.schema import (
    INGESTION_ID,
    PROBE_ID,
    REQUIRED_COLUMNS,
    TELEMETRY_COLUMNS,
    TIMESTAMP,
)

UniqueKeys = Mapping[str, Sequence[str]]

_DECLARED_CHECKS = (
    *(f"not_null:{name}" for name in REQUIRED_COLUMNS),
    f"unique:{INGESTION_ID}",
)


def check_constraints(
    df: DataFrame, not_null: Sequence[str] = (), unique: UniqueKeys | None = None
) -> DataFrame:
    """Return one row per constraint with `check_name`, `checked_rows` and `violations`.

    `unique` maps a constraint name to its key columns. Every row after the first for a key is a
    violation. Rows with a null in the key are exempt, as in SQL.
    """
    checks = [
        _count_duplicates(df, name, key_cols)
        for name, key_cols in (unique or {}).items()
    ]
    if not_null:
        checks.insert(0, _count_nulls(df, not_null))
    if not checks:
        raise ValueError("name at least one constraint")
    return union_all(checks)


def enforce_constraints(
    df: DataFrame, key_col: str, not_null: Sequence[str]
) -> tuple[int, int | None, int | None]:
    """Validate constraints in one pass and return the row count and min and max primary key.

    Raises:
        ConstraintError: The integer `key_col` has duplicates, or it or a `not_null` column has nulls.
    """
    null_checks = {
        f"not_null:{column}": col(column).isNull() for column in (key_col, *not_null)
    }
    # Sparse keys shuffle nearly one bitmap word per row, so derive the other stats from the bitmap.
    row_count, first_word, last_word, distinct_count, *null_counts = (
        df.groupBy(shiftright(key_col, 6))
        .agg(
            F.count("*"),
            bit_or(bit_mask(pmod(key_col, lit(64)))),
            *map(count_if, null_checks.values()),
        )
        .toDF("word", "rows", "bits", *null_checks)
        .agg(
            F.sum("rows"),
            F.min(struct("word", "bits")),
            F.max(struct("word", "bits")),
            F.sum(bit_count("bits")),
            *map(F.sum, null_checks),
        )
        .first()
    )
    if not row_count:
        return 0, None, None
    violations = dict(zip(null_checks, null_counts))
    violations[f"unique:{key_col}"] = row_count - null_counts[0] - (distinct_count or 0)
    if failures := [
        f"{name} ({count} rows)" for name, count in violations.items() if count
    ]:
        raise ConstraintError(f"violated: {', '.join(failures)}")
    return (
        row_count,
        min(_decode_bitmap_keys(*first_word)),
        max(_decode_bitmap_keys(*last_word)),
    )


def build_constraint_report(staged_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Report violations of declared and candidate constraints in staged and incoming rows.

    The stricter candidate constraints, with `declared` false, show what would be rejected by
    requiring both measures or one row per probe and timestamp.
    """
    unique_keys = {"probe_time": [PROBE_ID, TIMESTAMP]}
    checks_by_source = {
        "staged": check_constraints(
            staged_df, TELEMETRY_COLUMNS, {**unique_keys, INGESTION_ID: [INGESTION_ID]}
        ),
        "incoming": check_constraints(incoming_df, TELEMETRY_COLUMNS, unique_keys),
    }
    reports = (
        checks.withColumn("source", lit(source))
        for source, checks in checks_by_source.items()
    )
    return union_all(reports).select(
        "source",
        "check_name",
        col("check_name").isin(*_DECLARED_CHECKS).alias("declared"),
        "checked_rows",
        "violations",
    )


def _decode_bitmap_keys(word_index: int, bitmap: int) -> list[int]:
    return [64 * word_index + offset for offset in range(64) if bitmap >> offset & 1]


def _count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    null_counts = (count_if(col(column).isNull()).alias(column) for column in columns)
    results = (
        _build_check_result(f"not_null:{column}", col("_rows"), col(column))
        for column in columns
    )
    return df.agg(F.count("*").alias("_rows"), *null_counts).select(
        explode_structs(results)
    )


def _count_duplicates(df: DataFrame, name: str, key_cols: Sequence[str]) -> DataFrame:
    key_not_null = reduce(and_, (col(column).isNotNull() for column in key_cols))
    if len(key_cols) == 1 and isinstance(df.schema[key_cols[0]].dataType, LongType):
        # Ids are mostly sequential, so packing them into 64-bit bitmaps keeps the shuffle small.
        duplicate_count = count_if(key_not_null) - bit_count(
            bit_or(bit_mask(pmod(key_cols[0], lit(64))))
        )
        buckets = df.groupBy(shiftright(key_cols[0], 6))
        group_counts = buckets.agg(
            F.count("*").alias("_rows"), duplicate_count.alias("_repeats")
        )
    else:
        unit_counts = df.withColumn("_rows", lit(1))
        group_counts = merge_duplicates(
            unit_counts, key_cols, {"_rows": F.sum}, df.count()
        )
        group_counts = group_counts.withColumn(
            "_repeats", when(key_not_null, col("_rows") - 1)
        )
    totals = group_counts.agg(
        F.sum("_rows").alias("rows"), F.sum("_repeats").alias("repeats")
    ).fillna(0)
    return totals.select(
        explode_structs(
            [_build_check_result(f"unique:{name}", col("rows"), col("repeats"))]
        )
    )


def _build_check_result(name: str, checked_rows: Column, violations: Column) -> Column:
    return make_struct(
        check_name=lit(name), checked_rows=checked_rows, violations=violations
    )
