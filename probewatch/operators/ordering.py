"""Sorting results and numbering rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from probewatch.operators.series import number_rows
from probewatch.schema import INGESTION_ID, PROBE_ID, TIMESTAMP


def sort_readings(
    df: DataFrame, sort_cols: Sequence[str] = (PROBE_ID, TIMESTAMP)
) -> DataFrame:
    """Sort ascending with nulls last.

    The ingestion id, if present, breaks ties. This also lets Spark distribute rows with the same
    sort key across multiple tasks.
    """
    tiebreakers = [INGESTION_ID] if INGESTION_ID in df.columns else []
    return df.orderBy(*map(asc_nulls_last, [*sort_cols, *tiebreakers]))


def sort_report(report: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort a small result that is expensive to compute.

    A global sort reads its input twice, first to sample it. Rebalancing beforehand lets both
    passes reuse the shuffle output instead of recomputing the input.
    """
    return report.hint("rebalance").orderBy(*order)


def sort_by_count(
    report: DataFrame, count_col: str, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Sort aggregated rows by `count_col` descending, then by `tiebreakers` ascending."""
    return sort_report(report, [desc(count_col), *map(asc_nulls_last, tiebreakers)])


def assign_ingestion_ids(
    df: DataFrame, order: Sequence[str] = ("file_id", "line_no"), start: int = 1
) -> DataFrame:
    """Assign consecutive ingestion ids beginning at `start`, ordered by the `order` columns."""
    numbered = number_rows(df, "_number", order)
    return numbered.withColumn(INGESTION_ID, col("_number") + (start - 1)).drop(
        "_number"
    )
