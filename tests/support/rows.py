"""Helpers for building small test tables from Python values."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from probewatch.sources.logger_files import STANDARD_HEADER
from probewatch.sources.tables import TABLE_SCHEMAS

START = datetime(2026, 6, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}


def at(minutes: float) -> datetime:
    """Return `START` offset by the given number of minutes."""
    return START + timedelta(minutes=minutes)


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table, padding short rows with nulls and rounding decimals to two places.

    `schema` is either a source table name or a DDL schema string.
    """
    rows, columns = list(rows), {}
    for index, field in enumerate(TABLE_SCHEMAS.get(schema, schema).split(", ")):
        name, data_type = field.split()
        values = [row[index] if index < len(row) else None for row in rows]
        if data_type.startswith("decimal"):
            values = [
                None if value is None else Decimal(f"{value:.2f}") for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the same schema and row handling as `create_arrow_table`."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def assign_reading_ids(telemetry: Iterable[Sequence], first_id: int = 1) -> list[tuple]:
    """Prepend a sequential ID to each (probe, timestamp, moisture, temperature, voltage) row."""
    return [(reading_id, *row) for reading_id, row in enumerate(telemetry, first_id)]


def create_readings_df(
    spark: SparkSession, telemetry: Iterable[Sequence], first_id: int = 1
) -> DataFrame:
    """Create a readings DataFrame from telemetry, with sequential IDs starting at `first_id`."""
    return create_df(spark, "readings", assign_reading_ids(telemetry, first_id))


def build_temperature_telemetry(
    values: Iterable[float | None], probe: int = 1, start: int = 0
) -> list[tuple]:
    """Build otherwise healthy rows with the given temperatures, every ten minutes from `start`."""
    return [
        (probe, at(start + 10 * step), 30, value, 4)
        for step, value in enumerate(values)
    ]


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to UTC."""
    columns = [
        (
            [value and value.astimezone(UTC) for value in column.to_pylist()]
            if pa.types.is_timestamp(column.type)
            else column.to_pylist()
        )
        for column in df.toArrow().columns
    ]
    return list(zip(*columns))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all source tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_logger_file(
    path: Path, lines: Iterable[str], header: str = STANDARD_HEADER
) -> None:
    """Write a logger CSV file with the given header and data lines."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines]) + "\n", encoding="utf-8")
