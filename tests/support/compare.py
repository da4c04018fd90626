"""Helpers for comparing Spark results with DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from probewatch.queries import sql
from probewatch.sources.tables import TABLE_SCHEMAS


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named query or shared SQL fragment in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql.statement(name)).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    expected_table = expected if isinstance(expected, pa.Table) else expected.toArrow()
    actual_table = actual.toArrow()
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows

    fields_floats_last = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual_table[field.name]
        expected_col = expected_table[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = enumerate(zip(actual_col.to_pylist(), expected_col.to_pylist()))
            mismatch_index = next(
                index for index, (left, right) in pairs if left != right
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()[0]
                for table in (actual_table, expected_table)
            )
            raise AssertionError(
                f"{field.name} differs:\nfound  {actual_row}\nwanted {expected_row}"
            )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]
