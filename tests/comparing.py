"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flightlens.queries.definitions import get_definition_sql
from flightlens.schemas import INPUT_SCHEMAS

# Columns that hold the run timestamp, which the reference SQL cannot reproduce.
RUN_TIMESTAMP_COLUMNS = {"predicted_at", "last_updated_utc"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def run_sql_definition(connection: duckdb.DuckDBPyConnection, name: str) -> pa.Table:
    """Run the named SQL definition and return the result as an Arrow table."""
    return connection.sql(get_definition_sql(name)).to_arrow_table()


def assert_matches_definition(result: DataFrame, data_dir: str, name: str) -> None:
    """Assert that ``result`` matches the named SQL definition run on ``data_dir``."""
    assert_tables_equal(
        result.toArrow(), run_sql_definition(connect_duckdb(data_dir), name)
    )


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles match to nine digits."""
    actual = actual.drop_columns(
        list(
            RUN_TIMESTAMP_COLUMNS
            & set(actual.column_names) - set(expected.column_names)
        )
    )
    actual = _normalize_types(actual)
    expected = _normalize_types(expected)
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            cells = zip(actual.column_names, actual_row, expected_row)
            mismatches = [(name, a, b) for name, a, b in cells if not _is_close(a, b)]
            assert not mismatches, f"{mismatches} in row {actual_row[:4]}"


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows. Doubles are the last sort keys, so rounding error only affects ties."""
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
