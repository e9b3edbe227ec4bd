"""Helpers for comparing a Spark result with its reference SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cartcast.queries.definitions import definition
from cartcast.sources.dataset import TABLE_SCHEMAS, table_path


def evaluate(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL query ``name`` in DuckDB against the dataset in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{source}')"
                )
        return connection.sql(definition(name)).to_arrow_table()


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows in any order, comparing doubles to nine digits."""
    actual = _normalize_table(
        result if isinstance(result, pa.Table) else result.toArrow()
    )
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip schema details that differ by engine: time zones, nullability and list field names."""

    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_list(dtype):
            return pa.list_(normalize_type(dtype.value_type))
        return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows with floating-point columns last, so rounding errors do not change the order."""
    types = table.schema.types
    sort_indices = sorted(
        range(len(types)), key=lambda i: pa.types.is_floating(types[i])
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
