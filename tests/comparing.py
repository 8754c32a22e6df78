"""Helpers for order-independent table comparison and for running the reference SQL queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gazelake.queries import sql

TABLES = (
    "gaze_samples",
    "trial_log",
    "legacy_samples",
    "deliveries",
    "delivery_lines",
    "recordings",
    "participants",
    "pictures",
    "interest_areas",
)


def run_reference_query(name: str, folder: str, **overrides: pa.Table) -> pa.Table:
    """Run a query's reference SQL against the tables in a folder, optionally overriding some of them."""
    return run_sql(sql.build_statement(name), folder, **overrides)


def run_sql(statement: str, folder: str, **overrides: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            if table in overrides:
                conn.register(table, overrides[table])
            else:
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return conn.sql(statement).to_arrow_table()


def _stringify_list_columns(table: pa.Table) -> pa.Table:
    def stringify(column: pa.ChunkedArray) -> pa.Array:
        return pa.array(map(repr, column.to_pylist()), pa.string())

    return pa.table(
        [
            stringify(col) if pa.types.is_list(col.type) else col
            for col in table.columns
        ],
        table.column_names,
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match. Floats may differ by the tolerance, but null never equals NaN."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    if isinstance(expected, list):
        assert all(list(row) == actual.column_names for row in expected), (
            list(expected[0]),
            actual.column_names,
        )
        expected = pa.Table.from_pylist(
            expected, pa.schema([(field.name, field.type) for field in actual.schema])
        )
    actual, expected = map(_stringify_list_columns, (actual, expected))
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        both_null = pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(~(matches | both_null))
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.slice(mismatches[0], 1).to_pylist()}\ninstead of\n{expected.slice(mismatches[0], 1).to_pylist()}"
        )
