"""Compare Spark results against reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot misalign rows."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    order_by = ", ".join(f'"{field.name}"' for field in fields)
    return duckdb.connect().from_arrow(table).order(order_by).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any row order, with a float tolerance for summation order."""
    assert actual.column_names == expected.column_names
    actual = _sort_for_comparison(actual)
    expected = _sort_for_comparison(expected)
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if a != b
            )
            raise AssertionError(
                f"{name}: {actual.take([mismatch_index]).to_pylist()} != {expected.take([mismatch_index]).to_pylist()}"
            )
