"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result. Only floating-point values get a tolerance."""
    with connect(data_dir) as conn:
        conn.sql(sql).create("expected")
        conn.register("actual", _strip_time_zones(result_df.toArrow()))
        actual = conn.table("actual")
        expected = conn.table("expected")
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        if "DOUBLE" in map(str, expected.types):
            assert actual.order("ALL").fetchall() == [
                _approx_row(row) for row in expected.order("ALL").fetchall()
            ]
        else:
            assert (
                conn.sql("FROM actual EXCEPT ALL FROM expected").limit(5).fetchall()
                == []
            ), "unexpected rows"
            assert (
                conn.sql("FROM expected EXCEPT ALL FROM actual").limit(5).fetchall()
                == []
            ), "missing rows"


def _approx_row(row: tuple) -> tuple:
    return tuple(
        pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
        for value in row
    )


def _strip_time_zones(table: pa.Table) -> pa.Table:
    naive_type = pa.timestamp("us")
    fields = [
        field.with_type(naive_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))
