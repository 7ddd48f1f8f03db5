"""Comparing DataFrames with each other, with plain values, and with what DuckDB gives."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_pandas(rows: DataFrame, *order: str) -> pd.DataFrame:
    """The rows, sorted by the given columns."""
    table = rows.toArrow()
    ordered = table.sort_by([(name, "ascending") for name in order]) if order else table
    return ordered.to_pandas(date_as_object=False)


def assert_close(actual, expected, tolerance: float = TOLERANCE) -> None:
    """Equal to within the tolerance, with None and NaN alike."""
    np.testing.assert_allclose(
        np.array(actual, float),
        np.array(expected, float),
        rtol=tolerance,
        atol=tolerance,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """The two have the same columns, types and rows, in any order, with doubles equal to within the tolerance."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable = [field for field in actual.schema if not pa.types.is_list(field.type)]
    order = [
        (field.name, "ascending")
        for field in sorted(sortable, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"lengths of {name}"
        actual, expected = actual.flatten(), expected.flatten()
    assert actual.type == expected.type, f"type of {name}"
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name}"
    left, right = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            left, right, rtol=TOLERANCE, atol=TOLERANCE, err_msg=name
        )
    else:
        np.testing.assert_array_equal(left, right, err_msg=name)
