"""Helpers to compare results regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.jobs import PACKAGES
from factorloom.sources.tables import SCHEMAS


def _discover_sql_statements() -> dict[str, str]:
    modules = [f"{package.__name__}.sql" for package in PACKAGES]
    return {
        name.removesuffix("_SQL").lower(): statement
        for module in filter(find_spec, modules)
        for name, statement in vars(import_module(module)).items()
        if name.endswith("_SQL")
    }


# The library's reference SQL statements, keyed by query name.
SQL_STATEMENTS = _discover_sql_statements()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_indexed_pandas(df: DataFrame, *keys: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(keys), verify_integrity=True)
        .sort_index()
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=str)


def assert_close(
    actual: pd.Series, expected: pd.Series, tolerance: float = 1e-9
) -> None:
    assert len(actual) == len(expected) > 0
    np.testing.assert_allclose(
        actual.loc[expected.index], expected, rtol=0, atol=tolerance
    )


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols + float_cols:
        left, right = actual[name], expected[name]
        if left.equals(right):
            continue
        if name in float_cols:
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), 1e-11, tolerance, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())]
            )
        mismatches, display_cols = np.flatnonzero(~matches), list(
            dict.fromkeys([*exact_cols, name])
        )
        actual_rows, expected_rows = (
            t.select(display_cols).take(mismatches[:2]).to_pylist()
            for t in (actual, expected)
        )
        assert not len(
            mismatches
        ), f"{name} differs in {len(mismatches)} rows: {actual_rows} instead of {expected_rows}"
