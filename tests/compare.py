"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staylake.queries.definitions import parse_dependencies, read_sql
from staylake.sources.inputs import INPUT_SCHEMAS


class SqlOracle:
    """Runs the SQL definitions in DuckDB over a folder of raw tables, caching each relation."""

    def __init__(self, folder: str):
        self.database = duckdb.connect()
        self._computed: set[str] = set()
        for table in INPUT_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            if path.exists():
                self.database.read_parquet(str(path)).create_view(table)

    def relation(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}", name)

    def query(self, sql: str, *dependencies: str) -> pa.Table:
        for name in dependencies:
            self._compute(name)
        return self.database.sql(sql).to_arrow_table()

    def _compute(self, name: str) -> None:
        if name not in self._computed:
            for dependency in parse_dependencies(read_sql(name)):
                self._compute(dependency)
            self.database.execute(f"CREATE TABLE {name} AS\n{read_sql(name)}")
            self._computed.add(name)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, with a float tolerance for summation order."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls of {name} differ"
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-8, err_msg=name)
        elif not left.equals(right):
            pairs = zip(left.to_pylist(), right.to_pylist())
            raise AssertionError(
                f"{name} differs: {[(a, b) for a, b in pairs if a != b][:3]}"
            )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    # An arbitrary offset moves short decimals off rounding boundaries, keeping sort keys stable.
    rounded = [
        pc.round(pc.add(column, 1.234e-7), 5)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    keys = pa.table(
        {str(index): column for index, column in enumerate(exact + rounded)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
