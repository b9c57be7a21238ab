"""Running a plan's SQL in DuckDB and comparing the two results."""

import importlib
import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from txfeatures.plans.catalog import PLANS
from txfeatures.sources.tables import TABLE_SCHEMAS


def get_reference_sql(plan_name: str) -> str | None:
    statements = importlib.import_module(f"{PLANS[plan_name].__module__}_sql")
    return getattr(statements, plan_name.upper(), None)


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(f"int{column.type.bit_width}")
            if pa.types.is_temporal(column.type)
            else column
        )
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-15) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _normalize_type(data_type: pa.DataType) -> str:
    return "instant" if getattr(data_type, "tz", None) else str(data_type)


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir) -> None:
    """The same rows, equally often and of the same types, in the columns that the SQL states."""
    expected = run_sql(sql, data_dir)
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    actual = actual.select(expected.column_names)
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_equal, got, wanted)), f"{got} != {wanted}"
