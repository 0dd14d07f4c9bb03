"""Helpers for comparing a DataFrame with the DuckDB result of a query's SQL definition."""

import math
from collections.abc import Callable
from dataclasses import fields
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from riskweave.definitions import sql_definition, with_decoded_topics
from tests.made_up import Tables

TABLES = [table.name for table in fields(Tables)]


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        return connection.sql(statement).to_arrow_table()


def select(statement: str, data_dir: str | Path) -> list[tuple]:
    """Run a SQL statement against the decoded topics and return the sorted rows."""
    return to_sorted_rows(run_sql(with_decoded_topics(statement), data_dir))


def to_sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    is_float = [pa.types.is_float64(column.type) for column in table.columns]
    sort_indices = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in sort_indices]
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        value for _, value in to_sorted_rows(df.select("place", column_fn(df["value"])))
    ]


def assert_matches_sql_definition(
    result: DataFrame, query: Callable, data_dir: str | Path
) -> int:
    """Assert that the schema and rows match the query's SQL definition, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(sql_definition(query), data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))
    return actual.num_rows


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (1,) if isinstance(value, float) and math.isnan(value) else (2, value)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
