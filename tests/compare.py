"""Helpers for comparing Spark results against DuckDB and inspecting query plans."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from postlytics.catalog import load_sql_definitions
from postlytics.sources.tables import SCHEMAS

DEFINITIONS = load_sql_definitions()


def run_sql(input_dir, statement) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in an input folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def get_expected_rows(input_dir, job_name) -> list[dict]:
    """Return a job's expected rows by running its SQL definition."""
    return run_sql(input_dir, DEFINITIONS[job_name]).to_pylist()


def assert_matches_sql_definition(result, input_dir, job_name):
    """Assert that a DataFrame or Arrow table matches the job's SQL definition in columns, types and rows."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(input_dir, DEFINITIONS[job_name])
    assert actual.column_names == expected.column_names
    assert [_normalize_type(t) for t in actual.schema.types] == [
        _normalize_type(t) for t in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(result) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted deterministically by value."""
    return _sorted_rows(result.toArrow())


def plan_of(result) -> str:
    """Return the physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def shuffles_cached_rows(result) -> bool:
    """Return whether the plan shuffles a cached table's own rows, as opposed to results derived from them."""

    def visit(node, is_shuffled: bool) -> list[bool]:
        name, children = node.nodeName(), node.children()
        if name == "InMemoryTableScan":
            return [is_shuffled]
        is_shuffled = name == "Exchange" or (
            is_shuffled and name in ("Project", "Filter", "Sort")
        )
        return [
            flag
            for index in range(children.size())
            for flag in visit(children.apply(index), is_shuffled)
        ]

    shuffle_flags = visit(
        result._jdf.queryExecution().executedPlan().executedPlan(), False
    )
    assert shuffle_flags, "The plan reads no cached table."
    return any(shuffle_flags)


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return (
        f"list of {_normalize_type(data_type.value_type)}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]

    def floats_last_key(row):
        return (
            repr([value for value in row if not isinstance(value, float)]),
            [value for value in row if isinstance(value, float)],
        )

    return sorted(zip(*columns, strict=True), key=floats_last_key)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
