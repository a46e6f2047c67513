"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = (
    "dump_lines",
    "businesses",
    "site_users",
    "reviews",
    "campaigns",
    "ad_impressions",
    "scored_impressions",
    "baseline_scores",
    "auction_bids",
    "ad_requests",
    "model_embeddings",
    "model_layers",
)


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def read_rows(folder: Path | str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def store(
    folder: Path, table_name: str, rows: Sequence[Mapping], schema_dir: str
) -> str:
    """Write a Parquet table using its schema from ``schema_dir``; missing fields are null."""
    schema = pq.read_schema(f"{schema_dir}/{table_name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table_name}.parquet")
    return str(folder)


def run_sql(query: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in filter(Path.is_file, Path(folder).glob("*.parquet")):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_rows_equal(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring row order and comparing floats with a tolerance."""
    actual_rows = sorted(
        (tuple(row.values()) for row in records(actual)), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual_rows, expected_rows)
        if len(actual_row) != len(expected_row)
        or not all(map(_values_match, actual_row, expected_row))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def assert_matches_sql(actual: DataFrame, query: str, folder: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(query, folder)
    assert actual.columns == columns, f"{actual.columns} instead of {columns}"
    assert_rows_equal(actual, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
