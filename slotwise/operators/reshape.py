"""Helpers for reshaping columns, settings and aggregates into rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit

from slotwise.functions.nested import aliased_columns, to_struct

# Replaces null wherever missing values must form their own category.
NULL_PLACEHOLDER = "nan"


def as_category(column_name: str) -> Column:
    """Cast a column to string, replacing nulls with ``NULL_PLACEHOLDER``."""
    return coalesce(col(column_name).cast("string"), lit(NULL_PLACEHOLDER))


def stack(
    df: DataFrame,
    columns: Mapping[str, Column],
    variable_column: str,
    value_column: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format so that they can all be processed in one pass."""
    return df.unpivot(
        list(keep), aliased_columns(columns), variable_column, value_column
    )


def aggregate_rows(df: DataFrame, row_specs: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Aggregate ``df`` in one pass, returning one row per spec even if ``df`` is empty."""
    return df.agg(array(*[to_struct(spec) for spec in row_specs]).alias("rows")).select(
        inline("rows")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
