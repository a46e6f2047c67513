"""Helpers for expressions over arrays and structs."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    lit,
    size,
    struct,
    transform,
)


def aliased_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each column or literal in a mapping with its key."""
    return [lit(column).alias(name) for name, column in columns.items()]


def to_struct(fields: Mapping[str, Any]) -> Column:
    """Build a struct from a mapping of field names to columns or literals."""
    return struct(*aliased_columns(fields))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a nested lambda reuses it."""
    return transform(array(value), lambda x: body(x))[0]


def scan(
    items: Column, initial: Column, step_fn: Callable[[Column, Column], Column]
) -> Column:
    """Fold a short array with ``step_fn(state, item)`` and return the state after each item."""
    return aggregate(
        items,
        array(initial),
        lambda states, item: concat(
            states, array(step_fn(element_at(states, -1), item))
        ),
        lambda states: F.slice(states, 2, size(states)),
    )
