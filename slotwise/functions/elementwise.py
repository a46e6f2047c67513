"""Element-wise operations that support both Spark columns and NumPy arrays.

These let bidding and pacing rules be defined once and evaluated either as Spark expressions or on
Arrow batches inside a task.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, when

Values = Column | np.ndarray | float


def _has_column(*operands: Values) -> bool:
    return any(isinstance(operand, Column) for operand in operands)


def minimum(left: Values, right: Values) -> Values:
    """Return the element-wise minimum."""
    if _has_column(left, right):
        return least(lit(left), lit(right))
    return np.minimum(left, right)


def maximum(left: Values, right: Values) -> Values:
    """Return the element-wise maximum."""
    if _has_column(left, right):
        return greatest(lit(left), lit(right))
    return np.maximum(left, right)


def clip(value: Values, low: Values, high: Values) -> Values:
    """Clip ``value`` to ``[low, high]``. Nulls become ``low``."""
    return minimum(maximum(value, low), high)


def where(condition: Values, then: Values, otherwise: Values) -> Values:
    """Return ``then`` where ``condition`` is true and ``otherwise`` elsewhere."""
    if _has_column(condition):
        return when(condition, then).otherwise(otherwise)
    return np.where(condition, then, otherwise)
