"""Click counts and ratios for advertiser billing and performance reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit

# Default value per click, in dollars, for campaigns that do not specify one.
CLICK_VALUE = 5.0
# Tolerance for comparing amounts, so floating-point error in a sum never affects a budget check.
TOLERANCE = 1e-7


def click_count() -> Column:
    """Aggregate: count rows where ``click`` is 1. Null labels are treated as non-clicks."""
    return count_if(col("click") == 1)


def sum_or_zero(amount: Column) -> Column:
    """Aggregate: sum ``amount``, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0.0))


def per_unit(amount: Column, count: Column) -> Column:
    """Return the amount per click or impression, treating a zero or null count as 1."""
    return amount / greatest(count, lit(1))


def return_on_investment(value: Column, cost: Column) -> Column:
    """Compute ROI as profit per dollar of cost."""
    return (value - cost) / greatest(cost, lit(1e-9))
