"""Exact quantiles that, unlike ``percentile``, avoid collecting a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, floor, when

from slotwise.operators.ordering import with_running_totals
from slotwise.sources.workspace import checkpoint


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    num_buckets: int,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``quantiles`` per group: the ``num_buckets + 1`` edges of equal-frequency buckets.

    Quantile ``k`` is linearly interpolated at index ``k * (n - 1) / num_buckets`` of the sorted
    values, so the array starts with the minimum and ends with the maximum. Nulls are skipped.
    ``weight`` names a column of frequency weights (the number of rows each row represents).
    """
    value_counts = checkpoint(
        df.where(col(value_column).isNotNull())
        .groupBy(*keys, col(value_column).cast("double").alias("_value"))
        .agg((count("*") if weight is None else F.sum(weight)).alias("_rows"))
    )
    ranked = with_running_totals(
        value_counts, keys, ["_value"], {"_through": col("_rows")}
    )

    def get_value_at(index: Column) -> Column:
        contains_index = (col("_through") - col("_rows") <= index) & (
            index < col("_through")
        )
        return F.max(when(contains_index, col("_value")))

    def interpolate_quantile(k: int) -> Column:
        scaled_index = k * (col("_through_overall") - 1)
        lower = get_value_at(floor(scaled_index / num_buckets))
        upper = get_value_at(ceil(scaled_index / num_buckets))
        return lower + (upper - lower) * F.max(scaled_index % num_buckets / num_buckets)

    quantiles = array(*[interpolate_quantile(k) for k in range(num_buckets + 1)])
    return ranked.groupBy(*keys).agg(quantiles.alias("quantiles"))


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: str | None = None
) -> DataFrame:
    """Compute the ``median`` per group, averaging the two middle values for an even count."""
    quantiles_df = exact_quantiles(df, keys, value_column, 2, weight)
    return quantiles_df.select(*keys, col("quantiles")[1].alias("median"))
