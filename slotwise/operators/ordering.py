"""Ranks and running totals that stay parallel on skewed groups.

A window processes a whole group in one task. Here rows are first range-partitioned into slices of
similar size. Windows run within a slice, and only one subtotal per slice crosses the boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from slotwise.functions.nested import let, to_struct

SLICE = "_slice"
SLICES_PER_PARTITION = 8
MAX_SLICES = 32_768


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def cumulative_window(keys: Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    """Return a window over a group's rows up to and including the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def preceding_rows_window(
    keys: Sequence[str], order: Sequence[str | Column]
) -> WindowSpec:
    """Return a window over a group's rows before the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def range_slice_id(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> Column:
    """Return a slice id that is non-decreasing in ascending ``order`` within each ``keys`` group.

    One pass over ``df`` samples at most ``MAX_SLICES`` rows as range boundaries, so a large group
    gets many slices and most small groups fit in one. The boundaries become a literal in the query
    plan, so slice assignment is deterministic across task retries.
    """
    sort_columns = [
        col(column) if isinstance(column, str) else column for column in order
    ]
    if keys:
        sort_columns.insert(0, xxhash64(*keys))
    fields = {f"term_{index}": column for index, column in enumerate(sort_columns)}
    sort_key = to_struct(fields)
    sample_hash = xxhash64(*sort_columns)

    num_buckets = min(SLICES_PER_PARTITION * get_shuffle_partitions(df), MAX_SLICES)
    min_hash_key = to_struct(
        {name: min_by(column, sample_hash) for name, column in fields.items()}
    )
    samples = (
        df.groupBy(pmod(sample_hash, num_buckets))
        .agg(to_json(min_hash_key).alias("cut"))
        .collect()
    )
    bounds_json = lit(f"[{','.join(row.cut for row in samples)}]")
    bounds = sort_array(
        from_json(bounds_json, ArrayType(df.select(sort_key).schema[0].dataType))
    )

    def binary_search_bounds(row_key: Column) -> Column:
        strides = [
            2**power for power in reversed(range(len(samples).bit_length() or 1))
        ]
        return aggregate(
            lit(strides),
            lit(0),
            lambda offset, stride: when(
                get(bounds, offset + stride - 1) <= row_key, offset + stride
            ).otherwise(offset),
        )

    return let(sort_key, binary_search_bounds)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    amounts: Mapping[str, Column],
    *,
    small_groups: bool = False,
    slice_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Add each amount's running total as ``name`` and its group total as ``name_overall``.

    ``order`` is ascending and must be unique within a group; amounts must not be null.
    ``df`` is scanned three times, so it should be materialized. Callers that have checked the size
    of every group can pass ``small_groups`` to skip the slicing and scan it only once.

    Range boundaries are embedded in the query plan. If ``order`` has long values, pass shorter
    expressions that are non-decreasing in it as ``slice_by``. They affect only the partitioning.
    """
    if small_groups:
        running_window = cumulative_window(keys, order)
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {}
        for name, amount in amounts.items():
            sums[name] = F.sum(amount).over(running_window)
            sums[f"{name}_overall"] = F.sum(amount).over(full_window)
        return df.withColumns(sums)

    slice_keys = [*keys, SLICE]
    sliced = df.withColumn(SLICE, range_slice_id(df, keys, slice_by or order))
    subtotals = sliced.groupBy(*slice_keys).agg(
        *[F.sum(v).alias(name) for name, v in amounts.items()]
    )

    group_window = Window.partitionBy(*keys)
    offset_fields = {"slices": count("*").over(group_window)}
    adjusted_totals = {}
    for name in amounts:
        total_name = f"{name}_overall"
        offset_fields[name] = F.sum(name).over(preceding_rows_window(keys, [SLICE]))
        offset_fields[total_name] = F.sum(name).over(group_window)
        adjusted_totals[name] = coalesce(col("_carry")[name], lit(0)) + col(name)
        adjusted_totals[total_name] = coalesce(
            col("_carry")[total_name], col(total_name)
        )
    # Only groups that span a boundary need offsets, so at most two rows per boundary are broadcast.
    offsets = subtotals.select(
        struct(*slice_keys).alias("_cell"), to_struct(offset_fields).alias("_carry")
    )
    offsets = offsets.where(col("_carry.slices") > 1)

    return (
        with_running_totals(sliced, slice_keys, order, amounts, small_groups=True)
        .join(broadcast(offsets), struct(*slice_keys) == col("_cell"), "left")
        .withColumns(adjusted_totals)
        .drop(SLICE, "_cell", "_carry")
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    small_groups: bool = False,
    slice_by: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Add ``rank`` (1-based, in ascending ``order``) and ``group_size``."""
    ranked = with_running_totals(
        df, keys, order, {"rank": lit(1)}, small_groups=small_groups, slice_by=slice_by
    )
    return ranked.withColumnRenamed("rank_overall", "group_size")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so large groups are pruned map-side.
    """
    if not keys:
        df = df.orderBy(*order).limit(n)
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_column) <= n)


def most_frequent(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Return the mode of ``value_column`` and its ``count`` per key; ties go to the lowest value."""
    counts = df.groupBy(key, value_column).count()
    return counts.groupBy(key).agg(
        F.min(struct(-col("count"), value_column))[value_column].alias(value_column),
        F.max("count").alias("count"),
    )
