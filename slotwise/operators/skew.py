"""Joins and per-group transforms that stay parallel under key skew.

Row counts per key are estimated first, in a scan with minimal shuffling. Skew handling only changes
where a heavy key's rows are processed. It never drops rows or changes the result.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from slotwise.sources.workspace import stage

# A key with more rows than this is heavy (skewed) and is distributed across several tasks.
MAX_GROUP_ROWS = 1_000_000
# Expected number of sampled rows for a key at the row limit, which sets the sampling rate.
# The probability of missing a key with twice that many rows is then below 1e-14.
SAMPLES_AT_LIMIT = 100
# Broadcast limits, in stored bytes and in number of keys.
MAX_BROADCAST_BYTES = 10 * 2**20
MAX_BROADCAST_KEYS = 1_000_000

Transform = Callable[[DataFrame], DataFrame]


def _key_struct(keys: Sequence[str]) -> Column:
    """Wrap the keys in a struct for null-safe equality, since a null key can also be heavy."""
    return struct(*keys)


def _find_heavy_keys(
    rows: DataFrame, keys: Sequence[str], max_group_rows: int, exact: bool = False
) -> DataFrame | None:
    """Return each ``_heavy_key`` with its salt count (``_pieces``), or ``None`` if none exist."""
    threshold = max_group_rows if exact else min(SAMPLES_AT_LIMIT, max_group_rows)
    sampled_keys = rows.select(*keys).sample(threshold / max_group_rows, seed=0)
    num_salts = ceil(col("count") / threshold).cast("int").alias("_pieces")
    key_counts = sampled_keys.groupBy(*keys).count().where(col("count") > threshold)
    heavy_keys = key_counts.select(_key_struct(keys).alias("_heavy_key"), num_salts)
    collected_keys = heavy_keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if len(collected_keys) > MAX_BROADCAST_KEYS:
        return stage(heavy_keys)
    return (
        broadcast(rows.sparkSession.createDataFrame(collected_keys, heavy_keys.schema))
        if collected_keys
        else None
    )


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    small: Transform,
    large: Transform,
    max_group_rows: int = MAX_GROUP_ROWS,
    census: DataFrame | None = None,
    *,
    exact: bool = False,
) -> DataFrame:
    """Apply ``small`` to the groups that fit in one task and ``large`` to the others, if any.

    Group sizes come from ``census`` if given: any superset of ``rows`` that is cheaper to read.
    A group near the limit may go to either transform, so pass ``exact`` if their results differ.
    """
    heavy_keys = _find_heavy_keys(
        rows if census is None else census, keys, max_group_rows, exact
    )
    if heavy_keys is None:
        return small(rows)
    is_heavy = _key_struct(keys) == col("_heavy_key")
    return small(rows.join(heavy_keys, is_heavy, "left_anti")).unionByName(
        large(rows.join(heavy_keys, is_heavy, "left_semi"))
    )


def _stored_bytes(table: DataFrame) -> int:
    """Return the size in bytes of a table's underlying data, ignoring filters and aggregations."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has at most one row per key (left, inner, semi or anti).

    Uses a broadcast join if the table is small enough, and ``salted_join`` otherwise. A table
    derived from larger data is materialized first to measure its actual size.
    """
    can_broadcast = _stored_bytes(table) <= MAX_BROADCAST_BYTES
    if not can_broadcast:
        table = stage(table)
        within_byte_limit = _stored_bytes(table) <= MAX_BROADCAST_BYTES
        can_broadcast = within_byte_limit and table.count() <= MAX_BROADCAST_KEYS
    if can_broadcast:
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, how, census)


def _hot_key_rows(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return lookup rows for the most frequent keys (``_used_key``), up to the broadcast limit."""
    capacity = min(
        MAX_BROADCAST_KEYS, table.count() * MAX_BROADCAST_BYTES // _stored_bytes(table)
    )
    key_counts = stage(rows.groupBy(key).agg(count("*").alias("_uses")))
    frequency_cutoff = 0
    for frequency, num_keys in sorted(
        key_counts.groupBy("_uses").count().collect(), reverse=True
    ):
        if (capacity := capacity - num_keys) < 0:
            frequency_cutoff = frequency
            break
    hot_keys = key_counts.where(col("_uses") > frequency_cutoff).select(
        key, _key_struct([key]).alias("_used_key")
    )
    return broadcast(stage(hot_keys.join(table, key, "left").drop(key)))


def lookup_join_wide(rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left join a materialized lookup table per key, for rows costlier to shuffle than to scan.

    If a table is too large to broadcast, only the entries for its hot keys are broadcast. Rows are
    shuffled only for the remaining keys, each of which covers a tiny fraction of the rows.
    Each large table doubles the number of scans of ``rows``.
    """
    large_tables = {
        key: t for key, t in tables.items() if _stored_bytes(t) > MAX_BROADCAST_BYTES
    }
    hot_key_tables = {
        key: _hot_key_rows(rows, table, key) for key, table in large_tables.items()
    }
    for key in (key for key in tables if key not in large_tables):
        rows = lookup_join(rows, tables[key], [key])
    branches = []
    for join_types in product(("inner", "left_anti"), repeat=len(large_tables)):
        branch = rows
        for key, how in zip(large_tables, join_types):
            is_hot_key = _key_struct([key]) == col("_used_key")
            branch = branch.join(hot_key_tables[key], is_hot_key, how).drop("_used_key")
        for key, how in zip(large_tables, join_types):
            if how == "left_anti":
                branch = branch.join(large_tables[key], key, "left")
        branches.append(branch)
    return reduce(DataFrame.unionByName, branches)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join a materialized lookup table that grows with ``rows``, usually shuffling both sides.

    Each heavy key in ``census`` (``rows`` by default) is salted, and its lookup row is replicated
    for every salt value. Spark's adaptive skew handling is not a substitute: it may be disabled,
    and it skips joins that share a shuffle with an aggregation.
    """
    keys = list(keys)
    heavy_keys = _find_heavy_keys(
        rows if census is None else census, keys, MAX_GROUP_ROWS
    )
    if heavy_keys is None:
        return rows.join(table, keys, how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(heavy_keys, _key_struct(keys) == col("_heavy_key"), "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    # Salting by input partition ID distributes even exact duplicates and is stable on task retry.
    num_salts = coalesce("_pieces", lit(1))
    salted_rows = with_salt(rows, spark_partition_id() % num_salts)
    replicated_table = with_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_table, [*keys, "_salt"], how).drop("_salt")
