"""Tests that joins return the same rows with a broadcast lookup table or salted hot keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from slotwise.operators import skew
from slotwise.plans import features
from slotwise.sources.tables import create_local_df
from slotwise.streaming import campaigns
from tests.support import assert_rows_equal, get_physical_plan

NUM_ROWS = 2400


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 50)
    return spark.range(NUM_ROWS, numPartitions=8).select(key.alias("key"))


@pytest.fixture
def names(spark):
    return create_local_df(
        spark, [(key, f"name {key}") for key in range(40)], "key long, name string"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_huge, skewed_rows, names, how):
    expected = skewed_rows.join(names, "key", how).collect()
    assert_rows_equal(skew.lookup_join(skewed_rows, names, ["key"], how), expected)


def test_lookup_join_handles_hot_keys_exceeding_broadcast_limit(
    as_if_huge, skewed_rows, names, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 1)
    expected = skewed_rows.join(names, "key", "left").collect()
    assert_rows_equal(skew.lookup_join(skewed_rows, names, ["key"]), expected)


def test_hot_keys_are_distributed_across_partitions(as_if_huge, skewed_rows, names):
    joined_df = skew.lookup_join(skewed_rows, names, ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert (
        joined_df.groupBy("task").count().agg(F.max("count")).first()[0] < NUM_ROWS / 3
    )


def test_small_lookup_table_is_broadcast_without_shuffle(skewed_rows, names):
    plan = get_physical_plan(skew.lookup_join(skewed_rows, names, ["key"]))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_only_groups_above_size_limit_use_distributed_strategy(skewed_rows):
    def tag_with(strategy):
        return lambda df: df.select(lit(strategy).alias("way"))

    tagged_df = skew.apply_by_group_size(
        skewed_rows, ["key"], tag_with("small"), tag_with("large"), 16
    )
    assert_rows_equal(
        tagged_df.groupBy("way").count(),
        [("small", 49 * 16), ("large", NUM_ROWS - 49 * 16)],
    )


def test_size_estimation_detects_hot_keys_and_preserves_row_count(spark):
    def count_with_tag(strategy):
        return lambda df: df.agg(lit(strategy).alias("way"), count("*"))

    row_id = col("id")
    key = when(row_id < 100_000, -1).when(row_id < 120_000, -2).otherwise(row_id % 1000)
    skewed_df = spark.range(300_000, numPartitions=8).select(key.alias("key"))
    counts_df = skew.apply_by_group_size(
        skewed_df, ["key"], count_with_tag("small"), count_with_tag("large"), 10_000
    )
    assert_rows_equal(counts_df, [("small", 180_000), ("large", 120_000)])


def test_wide_lookup_join_shuffles_only_rows_with_rare_keys(
    spark, as_if_huge, monkeypatch
):
    # Synthetic data: half of the rows have a 0 or null key, and some keys have no lookup match.
    row_id = col("id")
    join_keys = {
        name: when(row_id % 4 == 0, 0).when(row_id % 2 == 1, row_id % modulus)
        for name, modulus in (("a", 47), ("b", 53))
    }
    df = spark.range(NUM_ROWS, numPartitions=1).withColumns(join_keys)
    lookups = {
        name: spark.range(40).select(row_id.alias(name), -row_id) for name in join_keys
    }
    lookups = {
        name: lookup_df.toDF(name, f"of_{name}") for name, lookup_df in lookups.items()
    }
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100)
    joined_df = skew.lookup_join_wide(df, lookups)
    expected_df = df.join(lookups["a"], "a", "left").join(lookups["b"], "b", "left")
    assert_rows_equal(joined_df.select(*expected_df.columns), expected_df.collect())
    row_partitions = joined_df.select("id", spark_partition_id()).collect()
    assert {
        partition_id for record_id, partition_id in row_partitions if record_id % 2 == 0
    } == {0}
