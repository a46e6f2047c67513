"""Tests for ranks, running totals and quantiles on data skewed towards one hot key."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col

from slotwise.operators.ordering import (
    most_frequent,
    range_slice_id,
    top_n_per_group,
    with_running_totals,
)
from slotwise.operators.quantiles import exact_quantiles
from slotwise.sources.tables import create_local_df
from tests.by_hand import group_by
from tests.support import assert_rows_equal, get_physical_plan, records


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    keys = ["hot"] * 30 + [None, "", *"abcdefgh"]
    rows = [
        (
            rng.choice(keys),
            rng.choice([None, 0.5, 0.5, rng.random()]),
            row_id,
            rng.randrange(9),
        )
        for row_id in range(4000)
    ]
    return create_local_df(
        spark, rows, "key string, value double, id long, amount long"
    ).repartition(5)


def test_running_totals_span_slices_with_null_keys_and_tied_values(skewed):
    expected = []
    for rows in group_by(records(skewed), lambda row: row["key"]).values():
        rows.sort(key=lambda row: (row["value"] or -1, row["id"]))
        sums = list(accumulate(row["amount"] for row in rows))
        expected += [
            (row["id"], running_total, sums[-1])
            for row, running_total in zip(rows, sums)
        ]
    totals_df = with_running_totals(
        skewed, ["key"], ["value", "id"], {"sum": col("amount")}
    )
    assert_rows_equal(totals_df.select("id", "sum", "sum_overall"), expected)


def test_hot_key_is_distributed_across_range_slices(skewed):
    sizes_df = skewed.groupBy(
        range_slice_id(skewed, ["key"], ["value", "id"]).alias("slice")
    ).count()
    assert max(row["count"] for row in records(sizes_df)) < 0.12 * 4000


@pytest.mark.parametrize("parts", [2, 10])
def test_quantiles_interpolate_like_numpy(skewed, parts):
    groups = group_by(records(skewed.dropna(subset="value")), lambda row: row["key"])
    actual = dict(exact_quantiles(skewed, ["key"], "value", parts).collect())
    assert actual.keys() == groups.keys()
    for key, rows in groups.items():
        expected = np.quantile(
            [row["value"] for row in rows], np.arange(parts + 1) / parts
        )
        assert actual[key] == pytest.approx(expected)


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_n_per_group(skewed, ["key"], ["id"], 3, "rank"))
    assert "3, Partial" in plan


def test_most_frequent_breaks_ties_by_code_point(spark):
    rows = [(1, "b"), (1, "b"), (1, "B"), (1, "B"), (1, "A"), (2, "z")]
    df = create_local_df(spark, rows, "key int, value string")
    assert_rows_equal(most_frequent(df, "key", "value"), [(1, "B", 2), (2, "z", 1)])
