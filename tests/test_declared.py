"""Tests for estimating the declared logistic coefficients and detecting when no estimate exists."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from slotwise.models.newton import estimate_logistic
from slotwise.sources.tables import create_local_df
from tests.support import read_rows


def reference_design_matrix(folder):
    review_counts = {
        row["business_id"]: row["review_count"]
        for row in read_rows(folder, "businesses")
    }
    impressions = [
        row
        for row in read_rows(folder, "ad_impressions")
        if (row["ad_position"] or 0) >= 1
    ]
    feature_rows = [
        [
            row["cuisine_match"] or 0,
            row["norm_rating"] or 0,
            1 / row["ad_position"],
            row["price_distance"] or 0,
            row["is_evening"] or 0,
            row["campaign_city"] is not None
            and row["campaign_city"] == row["restaurant_city"],
            math.log1p(max(review_counts.get(row["business_id"]) or 0, 0)),
            (row["cuisine_match"] or 0) * (row["is_evening"] or 0),
            1,
        ]
        for row in impressions
    ]
    return np.array(feature_rows, float), np.array(
        [row["click"] or 0 for row in impressions]
    )


def fit_logistic_on_rows(spark, rows):
    df = create_local_df(spark, rows, "x double, click int").withColumn("one", lit(1.0))
    return estimate_logistic(df, ["x", "one"], col("click"))


@pytest.mark.parametrize("unit", [1e-6, 1.0, 1e9])
def test_fit_recovers_log_odds_ratio_of_contingency_table(spark, unit):
    rows = [(0.0, 0)] * 4 + [(0.0, 1)] * 2 + [(unit, 0)] + [(unit, 1)] * 3
    slope, intercept = fit_logistic_on_rows(spark, rows)
    assert np.array(slope) * unit == pytest.approx([math.log(6), math.sqrt(25 / 12)])
    assert intercept == pytest.approx((math.log(1 / 2), math.sqrt(3 / 4)))


@pytest.mark.parametrize(
    "rows",
    [
        [(-1.0, 0), (1.0, 0)],
        [(2.0, 0), (2.0, 1), (2.0, 1)],
        [(0.0, 0), (0.0, 1), (1.0, 0)],
        [(1.0, 0), (1.0, 1), (0.0, 0)],
        [(1.0, 0), (2.0, 0), (3.0, 1), (4.0, 1)],
    ],
    ids=[
        "one class",
        "redundant",
        "a flag never clicks",
        "only a flag clicks",
        "separable",
    ],
)
def test_fit_raises_without_unique_finite_optimum(spark, rows):
    with pytest.raises(ArithmeticError):
        fit_logistic_on_rows(spark, rows)
