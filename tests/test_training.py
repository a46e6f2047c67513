"""Tests that trained models rank held-out clicks well and can be saved, loaded and served."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from slotwise.models import click_model, inspection
from slotwise.models.newton import fit_logistic
from slotwise.operators.splits import filter_splits
from slotwise.plans import features, rollout, serving
from slotwise.sources.tables import create_local_df, read_table
from slotwise.streaming.listings import stream_sponsored_listings
from tests.by_hand import group_by, pairwise_auc
from tests.support import assert_rows_equal, records, store, read_rows


def score_with_model(spark, model, folder, split):
    split_df = filter_splits(read_table(spark, folder, "ad_impressions"), split).fillna(
        {"click": 0}
    )
    features_df = model.with_embeddings(
        inspection.encode_impression_log(model, split_df)
    )
    score = model.calibrated(model.probability())
    return features_df.select("impression_id", "click", score.alias("score"))


def assert_valid_test_scores(rows, folder, score_col, min_auc):
    expected = [
        row for row in read_rows(folder, "ad_impressions") if row["split"] == "test"
    ]
    assert sorted((row["impression_id"], row["click"]) for row in rows) == sorted(
        (row["impression_id"], row["click"] or 0) for row in expected
    )
    assert all(0 <= row[score_col] <= 1 for row in rows)
    assert pairwise_auc(rows, score_col) > min_auc


def test_joined_and_broadcast_embeddings_produce_same_scores(
    spark, awkward_tables, monkeypatch
):
    jobs = (
        serving.score_impressions,
        serving.sponsored_listings,
        serving.position_invariance,
    )
    expected = [job(spark, awkward_tables).collect() for job in jobs]
    monkeypatch.setattr(click_model, "MAX_BROADCAST_CODES", 0)
    for job, rows in zip(jobs, expected):
        assert_rows_equal(job(spark, awkward_tables), rows)


def test_fit_logistic_requires_regularization_for_separable_classes(spark):
    df = create_local_df(
        spark, [(-2.0, 0), (-1.0, 0), (1.0, 1), (3.0, 1)], "x double, click int"
    )
    with pytest.raises(ArithmeticError, match="separable"):
        fit_logistic(df, [col("x")], col("click"), [0.0, 0.0])
    assert (
        0 < fit_logistic(df, [col("x")], col("click"), [0.0, 0.0], penalty=1.0)[0] < 2
    )


def test_serving_uses_same_feature_store_as_training(spark, awkward_tables, tmp_path):
    store_dir = tmp_path / "store"
    model_dir = tmp_path / "model"
    features.fit_feature_store(spark, awkward_tables, output_dir=store_dir)
    listings_df = rollout.listings_from_feature_store(
        spark, awkward_tables, store_dir=store_dir, output_dir=tmp_path, epochs=2
    )
    rows = records(listings_df)
    assert len(rows) == serving.serving_features(spark, awkward_tables).count()
    for ads in group_by(rows, lambda row: row["request_id"]).values():
        ads.sort(
            key=lambda ad: (
                -ad["bid"] * ad["predicted_ctr"],
                ad["bid"],
                ad["list_index"],
            )
        )
        second_prices = [
            b["bid"] * b["predicted_ctr"] / a["predicted_ctr"]
            for a, b in zip(ads, ads[1:])
        ]
        for position, (ad, price) in enumerate(
            zip(ads, [p + 0.01 for p in second_prices] + [0.1]), 1
        ):
            assert (ad["position"], ad["price"]) == (position, min(ad["bid"], price))

    with pytest.raises(ValueError, match="feature store"):
        serving.sponsored_listings(spark, awkward_tables, model_dir=model_dir)
    served_df = serving.sponsored_listings(
        spark, awkward_tables, model_dir=model_dir, store_dir=store_dir
    )
    assert_rows_equal(
        served_df, [[row[name] for name in served_df.columns] for row in rows]
    )
