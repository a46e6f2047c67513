"""Model quality thresholds for 50,000 or more training rows. A few epochs suffice to meet them."""

from statistics import fmean

import pytest
from slotwise.plans import features, rollout, serving
from slotwise.sources import files
from slotwise.sources.tables import read_table
from tests.support import records


@pytest.fixture(scope="module")
def store_dir(spark, large_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("large_store")
    features.fit_feature_store(spark, large_tables, output_dir=output_dir)
    return output_dir


def test_store_model_predictions_vary_around_observed_ctr(
    spark, large_tables, store_dir
):
    options = {"store_dir": store_dir, "epochs": 1}
    listings_df = rollout.listings_from_feature_store(spark, large_tables, **options)
    predicted_ctrs = [row["predicted_ctr"] for row in records(listings_df)]
    validation_df = read_table(spark, large_tables, "ad_impressions").where(
        "split = 'val'"
    )
    observed_ctr = validation_df.where("click = 1").count() / validation_df.count()
    assert (
        len(set(predicted_ctrs)) > 1000
        and observed_ctr / 2 < fmean(predicted_ctrs) < 2 * observed_ctr
    )


def test_store_model_meets_auc_and_ece_thresholds(
    spark, large_tables, store_dir, tmp_path
):
    rollout.evaluate_store_model(
        spark, large_tables, store_dir=store_dir, output_dir=tmp_path, epochs=2
    )
    metrics = files.read_json(spark, tmp_path / "test_metrics.json")
    assert metrics["auc"] > 0.6 and metrics["ece"] < 0.03


def assert_ctr_matches_top_position(spark, listings_df, folder):
    top_position_df = read_table(spark, folder, "ad_impressions").where(
        "split = 'val' AND ad_position = 1"
    )
    observed_ctr = top_position_df.where("click = 1").count() / top_position_df.count()
    join_keys = ["request_id", "list_index"]
    cuisine_match_df = serving.serving_features(spark, folder).select(
        *join_keys, "cuisine_match"
    )
    rows = records(listings_df.join(cuisine_match_df, join_keys))
    assert (
        observed_ctr / 2
        < fmean(row["predicted_ctr"] for row in rows)
        < 2 * observed_ctr
    )
    matching_ctrs = [row["predicted_ctr"] for row in rows if row["cuisine_match"] == 1]
    non_matching_ctrs = [
        row["predicted_ctr"] for row in rows if row["cuisine_match"] != 1
    ]
    assert fmean(matching_ctrs) > fmean(non_matching_ctrs)


def test_mixed_model_predictions_match_top_position_ctr(spark, large_tables, store_dir):
    options = {"store_dir": store_dir, "epochs": 1}
    listings_df = rollout.listings_from_mixed_features(spark, large_tables, **options)
    assert_ctr_matches_top_position(spark, listings_df, large_tables)
