"""Tests for serving a saved model: calibration, missing files and the physical plan."""

from collections import Counter

import numpy as np
import pytest

from slotwise.models.calibrator import Calibrator
from slotwise.models.click_model import ClickModel
from slotwise.models.listings import Ranker
from slotwise.operators import ad_requests
from slotwise.plans import calibration, serving, serving_sql
from slotwise.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    records,
    store,
    read_rows,
)


def test_missing_model_or_calibrator_error_includes_path(spark, tiny_tables, tmp_path):
    with pytest.raises(FileNotFoundError, match=f"{tmp_path}/model_embeddings.parquet"):
        serving.sponsored_listings(spark, tiny_tables, model_dir=tmp_path)
    with pytest.raises(FileNotFoundError, match=f"{tmp_path}/platt.json"):
        serving.sponsored_listings(
            spark, tiny_tables, calibrator_path=tmp_path / "platt.json"
        )


@pytest.mark.parametrize(("intercept", "rates"), [(-100.0, {1e-12}), (-1000.0, set())])
def test_tiny_ctrs_are_floored_and_zero_ctr_requests_dropped(
    spark, tiny_tables, tmp_path, intercept, rates
):
    path = Calibrator(1.0, intercept).save(spark, tmp_path)
    listings_df = serving.sponsored_listings(
        spark, tiny_tables, calibrator_path=path, output_dir=tmp_path
    )
    assert {row["predicted_ctr"] for row in records(listings_df)} == rates
    assert (tmp_path / "listings.json" / "_SUCCESS").exists()
    assert all(
        row["reason"] != "ok" for row in read_rows(tmp_path, "rejected_requests")
    )
    valid_count = (
        serving.request_validation(spark, tiny_tables).where("status = 'ok'").count()
    )
    assert len(read_rows(tmp_path, "dropped_requests")) == (0 if rates else valid_count)


def test_outcome_report_includes_zero_ctr_requests(
    spark, tiny_tables, tmp_path, caplog
):
    path = Calibrator(1.0, -1000.0).save(spark, tmp_path)
    report_df = serving.serving_outcome_report(
        spark, tiny_tables, calibrator_path=path, output_dir=tmp_path
    )
    expected = {
        row["request_id"]: "zero_rates" if row["status"] == "ok" else row["status"]
        for row in records(serving.request_validation(spark, tiny_tables))
    }
    rows = records(report_df)
    assert len(rows) == 6 and not any(
        row["listings"] or row["total_price"] for row in rows
    )
    assert Counter({row["outcome"]: row["requests"] for row in rows}) == Counter(
        expected.values()
    )
    saved_rows = [
        tuple(row.values()) for row in read_rows(tmp_path, "unanswered_requests")
    ]
    assert sorted(saved_rows) == sorted(expected.items())
    assert "all their click rates are 0" in caplog.text


def test_model_without_calibrator_serves_raw_probability(spark, tiny_tables, tmp_path):
    layer_rows = [
        row for row in read_rows(tiny_tables, "model_layers") if row["layer"] != "platt"
    ]
    store(tmp_path, "model_layers", layer_rows[::-1], tiny_tables)
    store(
        tmp_path,
        "model_embeddings",
        read_rows(tiny_tables, "model_embeddings")[::-1],
        tiny_tables,
    )
    uncalibrated_df = serving.debiased_predictions(
        spark, tiny_tables, model_dir=tmp_path
    )
    baseline_df = serving.debiased_predictions(spark, tiny_tables)
    assert (
        uncalibrated_df.select("debiased_pred_proba").collect()
        == baseline_df.select("neutral_proba").collect()
    )


def test_requests_are_shuffled_once_and_scored_once(spark, tiny_tables):
    requests_df = ad_requests.valid_requests(
        read_table(spark, tiny_tables, "ad_requests")
    )
    scored_df = Ranker(ClickModel.load(spark, tiny_tables)).rate(
        ad_requests.deduplicate_heavy_requests(requests_df)
    )
    plan = get_physical_plan(ad_requests.price_listings(scored_df))
    assert plan.count("Exchange") == 1
    assert plan.count("click_model_terms") == 1


def test_heavily_duplicated_requests_are_served_once(spark, tiny_tables, tmp_path):
    requests = read_rows(tiny_tables, "ad_requests")
    duplicates_dir = store(
        tmp_path, "ad_requests", requests + requests[:5] * 150, tiny_tables
    )
    listings_df = serving.sponsored_listings(
        spark, duplicates_dir, model_dir=tiny_tables
    )
    assert_matches_sql(listings_df, serving_sql.PRICED_LISTINGS_SQL, tiny_tables)


def test_calibration_study_accepts_holdout_scores(spark, tiny_tables, tmp_path):
    scored_rows = records(
        serving.score_holdout(spark, tiny_tables, output_dir=tmp_path)
    )
    (study,) = records(calibration.calibration_study(spark, str(tmp_path)))
    assert study["test_rows"] == sum(row["split"] == "test" for row in scored_rows) > 0


def test_embedding_map_returns_pca_projection_and_impression_counts(spark, any_tables):
    vocab = [
        row
        for row in read_rows(any_tables, "model_embeddings")
        if row["feature"] == "cuisine"
    ]
    vocab.sort(key=lambda row: row["code"])
    projected = {
        row["value_name"]: row
        for row in records(serving.embedding_map(spark, any_tables))
    }
    coords = np.array(
        [[projected[row["value_name"]][axis] for axis in "xy"] for row in vocab]
    )
    embeddings = np.array([row["embedding"] for row in vocab])
    left_vectors, singular_values, _ = np.linalg.svd(
        embeddings - embeddings.mean(axis=0)
    )
    assert abs(coords - coords.mean(axis=0)) == pytest.approx(
        abs(left_vectors[:, :2] * singular_values[:2])
    )

    cuisines = [
        row["restaurant_cuisine"] for row in read_rows(any_tables, "ad_impressions")
    ]
    expected_counts = Counter(
        name if name in projected else vocab[0]["value_name"] for name in cuisines
    )
    assert all(
        row["row_count"] == expected_counts[name] for name, row in projected.items()
    )


def test_embedding_map_error_lists_available_features(spark, tiny_tables):
    with pytest.raises(ValueError, match="time_of_day"):
        serving.embedding_map(spark, tiny_tables, feature="weather")
