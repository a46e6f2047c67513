"""Tests that served CTR predictions match offline scores for equivalent impressions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from slotwise.models.calibrator import Calibrator
from slotwise.plans import rollout, serving
from slotwise.sources import files
from tests.by_hand import group_by, pairwise_auc
from tests.support import assert_rows_equal, records, store, read_rows


@pytest.fixture(scope="module")
def evaluated(spark, tiny_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("store_model")
    scored_df = rollout.evaluate_store_model(
        spark, tiny_tables, output_dir=output_dir, epochs=1
    )
    return output_dir, scored_df


def assert_listings_match_offline_scores(
    spark, listings, data_dir, folder, **artifact_dirs
):
    """Rescore listings as impressions and compare CTRs. Fields absent from requests are null."""
    requests_by_id = {
        row["request_id"]: row for row in read_rows(data_dir, "ad_requests")
    }
    rows, impressions = records(listings), []
    for index, listing in enumerate(rows):
        request = requests_by_id[listing["request_id"]]
        ad = request["candidates"][listing["list_index"]]
        timestamps = dict.fromkeys(("shown_at", "logged_at"), request["requested_at"])
        overrides = {
            "impression_id": index,
            "user_id": request["user_id"],
            "bid_amount": listing["bid"],
        }
        impressions.append(ad | listing | timestamps | overrides)
    log_dir = store(folder, "ad_impressions", impressions, data_dir)
    scored_df = serving.debiased_predictions(spark, log_dir, **artifact_dirs)
    assert len(rows) == serving.serving_features(spark, data_dir).count()
    assert_rows_equal(
        scored_df.select("impression_id", greatest("debiased_pred_proba", lit(1e-12))),
        enumerate(row["predicted_ctr"] for row in rows),
    )


def test_impression_log_model_is_served_from_request_features(
    spark, tiny_tables, tmp_path
):
    listings_df = rollout.listings_from_trained_model(
        spark, tiny_tables, output_dir=tmp_path, epochs=1
    )
    assert_listings_match_offline_scores(
        spark, listings_df, tiny_tables, tmp_path, model_dir=tmp_path / "model"
    )

    embedding_rows = sorted(
        read_rows(tiny_tables, "model_embeddings"), key=lambda row: row["code"]
    )
    vocab = group_by(embedding_rows, lambda row: row["feature"])

    def decode(row, feature):
        return vocab[feature][min(max(row[feature], 0), len(vocab[feature]) - 1)][
            "value_name"
        ]

    encoded_cols = ("cuisine", "city", "time_of_day")
    assert_rows_equal(
        listings_df.select(
            "request_id", "list_index", *rollout.REQUEST_CATEGORICAL_FEATURES[1:]
        ),
        [
            (
                row["request_id"],
                row["list_index"],
                *(decode(row, col) for col in encoded_cols),
            )
            for row in records(serving.serving_features(spark, tiny_tables))
        ],
    )
    assert (tmp_path / "listings.json" / "_SUCCESS").exists()
    assert not read_rows(tmp_path, "dropped_requests")


def test_mixed_model_is_served_from_store_and_request_features(
    spark, evaluated, tiny_tables, tmp_path
):
    artifact_dirs = {"store_dir": evaluated[0] / "feature_store"}
    listings_df = rollout.listings_from_mixed_features(
        spark,
        tiny_tables,
        output_dir=tmp_path,
        epochs=1,
        reserve_price=0.03,
        **artifact_dirs,
    )
    artifact_dirs["model_dir"] = tmp_path / "model"
    assert_listings_match_offline_scores(
        spark, listings_df, tiny_tables, tmp_path, **artifact_dirs
    )
    assert len(files.read_json(spark, tmp_path / "model" / "feature_config.json")) == 18
    for ads in group_by(records(listings_df), lambda row: row["request_id"]).values():
        last_ad = max(ads, key=lambda ad: ad["position"])
        assert last_ad["price"] == min(last_ad["bid"], 0.03)


def test_store_model_scores_each_valid_test_row(spark, evaluated, tiny_tables):
    output_dir, scored_df = evaluated
    impressions = read_rows(tiny_tables, "ad_impressions")
    valid_rows = [
        row for row in impressions if None not in (row["user_id"], row["business_id"])
    ]
    assert_rows_equal(
        scored_df.select("impression_id", "click"),
        [
            (row["impression_id"], row["click"] or 0)
            for row in valid_rows
            if row["split"] == "test"
        ],
    )
    assert len(read_rows(output_dir, "invalid_interactions")) == len(impressions) - len(
        valid_rows
    )

    calibrator = Calibrator.load(spark, output_dir / "model" / "calibrator.json")
    calibrated_df = scored_df.select(calibrator.apply(F.col("raw_proba")))
    assert_rows_equal(calibrated_df, scored_df.select("pred_proba").collect())
    metrics = files.read_json(spark, output_dir / "test_metrics.json")
    assert metrics["auc"] == pytest.approx(
        pairwise_auc(records(scored_df), "pred_proba")
    )
    assert files.read_json(spark, output_dir / "test_auc_by_segment.json")


def test_saved_model_and_store_require_only_test_split(
    spark, evaluated, tiny_tables, tmp_path
):
    output_dir, scored_df = evaluated
    null_fields = dict.fromkeys(
        ("click", "time_of_day", "day_of_week", "is_weekend", "bid_amount")
    )
    impressions = read_rows(tiny_tables, "ad_impressions")
    test_rows = [row | null_fields for row in impressions if row["split"] == "test"]
    rescored_df = rollout.evaluate_store_model(
        spark,
        store(tmp_path, "ad_impressions", test_rows, tiny_tables),
        model_dir=output_dir / "model",
        store_dir=output_dir / "feature_store",
    )
    assert_rows_equal(rescored_df.drop("click"), scored_df.drop("click").collect())


@pytest.mark.parametrize(
    "job", [rollout.evaluate_store_model, rollout.listings_from_mixed_features]
)
def test_saved_store_model_requires_feature_store(spark, evaluated, tiny_tables, job):
    with pytest.raises(ValueError, match="feature store"):
        job(spark, tiny_tables, model_dir=evaluated[0] / "model")


def test_missing_or_incompatible_model_raises_descriptive_error(
    spark, tiny_tables, tmp_path
):
    for option in ("model_dir", "calibrator_path"):
        with pytest.raises(FileNotFoundError, match=f"{tmp_path}/absent"):
            rollout.listings_from_trained_model(
                spark, tiny_tables, **{option: tmp_path / "absent"}
            )
    with pytest.raises(ValueError, match="not trained on the impression log"):
        rollout.listings_from_trained_model(spark, tiny_tables, model_dir=tiny_tables)
