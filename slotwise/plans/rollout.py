"""Jobs that take a click model from training to serving.

Each job loads the model in ``model_dir`` without fitting anything. If ``model_dir`` is not set, it
trains a model, saves it as ``model`` in the output directory and reloads it from there. A saved
model trained on a feature store requires that store's ``store_dir``. When training a new model
without ``store_dir``, the store is fitted and saved as ``feature_store``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotwise.concurrency import run_concurrently
from slotwise.models.click_model import SERVING_FEATURES, ClickModel
from slotwise.models.inspection import encode_impression_log
from slotwise.models.listings import Ranker, answer_requests
from slotwise.models.training import TrainingSettings, fit_click_model
from slotwise.operators import holdout
from slotwise.operators.auction import AuctionRules
from slotwise.operators.audit import interaction_requirements
from slotwise.operators.encoding import IMPRESSION_FEATURES, FeatureSet, as_label
from slotwise.operators.feature_store import (
    STORE_FEATURES,
    FeatureStore,
    open_store,
    with_store_features,
)
from slotwise.operators.splits import filter_splits, training_sets
from slotwise.plans.features import fit_feature_store
from slotwise.sources import files
from slotwise.sources.tables import read_table, write_json_lines, write_table
from slotwise.sources.workspace import resolve_output_dir, stage

# Review-history features, plus the impression features that requests provide in the same format.
MIXED_FEATURES = STORE_FEATURES | FeatureSet(("campaign_id",), SERVING_FEATURES.dense)
# Categorical impression features that requests provide, either as strings or as codes.
REQUEST_CATEGORICAL_FEATURES = (
    "campaign_id",
    "restaurant_cuisine",
    "restaurant_city",
    "time_of_day",
)


def _train(
    impressions: DataFrame, features: FeatureSet, folder: str, epochs: int
) -> str:
    """Train, calibrate and save a model, and return its directory."""
    model_dir = files.join_path(folder, "model")
    train_df, validation_df = training_sets(impressions, features, "train", "val")
    fit_click_model(
        train_df, validation_df, features, model_dir, TrainingSettings(epochs=epochs)
    )
    return model_dir


def _train_with_feature_store(
    spark: SparkSession,
    data_dir: str,
    features: FeatureSet,
    store_dir: str | None,
    folder: str,
    epochs: int,
) -> tuple[str, str]:
    """Train on impressions with a user and a business; return the model and store directories."""
    if store_dir is None:
        store_dir = files.join_path(folder, "feature_store")
        fit_feature_store(spark, data_dir, output_dir=store_dir)
    impressions = filter_splits(
        read_table(spark, data_dir, "ad_impressions"), "train", "val"
    )
    impression_columns = [
        name for name in features.names if name not in features.from_store
    ]
    examples = FeatureStore.load(spark, store_dir).transform(
        impressions, "shown_at", "impression_id", "split", "click", *impression_columns
    )
    return _train(stage(examples), features, folder, epochs), store_dir


def _publish_listings(
    spark: SparkSession,
    data_dir: str,
    ranker: Ranker,
    rules: AuctionRules,
    folder: str,
    shown: Sequence[str] = (),
) -> DataFrame:
    """Answer all requests and write ``listings.json``, with the ``shown`` inputs of each ad."""
    requests = read_table(spark, data_dir, "ad_requests")
    listings = answer_requests(requests, ranker, rules, folder, shown)
    ad_columns = ("request_id", "list_index", "restaurant", *shown, "bid")
    output_df = listings.select(*ad_columns, "predicted_ctr", "position", "price")
    return write_json_lines(output_df, folder, "listings")


def listings_from_trained_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    calibrator_path: str | None = None,
    output_dir: str | None = None,
    epochs: int = TrainingSettings.epochs,
    reserve_price: float = AuctionRules.reserve_price,
    increment: float = AuctionRules.increment,
    slots: int | None = None,
) -> DataFrame:
    """Serve ad requests with a model trained on the impression log, using only request features.

    Request codes are decoded to the log's category names and included with each ad. All other
    model features are treated as missing, whereas ``sponsored_listings`` infers them from the time
    and the campaign. Unserved requests go to ``rejected_requests`` and ``dropped_requests``.
    """
    folder = resolve_output_dir(spark, output_dir, "listings_from_trained_model")
    if calibrator_path is not None:
        files.require_path(spark, calibrator_path, "calibrator")
    if model_dir is None:
        impressions = read_table(spark, data_dir, "ad_impressions")
        model_dir = _train(impressions, IMPRESSION_FEATURES, folder, epochs)
    model = ClickModel.load(spark, model_dir, calibrator_path)
    if not set(model.features.sparse).issuperset(REQUEST_CATEGORICAL_FEATURES):
        raise ValueError(
            f"The model in {model_dir} was not trained on the impression log"
        )
    ranker = Ranker.open(spark, data_dir, model, infers_context=False)
    rules = AuctionRules(reserve_price, increment, slots)
    return _publish_listings(
        spark, data_dir, ranker, rules, folder, REQUEST_CATEGORICAL_FEATURES
    )


def listings_from_feature_store(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    store_dir: str | None = None,
    output_dir: str | None = None,
    epochs: int = TrainingSettings.epochs,
    reserve_price: float = AuctionRules.reserve_price,
    increment: float = AuctionRules.increment,
    slots: int | None = None,
) -> DataFrame:
    """Train a deep model on review-history features, and serve listings from the same store."""
    folder = resolve_output_dir(spark, output_dir, "listings_from_feature_store")
    if model_dir is None:
        model_dir, store_dir = _train_with_feature_store(
            spark, data_dir, STORE_FEATURES, store_dir, folder, epochs
        )
    ranker = Ranker.open(spark, data_dir, ClickModel.load(spark, model_dir), store_dir)
    return _publish_listings(
        spark, data_dir, ranker, AuctionRules(reserve_price, increment, slots), folder
    )


def listings_from_mixed_features(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    store_dir: str | None = None,
    output_dir: str | None = None,
    epochs: int = TrainingSettings.epochs,
    reserve_price: float = AuctionRules.reserve_price,
    increment: float = AuctionRules.increment,
    slots: int | None = None,
) -> DataFrame:
    """Train and serve a model that combines review-history and request features.

    The feature store supplies the user, restaurant and time features, so the corresponding request
    codes are ignored. The request supplies the campaign, bid, rating and cuisine match.
    """
    folder = resolve_output_dir(spark, output_dir, "listings_from_mixed_features")
    if model_dir is None:
        model_dir, store_dir = _train_with_feature_store(
            spark, data_dir, MIXED_FEATURES, store_dir, folder, epochs
        )
    ranker = Ranker.open(spark, data_dir, ClickModel.load(spark, model_dir), store_dir)
    rules = AuctionRules(reserve_price, increment, slots)
    return _publish_listings(spark, data_dir, ranker, rules, folder, ["campaign_id"])


def evaluate_store_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    store_dir: str | None = None,
    output_dir: str | None = None,
    epochs: int = TrainingSettings.epochs,
) -> DataFrame:
    """Score the test impressions with the model of the feature store, before it is served.

    Returns each row's probability before and after calibration; copies each get their row. Writes
    ``test_predictions``, ``test_metrics.json`` and ``test_auc_by_segment.json``. Impressions
    without a user or a business are set aside in ``invalid_interactions``.
    """
    folder = resolve_output_dir(spark, output_dir, "evaluate_store_model")
    if model_dir is None:
        model_dir, store_dir = _train_with_feature_store(
            spark, data_dir, STORE_FEATURES, store_dir, folder, epochs
        )
    model = ClickModel.load(spark, model_dir)
    impressions = read_table(spark, data_dir, "ad_impressions")
    requirements = interaction_requirements("shown_at")
    test_df = holdout.with_context(
        requirements.valid_rows(filter_splits(impressions, "test"))
    )
    features_df = with_store_features(
        test_df, model.features, open_store(spark, store_dir), "shown_at"
    )
    scored_df = (
        model.with_embeddings(encode_impression_log(model, features_df))
        .select(
            "logged", as_label().alias("click"), model.probability().alias("raw_proba")
        )
        .withColumn("pred_proba", model.calibrated(col("raw_proba")))
    )
    predictions, _ = run_concurrently(
        spark,
        lambda: holdout.save_predictions(scored_df, folder),
        lambda: write_table(
            requirements.invalid_rows(impressions), folder, "invalid_interactions"
        ),
    )
    holdout.save_report(predictions, "pred_proba", folder)
    return predictions.select("impression_id", "click", "raw_proba", "pred_proba")
