"""Jobs that put a stored click model to work on ad requests and on the impression log.

``model_dir`` is the folder of the model's tables. By default they lie with the other tables.
``store_dir`` is the feature store, which is needed by models that were trained on one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from slotwise.functions.probability import sigmoid
from slotwise.models import embeddings, inspection
from slotwise.models.click_model import (
    SERVING_FEATURES,
    TERMS,
    ClickModel,
    read_manifest,
)
from slotwise.models.listings import (
    LISTING_COLUMNS,
    Ranker,
    answer_requests,
    log_dropped_requests,
)
from slotwise.operators import ad_requests
from slotwise.operators.auction import AuctionRules
from slotwise.operators.feature_store import open_store, with_store_features
from slotwise.operators.splits import filter_splits
from slotwise.sources.schemas import SCHEMAS
from slotwise.sources.tables import read_table, write_json_lines, write_table
from slotwise.sources.workspace import resolve_output_dir, stage


def _read_distinct_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = ad_requests.valid_requests(read_table(spark, data_dir, "ad_requests"))
    return ad_requests.each_request_once(valid_df)


def _load_model_and_impressions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    store_dir: str | None,
    *splits: str,
) -> tuple[ClickModel, DataFrame]:
    """Load the model and impressions with its store features, filtered to ``splits`` if given."""
    model = ClickModel.load(spark, model_dir or data_dir)
    impressions = read_table(spark, data_dir, "ad_impressions")
    impressions = filter_splits(impressions, *splits) if splits else impressions
    return model, with_store_features(
        impressions, model.features, open_store(spark, store_dir), "shown_at"
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each ad request and its candidates have the fields required for serving."""
    return ad_requests.validate_requests(read_table(spark, data_dir, "ad_requests"))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each candidate's features from the candidate, page context and user profile."""
    candidates = ad_requests.explode_candidates(
        _read_distinct_valid_requests(spark, data_dir)
    )
    features_df = ad_requests.with_serving_features(candidates, SERVING_FEATURES)
    return features_df.select("request_id", "list_index", *SERVING_FEATURES.names)


def code_clamp_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Count the out-of-vocabulary codes that are clamped at serving time.

    If the model has its own vocabulary, unknown values are counted as below the valid range.
    """
    model = ClickModel.load(spark, model_dir or data_dir)
    ranker = Ranker.open(spark, data_dir, model, store_dir)
    encoded_df = ranker.encode(_read_distinct_valid_requests(spark, data_dir))
    return ad_requests.count_out_of_vocab_codes(encoded_df, model.vocabulary.sizes)


def sponsored_listings(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    calibrator_path: str | None = None,
    store_dir: str | None = None,
    output_dir: str | None = None,
    reserve_price: float = AuctionRules.reserve_price,
    increment: float = AuctionRules.increment,
    slots: int | None = None,
) -> DataFrame:
    """Serve ad requests end to end: validate, score, calibrate, rank and price.

    ``calibrator_path`` overrides the model's calibrator. Writes ``listings.json`` and the tables
    ``rejected_requests`` (invalid) and ``dropped_requests`` (all predicted CTRs are 0).
    """
    model = ClickModel.load(spark, model_dir or data_dir, calibrator_path)
    ranker = Ranker.open(spark, data_dir, model, store_dir)
    folder = resolve_output_dir(spark, output_dir, "sponsored_listings")
    rules = AuctionRules(reserve_price, increment, slots)
    listings = answer_requests(
        read_table(spark, data_dir, "ad_requests"), ranker, rules, folder
    )
    return write_json_lines(listings.select(*LISTING_COLUMNS), folder, "listings")


def serving_outcome_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    calibrator_path: str | None = None,
    store_dir: str | None = None,
    output_dir: str | None = None,
    reserve_price: float = AuctionRules.reserve_price,
    increment: float = AuctionRules.increment,
    slots: int | None = None,
) -> DataFrame:
    """Summarize ad requests by outcome: served, rejected as invalid, or dropped for all-zero CTRs.

    Requests are deduplicated and served as in ``sponsored_listings``. Requests with no listing
    are written to the ``unanswered_requests`` table with their outcome.
    """
    model = ClickModel.load(spark, model_dir or data_dir, calibrator_path)
    ranker = Ranker.open(spark, data_dir, model, store_dir)
    requests = read_table(spark, data_dir, "ad_requests")
    scored_df = ranker.rate(ad_requests.scorable_requests(requests))
    listings = ad_requests.price_listings(
        scored_df, AuctionRules(reserve_price, increment, slots)
    )
    outcomes = stage(ad_requests.request_outcomes(requests, listings))

    unserved_df = outcomes.where(col("outcome") != "served").select(
        "request_id", "outcome"
    )
    folder = resolve_output_dir(spark, output_dir, "serving_outcome_report")
    saved_df = write_table(unserved_df, folder, "unanswered_requests")
    log_dropped_requests(saved_df.where(col("outcome") == "zero_rates"))
    return ad_requests.outcome_totals(outcomes)


def score_impressions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Score the impression log, including the model's linear, pairwise and network terms."""
    model, impressions = _load_model_and_impressions(
        spark, data_dir, model_dir, store_dir
    )
    embedded_df = model.with_embeddings(
        inspection.encode_impression_log(model, impressions)
    )
    probability = sigmoid(sum(map(col, TERMS))).alias("probability")
    return model.with_terms(embedded_df).select("impression_id", *TERMS, probability)


def score_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the validation and test impressions and write the ``scored_impressions`` table.

    The evaluation, calibration and bidding jobs read this table. Pass ``output_dir`` as their
    data directory to evaluate the model in ``model_dir``.
    """
    model, holdout_df = _load_model_and_impressions(
        spark, data_dir, model_dir, store_dir, "val", "test"
    )
    columns = StructType.fromDDL(SCHEMAS["scored_impressions"]).names
    passthrough_columns = [name for name in columns if name not in ("click", "y_prob")]
    folder = resolve_output_dir(spark, output_dir, "score_holdout")
    return write_table(
        inspection.score_impression_log(model, holdout_df, passthrough_columns),
        folder,
        "scored_impressions",
    )


def debiased_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every impression as if shown in the top position, then calibrate and save."""
    model, impressions = _load_model_and_impressions(
        spark, data_dir, model_dir, store_dir
    )
    encoded_df = inspection.encode_impression_log(
        model, impressions.withColumn("shown_in", col("ad_position"))
    )
    neutral_df = model.with_embeddings(encoded_df).select(
        "impression_id",
        col("shown_in").alias("ad_position"),
        model.neutral_probability().alias("neutral_proba"),
    )
    calibrated_df = neutral_df.withColumn(
        "debiased_pred_proba", model.calibrated(col("neutral_proba"))
    )
    folder = resolve_output_dir(spark, output_dir, "debiased_predictions")
    return write_table(calibrated_df, folder, "debiased_predictions")


def position_invariance(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    store_dir: str | None = None,
    positions: int = 10,
) -> DataFrame:
    """Compare mean raw test predictions by ad position with the invariant debiased mean."""
    model, test_df = _load_model_and_impressions(
        spark, data_dir, model_dir, store_dir, "test"
    )
    return inspection.position_effect(model, test_df, positions)


def pairwise_ablation(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Measure how much test AUC the model loses without its pairwise term."""
    model, test_df = _load_model_and_impressions(
        spark, data_dir, model_dir, store_dir, "test"
    )
    return inspection.pairwise_contribution(model, test_df)


def feature_strength(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Rank the model's features by weight magnitude."""
    folder = model_dir or data_dir
    features, _ = read_manifest(spark, folder)
    return inspection.weight_magnitudes(
        read_table(spark, folder, "model_embeddings"),
        read_table(spark, folder, "model_layers"),
        features,
    )


def feature_pair_strength(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Rank categorical feature pairs by their contribution to the impression scores."""
    return embeddings.feature_interaction_strengths(
        *_load_model_and_impressions(spark, data_dir, model_dir, store_dir)
    )


def embedding_map(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    store_dir: str | None = None,
    feature: str = "cuisine",
) -> DataFrame:
    """Project a feature's embeddings to 2D and report the CTR of each value.

    Values with similar embeddings are close together. The axes are the first two principal
    components, so their signs are arbitrary.
    """
    return embeddings.project_embeddings(
        *_load_model_and_impressions(spark, data_dir, model_dir, store_dir), feature
    )
