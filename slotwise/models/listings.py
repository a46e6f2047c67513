"""Serve ad requests with any click model, regardless of the features it was trained on."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from slotwise.concurrency import run_concurrently
from slotwise.functions import calendar
from slotwise.models.click_model import SERVING_FEATURES, ClickModel, load_vocabulary
from slotwise.models.inspection import FEATURE_TO_LOG_COLUMN
from slotwise.models.vocabulary import Vocabulary
from slotwise.operators import ad_requests
from slotwise.operators.auction import AuctionRules
from slotwise.operators.encoding import fill_null_features
from slotwise.operators.feature_store import (
    FeatureStore,
    open_store,
    with_store_features,
)
from slotwise.operators.skew import lookup_join
from slotwise.sources.tables import read_table, write_table
from slotwise.sources.workspace import stage

logger = logging.getLogger(__name__)

LISTING_COLUMNS = ("request_id", "position", "restaurant", "predicted_ctr", "price")
_CAMPAIGN_TARGETS = ("campaign_city", "campaign_cuisine")
# Features derived from the category codes in a request.
_DERIVED_FROM_CODES = {
    *SERVING_FEATURES.sparse,
    *FEATURE_TO_LOG_COLUMN.values(),
    "is_evening",
}


@dataclass(frozen=True)
class Ranker:
    """A click model with lookup tables for the features that requests do not include.

    If ``infers_context`` is set, calendar and campaign targeting features are also derived.
    """

    model: ClickModel
    store: FeatureStore | None = None
    request_codes: Vocabulary | None = None
    campaigns: DataFrame | None = None
    infers_context: bool = True

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        model: ClickModel,
        store_dir: str | None = None,
        infers_context: bool = True,
    ) -> "Ranker":
        """Create a ranker, loading only the tables that the model needs.

        Request codes are defined by the ``model_embeddings`` table in ``data_dir``.
        """
        required_features = set(model.features.names) - set(model.features.from_store)
        request_codes = campaigns_df = None
        if required_features & _DERIVED_FROM_CODES and not model.takes_request_codes:
            embeddings_df = read_table(spark, data_dir, "model_embeddings")
            request_codes = load_vocabulary(embeddings_df, SERVING_FEATURES)
        if infers_context and required_features.intersection(_CAMPAIGN_TARGETS):
            campaigns_df = read_table(spark, data_dir, "campaigns")
        return cls(
            model,
            open_store(spark, store_dir),
            request_codes,
            campaigns_df,
            infers_context,
        )

    def encode(
        self, requests_df: DataFrame, keep_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Explode valid requests into one row per candidate and encode the model's features.

        A feature is read from the feature store if it came from there in training, and otherwise
        from the request, its timestamp or its campaign. Missing values are filled as in the
        impression log, with a dedicated category or 0. Out-of-vocabulary values get the code -1 and
        are later clamped. The ``listing`` struct identifies the candidate and holds the unencoded
        ``keep_cols``.
        """
        candidates_df = ad_requests.explode_candidates(requests_df)
        df = ad_requests.with_serving_features(
            candidates_df, SERVING_FEATURES
        ).withColumns(
            {name: col("candidate")[name] for name in ("business_id", "campaign_id")}
        )
        listing = struct(*ad_requests.LISTING_FIELDS, *keep_cols)
        if self.model.takes_request_codes:
            return df.withColumn("listing", listing)
        df = self._as_logged(df).withColumn("listing", listing)
        return self.model.vocabulary.encode(
            fill_null_features(df, self.model.features), unlisted=-1
        )

    def _as_logged(self, df: DataFrame) -> DataFrame:
        """Add the model's features to the candidates in the format used during training."""
        features = self.model.features
        request_time = col("requested_at")
        context_cols = {
            "day_of_week": calendar.weekday_name(request_time),
            "is_weekend": calendar.is_weekend(request_time),
        }
        if self.request_codes is not None:
            aliases = {
                log_col: col(name) for name, log_col in FEATURE_TO_LOG_COLUMN.items()
            }
            df = self.request_codes.decode(df).withColumns(aliases)
            context_cols["is_evening"] = (col("time_of_day") == "evening").cast("int")
        if self.infers_context:
            df = df.withColumns(context_cols)
        if self.campaigns is not None:
            targeting_df = self.campaigns.select("campaign_id", *_CAMPAIGN_TARGETS)
            df = lookup_join(df, targeting_df, ["campaign_id"])
        df = with_store_features(df, features, self.store, "requested_at")
        missing = [name for name in features.names if name not in df.columns]
        return df.withColumns(
            {name: ad_requests.coalesce_feature(df, name) for name in missing}
        )

    def rate(self, requests_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Predict the calibrated top-position CTR (``rate``) of each candidate in valid requests."""
        prepared_df = self.model.with_embeddings(self.encode(requests_df, keep_cols))
        scored_df = prepared_df.select(
            "listing.*", self.model.neutral_probability().alias("rate")
        )
        return scored_df.withColumn("rate", self.model.calibrated(col("rate")))


def log_dropped_requests(dropped_df: DataFrame) -> None:
    """Log the number of requests dropped because all their predicted CTRs are 0, if any."""
    if count := dropped_df.count():
        logger.warning(
            "%d requests get no listings, as all their click rates are 0", count
        )


def answer_requests(
    requests_df: DataFrame,
    ranker: Ranker,
    rules: AuctionRules,
    folder: str,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return ranked and priced listings for all requests, including the features in ``keep_cols``.

    Requests with no listings are written to ``folder`` with a reason: to ``rejected_requests`` if
    they are invalid, and to ``dropped_requests`` if all their predicted CTRs are 0.
    """
    rejected_df = ad_requests.each_request_once(
        ad_requests.rejected_requests(requests_df)
    )
    candidates_df = ranker.rate(ad_requests.scorable_requests(requests_df), keep_cols)
    scored_df, _ = run_concurrently(
        requests_df.sparkSession,
        lambda: stage(candidates_df),
        lambda: write_table(rejected_df, folder, "rejected_requests"),
    )
    log_dropped_requests(
        write_table(
            ad_requests.zero_ctr_requests(scored_df), folder, "dropped_requests"
        )
    )
    return ad_requests.price_listings(scored_df, rules)
