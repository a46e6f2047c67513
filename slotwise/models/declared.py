"""Score impressions with predefined coefficients and validate those against the impression log."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, when

from slotwise.functions.nested import aliased_columns
from slotwise.functions.probability import sigmoid
from slotwise.functions.restaurant import log1p_count
from slotwise.models.newton import estimate_logistic, fit_logistic
from slotwise.operators.encoding import as_label, as_number
from slotwise.operators.skew import lookup_join
from slotwise.sources.tables import create_local_df
from slotwise.sources.workspace import stage, staging_scope

logger = logging.getLogger(__name__)

# The predefined effect of each feature on the log-odds of a click.
COEFFICIENTS = {
    "cuisine_match": 2.0,
    "norm_rating": 1.2,
    "inv_position": 3.0,
    "price_distance": -0.8,
    "is_evening": 0.5,
    "city_match": 1.0,
    "log_review_count": 0.6,
    "cuisine_evening_interaction": 0.8,
}


def _build_features(impressions_df: DataFrame, businesses_df: DataFrame) -> DataFrame:
    """Return the ID, features and label of each impression with a valid position.

    Missing numeric values default to 0.
    """
    numeric_cols = ("cuisine_match", "norm_rating", "price_distance", "is_evening")
    features = {name: as_number(name) for name in numeric_cols} | {
        "inv_position": 1.0 / col("ad_position"),
        "city_match": when(col("restaurant_city") == col("campaign_city"), 1).otherwise(
            0
        ),
        "log_review_count": log1p_count(col("review_count")),
        "cuisine_evening_interaction": as_number("cuisine_match")
        * as_number("is_evening"),
    }
    valid_df = impressions_df.where(col("ad_position") >= 1)
    joined_df = lookup_join(
        valid_df, businesses_df.select("business_id", "review_count"), ["business_id"]
    )
    return joined_df.select(
        "impression_id", *aliased_columns(features), as_label().alias("click")
    )


def declared_scores(impressions_df: DataFrame, businesses_df: DataFrame) -> DataFrame:
    """Score impressions with a valid position, fitting the intercept to match the observed CTR."""
    linear_term = sum(weight * col(name) for name, weight in COEFFICIENTS.items())
    features_df = _build_features(impressions_df, businesses_df)
    df = stage(
        features_df.select(
            "impression_id", "city_match", linear_term.alias("effect"), "click"
        )
    )
    click_rate, mean_linear_term = df.agg(avg("click"), avg("effect")).first()
    intercept = lit(None).cast("double")
    if click_rate not in (None, 0, 1):
        # The maximum likelihood intercept makes the mean score exactly equal to the click rate.
        initial_guess = math.log(click_rate / (1 - click_rate)) - mean_linear_term
        intercept = lit(
            fit_logistic(df, [], col("click"), [initial_guess], col("effect"))[0]
        )
    return df.select(
        "impression_id",
        "city_match",
        intercept.alias("intercept"),
        sigmoid(intercept + col("effect")).alias("declared_ctr"),
    )


def coefficient_estimates(
    impressions_df: DataFrame, businesses_df: DataFrame
) -> DataFrame:
    """Return each term's ``declared`` coefficient, ``fitted`` estimate and ``std_error``.

    All terms and an intercept are fitted jointly by unregularized maximum likelihood. If there is
    no unique finite optimum, ``fitted`` and ``std_error`` are null for every term.
    """
    coefficients = COEFFICIENTS | {"intercept": None}
    features_df = _build_features(impressions_df, businesses_df).drop("impression_id")
    with staging_scope():
        train_df = stage(features_df).withColumn("intercept", lit(1.0))
        row_count = train_df.count()
        try:
            estimates = estimate_logistic(train_df, list(coefficients), col("click"))
        except ArithmeticError as error:
            logger.warning("%s. The coefficients cannot be estimated.", error)
            estimates = [(None, None)] * len(coefficients)
    return create_local_df(
        impressions_df.sparkSession,
        [
            (term, row_count, coefficients[term], *fit)
            for term, fit in zip(coefficients, estimates)
        ],
        "term string, row_count bigint, declared double, fitted double, std_error double",
    )
