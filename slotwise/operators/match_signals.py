"""Match signals between an advertised restaurant and a user, based on the user's reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from slotwise.functions.restaurant import OTHER_CUISINE, UNKNOWN_CITY
from slotwise.operators.audit import REVIEWS
from slotwise.operators.ordering import most_frequent
from slotwise.operators.restaurants import (
    RARE_CUISINE_THRESHOLD,
    build_restaurant_features,
    with_imputed_prices,
)
from slotwise.operators.skew import lookup_join
from slotwise.sources.workspace import stage


def dining_preferences(reviews: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return each user's most reviewed city and cuisine, and their mean visited price level."""
    valid_reviews = REVIEWS.valid_rows(reviews).select("user_id", "business_id")
    visits = stage(
        lookup_join(valid_reviews, restaurants, ["business_id"], "inner").drop(
            "business_id"
        )
    )

    def get_user_mode(column: str, alias: str) -> DataFrame:
        return most_frequent(visits, "user_id", column).select(
            "user_id", col(column).alias(alias)
        )

    return (
        visits.groupBy("user_id")
        .agg(avg("price_range").alias("usual_price"))
        .join(get_user_mode("city", "home_city"), "user_id")
        .join(get_user_mode("primary_cuisine", "favourite_cuisine"), "user_id")
    )


def _matches(ad_column: str, user_column: str, placeholder: str) -> Column:
    """Return 1 if the columns are equal, else 0. The unknown-value placeholder never matches."""
    return when(
        (col(ad_column) == col(user_column)) & (col(ad_column) != placeholder), 1
    ).otherwise(0)


def match_signals(
    impressions: DataFrame,
    businesses: DataFrame,
    reviews: DataFrame,
    rare_cuisine_threshold: int = RARE_CUISINE_THRESHOLD,
) -> DataFrame:
    """Compare each impression's cuisine, city and price level with the user's preferences.

    An unknown user or restaurant gets 0 for both match flags and a null ``price_distance``.
    """
    imputed = with_imputed_prices(
        stage(build_restaurant_features(businesses, rare_cuisine_threshold))
    )
    restaurants = stage(
        imputed.select("business_id", "city", "primary_cuisine", "price_range")
    )
    impression_keys = impressions.select("impression_id", "user_id", "business_id")
    enriched = lookup_join(impression_keys, restaurants, ["business_id"])
    return lookup_join(
        enriched,
        dining_preferences(reviews, restaurants),
        ["user_id"],
        census=impression_keys,
    ).select(
        "impression_id",
        _matches("primary_cuisine", "favourite_cuisine", OTHER_CUISINE).alias(
            "cuisine_match"
        ),
        _matches("city", "home_city", UNKNOWN_CITY).alias("city_match"),
        F.abs(col("price_range") - col("usual_price")).alias("price_distance"),
    )
