"""User features derived from review history. Reviews are not deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, localtimestamp, struct

from slotwise.functions.calendar import parse_timestamp, years_between
from slotwise.functions.restaurant import log1p_count
from slotwise.operators.audit import REVIEWS, USERS
from slotwise.operators.ordering import most_frequent
from slotwise.operators.skew import lookup_join

DEFAULT_RATING = 3.5


def review_history(reviews: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the user, business, rating, timestamp and ``extra_columns`` of each valid review."""
    reviewed_at = parse_timestamp(col("review_date")).alias("reviewed_at")
    return REVIEWS.valid_rows(reviews).select(
        *extra_columns, "user_id", "business_id", "stars", reviewed_at
    )


def build_user_features(users: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each valid user's review count, mean rating and account age.

    Account age is measured as of the latest review overall. Users without reviews get the global
    mean rating.
    """
    user_stats = history.groupBy("user_id").agg(
        count("*").alias("reviews"), avg("stars").alias("mean_stars")
    )
    global_stats = history.agg(
        struct(
            coalesce(avg("stars"), lit(DEFAULT_RATING)).alias("mean_stars"),
            coalesce(F.max("reviewed_at"), localtimestamp()).alias("now"),
        )
    ).scalar()
    valid_users = USERS.valid_rows(users).select("user_id", "member_since")
    return valid_users.join(user_stats, "user_id", "left").select(
        "user_id",
        coalesce("reviews", lit(0)).alias("review_count"),
        coalesce("mean_stars", global_stats["mean_stars"]).alias("avg_rating_given"),
        log1p_count(col("reviews")).alias("log_review_count"),
        years_between(parse_timestamp(col("member_since")), global_stats["now"]).alias(
            "account_age_years"
        ),
    )


def with_favourite_cuisine(
    users: DataFrame, history: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Add each user's most reviewed cuisine, if any, and their review count for that cuisine."""
    reviews = history.select("user_id", "business_id")
    cuisines = restaurants.select("business_id", "primary_cuisine")
    reviews_with_cuisine = lookup_join(reviews, cuisines, ["business_id"], "inner")
    favourites = most_frequent(reviews_with_cuisine, "user_id", "primary_cuisine")
    favourites = favourites.toDF("user_id", "top_cuisine_preference", "cuisine_reviews")
    return users.join(favourites, "user_id", "left").fillna({"cuisine_reviews": 0})
