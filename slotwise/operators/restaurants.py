"""Restaurant features: city, cuisine, relative rating and price level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, inline, lit, when

from slotwise.functions.nested import to_struct
from slotwise.functions.restaurant import (
    OTHER_CUISINE,
    clean_city,
    log1p_count,
    main_cuisine,
    parse_price_level,
)
from slotwise.operators.audit import BUSINESSES
from slotwise.operators.ordering import most_frequent
from slotwise.operators.quantiles import exact_median
from slotwise.operators.skew import lookup_join
from slotwise.sources.workspace import checkpoint, stage

RARE_CUISINE_THRESHOLD = 50
DEFAULT_PRICE = 2.0
# Grouping levels for median price imputation, from most to least specific.
PRICE_GROUPING_LEVELS = {
    "city_cuisine": ["city", "primary_cuisine"],
    "city": ["city"],
    "cuisine": ["primary_cuisine"],
    "all": [],
}
_PRICE_GROUP = PRICE_GROUPING_LEVELS["city_cuisine"]


def build_restaurant_features(
    businesses: DataFrame, rare_cuisine_threshold: int = RARE_CUISINE_THRESHOLD
) -> DataFrame:
    """Build features for each valid business. Cuisines too rare to learn from become ``Other``."""
    valid_businesses = BUSINESSES.valid_rows(businesses).select(
        "business_id",
        clean_city(col("city")).alias("city"),
        main_cuisine(col("categories")).alias("raw_cuisine"),
        "stars",
        log1p_count(col("review_count")).alias("log_review_count"),
        extract_price(businesses).alias("stated_price"),
    )
    common_cuisines = (
        valid_businesses.groupBy("raw_cuisine")
        .count()
        .where(col("count") >= rare_cuisine_threshold)
    )
    city_ratings = valid_businesses.groupBy("city").agg(
        avg("stars").alias("city_stars")
    )
    cuisine = when(col("count").isNull(), OTHER_CUISINE).otherwise(col("raw_cuisine"))
    with_cuisine_counts = lookup_join(
        valid_businesses, common_cuisines, ["raw_cuisine"]
    )
    return lookup_join(
        with_cuisine_counts, city_ratings, ["city"], census=valid_businesses
    ).select(
        "business_id",
        "city",
        "raw_cuisine",
        cuisine.alias("primary_cuisine"),
        (col("stars") - col("city_stars")).alias("rating_vs_city_avg"),
        "log_review_count",
        "stated_price",
    )


def extract_price(businesses: DataFrame) -> Column:
    """Return the price level parsed from ``attributes``, or null if that column is absent."""
    if "attributes" not in businesses.columns:
        return lit(None).cast("double")
    return parse_price_level(col("attributes"))


def median_prices(restaurants: DataFrame) -> DataFrame:
    """Compute the exact median stated price per group at each of the ``PRICE_GROUPING_LEVELS``.

    City and cuisine are empty strings at levels that do not group by them.
    """
    keys = ["level", *_PRICE_GROUP]
    grouping_sets = [
        to_struct(
            {"level": level}
            | {key: col(key) if key in level_keys else "" for key in _PRICE_GROUP}
        )
        for level, level_keys in PRICE_GROUPING_LEVELS.items()
    ]
    price_counts = checkpoint(
        restaurants.select(inline(array(*grouping_sets)), "stated_price")
        .groupBy(*keys, "stated_price")
        .count()
    )
    priced_count = when(col("stated_price").isNotNull(), col("count")).otherwise(0)
    group_sizes = price_counts.groupBy(*keys).agg(
        F.sum("count").alias("business_count"),
        F.sum(priced_count).alias("priced_count"),
    )
    medians = exact_median(price_counts, keys, "stated_price", weight="count")
    return group_sizes.join(
        medians.withColumnRenamed("median", "median_price"), keys, "left"
    )


def with_imputed_prices(restaurants: DataFrame) -> DataFrame:
    """Add ``price_range``, imputed from the most specific group median, and ``price_missing``."""
    medians = stage(median_prices(restaurants).where(col("median_price") != 0))
    joined, fallbacks = restaurants, []
    for level, keys in PRICE_GROUPING_LEVELS.items():
        median_column = f"{level}_median"
        level_medians = (
            medians.where(col("level") == level)
            .select(*keys, "median_price")
            .toDF(*keys, median_column)
        )
        if keys:
            joined = lookup_join(joined, level_medians, keys, census=restaurants)
        fallbacks.append(col(median_column) if keys else level_medians.scalar())

    return joined.select(
        *restaurants.columns,
        coalesce("stated_price", *fallbacks, lit(DEFAULT_PRICE)).alias("price_range"),
        col("stated_price").isNull().cast("int").alias("price_missing"),
    )


def top_cuisine_by_city(restaurants: DataFrame) -> DataFrame:
    """Return each city's most common cuisine and the number of restaurants that serve it."""
    top_cuisines = most_frequent(restaurants, "city", "primary_cuisine")
    return top_cuisines.toDF("city", "top_cuisine", "business_count")
