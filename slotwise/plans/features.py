"""Jobs that build restaurant and user features from review data and join them to impression logs."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.concurrency import run_concurrently
from slotwise.operators import audit, restaurants, users
from slotwise.operators.encoding import CONFIGURATION_SCHEMA, ScalingParams
from slotwise.operators.feature_store import (
    ENRICHMENT_COLUMNS,
    FeatureStore,
    build_profiles,
    build_vocabularies,
)
from slotwise.operators.match_signals import match_signals
from slotwise.operators.restaurants import RARE_CUISINE_THRESHOLD
from slotwise.operators.skew import lookup_join
from slotwise.operators.splits import sample_exactly
from slotwise.sources.tables import (
    create_local_df,
    read_table,
    write_table,
    write_tables,
)
from slotwise.sources.workspace import resolve_output_dir, stage

_SOURCES = (audit.BUSINESSES, audit.REVIEWS, audit.USERS)


def _load_restaurant_features(
    spark: SparkSession, data_dir: str, rare_cuisine_threshold: int
) -> DataFrame:
    businesses = read_table(spark, data_dir, "businesses")
    return restaurants.build_restaurant_features(businesses, rare_cuisine_threshold)


def _read_source_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        source.check_schema(read_table(spark, data_dir, source.table))
        for source in _SOURCES
    ]


def restaurant_features(
    spark: SparkSession,
    data_dir: str,
    *,
    rare_cuisine_threshold: int = RARE_CUISINE_THRESHOLD,
) -> DataFrame:
    """Compute each restaurant's cleaned city, primary cuisine and rating vs. the city average."""
    return _load_restaurant_features(spark, data_dir, rare_cuisine_threshold).drop(
        "stated_price"
    )


def restaurant_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    rare_cuisine_threshold: int = RARE_CUISINE_THRESHOLD,
) -> DataFrame:
    """Parse each restaurant's price level, imputing missing values from similar restaurants."""
    restaurant_df = stage(
        _load_restaurant_features(spark, data_dir, rare_cuisine_threshold)
    )
    imputed_df = restaurants.with_imputed_prices(restaurant_df)
    return imputed_df.select("business_id", "price_range", "price_missing")


def price_medians(
    spark: SparkSession,
    data_dir: str,
    *,
    rare_cuisine_threshold: int = RARE_CUISINE_THRESHOLD,
) -> DataFrame:
    """Report the median price level by city and cuisine, by city, by cuisine and overall."""
    return restaurants.median_prices(
        _load_restaurant_features(spark, data_dir, rare_cuisine_threshold)
    )


def city_top_cuisine(
    spark: SparkSession,
    data_dir: str,
    *,
    rare_cuisine_threshold: int = RARE_CUISINE_THRESHOLD,
) -> DataFrame:
    """Find each city's most common cuisine, the fallback preference for cold-start users."""
    return restaurants.top_cuisine_by_city(
        _load_restaurant_features(spark, data_dir, rare_cuisine_threshold)
    )


def feature_vocabularies(
    spark: SparkSession,
    data_dir: str,
    *,
    rare_cuisine_threshold: int = RARE_CUISINE_THRESHOLD,
) -> DataFrame:
    """List the value-to-code tables of the feature store's five categorical features."""
    return build_vocabularies(
        _load_restaurant_features(spark, data_dir, rare_cuisine_threshold)
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's review history and account age."""
    history = users.review_history(read_table(spark, data_dir, "reviews"))
    return users.build_user_features(read_table(spark, data_dir, "site_users"), history)


def user_cuisine_preference(
    spark: SparkSession,
    data_dir: str,
    *,
    rare_cuisine_threshold: int = RARE_CUISINE_THRESHOLD,
) -> DataFrame:
    """Find the cuisine that each user reviews most."""
    return users.with_favourite_cuisine(
        audit.USERS.valid_rows(read_table(spark, data_dir, "site_users")).select(
            "user_id"
        ),
        users.review_history(read_table(spark, data_dir, "reviews")),
        _load_restaurant_features(spark, data_dir, rare_cuisine_threshold),
    )


def interaction_features(
    spark: SparkSession,
    data_dir: str,
    *,
    rare_cuisine_threshold: int = RARE_CUISINE_THRESHOLD,
) -> DataFrame:
    """Join unencoded restaurant, user and time features to every valid review."""
    businesses, reviews, accounts = _read_source_tables(spark, data_dir)
    restaurant_df = stage(
        restaurants.build_restaurant_features(businesses, rare_cuisine_threshold)
    )
    history = stage(users.review_history(reviews, "review_id"))
    profiles = build_profiles(restaurant_df, history, accounts)
    return profiles.describe(history, "reviewed_at", "review_id")


def impression_match_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    rare_cuisine_threshold: int = RARE_CUISINE_THRESHOLD,
) -> DataFrame:
    """Compute user-restaurant match signals for each impression from the review history.

    Use them to backfill logs that lack these signals or to validate those logged by the ad server.
    """
    table_names = ("ad_impressions", "businesses", "reviews")
    impressions, businesses, reviews = (
        read_table(spark, data_dir, name) for name in table_names
    )
    return match_signals(impressions, businesses, reviews, rare_cuisine_threshold)


def fit_feature_store(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_reviews: int | None = None,
    seed: int = 42,
    rare_cuisine_threshold: int = RARE_CUISINE_THRESHOLD,
) -> DataFrame:
    """Fit and save the feature store, and return its configuration and scaling.

    Invalid rows are set aside, with their reason, in tables named ``invalid_*``. All reviews are
    used unless ``max_reviews`` asks for a sample, which is then drawn with ``seed``.
    """
    tables = _read_source_tables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir, "fit_feature_store")
    invalid_tables = {
        f"invalid_{source.table}": source.invalid_rows(df)
        for source, df in zip(_SOURCES, tables)
    }
    businesses, reviews, accounts = tables
    if max_reviews:
        sampled_ids = sample_exactly(
            reviews.select("review_id"), "review_id", max_reviews, seed
        )
        reviews = stage(lookup_join(reviews, sampled_ids, ["review_id"], "left_semi"))
    store, _ = run_concurrently(
        spark,
        lambda: FeatureStore.fit(
            businesses, reviews, accounts, output_path, rare_cuisine_threshold
        ),
        lambda: write_tables(invalid_tables, output_path),
    )
    rows = [
        (name, *settings.values(), *store.scaling.get(name, ScalingParams(None, None)))
        for name, settings in store.configuration.items()
    ]
    schema = f"{CONFIGURATION_SCHEMA}, scaler_mean double, scaler_scale double"
    return create_local_df(spark, rows, schema)


def open_feature_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> FeatureStore:
    """Load the feature store from ``store_dir``, or fit a new one if ``store_dir`` is None."""
    if store_dir is None:
        store_dir = resolve_output_dir(spark, None, "feature_store")
        fit_feature_store(spark, data_dir, output_dir=store_dir)
    return FeatureStore.load(spark, store_dir)


def transform_interactions(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Give every impression the thirteen coded and scaled features of the feature store.

    Impressions without a user or a business are set aside in ``invalid_interactions``.
    """
    impressions = read_table(spark, data_dir, "ad_impressions")
    invalid_df = audit.interaction_requirements("shown_at").invalid_rows(impressions)
    store = open_feature_store(spark, data_dir, store_dir)
    output_path = resolve_output_dir(spark, output_dir, "transform_interactions")
    write_table(invalid_df, output_path, "invalid_interactions")
    return store.transform(impressions, "shown_at", "impression_id")


def enrich_impressions(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Add ten restaurant and user features to every impression.

    Writes the full log to ``enriched_impressions`` and returns the impression ID and new columns.
    """
    store = open_feature_store(spark, data_dir, store_dir)
    enriched_df = write_table(
        store.enrich(read_table(spark, data_dir, "ad_impressions")),
        resolve_output_dir(spark, output_dir, "enrich_impressions"),
        "enriched_impressions",
    )
    return enriched_df.select("impression_id", *ENRICHMENT_COLUMNS)
