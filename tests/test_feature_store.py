"""Fitting, saving and applying the feature store."""

import pytest
from pyspark.sql.functions import lit

from slotwise.operators.feature_store import (
    ENRICHMENT_COLUMNS,
    FeatureStore,
    build_profiles,
)
from slotwise.operators.restaurants import build_restaurant_features
from slotwise.operators.users import review_history
from slotwise.plans import features
from slotwise.sources.tables import create_local_df, read_table
from tests.support import assert_rows_equal, get_physical_plan, read_rows


def test_profiles_produce_expected_features(spark):
    def make_business_row(business_id, categories, price):
        return (
            business_id,
            " Tempe ",
            categories,
            4.0,
            10,
            {"RestaurantsPriceRange2": price},
        )

    businesses = create_local_df(
        spark,
        [
            make_business_row(f"sushi{n}", "Restaurants, Sushi Bars, Japanese", "3")
            for n in range(3)
        ]
        + [
            make_business_row("rare", "Thai", "'1'"),
            make_business_row("unpriced", "Korean", "None"),
        ],
        """business_id string, city string, categories string, stars double, review_count int,
        attributes map<string, string>""",
    )
    reviews = create_local_df(
        spark,
        [(f"r{n}", "fan", "rare", 5.0, "2024-01-01") for n in range(3)]
        + [("r3", "novice", "rare", 1.0, "2024-01-01")],
        "review_id string, user_id string, business_id string, stars double, review_date string",
    )
    user_rows = [(user_id, "2020-01-01") for user_id in ("fan", "novice", "silent")]
    users = create_local_df(spark, user_rows, "user_id string, member_since string")
    interactions = create_local_df(
        spark,
        [
            ("fan", "sushi0"),
            ("novice", "rare"),
            ("silent", "unpriced"),
            ("stranger", "closed"),
        ],
        "user_id string, business_id string",
    ).withColumn("at", lit("2024-02-03 13:30:00"))

    restaurants = build_restaurant_features(businesses, rare_cuisine_threshold=3)
    profiles = build_profiles(restaurants, review_history(reviews), users)
    enriched_df = profiles.describe(interactions, "at", "user_id")
    columns = "primary_cuisine top_cuisine_preference price_range price_missing avg_rating_given"
    assert_rows_equal(
        enriched_df.select("user_id", "city", *columns.split(), "account_age_years"),
        [
            ("fan", "Tempe", "Sushi Bars", "Other", 3.0, 0, 5.0, 4.0),
            ("novice", "Tempe", "Other", "Sushi Bars", 1.0, 0, 1.0, 4.0),
            ("silent", "Tempe", "Other", "Sushi Bars", 1.0, 1, 4.0, 4.0),
            ("stranger", "Unknown", "Other", "Other", 2.0, 1, 3.5, 0.0),
        ],
    )
    time_features = enriched_df.select(
        "time_of_day", "day_of_week", "is_weekend"
    ).distinct()
    assert_rows_equal(time_features, [("lunch", "Saturday", 1)])


@pytest.fixture(scope="module")
def store_dir(spark, awkward_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("store")
    features.fit_feature_store(
        spark, awkward_tables, output_dir=output_dir, max_reviews=20
    )
    return output_dir


def test_invalid_rows_are_quarantined_with_reason(store_dir):
    def read_reasons(table_name):
        return {row["reason"] for row in read_rows(store_dir, f"invalid_{table_name}")}

    assert read_reasons("businesses") == {
        "missing city",
        "missing stars",
        "missing review_count",
    }
    assert read_reasons("site_users") == {
        "missing member_since",
        "unreadable member_since",
    }
    assert "unreadable review_date" in read_reasons("reviews")


def test_max_reviews_limits_review_history(store_dir):
    assert (
        0
        < sum(row["user_review_count"] for row in read_rows(store_dir, "user_profiles"))
        <= 20
    )


def test_saved_store_transforms_in_new_session_with_two_joins(
    spark, store_dir, awkward_tables, tmp_path
):
    transformed_df = features.transform_interactions(
        spark.newSession(), awkward_tables, store_dir=store_dir, output_dir=tmp_path
    )
    assert get_physical_plan(transformed_df).count("Join ") == 2
    quarantined_count = len(read_rows(tmp_path, "invalid_interactions"))
    assert transformed_df.count() + quarantined_count == len(
        read_rows(awkward_tables, "ad_impressions")
    )


def test_enrichment_preserves_existing_columns(spark, store_dir, awkward_tables):
    impressions = read_table(spark, awkward_tables, "ad_impressions").withColumns(
        {"fe_price_range": lit(-1.0), "city": lit("its own")}
    )
    enriched_df = FeatureStore.load(spark, store_dir).enrich(impressions)
    assert sorted(enriched_df.columns) == sorted(
        {*impressions.columns, *ENRICHMENT_COLUMNS}
    )
    assert_rows_equal(enriched_df.select(*impressions.columns), impressions.collect())


def test_enrichment_requires_fitted_store(spark, tiny_tables, tmp_path):
    with pytest.raises(FileNotFoundError, match="No fitted feature store"):
        features.enrich_impressions(spark, tiny_tables, store_dir=tmp_path)
