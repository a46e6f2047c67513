"""The feature store: what the review history says about a user meeting a restaurant.

Codes and city defaults are folded into the restaurant and user tables when the store is fitted,
so applying it to a log of any size takes exactly two joins.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, weekday, when

from slotwise.concurrency import run_concurrently
from slotwise.functions import calendar
from slotwise.functions.nested import aliased_columns
from slotwise.functions.restaurant import OTHER_CUISINE, UNKNOWN_CITY
from slotwise.operators.audit import interaction_requirements, require_columns
from slotwise.operators.encoding import (
    EMBEDDING_DIM,
    FeatureSet,
    ScalingParams,
    get_feature_codes,
    fit_scaling,
    build_vocabulary,
    standardize,
    encode_categories,
)
from slotwise.operators.reshape import stack
from slotwise.operators.restaurants import (
    DEFAULT_PRICE,
    RARE_CUISINE_THRESHOLD,
    build_restaurant_features,
    top_cuisine_by_city,
    with_imputed_prices,
)
from slotwise.operators.skew import lookup_join, lookup_join_wide
from slotwise.operators.users import (
    DEFAULT_RATING,
    build_user_features,
    review_history,
    with_favourite_cuisine,
)
from slotwise.sources import files
from slotwise.sources.tables import (
    create_local_df,
    read_table,
    write_table,
    write_tables,
)
from slotwise.sources.workspace import stage

# Users with fewer reviews fall back to the top cuisine of the restaurant's city.
MIN_REVIEWS_FOR_PREFERENCE = 3

SCALED_FEATURES = (
    "rating_vs_city_avg",
    "restaurant_log_review_count",
    "price_range",
    "avg_rating_given",
    "user_log_review_count",
    "account_age_years",
)
_CATEGORICAL_FEATURES = (
    "primary_cuisine",
    "city_encoded",
    "top_cuisine_preference",
    "time_of_day",
    "day_of_week",
)
_NUMERIC_FEATURES = ("is_weekend", "price_missing", *SCALED_FEATURES)
STORE_FEATURES = FeatureSet(
    _CATEGORICAL_FEATURES,
    _NUMERIC_FEATURES,
    from_store=_CATEGORICAL_FEATURES + _NUMERIC_FEATURES,
)

# Default feature values for restaurants and users that are not in the store.
COLD_START_DEFAULTS = {
    "city": UNKNOWN_CITY,
    "primary_cuisine": OTHER_CUISINE,
    "rating_vs_city_avg": 0.0,
    "restaurant_log_review_count": 0.0,
    "price_range": DEFAULT_PRICE,
    "price_missing": 1,
    "avg_rating_given": DEFAULT_RATING,
    "user_log_review_count": 0.0,
    "account_age_years": 0.0,
}
# Maps each column added by enrichment to its source profile column.
ENRICHMENT_COLUMNS = {
    "fe_rating_vs_city_avg": "rating_vs_city_avg",
    "fe_restaurant_log_review_count": "restaurant_log_review_count",
    "fe_price_range": "price_range",
    "fe_price_missing": "price_missing",
    "fe_primary_cuisine_idx": "primary_cuisine_code",
    "fe_city_idx": "city_code",
    "fe_avg_rating_given": "avg_rating_given",
    "fe_user_log_review_count": "user_log_review_count",
    "fe_account_age_years": "account_age_years",
    "fe_top_cuisine_preference_idx": "user_cuisine_code",
}
# The vocabulary used to encode each categorical profile column.
_VOCABULARY_BY_COLUMN = {
    "city": "city_encoded",
    "primary_cuisine": "primary_cuisine",
    "city_cuisine": "top_cuisine_preference",
    "user_cuisine": "top_cuisine_preference",
}
_MANIFEST = "feature_store.json"


@dataclass(frozen=True)
class Profiles:
    """Restaurant and user profile tables (one row per entity) and their cold-start defaults."""

    restaurants: DataFrame
    users: DataFrame
    defaults: Mapping[str, Any]

    def join_to(
        self, interactions: DataFrame, *, wide: bool = False
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return the interactions joined to both tables, and the profile columns with defaults.

        Set ``wide`` for materialized inputs with many columns, cheaper to rescan than to shuffle.
        """
        joined, tables, profile = interactions, {}, {}
        for key, table in (("business_id", self.restaurants), ("user_id", self.users)):
            temp_names = {
                name: f"_profile_{name}" for name in table.columns if name != key
            }
            tables[key] = table.withColumnsRenamed(temp_names)
            for name, column in temp_names.items():
                profile[name] = coalesce(column, lit(self.defaults.get(name)))
        if wide:
            return lookup_join_wide(interactions, tables), profile
        for key, table in tables.items():
            joined = lookup_join(joined, table, [key], census=interactions)
        return joined, profile

    def describe(
        self, interactions: DataFrame, time_column: str, *keep: str
    ) -> DataFrame:
        """Return the ``keep`` columns and the thirteen features, unencoded and unscaled."""
        timestamp = calendar.parse_timestamp(col(time_column))
        joined, profile = self.join_to(interactions)
        categories = {
            "city": profile["city"],
            "primary_cuisine": profile["primary_cuisine"],
            "top_cuisine_preference": _cuisine_preference(
                profile, "user_cuisine", "city_cuisine"
            ),
            "time_of_day": calendar.day_part(timestamp),
            "day_of_week": calendar.weekday_name(timestamp),
        }
        return joined.select(
            *keep, *aliased_columns(categories | _numeric_features(profile, timestamp))
        )


def _cuisine_preference(
    profile: Mapping[str, Column], user_column: str, city_column: str
) -> Column:
    has_history = profile["user_review_count"] >= MIN_REVIEWS_FOR_PREFERENCE
    has_preference = has_history & profile["user_cuisine"].isNotNull()
    return when(has_preference, profile[user_column]).otherwise(profile[city_column])


def _numeric_features(
    profile: Mapping[str, Column], timestamp: Column
) -> dict[str, Column]:
    profile_features = {
        name: profile[name] for name in ("price_missing", *SCALED_FEATURES)
    }
    return {"is_weekend": calendar.is_weekend(timestamp), **profile_features}


def build_profiles(
    restaurants: DataFrame, history: DataFrame, users: DataFrame
) -> Profiles:
    """Build profiles from the materialized ``build_restaurant_features`` and ``review_history``."""
    city_cuisines = top_cuisine_by_city(restaurants).select(
        "city", col("top_cuisine").alias("city_cuisine")
    )

    def build_restaurant_profiles() -> DataFrame:
        return stage(
            lookup_join(
                with_imputed_prices(restaurants),
                city_cuisines,
                ["city"],
                census=restaurants,
            )
            .withColumnRenamed("log_review_count", "restaurant_log_review_count")
            .drop("raw_cuisine", "stated_price")
        )

    def build_user_profiles() -> DataFrame:
        user_features = with_favourite_cuisine(
            build_user_features(users, history), history, restaurants
        )
        renames = {
            "review_count": "user_review_count",
            "log_review_count": "user_log_review_count",
            "top_cuisine_preference": "user_cuisine",
        }
        return stage(user_features.withColumnsRenamed(renames).drop("cuisine_reviews"))

    def build_defaults() -> dict[str, Any]:
        unknown_city = city_cuisines.where(col("city") == UNKNOWN_CITY).first()
        default_cuisine = (
            OTHER_CUISINE if unknown_city is None else unknown_city["city_cuisine"]
        )
        return COLD_START_DEFAULTS | {"city_cuisine": default_cuisine}

    return Profiles(
        *run_concurrently(
            users.sparkSession,
            build_restaurant_profiles,
            build_user_profiles,
            build_defaults,
        )
    )


def build_vocabularies(restaurants: DataFrame) -> DataFrame:
    """Return ``feature``, ``value`` and ``code`` for the store's five categorical features."""
    spark = restaurants.sparkSession
    sources = {
        "primary_cuisine": "primary_cuisine",
        "city_encoded": "city",
        "top_cuisine_preference": "primary_cuisine",
    }
    observed = stack(
        restaurants, {name: col(c) for name, c in sources.items()}, "feature", "value"
    )
    defaults = [(name, COLD_START_DEFAULTS[column]) for name, column in sources.items()]
    values = observed.union(
        create_local_df(spark, defaults, "feature string, value string")
    )
    learned = build_vocabulary(values).withColumn("code", col("code").cast("int"))
    fixed = [
        ("time_of_day", value, code) for code, value in enumerate(calendar.DAY_PARTS)
    ]
    fixed += [
        ("day_of_week", value, code) for code, value in enumerate(calendar.WEEKDAYS)
    ]
    return learned.union(
        create_local_df(spark, fixed, "feature string, value string, code int")
    )


def _encode_profiles(profiles: DataFrame, codes: DataFrame) -> DataFrame:
    categorical_columns = [
        column for column in _VOCABULARY_BY_COLUMN if column in profiles.columns
    ]
    tables = {
        column: get_feature_codes(codes, _VOCABULARY_BY_COLUMN[column])
        for column in categorical_columns
    }
    return encode_categories(profiles, tables, suffix="_code")


def _default_codes(defaults: Mapping[str, Any], codes: DataFrame) -> dict[str, int]:
    def get_default_code(column: str) -> Column:
        value = defaults.get(column, OTHER_CUISINE)
        is_default = (col("feature") == _VOCABULARY_BY_COLUMN[column]) & (
            col("value") == value
        )
        return F.max(when(is_default, col("code"))).alias(f"{column}_code")

    return codes.agg(*map(get_default_code, _VOCABULARY_BY_COLUMN)).first().asDict()


@dataclass(frozen=True)
class FeatureStore:
    """Encoded profiles, scaling parameters and feature configuration, as saved in ``folder``."""

    folder: str
    profiles: Profiles
    scaling: Mapping[str, ScalingParams]
    configuration: Mapping[str, Mapping[str, Any]]

    @classmethod
    def fit(
        cls,
        businesses: DataFrame,
        reviews: DataFrame,
        users: DataFrame,
        folder: str,
        rare_cuisine_threshold: int = RARE_CUISINE_THRESHOLD,
    ) -> "FeatureStore":
        """Fit the store on the valid rows of the three tables and save it in ``folder``.

        The reviews are read, validated and parsed once.
        """
        spark = businesses.sparkSession
        restaurants, history = run_concurrently(
            spark,
            lambda: stage(
                build_restaurant_features(businesses, rare_cuisine_threshold)
            ),
            lambda: stage(review_history(reviews)),
        )
        profiles, codes = run_concurrently(
            spark,
            lambda: build_profiles(restaurants, history, users),
            lambda: write_table(
                build_vocabularies(restaurants), folder, "vocabularies"
            ),
        )
        raw_features = profiles.describe(history, "reviewed_at")
        tables = {
            "restaurant_profiles": _encode_profiles(profiles.restaurants, codes),
            "user_profiles": _encode_profiles(profiles.users, codes),
            "city_defaults": profiles.restaurants.select(
                "city", "city_cuisine"
            ).distinct(),
        }
        scaling, vocab_sizes, default_codes, _ = run_concurrently(
            spark,
            lambda: fit_scaling(raw_features, SCALED_FEATURES),
            lambda: dict(codes.groupBy("feature").count().collect()),
            lambda: _default_codes(profiles.defaults, codes),
            lambda: write_tables(tables, folder),
        )
        manifest = {
            "features": STORE_FEATURES.configuration(vocab_sizes, EMBEDDING_DIM),
            "scaling": {name: params._asdict() for name, params in scaling.items()},
            "defaults": {**profiles.defaults, **default_codes},
            "rare_cuisine_threshold": rare_cuisine_threshold,
        }
        files.write_json(spark, files.join_path(folder, _MANIFEST), manifest)
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureStore":
        """Load a saved store, raising an error if none was fitted in ``folder``."""
        path = files.require_path(
            spark, files.join_path(folder, _MANIFEST), "fitted feature store"
        )
        manifest = files.read_json(spark, path)
        profiles = Profiles(
            read_table(spark, folder, "restaurant_profiles"),
            read_table(spark, folder, "user_profiles"),
            manifest["defaults"],
        )
        scaling = {
            name: ScalingParams(**params)
            for name, params in manifest["scaling"].items()
        }
        return cls(str(folder), profiles, scaling, manifest["features"])

    def transform(
        self, interactions: DataFrame, time_column: str, *keep: str
    ) -> DataFrame:
        """Return the ``keep`` columns and the thirteen encoded, scaled features for valid rows."""
        valid = interaction_requirements(time_column).valid_rows(interactions)
        return self.look_up(valid, time_column, *keep)

    def look_up(
        self, interactions: DataFrame, time_column: str, *keep: str
    ) -> DataFrame:
        """Like ``transform``, but keep all rows; missing users or restaurants get the defaults."""
        timestamp = calendar.parse_timestamp(col(time_column))
        joined, profile = self.profiles.join_to(interactions)
        codes = {
            "primary_cuisine": profile["primary_cuisine_code"],
            "city_encoded": profile["city_code"],
            "top_cuisine_preference": _cuisine_preference(
                profile, "user_cuisine_code", "city_cuisine_code"
            ),
            "time_of_day": calendar.day_part_code(timestamp),
            "day_of_week": weekday(timestamp),
        }
        features = joined.select(
            *keep, *aliased_columns(codes | _numeric_features(profile, timestamp))
        )
        return standardize(features, self.scaling)

    def enrich(self, log: DataFrame) -> DataFrame:
        """Add the unscaled ``ENRICHMENT_COLUMNS`` to a log, skipping any that it already has."""
        require_columns(log, ["user_id", "business_id"], "the log to enrich")
        joined, profile = self.profiles.join_to(log, wide=True)
        new_columns = {
            name: profile[ENRICHMENT_COLUMNS[name]]
            for name in ENRICHMENT_COLUMNS
            if name not in log.columns
        }
        return joined.select(*log.columns, *aliased_columns(new_columns))


def open_store(spark: SparkSession, store_dir: str | None) -> FeatureStore | None:
    """Load the store saved in ``store_dir``, or return ``None`` if no directory is given."""
    return None if store_dir is None else FeatureStore.load(spark, store_dir)


def with_store_features(
    df: DataFrame, features: FeatureSet, store: FeatureStore | None, time_column: str
) -> DataFrame:
    """Add the ``features.from_store`` columns, replacing existing columns of the same name."""
    if not features.from_store:
        return df
    if store is None:
        raise ValueError("The model was trained on a feature store, but none was given")
    passthrough = struct(
        *[name for name in df.columns if name not in features.from_store]
    )
    enriched = store.look_up(df.withColumn("_own", passthrough), time_column, "_own")
    return enriched.select("_own.*", *features.from_store)
