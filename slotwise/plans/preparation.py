"""Jobs that ingest and validate raw data and prepare the impression log for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from slotwise.operators import audit, encoding, ingest, splits
from slotwise.operators.encoding import (
    BASELINE_FEATURES,
    EMBEDDING_DIM,
    IMPRESSION_FEATURES,
)
from slotwise.operators.reshape import union_all
from slotwise.sources import files
from slotwise.sources.delivery import read_delivery
from slotwise.sources.tables import (
    create_local_df,
    read_table,
    write_table,
    write_tables,
)
from slotwise.sources.workspace import resolve_output_dir, stage

CONTEXT_FEATURES = (
    "ad_position",
    "time_of_day",
    "day_of_week",
    "cuisine_match",
    "is_evening",
    "is_weekend",
)


def ingest_restaurant_dump(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest a raw JSON Lines dump into tables and return the status of each line.

    Writes ``businesses``, ``reviews`` and ``site_users``, which the feature jobs can read
    directly, and quarantines invalid lines in ``malformed_lines``.
    """
    output_path = resolve_output_dir(spark, output_dir, "ingest_restaurant_dump")
    parsed_df = stage(ingest.parse_lines(read_delivery(spark, data_dir)))
    tables = write_tables(
        {
            "businesses": ingest.extract_businesses(parsed_df),
            "malformed_lines": ingest.malformed_lines(parsed_df),
        },
        output_path,
    )
    tables |= write_tables(
        {"reviews": ingest.extract_reviews(parsed_df, tables["businesses"])},
        output_path,
    )
    tables |= write_tables(
        {"site_users": ingest.extract_users(parsed_df, tables["reviews"])}, output_path
    )
    return ingest.line_outcomes(parsed_df, tables)


def source_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls and unparseable dates in the business, review and user tables.

    Missing columns and type mismatches raise an error; invalid values are only reported.
    """
    return union_all(
        requirements.audit(read_table(spark, data_dir, requirements.table))
        for requirements in (audit.BUSINESSES, audit.REVIEWS, audit.USERS)
    )


def split_impression_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the log's train, validation and test splits, and report their row counts and CTR."""
    impressions = read_table(spark, data_dir, "ad_impressions")
    required_columns = ["click", "split", "shown_at", *IMPRESSION_FEATURES.names]
    audit.require_columns(impressions, required_columns, "ad_impressions")
    output_path = resolve_output_dir(spark, output_dir, "split_impression_log")
    write_tables(
        {name: splits.filter_splits(impressions, name) for name in splits.SPLITS},
        output_path,
    )
    files.write_json(
        spark,
        files.join_path(output_path, "schema.json"),
        impressions.schema.jsonValue(),
    )
    return splits.split_summary(impressions)


def impression_log_profile(
    spark: SparkSession, data_dir: str, *, features: Sequence[str] = CONTEXT_FEATURES
) -> DataFrame:
    """Report the row count, missing labels and CTR for each value of the context features."""
    return splits.value_profile(read_table(spark, data_dir, "ad_impressions"), features)


def temporal_resplit(
    spark: SparkSession, data_dir: str, *, train_pct: int = 70, val_pct: int = 15
) -> DataFrame:
    """Reassign the log's splits chronologically to prevent temporal leakage."""
    impressions = read_table(spark, data_dir, "ad_impressions").select(
        "impression_id", "shown_at"
    )
    return splits.split_by_time(impressions, train_pct, val_pct)


def review_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: Sequence[int] = (500_000, 1000),
    seed: int = 42,
) -> DataFrame:
    """Draw deterministic review samples of exact sizes; each is a subset of the larger ones."""
    columns = ["review_id", "user_id", "business_id", "stars"]
    reviews = read_table(spark, data_dir, "reviews").select(*columns)
    return (
        splits.sample_exactly(reviews, "review_id", max(sizes), seed)
        .withColumn("max_reviews", explode(lit(list(sizes))))
        .where(col("sample_rank") <= col("max_reviews"))
        .select("max_reviews", *columns)
    )


def tuning_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.15, seed: int = 42
) -> DataFrame:
    """Draw a deterministic sample of the train and validation rows for hyperparameter tuning."""
    train_val_df = splits.filter_splits(
        read_table(spark, data_dir, "ad_impressions"), "train", "val"
    )
    sample_df = splits.sample_fraction(train_val_df, "impression_id", fraction, seed)
    return sample_df.select("impression_id", "split", "click")


def encode_impressions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Label-encode the log's categorical features and fill nulls in its numeric features.

    The value-to-code mappings are written to ``category_codes``.
    """
    features = IMPRESSION_FEATURES
    impressions = read_table(spark, data_dir, "ad_impressions")
    vocabulary = write_table(
        encoding.build_vocabulary(encoding.value_counts(impressions, features.sparse)),
        resolve_output_dir(spark, output_dir, "encode_impressions"),
        "category_codes",
    )
    filled_df = encoding.fill_null_features(impressions, features)
    lookup_tables = {
        name: encoding.get_feature_codes(vocabulary, name) for name in features.sparse
    }
    return encoding.encode_categories(filled_df, lookup_tables).select(
        "impression_id", "split", *features.names, encoding.as_label().alias("click")
    )


def impression_feature_config(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    embedding_dim: int = EMBEDDING_DIM,
) -> DataFrame:
    """Derive the click model's input features and their exact vocabulary sizes from the log."""
    impressions = read_table(spark, data_dir, "ad_impressions")
    features = IMPRESSION_FEATURES.present_in(impressions)
    vocab_sizes = encoding.vocabulary_sizes(impressions, features.sparse)
    configuration = features.configuration(vocab_sizes, embedding_dim)
    output_path = resolve_output_dir(spark, output_dir, "impression_feature_config")
    files.write_json(
        spark, files.join_path(output_path, "feature_config.json"), configuration
    )
    return create_local_df(
        spark,
        [(name, *settings.values()) for name, settings in configuration.items()],
        encoding.CONFIGURATION_SCHEMA,
    )


def standardize_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the baselines' numeric features, fitting on train and validation rows only."""
    numeric_columns = BASELINE_FEATURES.dense
    impressions = read_table(spark, data_dir, "ad_impressions")
    scaling = encoding.fit_scaling(
        splits.filter_splits(impressions, "train", "val"), numeric_columns
    )
    return encoding.standardize(
        impressions.select("impression_id", "split", *numeric_columns), scaling
    )
