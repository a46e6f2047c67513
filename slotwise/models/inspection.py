"""Click model diagnostics: impression scoring, position bias, ablation and feature importance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    desc,
    explode,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from slotwise.functions.nested import aliased_columns
from slotwise.models.click_model import SERVING_FEATURES, TERMS, ClickModel
from slotwise.operators.encoding import (
    FeatureSet,
    as_label,
    as_number,
    fill_null_features,
)
from slotwise.operators.ordering import get_shuffle_partitions, top_n_per_group
from slotwise.operators.ranking_quality import auc
from slotwise.operators.reshape import aggregate_rows, stack
from slotwise.sources.workspace import checkpoint

# Maps categorical features that requests send as codes to their impression log columns.
FEATURE_TO_LOG_COLUMN = {"cuisine": "restaurant_cuisine", "city": "restaurant_city"}


def encode_impression_log(model: ClickModel, impressions_df: DataFrame) -> DataFrame:
    """Encode the model's features in the impression log as category codes and numeric values."""
    if model.features != SERVING_FEATURES:
        return model.vocabulary.encode(
            fill_null_features(impressions_df, model.features)
        )
    feature_cols = {name: col(column) for name, column in FEATURE_TO_LOG_COLUMN.items()}
    feature_cols |= {name: as_number(name) for name in model.features.dense}
    return model.vocabulary.encode(impressions_df.withColumns(feature_cols))


def score_impression_log(
    model: ClickModel, impressions_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate and score impressions.

    Return the original ``keep_cols`` values, the label and the uncalibrated ``y_prob``.
    """
    encoded_df = encode_impression_log(
        model, impressions_df.withColumn("logged", struct(*keep_cols))
    )
    score = model.probability().alias("y_prob")
    deduped_df = encoded_df.select("logged", "click", *model.features.names).distinct()
    return model.with_embeddings(deduped_df).select(
        "logged.*", as_label().alias("click"), score
    )


def position_effect(
    model: ClickModel, impressions_df: DataFrame, num_positions: int = 10
) -> DataFrame:
    """Compute the mean raw and debiased prediction with all impressions scored at each position."""
    group_cols = [name for name in model.features.names if name != "ad_position"]
    # Each distinct input is scored many times, so repartition explicitly rather than by data size.
    inputs_df = (
        encode_impression_log(model, impressions_df).groupBy(*group_cols).count()
    )
    inputs_df = model.with_embeddings(inputs_df).repartition(
        get_shuffle_partitions(inputs_df)
    )
    positions = range(1, num_positions + 1)
    predictions = {
        f"at_{pos}": model.probability(ad_position=lit(pos)) for pos in positions
    }
    # The debiased prediction is independent of position, so compute it once per input.
    predictions["debiased"] = model.calibrated(model.neutral_probability())

    means = {
        name: F.sum(col(name) * col("count")) / F.sum("count") for name in predictions
    }
    raw = array(*[means[f"at_{pos}"] for pos in positions])
    shared = {
        "mean_debiased": means["debiased"],
        "raw_spread": array_max(raw) - array_min(raw),
    }
    rows = [
        {"ad_position": pos, "mean_raw": means[f"at_{pos}"], **shared}
        for pos in positions
    ]
    return aggregate_rows(
        inputs_df.select("count", *aliased_columns(predictions)), rows
    )


def pairwise_contribution(model: ClickModel, impressions_df: DataFrame) -> DataFrame:
    """Compare the model's AUC before and after ablating the pairwise term, without retraining."""
    linear, pairwise, tower = map(col, TERMS)
    scored_df = model.with_terms(
        model.with_embeddings(encode_impression_log(model, impressions_df))
    )
    scored_df = checkpoint(scored_df.select(*TERMS, as_label().alias("click")))
    variants = {"full": linear + pairwise + tower, "ablated": linear + tower}
    auc_df = auc(
        stack(scored_df, variants, "variant", "score", keep=["click"]), ["variant"]
    )
    full, ablated = (
        F.max(when(col("variant") == name, col("auc"))) for name in variants
    )
    return auc_df.agg(
        coalesce(F.max("row_count"), lit(0)).alias("row_count"),
        full.alias("full_auc"),
        ablated.alias("ablated_auc"),
        (full - ablated).alias("auc_drop"),
    )


def embedding_norms(embeddings_df: DataFrame) -> DataFrame:
    """Compute the L2 ``norm`` over all embedding values of each categorical ``feature``."""
    exploded_df = embeddings_df.select("feature", explode("embedding").alias("number"))
    sum_of_squares = F.sum(col("number") * col("number"))
    return exploded_df.groupBy("feature").agg(sqrt(sum_of_squares).alias("norm"))


def weight_magnitudes(
    embeddings_df: DataFrame, layers_df: DataFrame, features: FeatureSet
) -> DataFrame:
    """Rank features by embedding norm (sparse) or absolute linear weight (dense)."""
    norms_df = embedding_norms(
        embeddings_df.where(col("feature").isin(*features.sparse))
    )
    sparse_df = norms_df.select(
        "feature", lit("sparse").alias("kind"), col("norm").alias("strength")
    )
    dense_df = (
        layers_df.where(col("layer") == "dense_linear")
        .select(posexplode("weights").alias("place", "weight"))
        .select(lit(list(features.dense))[col("place")], lit("dense"), F.abs("weight"))
    )
    ordering = [desc("strength"), "feature"]
    return top_n_per_group(
        sparse_df.union(dense_df), [], ordering, len(features.names), "strength_rank"
    )
