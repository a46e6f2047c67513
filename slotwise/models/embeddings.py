"""Analyze a model's categorical embeddings against the impression log."""

from itertools import combinations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, desc, inline, lit, zip_with

from slotwise.functions.money import click_count
from slotwise.functions.nested import to_struct
from slotwise.models.click_model import ClickModel
from slotwise.models.inspection import embedding_norms, encode_impression_log
from slotwise.operators.ordering import top_n_per_group
from slotwise.operators.skew import lookup_join


def feature_interaction_strengths(
    model: ClickModel, impressions_df: DataFrame
) -> DataFrame:
    """Compute each categorical feature pair's mean contribution to the pairwise term.

    ``norm_product`` depends only on the weights and treats rare and frequent values equally,
    so pairs are ranked by the impression-weighted ``mean_abs_term``.
    """
    if len(model.features.sparse) < 2:
        raise ValueError(
            "A model with a single categorical feature has no pairwise term"
        )
    pairs = [
        to_struct({"feature_a": a, "code_a": col(a), "feature_b": b, "code_b": col(b)})
        for a, b in combinations(model.features.sparse, 2)
    ]
    pairs_df = encode_impression_log(model, impressions_df).select(
        inline(array(*pairs))
    )
    pairs_df = pairs_df.groupBy(*pairs_df.columns).count()
    embeddings_df = model.embeddings.select("feature", "code", "embedding")
    embeddings_df = embeddings_df.join(embedding_norms(model.embeddings), "feature")
    for side in "ab":
        lookup_df = embeddings_df.toDF(
            *[f"{name}_{side}" for name in embeddings_df.columns]
        )
        pairs_df = lookup_join(
            pairs_df, lookup_df, [f"feature_{side}", f"code_{side}"], "inner"
        )

    products = zip_with("embedding_a", "embedding_b", lambda a, b: a * b)
    dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    count = col("count")
    strengths_df = pairs_df.groupBy("feature_a", "feature_b").agg(
        F.max(col("norm_a") * col("norm_b")).alias("norm_product"),
        (F.sum(count * dot_product) / F.sum(count)).alias("mean_term"),
        (F.sum(count * F.abs(dot_product)) / F.sum(count)).alias("mean_abs_term"),
    )
    ordering = [desc("mean_abs_term"), "feature_a", "feature_b"]
    return top_n_per_group(strengths_df, [], ordering, len(pairs), "strength_rank")


def project_embeddings(
    model: ClickModel, impressions_df: DataFrame, feature: str
) -> DataFrame:
    """Project the embeddings of ``feature`` to 2D with PCA and add traffic metrics per value."""
    if feature not in model.features.sparse:
        raise ValueError(
            f"{feature!r} is not one of the model's {model.features.sparse}"
        )
    df = model.embeddings.where(col("feature") == feature)
    df = df.select(
        "code", "value_name", array_to_vector(col("embedding")).alias("point")
    )
    projected_df = PCA(k=2, inputCol="point", outputCol="place").fit(df).transform(df)
    traffic_df = (
        encode_impression_log(model, impressions_df)
        .groupBy(col(feature).alias("code"))
        .agg(F.count("*").alias("row_count"), click_count().alias("clicks"))
    )
    coords = vector_to_array(col("place"))
    return (
        projected_df.join(traffic_df, "code", "left")
        .select(
            "value_name",
            coords[0].alias("x"),
            coords[1].alias("y"),
            "row_count",
            "clicks",
        )
        .withColumn("ctr", col("clicks") / col("row_count"))
        .fillna(0, subset=["row_count", "clicks"])
    )
