"""Compare the deep model with its baselines on test impressions joined by ``impression_id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit, try_divide, when

from slotwise.concurrency import run_concurrently
from slotwise.functions.probability import TRAINING_EPSILON, log_loss
from slotwise.operators.ordering import with_rank
from slotwise.operators.ranking_quality import auc
from slotwise.operators.reshape import aggregate_rows, as_category, stack
from slotwise.operators.segments import with_score
from slotwise.operators.skew import lookup_join
from slotwise.operators.splits import filter_splits
from slotwise.operators.traffic import distinct_impressions
from slotwise.sources.workspace import checkpoint

SCORE_COLUMNS = {"deep": "y_prob", "logistic": "lr_prob", "boosted_trees": "gbt_prob"}
MODELS = tuple(SCORE_COLUMNS)
_DEEP_AND_TREES = ("deep", "boosted_trees")


def join_test_scores(
    scored: DataFrame, baselines: DataFrame, *extra_columns: str
) -> DataFrame:
    """Inner-join the deep and baseline scores for test impressions and checkpoint the result."""
    joined = filter_splits(scored, "test").join(baselines, "impression_id")
    return checkpoint(joined.select(*extra_columns, "click", *SCORE_COLUMNS.values()))


def filter_fully_scored(joined: DataFrame, models: Sequence[str]) -> DataFrame:
    """Filter ``join_test_scores`` output to rows that have a score from each of ``models``."""
    return joined.dropna(subset=[SCORE_COLUMNS[model] for model in models])


def unpivot_model_scores(
    joined: DataFrame, models: Sequence[str] = MODELS, *extra_columns: str
) -> DataFrame:
    """Unpivot impressions scored by all ``models`` into one ``score`` row per ``model``."""
    scores = {model: col(SCORE_COLUMNS[model]) for model in models}
    return stack(
        filter_fully_scored(joined, models),
        scores,
        "model",
        "score",
        keep=[*extra_columns, "click"],
    )


def unmatched_counts(
    scored: DataFrame, baselines: DataFrame, joined: DataFrame
) -> dict[str, int]:
    """Count the test impressions missing from each score table, given ``join_test_scores`` output."""
    deep_count, baseline_count, matched_count = run_concurrently(
        scored.sparkSession,
        filter_splits(scored, "test").count,
        baselines.count,
        joined.count,
    )
    return {
        "missing_from_scored_impressions": baseline_count - matched_count,
        "missing_from_baseline_scores": deep_count - matched_count,
    }


def auc_of(model: str) -> Column:
    """Return an aggregate expression that selects the ``auc`` of the given ``model``."""
    return F.max(when(col("model") == model, col("auc")))


def compare_models(joined: DataFrame) -> DataFrame:
    """Compute each model's AUC, log loss and AUC gain over the logistic baseline."""
    scores = unpivot_model_scores(joined)
    loss = log_loss(col("score"), col("click"), TRAINING_EPSILON)
    metrics = auc(scores, ["model"]).unionByName(
        scores.groupBy("model").agg(avg(loss).alias("logloss")),
        allowMissingColumns=True,
    )
    row_specs = [
        {
            "model": model,
            "row_count": coalesce(F.max("row_count"), lit(0)),
            "auc": auc_of(model),
            "logloss": F.max(when(col("model") == model, col("logloss"))),
            "auc_over_logistic": auc_of(model) - auc_of("logistic"),
        }
        for model in MODELS
    ]
    return aggregate_rows(metrics, row_specs)


def _gain_over_trees(matched: DataFrame, segment: str) -> DataFrame:
    deep_auc, gbt_auc = map(auc_of, _DEEP_AND_TREES)
    return (
        auc(unpivot_model_scores(matched, _DEEP_AND_TREES, segment), [segment, "model"])
        .groupBy(segment)
        .agg(
            F.max("row_count").alias("row_count"),
            deep_auc.alias("deep_auc"),
            gbt_auc.alias("gbt_auc"),
            (deep_auc - gbt_auc).alias("auc_gain"),
        )
    )


def gain_by_cuisine(
    scored: DataFrame, baselines: DataFrame, top_n: int = 10
) -> DataFrame:
    """Compute the deep model's AUC gain over boosted trees for the most frequent cuisines."""
    matched = filter_fully_scored(
        join_test_scores(scored, baselines, "restaurant_cuisine"), _DEEP_AND_TREES
    )
    with_cuisine = matched.withColumn("cuisine", as_category("restaurant_cuisine"))
    top_cuisines = (
        with_cuisine.groupBy("cuisine")
        .count()
        .orderBy(desc("count"), "cuisine")
        .take(top_n)
    )
    filtered = with_cuisine.where(
        col("cuisine").isin([row.cuisine for row in top_cuisines])
    )
    return _gain_over_trees(filtered, "cuisine")


def gain_by_user_activity(
    scored: DataFrame, baselines: DataFrame, impressions: DataFrame
) -> DataFrame:
    """Compute the AUC gain over boosted trees by tertile of the user's training impression count."""
    user_counts = filter_splits(impressions, "train").groupBy("user_id").count()
    matched = filter_fully_scored(
        join_test_scores(scored, baselines, "impression_id", "user_id"), _DEEP_AND_TREES
    )
    with_counts = lookup_join(matched, user_counts, ["user_id"]).fillna({"count": 0})
    ranked = with_rank(
        checkpoint(with_counts.drop("user_id")), [], ["count", "impression_id"]
    )
    scaled_rank = try_divide(3 * (col("rank") - 1), col("group_size") - 1)
    tertile = (
        when(scaled_rank >= 2, "high").when(scaled_rank >= 1, "mid").otherwise("low")
    )
    segmented = ranked.select(
        tertile.alias("user_segment"), "click", "y_prob", "gbt_prob"
    )
    return _gain_over_trees(checkpoint(segmented), "user_segment")


def tree_error_analysis(
    impressions: DataFrame, baselines: DataFrame, top_n: int = 5
) -> DataFrame:
    """Compute the boosted trees' AUC for top versus long-tail cuisines and for each ad position."""
    cuisine_col = "restaurant_cuisine"
    counts = (
        filter_splits(impressions, "train")
        .dropna(subset=cuisine_col)
        .groupBy(cuisine_col)
        .count()
    )
    top_cuisines = [
        row[cuisine_col]
        for row in counts.orderBy(desc("count"), cuisine_col).take(top_n)
    ]

    test_df = distinct_impressions(
        filter_splits(impressions, "test"), cuisine_col, "ad_position", "click"
    )
    scored = with_score(test_df.join(baselines, "impression_id"), "gbt_prob")
    buckets = {
        "cuisine": when(col(cuisine_col).isin(top_cuisines), f"top_{top_n}").otherwise(
            "long_tail"
        ),
        "position": col("ad_position").cast("string"),
    }
    scored = checkpoint(scored.select(cuisine_col, "ad_position", "score", "click"))
    unpivoted = stack(scored, buckets, "breakdown", "bucket", keep=["score", "click"])
    return auc(unpivoted.dropna(subset="bucket"), ["breakdown", "bucket"]).drop(
        "clicks"
    )
