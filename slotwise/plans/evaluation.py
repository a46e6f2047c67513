"""Jobs for ranking evaluation and error analysis of the click models."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotwise.concurrency import run_concurrently
from slotwise.models.calibrator import fit_platt
from slotwise.operators import comparison, ranking_quality, reliability, segments
from slotwise.operators.auction_policies import revenue_lift
from slotwise.operators.splits import filter_splits
from slotwise.sources import files
from slotwise.sources.tables import create_local_df, read_table
from slotwise.sources.workspace import resolve_output_dir

logger = logging.getLogger(__name__)

CATEGORY_SEGMENTS = ("restaurant_cuisine", "campaign_city")
NUMBER_SEGMENTS = ("ad_position", "bid_amount")
# Acceptance criteria a model must meet before release.
RELEASE_TARGETS = {
    "val_auc": lambda value: value >= 0.78,
    "test_ece": lambda value: value < reliability.MAX_CALIBRATION_ERROR,
    "revenue_lift": lambda value: 0.18 <= value <= 0.35,
    "auc_gain": lambda value: value >= 0.02,
}


def _read_scored_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.with_score(read_table(spark, data_dir, "scored_impressions"))


def _read_score_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("scored_impressions", "baseline_scores")
    ]


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    label_column: str = "click",
    score_column: str = "y_prob",
    segment_columns: Sequence[str] = CATEGORY_SEGMENTS + NUMBER_SEGMENTS,
    group_column: str | None = "user_id",
    depth: int = ranking_quality.NDCG_DEPTH,
) -> DataFrame:
    """Compute overall and per-segment evaluation metrics and write them to ``report.json``."""
    impressions_df = read_table(spark, data_dir, "scored_impressions")
    scored_df = segments.with_score(impressions_df, score_column, label_column)
    report_df = segments.quality_report(scored_df, segment_columns, group_column, depth)
    output_path = resolve_output_dir(spark, output_dir, "evaluation_report")
    # Safe to collect to the driver: at most a few dozen metrics per segment column.
    files.write_json(
        spark,
        files.join_path(output_path, "report.json"),
        report_df.toArrow().to_pylist(),
    )
    return report_df


def grouped_ndcg(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("user_id", "campaign_id"),
    depth: int = ranking_quality.NDCG_DEPTH,
) -> DataFrame:
    """Compute NDCG per user and per campaign."""
    return segments.ndcg_by_group(
        _read_scored_impressions(spark, data_dir), columns, depth
    )


def auc_by_segment(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = CATEGORY_SEGMENTS
) -> DataFrame:
    """Compute AUC for the most frequent cuisines and campaign cities."""
    return segments.auc_by_category(_read_scored_impressions(spark, data_dir), columns)


def auc_by_quartile(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = NUMBER_SEGMENTS
) -> DataFrame:
    """Compute AUC per rank-based (equal-frequency) quartile of ad position and of price."""
    return segments.auc_by_rank_quartile(
        _read_scored_impressions(spark, data_dir), columns
    )


def ece_by_segment(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = CATEGORY_SEGMENTS
) -> DataFrame:
    """Compute expected calibration error for the most frequent cuisines and campaign cities."""
    return segments.calibration_by_category(
        _read_scored_impressions(spark, data_dir), columns
    )


def ece_by_quartile(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = NUMBER_SEGMENTS
) -> DataFrame:
    """Compute expected calibration error per value-based quartile of ad position and of price."""
    return segments.calibration_by_value_quartile(
        _read_scored_impressions(spark, data_dir), columns
    )


def approx_campaign_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each campaign's AUC in a single pass, treating scores within 0.0005 as tied."""
    auc_df = ranking_quality.approximate_auc(
        _read_scored_impressions(spark, data_dir), ["campaign_id"]
    )
    return auc_df.withColumnRenamed("auc", "approx_auc")


def model_comparison(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compare the deep model with both baselines on the test impressions scored by all three.

    Counts of impressions missing from each score table are logged and saved to ``unmatched.json``.
    """
    scored_df, baselines_df = _read_score_tables(spark, data_dir)
    matched_df = comparison.join_test_scores(scored_df, baselines_df)
    unmatched_counts = comparison.unmatched_counts(scored_df, baselines_df, matched_df)
    logger.info("Test impressions left out of the comparison: %s", unmatched_counts)
    output_path = resolve_output_dir(spark, output_dir, "model_comparison")
    files.write_json(
        spark, files.join_path(output_path, "unmatched.json"), unmatched_counts
    )
    return comparison.compare_models(matched_df)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curves for the deep model and both baselines."""
    model_scores_df = comparison.unpivot_model_scores(
        comparison.join_test_scores(*_read_score_tables(spark, data_dir))
    )
    return ranking_quality.roc_curve(model_scores_df, ["model"])


def baseline_error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted trees' AUC for head and long-tail cuisines and for each ad position."""
    return comparison.tree_error_analysis(
        read_table(spark, data_dir, "ad_impressions"),
        read_table(spark, data_dir, "baseline_scores"),
    )


def auc_gain_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deep model's AUC gain over boosted trees for low, mid and high user activity."""
    impressions_df = read_table(spark, data_dir, "ad_impressions")
    return comparison.gain_by_user_activity(
        *_read_score_tables(spark, data_dir), impressions_df
    )


def auc_gain_by_cuisine(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Compute the deep model's AUC gain over boosted trees for the most frequent cuisines."""
    return comparison.gain_by_cuisine(*_read_score_tables(spark, data_dir), count)


def acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four release metrics and report whether each meets its target."""
    scored_df, baselines_df = _read_score_tables(spark, data_dir)
    val_df, test_df = (
        filter_splits(segments.with_score(scored_df), split)
        for split in ("val", "test")
    )

    def compute_val_auc() -> float | None:
        return ranking_quality.auc(val_df).first()["auc"]

    def compute_test_ece() -> float:
        calibrated_df = test_df.withColumn(
            "score", fit_platt(val_df).apply(col("score"))
        )
        return reliability.calibration_summary(calibrated_df).first()["ece"]

    def compute_mean_lift() -> float | None:
        return revenue_lift(read_table(spark, data_dir, "auction_bids")).first()[
            "mean_lift"
        ]

    def compute_auc_gain() -> float | None:
        model_scores_df = comparison.unpivot_model_scores(
            comparison.join_test_scores(scored_df, baselines_df), ["deep", "logistic"]
        )
        auc_df = ranking_quality.auc(model_scores_df, ["model"])
        return auc_df.agg(
            comparison.auc_of("deep") - comparison.auc_of("logistic")
        ).first()[0]

    metric_values = run_concurrently(
        spark, compute_val_auc, compute_test_ece, compute_mean_lift, compute_auc_gain
    )
    checks = [
        (name, value, value is not None and meets_target(value))
        for (name, meets_target), value in zip(RELEASE_TARGETS.items(), metric_values)
    ]
    return create_local_df(
        spark, checks, "check_name string, value double, passed boolean"
    )
