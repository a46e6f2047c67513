"""Jobs that calibrate scores and evaluate them against observed click-through rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from slotwise.functions.elementwise import maximum
from slotwise.functions.money import CLICK_VALUE
from slotwise.functions.probability import (
    SCORE_BINS,
    TRAINING_EPSILON,
    expected_calibration_error,
    log_loss,
)
from slotwise.models.calibrator import Calibrator, fit_least_squares, fit_platt
from slotwise.operators import comparison, reliability
from slotwise.operators.bidding import profit_by_scoring
from slotwise.operators.reshape import stack
from slotwise.operators.segments import with_score
from slotwise.operators.splits import filter_splits
from slotwise.sources.tables import read_table, write_table
from slotwise.sources.workspace import resolve_output_dir


def _fit_on_validation(table: DataFrame) -> Calibrator:
    return fit_platt(with_score(filter_splits(table, "val")))


def platt_calibrated_scores(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit a Platt calibrator on the validation split, save it, and apply it to every score."""
    scored_df = read_table(spark, data_dir, "scored_impressions")
    calibrator = _fit_on_validation(scored_df)
    calibrator.save(
        spark, resolve_output_dir(spark, output_dir, "platt_calibrated_scores")
    )
    calibrated_prob = calibrator.apply(col("y_prob"))
    return scored_df.select(
        "impression_id", "split", calibrated_prob.alias("calibrated_prob")
    )


def calibration_study(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report test calibration error before and after Platt scaling fitted on the validation split.

    Saves the calibrator and writes the bins for both reliability diagrams to ``reliability_bins``.
    """
    scored_df = read_table(spark, data_dir, "scored_impressions")
    output_path = resolve_output_dir(spark, output_dir, "calibration_study")
    calibrator = _fit_on_validation(scored_df)
    calibrator.save(spark, output_path)

    test_df = with_score(filter_splits(scored_df, "test")).select(
        "click",
        col("score").alias("before"),
        calibrator.apply(col("score")).alias("after"),
    )
    stage_scores = {name: col(name) for name in ("before", "after")}
    unpivoted_df = stack(test_df, stage_scores, "stage", "score", keep=["click"])
    write_table(
        reliability.equal_width_bins(unpivoted_df, ["stage"]),
        output_path,
        "reliability_bins",
    )

    ece_before, ece_after = (
        expected_calibration_error(score, col("click"))
        for score in stage_scores.values()
    )
    return test_df.agg(
        lit(calibrator.slope).alias("slope"),
        lit(calibrator.intercept).alias("intercept"),
        count("*").alias("test_rows"),
        ece_before.alias("ece_before"),
        ece_after.alias("ece_after"),
        (100 * (ece_before - ece_after) / maximum(ece_before, 1e-9)).alias(
            "reduction_pct"
        ),
        (ece_after < reliability.MAX_CALIBRATION_ERROR).alias("passed"),
    )


def least_squares_calibrator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how least-squares calibration, a baseline for Platt scaling, affects test log loss."""
    scored_df = with_score(read_table(spark, data_dir, "scored_impressions"))
    calibrator = fit_least_squares(filter_splits(scored_df, "val"))
    score = col("score")
    click = col("click")
    null_double = lit(None).cast("double")
    calibrated_prob = calibrator.apply(score) if calibrator else null_double
    return filter_splits(scored_df, "test").agg(
        (lit(calibrator.slope) if calibrator else null_double).alias("slope"),
        (lit(calibrator.intercept) if calibrator else null_double).alias("intercept"),
        count("*").alias("test_rows"),
        avg(calibrated_prob).alias("mean_adjusted"),
        avg(log_loss(score, click, TRAINING_EPSILON)).alias("logloss_before"),
        avg(log_loss(calibrated_prob, click, TRAINING_EPSILON)).alias("logloss_after"),
    )


def reliability_bins(
    spark: SparkSession, data_dir: str, *, bins: int = SCORE_BINS
) -> DataFrame:
    """Compare predicted and observed CTR in equal-width score bins for each split."""
    scored_df = with_score(read_table(spark, data_dir, "scored_impressions"))
    return reliability.equal_width_bins(scored_df, ["split"], bins)


def calibration_curves(
    spark: SparkSession, data_dir: str, *, bins: int = SCORE_BINS
) -> DataFrame:
    """Compare the three models' calibration using equal-frequency score bins."""
    matched_df = comparison.join_test_scores(
        read_table(spark, data_dir, "scored_impressions"),
        read_table(spark, data_dir, "baseline_scores"),
    )
    return reliability.equal_frequency_bins(
        comparison.unpivot_model_scores(matched_df), ["model"], bins
    )


def approx_calibration_curve(
    spark: SparkSession, data_dir: str, *, bins: int = SCORE_BINS
) -> DataFrame:
    """Compute per-split calibration curves for very large logs with approximate score quantiles."""
    scored_df = with_score(read_table(spark, data_dir, "scored_impressions"))
    return reliability.approximate_frequency_bins(scored_df, ["split"], bins)


def calibrated_bidding_gain(
    spark: SparkSession, data_dir: str, *, click_value: float = CLICK_VALUE
) -> DataFrame:
    """Compare each campaign's profit when bidding on raw versus calibrated scores."""
    scored_df = read_table(spark, data_dir, "scored_impressions")
    raw_prob = col("y_prob")
    predicted_ctrs = {
        "raw": raw_prob,
        "calibrated": _fit_on_validation(scored_df).apply(raw_prob),
    }
    return profit_by_scoring(
        filter_splits(scored_df, "test"), predicted_ctrs, click_value
    )
