"""Tests for calibrators, approximate metrics and evaluation report options."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slotwise.functions.probability import logit, score_bin
from slotwise.models.calibrator import Calibrator, fit_least_squares, fit_platt
from slotwise.operators import segments
from slotwise.operators.ranking_quality import auc, ndcg
from slotwise.operators.reliability import calibration_summary
from slotwise.plans import calibration, evaluation
from slotwise.sources import files
from slotwise.sources.tables import create_local_df, read_table, write_table
from tests.by_hand import group_by, pairwise_auc
from tests.support import assert_rows_equal, records, read_rows


def create_scored_df(spark, pairs):
    rows = [(impression_id, *pair) for impression_id, pair in enumerate(pairs)]
    return create_local_df(spark, rows, "impression_id long, score double, click int")


def read_scored_rows(folder):
    return [
        row
        for row in read_rows(folder, "scored_impressions")
        if row["y_prob"] is not None
    ]


def test_metrics_match_known_values(spark):
    scored_df = create_scored_df(spark, [(0.9, 0), (0.8, 1), (0.3, 1), (0.3, 0)])
    assert_rows_equal(auc(scored_df), [(4, 2, 1.5 / 4)])
    assert_rows_equal(
        ndcg(scored_df), [(4, (1 / math.log2(3) + 1 / 2) / (1 + 1 / math.log2(3)))]
    )
    assert_rows_equal(
        calibration_summary(scored_df), [(4, 0.575, 0.5, (0.9 + 0.2 + 0.4) / 4)]
    )


def test_boundary_scores_follow_floating_point_bin_edges(spark):
    scored_df = create_scored_df(spark, [(i / 10, 0) for i in range(11)])
    bins = [row[0] for row in scored_df.select(score_bin(col("score"))).collect()]
    assert bins == [0, 1, 2, 2, 4, 5, 5, 6, 8, 9, 9]


def test_platt_scaling_corrects_miscalibrated_scores(spark):
    rng = random.Random(2)
    true_ctrs = [rng.uniform(0.05, 0.95) for _ in range(4000)]
    scored_df = create_scored_df(
        spark, [(0.5 * ctr + 0.1, int(rng.random() < ctr)) for ctr in true_ctrs]
    )
    calibrated_df = scored_df.withColumn(
        "score", fit_platt(scored_df).apply(col("score"))
    )
    before, after = (
        calibration_summary(df).first() for df in (scored_df, calibrated_df)
    )
    assert after["ece"] < 0.03 < before["ece"]
    assert after["mean_pred"] == pytest.approx(after["mean_true"], abs=1e-10)


@pytest.mark.parametrize(
    "pairs",
    [
        [(0.2, 0), (0.7, 0)],
        [(0.2, 1), (0.7, 0)],
        [(0.2, 0), (0.5, 0), (0.5, 1), (0.7, 1)],
        [(0.0, 0), (1e-9, 1), (1e-8, 0)],
    ],
    ids=["one class", "separated", "touching", "constant once clipped"],
)
def test_platt_falls_back_to_identity_without_unique_optimum(spark, pairs):
    assert fit_platt(create_scored_df(spark, pairs)) == Calibrator(1.0, 0.0)


def test_platt_converges_when_binning_hides_class_overlap(spark):
    pairs = [(0.2, 0), (0.49999, 0), (0.50002, 0), (0.50001, 1), (0.50003, 1), (0.7, 1)]
    calibrator = fit_platt(create_scored_df(spark, pairs))
    residual = calibrator.apply(col("score")) - col("click")
    log_odds = logit(col("score"))
    gradient = (
        create_scored_df(spark, pairs)
        .agg(F.sum(residual), F.sum(residual * log_odds))
        .first()
    )
    assert tuple(gradient) == pytest.approx((0, 0), abs=1e-10)


def test_least_squares_requires_two_distinct_scores(spark):
    assert (
        fit_least_squares(create_scored_df(spark, [(0.3, 0), (0.3, 1), (0.3, 1)]))
        is None
    )


def test_saved_calibrator_reproduces_scores(spark, tiny_tables, tmp_path):
    result = calibration.platt_calibrated_scores(
        spark, tiny_tables, output_dir=tmp_path
    )
    reloaded_score = Calibrator.load(spark, tmp_path / "calibrator.json").apply(
        col("y_prob")
    )
    scored_df = read_table(spark, tiny_tables, "scored_impressions")
    assert (
        result.collect()
        == scored_df.select("impression_id", "split", reloaded_score).collect()
    )


def test_approximate_auc_error_is_bounded_by_near_ties(spark, any_tables):
    rows_by_campaign = group_by(
        read_scored_rows(any_tables), lambda row: row["campaign_id"]
    )
    estimates = records(evaluation.approx_campaign_auc(spark, any_tables))
    assert len(estimates) == len(rows_by_campaign)
    for estimate in estimates:
        rows = rows_by_campaign[estimate["campaign_id"]]
        rows_by_label = group_by(rows, lambda row: row["click"])
        near_ties = [
            abs(pos["y_prob"] - neg["y_prob"]) < 0.0005
            for pos in rows_by_label[1]
            for neg in rows_by_label[0]
        ]
        tolerance = sum(near_ties) / max(len(near_ties), 1) / 2 + 1e-12
        assert (estimate["row_count"], estimate["clicks"]) == (
            len(rows),
            len(rows_by_label[1]),
        )
        assert estimate["approx_auc"] == pytest.approx(
            pairwise_auc(rows, "y_prob"), abs=tolerance
        )


def test_calibration_curve_has_exact_stats_for_approximate_quantile_bins(
    spark, any_tables
):
    rows_by_split = group_by(read_scored_rows(any_tables), lambda row: row["split"])
    curves = records(
        calibration.approx_calibration_curve(spark, any_tables).orderBy("bin")
    )
    assert len(curves) == 10 * len(rows_by_split)
    for split, bins in group_by(curves, lambda row: row["split"]).items():
        scores, lower = [row["y_prob"] for row in rows_by_split[split]], -1.0
        for bin_row in bins:
            upper, quantile = bin_row["upper_edge"], (bin_row["bin"] + 1) / 10
            assert sum(score <= upper for score in scores) >= (quantile - 0.001) * len(
                scores
            )
            assert sum(score < upper for score in scores) <= (quantile + 0.001) * len(
                scores
            )
            bin_scores = [score for score in scores if lower < score <= upper]
            assert bin_row["row_count"] == len(bin_scores)
            mean = sum(bin_scores) / len(bin_scores) if bin_scores else None
            assert bin_row["mean_pred"] == pytest.approx(mean)
            lower = upper
        assert lower == max(scores)


def test_report_accepts_custom_columns_and_skips_missing_segments(
    spark, tiny_tables, tmp_path
):
    scored_df = read_table(spark, tiny_tables, "scored_impressions")
    renamed_df = scored_df.withColumnsRenamed({"click": "tapped", "y_prob": "guess"})
    write_table(renamed_df, tmp_path, "scored_impressions")
    report = evaluation.evaluation_report(
        spark,
        tmp_path,
        output_dir=tmp_path,
        label_column="tapped",
        score_column="guess",
        segment_columns=["split", "weather"],
        group_column="campaign_id",
    )
    metrics = {(row["metric"], row["segment"]): row["value"] for row in records(report)}
    validation_rows = [
        row for row in read_scored_rows(tiny_tables) if row["split"] == "val"
    ]
    assert metrics["segment_auc", "val"] == pytest.approx(
        pairwise_auc(validation_rows, "y_prob")
    )
    assert ("mean_campaign_ndcg", "all") in metrics
    assert len(metrics) == 4 + 2 * 2
    assert files.read_json(spark, tmp_path / "report.json") == records(report)


def test_report_is_unchanged_when_groups_are_split(spark, awkward_tables, monkeypatch):
    expected = evaluation.evaluation_report(spark, awkward_tables).collect()
    monkeypatch.setattr(segments, "MAX_GROUP_ROWS", 0)
    assert_rows_equal(evaluation.evaluation_report(spark, awkward_tables), expected)


def test_comparison_reports_unmatched_impressions(spark, tiny_tables, tmp_path):
    evaluation.model_comparison(spark, tiny_tables, output_dir=tmp_path)
    scored_rows = read_rows(tiny_tables, "scored_impressions")
    scored_ids = {row["impression_id"] for row in scored_rows if row["split"] == "test"}
    baseline_ids = {
        row["impression_id"] for row in read_rows(tiny_tables, "baseline_scores")
    }
    assert files.read_json(spark, tmp_path / "unmatched.json") == {
        "missing_from_scored_impressions": len(baseline_ids - scored_ids),
        "missing_from_baseline_scores": len(scored_ids - baseline_ids),
    }
