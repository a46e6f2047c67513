"""Calibrate scores into click probabilities with a linear transform of their log-odds."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_intercept, regr_slope, rint

from slotwise.functions.probability import (
    REPORT_EPSILON,
    TRAINING_EPSILON,
    logit,
    sigmoid,
)
from slotwise.models.newton import fit_histogram, fit_logistic
from slotwise.sources import files

CALIBRATOR_FILE = "calibrator.json"
# Clipped log-odds lie within 16.2 of zero, so their histogram has under 34,000 bins per class.
_CELLS_PER_UNIT = 1024


@dataclass(frozen=True)
class Calibrator:
    """``sigmoid(slope * logit(score) + intercept)``, clipping scores to [epsilon, 1 - epsilon]."""

    slope: float = 1.0
    intercept: float = 0.0
    epsilon: float = REPORT_EPSILON

    def apply(self, score: Column) -> Column:
        """Return the calibrated probability, preserving nulls."""
        return sigmoid(self.slope * logit(score, self.epsilon) + self.intercept)

    def save(self, spark: SparkSession, folder: str) -> str:
        """Write ``calibrator.json`` in ``folder`` and return its path."""
        path = files.join_path(folder, CALIBRATOR_FILE)
        files.write_json(spark, path, asdict(self))
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Calibrator":
        """Load a saved calibrator. If it is missing, raise an error that includes the path."""
        return cls(
            **files.read_json(spark, files.require_path(spark, path, "calibrator"))
        )


def fit_platt(scored_df: DataFrame) -> Calibrator:
    """Fit Platt scaling to the ``score`` and ``click`` columns by maximum likelihood.

    A unique finite optimum exists if and only if the scores of the two classes overlap. Otherwise,
    the identity calibrator is returned. Warm-starting from a histogram fit means the exact fit
    usually needs just one more pass over the data.
    """
    log_odds = logit(col("score"))
    bins_df = scored_df.groupBy(rint(log_odds * _CELLS_PER_UNIT), "click").agg(
        count("*"), avg(log_odds), F.min(log_odds), F.max(log_odds)
    )
    _, labels, counts, means, bin_mins, bin_maxes = map(
        np.asarray, bins_df.toArrow().columns
    )
    if not _classes_overlap(labels, bin_mins, bin_maxes):
        return Calibrator()
    initial_params = [0.0, 0.0]
    if _classes_overlap(labels, means, means):
        initial_params = fit_histogram(means, labels, counts)
    return Calibrator(
        *fit_logistic(scored_df, [log_odds], col("click"), initial_params)
    )


def _classes_overlap(
    labels: np.ndarray, bin_mins: np.ndarray, bin_maxes: np.ndarray
) -> bool:
    return all(
        bin_mins[class_mask].min(initial=np.inf)
        < bin_maxes[~class_mask].max(initial=-np.inf)
        for class_mask in (labels == 1, labels != 1)
    )


def fit_least_squares(scored_df: DataFrame) -> Calibrator | None:
    """Regress ``click`` on the log-odds by least squares. Return ``None`` if they are constant.

    The regression predicts a probability that is then treated as log-odds, so it calibrates poorly.
    It is a baseline for comparison with ``fit_platt`` and should not be used for serving.
    """
    log_odds = logit(col("score"), TRAINING_EPSILON)
    slope, intercept = scored_df.agg(
        regr_slope("click", log_odds), regr_intercept("click", log_odds)
    ).first()
    return None if slope is None else Calibrator(slope, intercept, TRAINING_EPSILON)
