"""Column expressions for predicted click probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, exp, lit, log, rint, try_divide, when

from slotwise.functions.elementwise import clip

# Margins for clipping probabilities away from 0 and 1. Calibration also uses REPORT_EPSILON.
REPORT_EPSILON = 1e-7
TRAINING_EPSILON = 1e-6
SCORE_BINS = 10


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def logit(probability: Column, epsilon: float = REPORT_EPSILON) -> Column:
    """Return the log-odds after clipping to ``[epsilon, 1 - epsilon]``. Nulls are preserved."""
    clipped = clip(probability, epsilon, 1.0 - epsilon)
    return when(probability.isNotNull(), log(clipped / (1.0 - clipped)))


def log_loss(
    probability: Column, label: Column, epsilon: float = REPORT_EPSILON
) -> Column:
    """Return the per-row log loss (natural log), or null if the probability is null."""
    clipped = clip(probability, epsilon, 1.0 - epsilon)
    likelihood = when(label == 1, clipped).otherwise(1.0 - clipped)
    return when(probability.isNotNull(), -log(likelihood))


def bin_edge(index: Column, num_bins: int = SCORE_BINS) -> Column:
    """Return the lower edge of an equal-width score bin."""
    return index * (1.0 / num_bins)


def score_bin(probability: Column, num_bins: int = SCORE_BINS) -> Column:
    """Return the zero-based equal-width bin index. A probability of 1 falls in the last bin.

    Edges are the floating-point products from ``bin_edge``. Since 3 * 0.1 is slightly above 0.3, a
    score of exactly 0.3 falls in bin 2, whereas ``floor(10 * p)`` would put it in bin 3.
    """
    nearest_edge = rint(probability * num_bins)
    is_below_edge = (probability < bin_edge(nearest_edge, num_bins)).cast("int")
    return clip(nearest_edge - is_below_edge, 0, num_bins - 1).cast("int")


def expected_calibration_error(
    probability: Column, label: Column, num_bins: int = SCORE_BINS
) -> Column:
    """Aggregate: compute the expected calibration error (ECE), or 0 for an empty group.

    Using one sum per bin needs only a single partial aggregation, so it also works in streaming.
    """
    row_bin = score_bin(probability, num_bins)
    residual = label - probability
    errors = [
        F.abs(F.sum(when(row_bin == i, residual).otherwise(0.0)))
        for i in range(num_bins)
    ]
    return coalesce(try_divide(sum(errors), count(probability)), lit(0.0))
