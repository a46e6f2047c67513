"""Minimum covariance determinant (MCD) estimation for any number of strata, without sampling.

The estimate is the mean and covariance of the half of a stratum whose covariance has the smallest
determinant. Starting from the coordinate-wise median, concentration steps (C-steps) repeatedly
refit to the half closest to the previous estimate, reducing the determinant until it converges. A
final reweighting step refits to all inliers.

Points are never shuffled. Each step aggregates their moments by stratum and shell (a narrow
distance bucket), then runs one small solve per stratum on those sums. Points in the shell that
contains the cutoff are treated as ties and share the remaining weight equally.

Based on Rousseeuw and Van Driessen, "A fast algorithm for the minimum covariance determinant
estimator" (1999), regularised as in Boudt, Rousseeuw, Vanduffel and Verdonck (2020).
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    floor,
    lit,
    log1p,
    median,
    rint,
    sort_array,
    struct,
)

from slotwise.llm.blocks import (
    apply_in_blocks,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    to_struct_array,
)
from slotwise.operators.skew import lookup_join
from slotwise.sources.workspace import stage

logger = logging.getLogger(__name__)

MODEL_SCHEMA = (
    "struct<center: array<double>, whitening: array<double>, log_determinant: double>"
)
# Coordinates are quantised to a grid, so sums are exact in any order and medians use little memory.
GRID_STEPS_PER_UNIT = 64
# Shells per unit of log(1 + squared distance), making each about 3% wide.
SHELLS_PER_UNIT = 32
# Fraction of a normal distribution included in the final refit.
INLIER_FRACTION = 0.975
# The C-steps have converged when no log-determinant decreases by more than this.
TOLERANCE = 0.005
MAX_ITERATIONS = 50
STRATA_PER_TASK = 512


def chi_square_cdf(value: float, dimensions: int) -> float:
    """Return the chi-square CDF at ``value`` with ``dimensions`` degrees of freedom."""
    shape, x = dimensions / 2, value / 2
    if x <= 0:
        return 0.0
    term_indices = range(int(x + 12 * math.sqrt(x)) + 40)
    log_terms = (
        (shape + k) * math.log(x) - x - math.lgamma(shape + k + 1) for k in term_indices
    )
    return min(1.0, math.fsum(map(math.exp, log_terms)))


def chi_square_quantile(share: float, dimensions: int) -> float:
    """Return the chi-square quantile at probability ``share``, computed by bisection."""
    low, high = 0.0, 200.0 + 10 * dimensions
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dimensions) < share
            else (low, middle)
        )
    return high


def _consistency_factor(share: float, dimensions: int) -> float:
    """Return the covariance correction for normal data trimmed to its central ``share``."""
    return share / chi_square_cdf(
        chi_square_quantile(share, dimensions), dimensions + 2
    )


def squared_distance(point: Column, model: Column, dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of a point from a model."""
    deviations = [point[axis] - model["center"][axis] for axis in range(dimensions)]
    whitened = (
        sum(
            model["whitening"][row * dimensions + axis] * deviations[axis]
            for axis in range(row + 1)
        )
        for row in range(dimensions)
    )
    return sum(F.pow(coordinate, 2) for coordinate in whitened)


def _fit_trimmed_models(
    shells: pa.Array, dimensions: int, share: float, scale: float
) -> pa.Array:
    """Fit a model to the closest ``share`` of each stratum's points, given its sorted shells."""
    rows, columns = np.tril_indices(dimensions + 1)
    moments = (
        shells.flatten().field("moments").flatten().to_numpy().reshape(-1, len(rows))
    )
    offsets = lengths_to_offsets(pc.list_value_length(shells))
    counts = moments[:, 0]
    stratum_ids = offsets_to_segment_ids(offsets)

    cumulative_counts = lengths_to_offsets(counts)
    support_sizes = np.floor(np.diff(cumulative_counts[offsets]) * share) + 1
    remaining = (cumulative_counts[offsets[:-1]] + support_sizes)[
        stratum_ids
    ] - cumulative_counts[:-1]
    sums = np.add.reduceat(
        moments * np.clip(remaining / counts, 0, 1)[:, None], offsets[:-1]
    )

    means = np.zeros((len(sums), dimensions + 1, dimensions + 1))
    means[:, rows, columns] = means[:, columns, rows] = sums / sums[:, :1]
    center = means[:, 0, 1:]
    covariance = means[:, 1:, 1:] - center[:, :, None] * center[:, None, :]
    cholesky_factor = np.linalg.cholesky(scale * covariance + np.eye(dimensions))
    model_offsets = np.arange(len(sums) + 1)
    return to_struct_array(
        center=to_list_array(model_offsets * dimensions, center.ravel()),
        whitening=to_list_array(
            model_offsets * dimensions**2, np.linalg.inv(cholesky_factor).ravel()
        ),
        log_determinant=2
        * np.log(np.diagonal(cholesky_factor, axis1=1, axis2=2)).sum(axis=1),
    )


def _median_models(points: DataFrame, dimensions: int) -> DataFrame:
    """Build outlier-robust initial models from coordinate-wise medians and identity covariance."""
    model = struct(
        array(*[median(col("point")[axis]) for axis in range(dimensions)]).alias(
            "center"
        ),
        lit(np.eye(dimensions).ravel().tolist()).alias("whitening"),
        lit(math.inf).alias("log_determinant"),
    )
    return stage(
        points.groupBy("stratum").agg(count("*").alias("size"), model.alias("model"))
    )


def _aggregate_shell_moments(distances_df: DataFrame, dimensions: int) -> DataFrame:
    """Sum the pairwise products of ``[1, *point]`` per stratum and shell."""
    terms = [lit(1.0), *(col("point")[axis] for axis in range(dimensions))]
    products = [
        left * right for i, left in enumerate(terms) for right in terms[: i + 1]
    ]
    return distances_df.groupBy(
        "stratum",
        "size",
        col("model.log_determinant").alias("previous"),
        floor(log1p("distance") * SHELLS_PER_UNIT).alias("shell"),
    ).agg(array(*map(F.sum, products)).alias("moments"))


def fit_robust_models(points: DataFrame, dimensions: int) -> DataFrame:
    """Return the ``size`` and robust ``model`` of each ``stratum`` in the materialised ``points``.

    ``point`` must be an array of finite doubles, each scaled by its smallest meaningful standard
    deviation, because the identity is added to every covariance. This ensures that constant
    coordinates, ties and single-point strata all get a model. Empty input produces empty output.
    """
    grid_coords = [
        rint(col("point")[axis] * GRID_STEPS_PER_UNIT) for axis in range(dimensions)
    ]
    quantised_point = array(*[coord / GRID_STEPS_PER_UNIT for coord in grid_coords])
    points = stage(points.select("stratum", quantised_point.alias("point")))
    models = _median_models(points, dimensions)
    num_partitions = models.count() // STRATA_PER_TASK + 1
    distance_sq = squared_distance(col("point"), col("model"), dimensions)

    def refit(
        models: DataFrame, max_distance_sq: float, share: float, normal_coverage: float
    ) -> DataFrame:
        distances_df = lookup_join(points, models, ["stratum"], "inner").withColumn(
            "distance", distance_sq
        )
        shells = _aggregate_shell_moments(
            distances_df.where(col("distance") <= max_distance_sq), dimensions
        )
        sorted_shells = sort_array(collect_list(struct("shell", "moments"))).alias(
            "shells"
        )
        strata = (
            shells.groupBy("stratum", "size", "previous")
            .agg(sorted_shells)
            .coalesce(num_partitions)
        )
        scale = _consistency_factor(normal_coverage, dimensions)
        fit_fn = partial(
            _fit_trimmed_models, dimensions=dimensions, share=share, scale=scale
        )
        model = apply_in_blocks(fit_fn, MODEL_SCHEMA, col("shells"), block_size=2**15)
        return stage(strata.select("stratum", "size", "previous", model.alias("model")))

    for _ in range(MAX_ITERATIONS):
        models = refit(models, math.inf, share=0.5, normal_coverage=0.5)
        if models.where(
            col("previous") - col("model.log_determinant") > TOLERANCE
        ).isEmpty():
            break
    else:
        logger.warning(
            "Some determinants were still falling after %d steps", MAX_ITERATIONS
        )
    max_distance_sq = chi_square_quantile(INLIER_FRACTION, dimensions)
    return refit(
        models, max_distance_sq, share=1.0, normal_coverage=INLIER_FRACTION
    ).drop("previous")
