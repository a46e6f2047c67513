"""Calibration metrics and reliability diagrams. Rows have a non-null ``score`` and a ``click``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    map_from_entries,
    percentile_approx,
    struct,
    try_element_at,
    when,
)

from slotwise.functions.probability import (
    SCORE_BINS,
    bin_edge,
    expected_calibration_error,
    score_bin,
)
from slotwise.operators.quantiles import exact_quantiles
from slotwise.operators.skew import lookup_join
from slotwise.sources.workspace import stage

# A model counts as calibrated below this expected calibration error.
MAX_CALIBRATION_ERROR = 0.03
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _calibration_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        avg("score").alias("mean_pred"),
        avg("click").alias("mean_true"),
    ]


def count_edges_below(edges: Column, value: Column, num_edges: int) -> Column:
    """Count how many of the first ``num_edges`` edges are strictly below ``value``."""
    return sum(when(get(edges, i) < value, 1).otherwise(0) for i in range(num_edges))


def calibration_summary(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the mean score, click rate and expected calibration error (``ece``) per group."""
    ece = expected_calibration_error(col("score"), col("click"))
    return scored.groupBy(*keys).agg(*_calibration_aggregates(), ece.alias("ece"))


def _with_empty_bins(
    bin_stats: DataFrame, keys: Sequence[str], num_bins: int
) -> DataFrame:
    """Add rows for each group's empty bins, and the group size as ``group_rows``."""
    stats_struct = struct("row_count", "mean_pred", "mean_true")
    groups = bin_stats.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("bin", stats_struct))).alias("filled"),
        F.sum("row_count").alias("group_rows"),
    )
    return (
        groups.withColumn("bin", explode(lit(list(range(num_bins)))))
        .withColumn("figures", try_element_at("filled", "bin"))
        .select(*keys, "bin", "figures.*", "group_rows")
        .fillna({"row_count": 0})
    )


def equal_width_bins(
    scored: DataFrame, keys: Sequence[str], num_bins: int = SCORE_BINS
) -> DataFrame:
    """Return reliability diagram bins per group. The ``ece_term`` values sum to the group's ECE."""
    bin_stats = scored.groupBy(
        *keys, score_bin(col("score"), num_bins).alias("bin")
    ).agg(*_calibration_aggregates())
    abs_error = F.abs(col("mean_true") - col("mean_pred"))
    return _with_empty_bins(bin_stats, keys, num_bins).select(
        *keys,
        "bin",
        bin_edge(col("bin"), num_bins).alias("lower_edge"),
        bin_edge(col("bin") + 1, num_bins).alias("upper_edge"),
        "row_count",
        "mean_pred",
        "mean_true",
        coalesce(abs_error * col("row_count") / col("group_rows"), lit(0.0)).alias(
            "ece_term"
        ),
    )


def equal_frequency_bins(
    scored: DataFrame, keys: Sequence[str], num_bins: int = SCORE_BINS
) -> DataFrame:
    """Return each group's non-empty bins, using exact score quantiles. Ties share a bin."""
    quantiles = exact_quantiles(scored, keys, "score", num_bins)
    edges = stage(
        quantiles.select(*keys, F.slice("quantiles", 2, num_bins).alias("edges"))
    )
    bin_index = count_edges_below(col("edges"), col("score"), num_bins - 1)
    binned = lookup_join(scored, edges, keys, "inner").withColumn("bin", bin_index)
    return binned.groupBy(*keys, "bin").agg(*_calibration_aggregates())


def approximate_frequency_bins(
    scored: DataFrame, keys: Sequence[str], num_bins: int = SCORE_BINS
) -> DataFrame:
    """Return all bins per group, using approximate score quantiles. Input rows are not shuffled.

    Only the edges are approximate: the statistics are exact for the edges returned.
    """
    percentiles = [i / num_bins for i in range(1, num_bins)]
    inner_edges = percentile_approx("score", percentiles, QUANTILE_ACCURACY)
    edges = scored.groupBy(*keys).agg(
        array_append(inner_edges, F.max("score")).alias("edges")
    )
    # Materialize the edges once, since approximate quantiles can change when recomputed.
    edges = stage(edges)
    bin_index = count_edges_below(col("edges"), col("score"), num_bins - 1)
    binned = lookup_join(scored, edges, keys, "inner").withColumn("bin", bin_index)
    all_bins = _with_empty_bins(
        binned.groupBy(*keys, "bin").agg(*_calibration_aggregates()), keys, num_bins
    )
    upper_edge = col("edges")[col("bin")].alias("upper_edge")
    return all_bins.join(edges, list(keys)).select(
        *keys, "bin", upper_edge, "row_count", "mean_pred", "mean_true"
    )
