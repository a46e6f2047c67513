"""Ranking metrics for click predictions: AUC, ROC curves and NDCG.

All functions take rows with a non-null ``score`` and a 0/1 ``click``, and are exact unless their
name says otherwise.
"""

from collections.abc import Sequence
from itertools import accumulate
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    get,
    least,
    lit,
    try_divide,
)

from slotwise.functions.elementwise import clip
from slotwise.functions.money import click_count
from slotwise.operators.ordering import (
    SLICE,
    preceding_rows_window,
    range_slice_id,
    top_n_per_group,
    with_running_totals,
)
from slotwise.sources.workspace import checkpoint

NDCG_DEPTH = 10


def _label_counts_by_score(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scored.groupBy(*keys, "score").agg(
        click_count().alias("clicked"), (count("*") - click_count()).alias("unclicked")
    )


def _with_tied_pairs(label_counts: DataFrame) -> DataFrame:
    return label_counts.withColumn(
        "pairs_in_order", col("clicked") * (col("unclicked") / 2)
    )


def _merge_bands(
    bands: DataFrame, keys: Sequence[str], order: str, *sum_columns: str
) -> DataFrame:
    """Merge score bands, adding concordant pairs of clicks and unclicked rows in lower bands."""
    unclicked_below = F.sum(col("unclicked").cast("double")).over(
        preceding_rows_window(keys, [order])
    )
    return (
        bands.withColumn(
            "pairs_across", col("clicked") * coalesce(unclicked_below, lit(0))
        )
        .groupBy(*keys)
        .agg(
            F.sum("clicked").alias("clicked"),
            F.sum("unclicked").alias("unclicked"),
            F.sum(col("pairs_in_order") + col("pairs_across")).alias("pairs_in_order"),
            *[F.sum(name).alias(name) for name in sum_columns],
        )
    )


def _auc_from_pair_counts(pair_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    clicked = coalesce("clicked", lit(0))
    unclicked = coalesce("unclicked", lit(0))
    return pair_counts.select(
        *keys,
        (clicked + unclicked).alias("row_count"),
        clicked.alias("clicks"),
        try_divide("pairs_in_order", clicked * unclicked.cast("double")).alias("auc"),
    )


def auc(
    scored: DataFrame, keys: Sequence[str] = (), *, small_groups: bool = False
) -> DataFrame:
    """Return ``row_count``, ``clicks`` and ``auc`` per group. AUC is null if a class is absent.

    AUC is the fraction of (clicked, unclicked) pairs in which the click scores higher, with ties
    counting half. Pair counts are aggregated by score, then by score range slice, then by group,
    without materializing the pairs. Callers that have checked the size of every group can pass
    ``small_groups`` to skip range slicing.
    """
    label_counts = _with_tied_pairs(_label_counts_by_score(scored, keys))
    if small_groups:
        return _auc_from_pair_counts(_merge_bands(label_counts, keys, "score"), keys)
    sliced = label_counts.withColumn(SLICE, range_slice_id(scored, keys, ["score"]))
    per_slice = _merge_bands(sliced, [*keys, SLICE], "score")
    return _auc_from_pair_counts(_merge_bands(per_slice, keys, SLICE), keys)


def auc_from_counts(
    label_counts: DataFrame, keys: Sequence[str], band: Column, **sum_columns: Column
) -> DataFrame:
    """Compute ``auc`` from ``clicked`` and ``unclicked`` counts, allowing duplicate scores.

    ``band`` replaces range slicing, so the counts are read and shuffled only once. It must be
    non-decreasing in ``score``. The ``sum_columns`` are summed over each group's distinct scores.
    """
    partition_keys = [*keys, SLICE]
    banded = label_counts.withColumn(SLICE, band).repartition(*partition_keys)
    per_score = banded.groupBy(*partition_keys, "score").agg(
        F.sum("clicked").alias("clicked"), F.sum("unclicked").alias("unclicked")
    )
    per_band = _merge_bands(
        _with_tied_pairs(per_score).withColumns(sum_columns),
        partition_keys,
        "score",
        *sum_columns,
    )
    return _auc_from_pair_counts(
        _merge_bands(per_band, keys, SLICE, *sum_columns), [*keys, *sum_columns]
    )


def approximate_auc(
    scored: DataFrame, keys: Sequence[str], num_bands: int = 2048
) -> DataFrame:
    """Approximate ``auc`` in a single pass, treating probabilities in the same band as ties."""
    banded = scored.withColumn("score", floor(col("score") * num_bands))
    label_counts = _with_tied_pairs(_label_counts_by_score(banded, keys))
    return _auc_from_pair_counts(_merge_bands(label_counts, keys, "score"), keys)


def roc_curve(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's ROC curve, with one point per distinct score from highest to lowest."""
    increments = {
        "point_no": lit(1),
        "hits": col("clicked"),
        "misses": col("unclicked"),
    }
    label_counts = checkpoint(_label_counts_by_score(scored, keys))
    return with_running_totals(label_counts, keys, [-col("score")], increments).select(
        *keys,
        "point_no",
        col("score").alias("threshold"),
        col("hits").alias("true_positives"),
        col("misses").alias("false_positives"),
        try_divide("hits", "hits_overall").alias("tpr"),
        try_divide("misses", "misses_overall").alias("fpr"),
    )


def ndcg(
    scored: DataFrame, keys: Sequence[str] = (), depth: int = NDCG_DEPTH
) -> DataFrame:
    """Return ``row_count`` and ``ndcg`` at ``depth`` per group. NDCG is 0 without clicks.

    Ties in score are broken by ``impression_id``.
    """
    top_ranked = top_n_per_group(
        scored, keys, [desc("score"), "impression_id"], depth, "rank"
    )
    gains = top_ranked.select(
        *keys, (col("click") / F.log2(col("rank") + 1)).alias("gain")
    )
    groups = (
        scored.select(*keys, "click", lit(1).alias("row"))
        .unionByName(gains.where(col("gain") > 0), allowMissingColumns=True)
        .groupBy(*keys)
    )
    ideal_dcg_by_rank = list(
        accumulate(1 / log2(rank + 1) for rank in range(1, depth + 1))
    )
    ideal_dcg = get(
        lit(ideal_dcg_by_rank), least(click_count(), lit(depth)).cast("int") - 1
    )
    return groups.agg(
        count("row").alias("row_count"),
        clip(F.sum("gain") / ideal_dcg, 0.0, 1.0).alias("ndcg"),
    )
