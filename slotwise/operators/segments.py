"""Model quality metrics by traffic segment, and the combined quality report.

Rows have an ``impression_id``, a non-null ``score`` and a ``click``. Segment columns are unpivoted
and evaluated together, so the number of passes does not grow with the number of columns.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    ceil,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    size,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from slotwise.concurrency import run_concurrently
from slotwise.functions.nested import aliased_columns
from slotwise.functions.probability import expected_calibration_error, log_loss
from slotwise.operators.encoding import as_label
from slotwise.operators.ordering import top_n_per_group, with_rank
from slotwise.operators.quantiles import exact_quantiles
from slotwise.operators.ranking_quality import NDCG_DEPTH, auc, ndcg
from slotwise.operators.reliability import calibration_summary, count_edges_below
from slotwise.operators.reshape import as_category, stack
from slotwise.operators.skew import MAX_GROUP_ROWS
from slotwise.sources.tables import create_local_df
from slotwise.sources.workspace import stage

MAX_SEGMENTS = 20
# Smaller segments are too noisy to report.
MIN_ROWS_FOR_AUC = 10
MIN_ROWS_FOR_ECE = 50
REPORT_SCHEMA = "metric string, segment_column string, segment string, value double"

_ALL = "all"
_SCORED_COLUMNS = ("impression_id", "score", "click")
_SEGMENT_KEYS = ["segment_column", "segment"]


def with_score(df: DataFrame, score: str = "y_prob", label: str = "click") -> DataFrame:
    """Drop rows with a null score and add the ``score`` and ``click`` columns the metrics use."""
    scored = df.where(col(score).isNotNull())
    return scored.withColumns(
        {"score": col(score).cast("double"), "click": as_label(label)}
    )


def _unpivot_categorical(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    return stack(
        scored,
        {name: as_category(name) for name in columns},
        *_SEGMENT_KEYS,
        keep=_SCORED_COLUMNS,
    )


def _unpivot_numeric(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    numeric_exprs = {name: col(name).cast("double") for name in columns}
    return stack(
        scored, numeric_exprs, "segment_column", "value", keep=_SCORED_COLUMNS
    ).dropna(subset="value")


def _filter_top_segments(segments: DataFrame, min_rows: int) -> DataFrame:
    order = [desc("row_count"), "segment"]
    eligible = segments.where(col("row_count") >= min_rows)
    return top_n_per_group(
        eligible, ["segment_column"], order, MAX_SEGMENTS, "rank"
    ).drop("rank")


def _collect_top_segments(
    scored: DataFrame, columns: Sequence[str]
) -> dict[str, list[tuple[str, int]]]:
    """Collect the most frequent values of each column with their row counts."""
    top_segments = {name: [] for name in columns}
    if columns:
        segments = _unpivot_categorical(scored, columns).groupBy(*_SEGMENT_KEYS)
        counts = segments.agg(count("*").alias("row_count"))
        for name, segment, row_count in _filter_top_segments(counts, 0).collect():
            top_segments[name].append((segment, row_count))
    return top_segments


def _reportable_segments(
    top_segments: Mapping[str, list[tuple[str, int]]], min_rows: int
) -> dict[str, Column]:
    """Build a segment expression per column that is null for segments too small to report."""
    segment_exprs = {}
    for name, counts in top_segments.items():
        reportable = [segment for segment, row_count in counts if row_count >= min_rows]
        segment_exprs[name] = when(
            as_category(name).isin(reportable), as_category(name)
        )
    return segment_exprs


def _unpivot_segments(
    scored: DataFrame, segment_exprs: Mapping[str, Column]
) -> DataFrame:
    string_exprs = {name: expr.cast("string") for name, expr in segment_exprs.items()}
    return stack(scored, string_exprs, *_SEGMENT_KEYS, keep=_SCORED_COLUMNS).dropna(
        subset="segment"
    )


def auc_by_category(
    scored: DataFrame, columns: Sequence[str], min_rows: int = MIN_ROWS_FOR_AUC
) -> DataFrame:
    """Compute AUC for the most frequent values of each column. Only their scores are shuffled."""
    unpivoted = _unpivot_segments(
        scored, _reportable_segments(_collect_top_segments(scored, columns), min_rows)
    )
    return auc(unpivoted, _SEGMENT_KEYS).drop("clicks")


def calibration_by_category(
    scored: DataFrame, columns: Sequence[str], min_rows: int = MIN_ROWS_FOR_ECE
) -> DataFrame:
    """Compute calibration metrics for the most frequent values of each column."""
    return _filter_top_segments(
        calibration_summary(_unpivot_categorical(scored, columns), _SEGMENT_KEYS),
        min_rows,
    )


def auc_by_rank_quartile(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute AUC for four equal-sized rank buckets of each column. Ties may span buckets."""
    keys = ["segment_column", "quartile"]
    ranked = with_rank(
        _unpivot_numeric(scored, columns),
        ["segment_column"],
        ["value", "impression_id"],
    )
    scaled_rank = try_divide(4 * (col("rank") - 1), col("group_size") - 1)
    quartile = greatest(ceil(scaled_rank), lit(1)).cast("int").alias("quartile")
    bucketed = stage(
        ranked.select("segment_column", quartile, "value", "score", "click")
    )
    value_ranges = bucketed.groupBy(*keys).agg(
        F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
    quartile_metrics = auc(bucketed, keys).join(value_ranges, keys)
    return quartile_metrics.select(*keys, "row_count", "min_value", "max_value", "auc")


def calibration_by_value_quartile(
    scored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute calibration between each column's distinct quartile edges. Ties share a bucket."""
    unpivoted = _unpivot_numeric(scored, columns)
    edges = exact_quantiles(unpivoted, ["segment_column"], "value", 4).select(
        "segment_column", array_distinct("quantiles").alias("edges")
    )
    # Small enough to broadcast: one row per non-constant column.
    edges = broadcast(edges.where(size("edges") > 1))
    bucket = greatest(count_edges_below(col("edges"), col("value"), 4), lit(1))
    bucketed = (
        unpivoted.join(edges, "segment_column")
        .withColumn("bucket", bucket)
        .withColumn("lower_edge", col("edges")[col("bucket") - 1])
        .withColumn("upper_edge", col("edges")[col("bucket")])
    )
    return calibration_summary(
        bucketed, ["segment_column", "bucket", "lower_edge", "upper_edge"]
    )


def ndcg_by_group(
    scored: DataFrame, columns: Sequence[str], depth: int = NDCG_DEPTH
) -> DataFrame:
    """Compute NDCG for each value of each column, skipping groups with fewer than two rows."""
    keys = ["group_column", "group_value"]
    group_exprs = {name: col(name).cast("string") for name in columns}
    unpivoted = stack(scored, group_exprs, *keys, keep=_SCORED_COLUMNS).dropna(
        subset="group_value"
    )
    return ndcg(unpivoted, keys, depth).where(col("row_count") >= 2)


def _quartiles(
    scored: DataFrame, columns: Sequence[str], is_small: bool
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build rank quartile and value quartile expressions per column, ranking all columns at once.

    Only the two rows around each quartile boundary are collected to the driver.
    """
    rank_quartiles, value_quartiles = {}, {}
    if not columns:
        return rank_quartiles, value_quartiles
    unpivoted = _unpivot_numeric(scored, columns)
    order = ["value", "impression_id"]
    ranked = with_rank(unpivoted, ["segment_column"], order, small_groups=is_small)
    boundary_distances = [
        F.abs(4 * (col("rank") - 1) - k * (col("group_size") - 1)) for k in range(5)
    ]
    boundary_rows = (
        ranked.where(least(*boundary_distances) < 4).drop("score", "click").collect()
    )
    for name in {row.segment_column for row in boundary_rows}:
        rows_by_index = {
            row.rank - 1: row for row in boundary_rows if row.segment_column == name
        }
        value = col(name).cast("double")
        edges = set()
        above_boundary_flags = []
        for k in range(5):
            index, remainder = divmod(k * max(rows_by_index), 4)
            lower = rows_by_index[index]
            upper = rows_by_index[index + (remainder > 0)]
            edges.add(lower.value + (upper.value - lower.value) * (remainder / 4))
            is_later_tie = (value == lower.value) & (
                col("impression_id") > lower.impression_id
            )
            above_boundary_flags.append(
                ((value > lower.value) | is_later_tie).cast("int")
            )
        rank_quartiles[name] = 1 + sum(above_boundary_flags[1:4])
        if len(edges) > 1:
            bucket = greatest(count_edges_below(lit(sorted(edges)), value, 4), lit(1))
            value_quartiles[name] = when(value.isNotNull(), bucket)
    return rank_quartiles, value_quartiles


def quality_report(
    scored: DataFrame,
    segment_columns: Sequence[str],
    group_column: str | None = None,
    depth: int = NDCG_DEPTH,
) -> DataFrame:
    """Return all metrics as rows of ``metric``, ``segment_column``, ``segment`` and ``value``.

    Numeric segment columns are bucketed into quartiles and others are grouped by value. Missing
    columns are skipped. ``scored`` is read once. Segments are selected first; then one aggregation
    computes all AUCs, and another computes the log loss and all calibration errors.
    """
    spark = scored.sparkSession
    available_columns = [name for name in segment_columns if name in scored.columns]
    numeric_columns = [
        name
        for name in available_columns
        if isinstance(scored.schema[name].dataType, NumericType)
    ]
    group_columns = [name for name in [group_column] if name in scored.columns]
    staged = stage(
        scored.select(
            *dict.fromkeys([*_SCORED_COLUMNS, *available_columns, *group_columns])
        )
    )
    overall_segment = {_ALL: lit(_ALL)}
    is_small = staged.count() <= MAX_GROUP_ROWS

    def compute_ranking_metrics() -> list[tuple]:
        ndcg_input = _unpivot_segments(
            staged, overall_segment | {name: col(name) for name in group_columns}
        )
        is_overall = col("segment_column") == _ALL
        group_ndcg = ndcg(ndcg_input, _SEGMENT_KEYS, depth).where(
            is_overall | (col("row_count") >= 2)
        )
        mean_ndcg = dict(group_ndcg.groupBy("segment_column").avg("ndcg").collect())
        metric_names = {_ALL: "global_ndcg"} | {
            g: f"mean_{g.removesuffix('_id')}_ndcg" for g in group_columns
        }
        return [
            (metric, _ALL, _ALL, mean_ndcg.get(name, 0.0))
            for name, metric in metric_names.items()
        ]

    def compute_segment_metrics() -> list[tuple]:
        top_segments, (rank_quartiles, value_quartiles) = run_concurrently(
            spark,
            lambda: _collect_top_segments(
                staged,
                [name for name in available_columns if name not in numeric_columns],
            ),
            lambda: _quartiles(staged, numeric_columns, is_small),
        )
        auc_input = _unpivot_segments(
            staged,
            overall_segment
            | _reportable_segments(top_segments, MIN_ROWS_FOR_AUC)
            | rank_quartiles,
        )
        ece_input = _unpivot_segments(
            staged,
            overall_segment
            | _reportable_segments(top_segments, MIN_ROWS_FOR_ECE)
            | value_quartiles,
        )
        score_and_label = col("score"), col("click")
        error_exprs = {
            "logloss": avg(log_loss(*score_and_label)),
            "ece": expected_calibration_error(*score_and_label),
        }
        auc_rows, error_rows = run_concurrently(
            spark,
            lambda: auc(auc_input, _SEGMENT_KEYS, small_groups=is_small).collect(),
            ece_input.groupBy(*_SEGMENT_KEYS)
            .agg(*aliased_columns(error_exprs))
            .collect,
        )
        metric_rows = []
        for rows, overall_metric, segment_metric in (
            (auc_rows, "auc", "auc"),
            (error_rows, "logloss", "ece"),
        ):
            overall_value = next(
                (row[overall_metric] for row in rows if row.segment_column == _ALL),
                None,
            )
            segment_rows = (row for row in rows if row.segment_column != _ALL)
            metric_rows.append((overall_metric, _ALL, _ALL, overall_value))
            metric = f"segment_{segment_metric}"
            metric_rows += [
                (metric, row.segment_column, row.segment, row[segment_metric])
                for row in segment_rows
            ]
        return metric_rows

    metric_rows = chain(
        *run_concurrently(spark, compute_segment_metrics, compute_ranking_metrics)
    )
    return create_local_df(spark, metric_rows, REPORT_SCHEMA)
