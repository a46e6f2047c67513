"""Budget gate: process each group's charges in order, accepting those within the remaining budget.

This is not a running sum, because a rejected charge leaves budget available for later, cheaper
ones. It reduces to a running sum only when the budget covers all of a group's charges, and those
groups are processed entirely in the JVM.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    max_by,
    struct,
    when,
)

from slotwise.functions.money import TOLERANCE, sum_or_zero
from slotwise.functions.nested import aliased_columns
from slotwise.operators.ordering import (
    SLICE,
    preceding_rows_window,
    range_slice_id,
    with_running_totals,
)
from slotwise.operators.reshape import union_all
from slotwise.operators.sequential import (
    IS_GROUP_START,
    column_to_numpy,
    extended_schema,
    sort_within_groups,
    append_arrays,
)
from slotwise.operators.skew import MAX_GROUP_ROWS, lookup_join
from slotwise.sources.workspace import checkpoint, stage


def apply_budget_gate(
    charges: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    already_spent: str | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``accepted`` and ``spend_so_far`` to rows that have a ``price`` and a ``budget``.

    ``keys`` must be non-null, and rows that tie on ``order`` are deduplicated. ``budget`` (null
    means unlimited) and the optional ``already_spent`` column must be constant within a group.
    Groups are aggregated first, so ``charges`` should be cheap to rescan. Groups larger than
    ``max_group_rows`` are split into slices that are processed in parallel.
    """
    rows = charges.withColumns(
        {
            "_limit": coalesce(col("budget") + TOLERANCE, lit(float("inf"))),
            "_opening": lit(0.0) if already_spent is None else col(already_spent),
        }
    )
    max_spend = F.max("_opening") + sum_or_zero(when(col("price") > 0, col("price")))
    group_flags = {
        "_is_short": max_spend > F.max("_limit"),
        "_is_large": count("*") > max_group_rows,
    }
    groups = rows.groupBy(*keys).agg(*aliased_columns(group_flags))
    flagged_groups = stage(groups.where(col("_is_short") | col("_is_large")))
    with_flags = lookup_join(rows, flagged_groups, keys).fillna(
        False, subset=list(group_flags)
    )

    def gate_groups(is_over_budget: bool, is_large: bool) -> DataFrame:
        subset = with_flags.where(
            (col("_is_short") == is_over_budget) & (col("_is_large") == is_large)
        )
        subset = (
            stage(subset.drop(*group_flags).distinct())
            if is_large
            else subset.drop(*group_flags)
        )
        if is_over_budget:
            return (_replay_in_slices if is_large else _replay_charges)(
                subset, keys, order
            )
        deduplicated = (
            subset
            if is_large
            else sort_within_groups(subset, keys, order).drop(IS_GROUP_START)
        )
        amounts = {"spend_so_far": col("price")}
        with_totals = with_running_totals(
            deduplicated, keys, order, amounts, small_groups=not is_large
        )
        spent = col("_opening") + col("spend_so_far")
        return with_totals.select(
            *subset.columns, *aliased_columns({"accepted": True, "spend_so_far": spent})
        )

    flag_combinations = [
        (False, False),
        *flagged_groups.select(*group_flags).distinct().collect(),
    ]
    return union_all(gate_groups(*flags) for flags in flag_combinations).drop(
        "_limit", "_opening"
    )


def _replay_in_slices(
    large: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    slice_keys = [*keys, SLICE]
    sliced = stage(large.withColumn(SLICE, range_slice_id(large, keys, order)))
    with_opening = lookup_join(
        sliced.drop("_opening"),
        _slice_opening_spend(sliced, keys, order),
        slice_keys,
        "inner",
    )
    return _replay_charges(with_opening, slice_keys, order).drop(SLICE)


def charge_in_order(
    prices: np.ndarray,
    limits: np.ndarray,
    opening_spends: np.ndarray,
    is_group_start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply charges sequentially and return their accepted flags and cumulative group spend."""
    accepted, spend_so_far, spent = [], [], 0.0
    columns = (
        prices.tolist(),
        limits.tolist(),
        opening_spends.tolist(),
        is_group_start.tolist(),
    )
    for price, limit, opening_spend, is_start in zip(*columns):
        if is_start:
            spent = opening_spend
        within_budget = spent + price <= limit
        if within_budget:
            spent += price
        accepted.append(within_budget)
        spend_so_far.append(spent)
    return np.array(accepted, dtype=bool), np.array(spend_so_far, dtype=float)


def _replay_charges(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Replay each group from its ``_opening`` spend, keeping one Arrow batch in memory at a time."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover_spend = 0.0
        for batch in batches:
            prices, limits, opening_spends, is_group_start = (
                column_to_numpy(batch, name).copy()
                for name in ("price", "_limit", "_opening", IS_GROUP_START)
            )
            if not is_group_start[0]:
                is_group_start[0], opening_spends[0] = True, carryover_spend
            accepted, spend_so_far = charge_in_order(
                prices, limits, opening_spends, is_group_start
            )
            carryover_spend = spend_so_far[-1]
            yield append_arrays(
                batch, {"accepted": accepted, "spend_so_far": spend_so_far}
            )

    ordered = sort_within_groups(rows, keys, order)
    schema = extended_schema(ordered, "accepted boolean, spend_so_far double")
    return ordered.mapInArrow(process_batches, schema).drop(IS_GROUP_START)


def _slice_opening_spend(
    sliced: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute each group's cumulative spend at the start of each slice, as ``_opening``.

    An unaffordable charge stays unaffordable until a refund, and a slice's other charges are all
    accepted if their total is within budget. Subtotals therefore resolve every slice up to the
    first one that exceeds the budget or contains a refund. Only that slice is replayed, and the
    next iteration resumes after it with just the charges the remaining budget could still cover.
    """
    slice_keys = [*keys, SLICE]
    preceding_slices = preceding_rows_window(keys, [SLICE])
    price, opening_spend, limit, refunds = map(
        col, ("price", "_opening", "_limit", "_refunds")
    )
    required_columns = dict.fromkeys(
        [*slice_keys, *order, "price", "_opening", "_limit"]
    )
    results = []
    pending = sliced.select(*required_columns)
    while True:
        subtotals = pending.groupBy(*slice_keys).agg(
            sum_or_zero(when(opening_spend + price <= limit, price)).alias("asked"),
            F.sum(least(price, lit(0.0))).alias("_refunds"),
            F.max(opening_spend).alias("_opening"),
            F.max(limit).alias("_limit"),
        )
        preceding_total = coalesce(F.sum("asked").over(preceding_slices), lit(0.0))
        resolved = checkpoint(
            subtotals.withColumn("_opening", opening_spend + preceding_total)
            .withColumn(
                "needs_replay", (opening_spend + col("asked") > limit) | (refunds < 0)
            )
            .withColumn(
                "replays_before", count_if("needs_replay").over(preceding_slices)
            )
            .withColumn("_refunds", F.sum(refunds).over(Window.partitionBy(*keys)))
            .where(col("replays_before") == 0)
        )
        results.append(resolved.select(*slice_keys, "_opening"))
        slices_to_replay = resolved.where("needs_replay").select(
            *slice_keys, "_opening", "_refunds"
        )
        if slices_to_replay.isEmpty():
            return stage(union_all(results))

        charges = pending.drop("_opening")
        replayed = _replay_charges(
            lookup_join(charges, slices_to_replay, slice_keys, "inner"),
            slice_keys,
            order,
        )
        resume_state = replayed.groupBy(*keys).agg(
            F.max(SLICE).alias("_replayed"),
            max_by("spend_so_far", struct(*order)).alias("_opening"),
            F.min(refunds).alias("_refunds"),
        )
        remaining = lookup_join(charges, stage(resume_state), keys, "inner")
        remaining = remaining.where(col(SLICE) > col("_replayed"))
        maybe_affordable = (opening_spend + refunds + price <= limit).eqNullSafe(True)
        # Keep one rejected charge per slice so that every slice still gets an opening spend.
        rejected = remaining.where(~maybe_affordable).dropDuplicates(slice_keys)
        pending = stage(
            remaining.where(maybe_affordable)
            .unionByName(rejected)
            .select(*required_columns)
        )
