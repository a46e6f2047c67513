"""Closed-loop bidding replay: bids depend on the pacing multiplier, which adjusts to spend.

Each group (a campaign or campaign-day) runs through a small number of steps. The controller state
is fixed within a step, so all bids can be computed at once and then passed through the budget
gate. Groups known to be small run all their steps in one task, many groups at a time. Larger
groups take one distributed pass per step.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from slotwise.functions.elementwise import Values
from slotwise.functions.money import TOLERANCE
from slotwise.functions.pacing import Fields, Pacer
from slotwise.operators.budget_gate import charge_in_order, apply_budget_gate
from slotwise.operators.reshape import union_all
from slotwise.operators.sequential import (
    IS_GROUP_START,
    column_to_numpy,
    extended_schema,
    sort_within_groups,
    rebatch_by_group,
    append_arrays,
)
from slotwise.operators.skew import lookup_join
from slotwise.sources.workspace import stage


class Offer(NamedTuple):
    """A bid, whether it is the highest in the auction, and the price paid if it wins."""

    bid: Values
    is_highest: Values
    price: Values


@dataclass(frozen=True)
class PacedReplay:
    """Replays rows that have a ``budget`` and a 0-based ``step``, non-decreasing in ``order``.

    ``offer(row, state)`` computes a bid from a row's ``budget`` and ``inputs`` and the state of the
    ``pacer``. Both replay methods add ``multiplier``, ``bid``, ``won`` and ``cost``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    pacer: Pacer
    inputs: Sequence[str]
    offer: Callable[[Fields, Fields], Offer]

    def small_groups(self, df: DataFrame) -> DataFrame:
        """Replay groups that are known to fit in one task, using a single shuffle."""
        replay_batch = partial(_replay_batch, self.pacer, self.inputs, self.offer)

        def replay_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_group(batches):
                yield append_arrays(batch, replay_batch(batch))

        ordered = sort_within_groups(df, self.keys, self.order)
        schema = extended_schema(
            ordered, "multiplier double, bid double, won boolean, cost double"
        )
        return ordered.mapInArrow(replay_partition, schema).drop(IS_GROUP_START)

    def large_groups(self, df: DataFrame, max_group_rows: int) -> DataFrame:
        """Replay groups of any size, reading only one step's rows in each pass."""
        keys = list(self.keys)
        df = stage(df, "step")
        last_step = df.agg(F.max("step")).first()[0] or 0
        states = df.groupBy(*keys).agg(F.max("budget").alias("budget"))
        states = states.withColumns(
            {name: lit(v) for name, v in self.pacer.initial.items()}
        )

        state = {name: col(name) for name in self.pacer.initial}
        offer = self.offer(
            {name: col(name) for name in ("budget", *self.inputs)}, state
        )
        offer_columns = {
            "bid": offer.bid,
            "price": when(offer.is_highest, offer.price).otherwise(0.0),
        }
        won = col("accepted") & offer.is_highest
        outcome_columns = {"won": won, "cost": when(won, col("price")).otherwise(0.0)}

        step_results = []
        for step in range(last_step + 1):
            states = stage(states)
            step_df = df.where(col("step") == step)
            outcomes = apply_budget_gate(
                lookup_join(step_df, states.drop("budget"), keys, "inner").withColumns(
                    offer_columns
                ),
                keys,
                self.order,
                already_spent="spent",
                max_group_rows=max_group_rows,
            ).withColumns(outcome_columns)
            step_results.append(
                stage(
                    outcomes.select(*df.columns, "multiplier", "bid", *outcome_columns)
                )
            )

            costs = step_results[-1].groupBy(*keys).agg(F.sum("cost").alias("cost"))
            spend = coalesce(col("cost"), lit(0.0))
            next_state = self.pacer.advance(state, lit(step), spend, col("budget"))
            states = (
                states.join(costs, keys, "left").withColumns(next_state).drop("cost")
            )
        return union_all(step_results)


def _replay_batch(
    pacer: Pacer,
    inputs: Sequence[str],
    make_offer: Callable[[Fields, Fields], Offer],
    batch: pa.RecordBatch,
) -> dict[str, np.ndarray]:
    """Replay a batch step by step, vectorized across groups with one state entry per group."""
    columns = {name: column_to_numpy(batch, name) for name in ("budget", *inputs)}
    steps = column_to_numpy(batch, "step")
    is_group_start = column_to_numpy(batch, IS_GROUP_START)
    group_ids = np.cumsum(is_group_start) - 1
    budgets = columns["budget"][is_group_start]
    states = {name: np.full(len(budgets), v) for name, v in pacer.initial.items()}
    multiplier, bid, cost = np.zeros((3, len(batch)))
    won = np.zeros(len(batch), dtype=bool)

    for step in range(steps.max() + 1):
        row_indices = np.flatnonzero(steps == step)
        step_groups = group_ids[row_indices]
        state = {name: values[step_groups] for name, values in states.items()}
        offer = make_offer(
            {name: values[row_indices] for name, values in columns.items()}, state
        )
        multiplier[row_indices], bid[row_indices] = state["multiplier"], offer.bid

        top_bid_groups = step_groups[offer.is_highest]
        won[row_indices[offer.is_highest]], _ = charge_in_order(
            offer.price[offer.is_highest],
            budgets[top_bid_groups] + TOLERANCE,
            states["spent"][top_bid_groups],
            np.diff(top_bid_groups, prepend=-1) != 0,
        )
        cost[row_indices] = np.where(won[row_indices], offer.price, 0.0)
        spend = np.bincount(
            step_groups, weights=cost[row_indices], minlength=len(budgets)
        )
        states = pacer.advance(states, step, spend, budgets)
    return {"multiplier": multiplier, "bid": bid, "won": won, "cost": cost}
