"""Capped proportional allocation of continuous amounts and integer seats.

Use the list-based functions for a bounded number of parties and the DataFrame versions otherwise.
"""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from slotwise.operators.ordering import with_rank
from slotwise.sources.workspace import stage

# Chunk size for exploding a large party's candidate seats.
CLAIMS_PER_ROW = 4096


def capped_shares(
    weights: Sequence[float], amount: float | Fraction, caps: Sequence[float]
) -> list[Fraction]:
    """Allocate ``amount`` by weight, redistributing any excess over a cap to the other parties.

    Zero-weight parties get nothing, so some of the amount can be left if all others are capped.
    """
    exact_weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(exact_weights)
    remaining_amount = Fraction(amount)
    remaining_weight = sum(exact_weights)
    eligible_parties = [i for i, weight in enumerate(exact_weights) if weight > 0]
    for i in sorted(
        eligible_parties, key=lambda i: Fraction(caps[i]) / exact_weights[i]
    ):
        shares[i] = min(
            Fraction(caps[i]), remaining_amount * exact_weights[i] / remaining_weight
        )
        remaining_amount -= shares[i]
        remaining_weight -= exact_weights[i]
    return shares


def sainte_lague(votes: Sequence[float], seats: int, caps: Sequence[int]) -> list[int]:
    """Allocate seats by highest Sainte-Laguë quotient, ``votes / (2 * allocated + 1)``.

    Parties with no votes or at their cap are skipped, and ties go to the lower index. Runtime is
    independent of the number of seats: all quotients above a conservative divisor are allocated in
    bulk, leaving at most one seat per party to allocate individually.
    """
    lower_bounds = capped_shares(votes, max(seats - Fraction(len(votes), 2), 0), caps)
    allocated = [math.floor(share + Fraction(1, 2)) for share in lower_bounds]

    def make_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party]) / (2 * allocated[party] + 1), party

    heap = [
        make_entry(p)
        for p in range(len(votes))
        if votes[p] > 0 and allocated[p] < caps[p]
    ]
    heapq.heapify(heap)
    remaining_seats = seats - sum(allocated)
    while heap and remaining_seats > 0:
        _, party = heapq.heappop(heap)
        allocated[party] += 1
        remaining_seats -= 1
        if allocated[party] < caps[party]:
            heapq.heappush(heap, make_entry(party))
    return allocated


def exact_sum(amount: Column) -> Column:
    """Aggregate: sum as decimals so the result is independent of row order; 0 for empty input."""
    return zeroifnull(F.sum(amount.cast("decimal(38, 18)"))).cast("double")


def capped_share_columns(
    parties_df: DataFrame, weight: Column, cap: Column, *amounts: float
) -> list[Column]:
    """Compute ``capped_shares`` on a materialized DataFrame, returning one column per amount.

    Each iteration redistributes by weight the amount not taken by capped parties, until no more
    parties reach their cap. Only two sums per amount are collected to the driver.
    """

    def sum_totals(scale: float) -> Column:
        is_capped = cap <= scale * weight
        return array(
            exact_sum(when(is_capped, cap)), exact_sum(when(~is_capped, weight))
        )

    scales, prev_scales = [0.0] * len(amounts), None
    while scales != prev_scales:
        prev_scales, totals = (
            scales,
            parties_df.where(weight > 0).agg(*map(sum_totals, scales)).first(),
        )
        scales = [
            (
                max(scale, (amount - capped_total) / uncapped_weight)
                if uncapped_weight
                else scale
            )
            for scale, amount, (capped_total, uncapped_weight) in zip(
                prev_scales, amounts, totals
            )
        ]
    return [least(cap, scale * weight) for scale in scales]


def allocate_seats(
    parties_df: DataFrame, votes: Column, cap: Column, seats: int
) -> DataFrame:
    """Add a ``seats`` column using a distributed version of ``sainte_lague``.

    The input must be materialized and have a unique numeric ``party`` key.

    Rounding changes an allocation by at most half a seat, so two divisors give lower and upper
    bounds on each party's seats. The quotients between the bounds, about one per party, are ranked
    to allocate the remaining seats.
    """
    slack = parties_df.count() / 2 + 1
    shares = capped_share_columns(
        parties_df, votes, cap, max(seats - slack, 0), seats + slack
    )
    min_seats, max_seats = (floor(share + 0.5) for share in shares)
    (allocated,) = parties_df.agg(zeroifnull(F.sum(min_seats))).first()

    chunk_start = explode(sequence(min_seats, max_seats - 1, lit(CLAIMS_PER_ROW)))
    seat_index = explode(
        sequence("run", least(col("run") + CLAIMS_PER_ROW, max_seats) - 1)
    )
    candidates_df = (
        parties_df.where(min_seats < max_seats)
        .withColumn("run", chunk_start)
        .withColumn("held", seat_index)
        .select("party", "held", (votes / (2 * col("held") + 1)).alias("quotient"))
    )
    ranked_df = with_rank(stage(candidates_df), [], [-col("quotient"), "party", "held"])
    extra_seats_df = (
        ranked_df.where(col("rank") <= seats - allocated).groupBy("party").count()
    )
    final_seats = (min_seats + zeroifnull("count")).alias("seats")
    return parties_df.join(extra_seats_df, "party", "left").select(
        *parties_df.columns, final_seats
    )
