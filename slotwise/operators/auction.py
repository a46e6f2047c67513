"""Generalized second-price auction: rank each request's ads and price the winners.

Ads have ``request_id``, ``list_index``, ``bid`` and ``predicted_ctr`` columns and are deduplicated
on the first two. A single shuffle on ``request_id`` covers ranking, pricing and deduplication, and
with a slot limit most losing ads are dropped before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, dense_rank, lead

from slotwise.functions.elementwise import Values, minimum, where
from slotwise.operators.ordering import top_n_per_group, with_rank
from slotwise.operators.skew import apply_by_group_size, lookup_join
from slotwise.sources.workspace import stage

# A request with more rows than this is treated as skewed and auctioned across multiple tasks.
MAX_REQUEST_ROWS = 10_000
AD_COLUMNS = ("request_id", "list_index", "bid", "predicted_ctr")


@dataclass(frozen=True)
class AuctionRules:
    """Pricing parameters and the number of winning slots (``None`` for no limit)."""

    reserve_price: float = 0.10
    increment: float = 0.01
    slots: int | None = 3

    def __post_init__(self) -> None:
        if self.slots is not None and self.slots < 1:
            raise ValueError(f"An auction needs at least one slot, not {self.slots}")

    def price(
        self, bid: Values, ctr: Values, next_score: Values, is_last: Values
    ) -> Values:
        """Return the price to outrank the next winner (the reserve if last), capped at the bid."""
        second_price = next_score / ctr + self.increment
        return minimum(bid, where(is_last, self.reserve_price, second_price))


class Ranking(NamedTuple):
    """A ranking policy: the ``score`` used for pricing, and ascending sort ``keys``."""

    score: Column
    keys: Sequence[Column]

    @property
    def order(self) -> list[Column]:
        """The full sort order, with ``list_index`` as the final tiebreaker."""
        return [*self.keys, col("list_index")]


def expected_revenue() -> Column:
    """Return the bid multiplied by the predicted CTR."""
    return col("bid") * col("predicted_ctr")


def quality_ranking() -> Ranking:
    """Rank by descending expected revenue, breaking ties in favor of the lower bid."""
    return Ranking(expected_revenue(), [-expected_revenue(), col("bid")])


def is_eligible() -> Column:
    """Check that a candidate has the bid and positive predicted CTR needed to rank and price it."""
    return col("bid").isNotNull() & (col("predicted_ctr") > 0)


def exclude_exhausted_campaigns(
    candidates: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Drop campaigns with no budget left. Unknown campaigns and null budgets are unlimited."""
    exhausted = campaigns.where(col("remaining_budget") <= 0).select("campaign_id")
    return lookup_join(candidates, exhausted, ["campaign_id"], "left_anti")


def run_auctions(
    candidates: DataFrame,
    rules: AuctionRules = AuctionRules(),
    ranking: Ranking | None = None,
    *,
    carry: Sequence[str] = (),
    census: DataFrame | None = None,
    max_request_rows: int = MAX_REQUEST_ROWS,
) -> DataFrame:
    """Run auctions on a log with one row per candidate, using ``quality_ranking`` by default.

    Returns the winners with ``AD_COLUMNS`` and the ``carry`` columns, plus ``position``,
    ``rank_score``, ``next_score`` (the next winner's score, null for the last) and ``price``.
    ``census`` is any superset of the candidates that is cheaper for counting rows per request.
    """
    options = {"rules": rules, "ranking": ranking or quality_ranking()}
    return apply_by_group_size(
        candidates.where(is_eligible()).select(*AD_COLUMNS, *carry),
        ["request_id"],
        partial(auction_short_requests, **options),
        partial(_auction_large_requests, **options),
        max_request_rows,
        census=candidates if census is None else census,
    )


def auction_short_requests(
    ads: DataFrame, rules: AuctionRules, ranking: Ranking
) -> DataFrame:
    """Auction eligible ads like ``run_auctions``, for requests known to fit in one task."""
    rank_window = Window.partitionBy("request_id").orderBy(*ranking.order)
    winners = ads.withColumn("position", dense_rank().over(rank_window))
    if rules.slots is not None:
        winners = winners.where(col("position") <= rules.slots)

    # Duplicates share a position. Keep the last one, since its next row is the next winner.
    position_window = Window.partitionBy("request_id").orderBy("position")
    with_next_score = winners.withColumns(
        {
            "next_score": lead(ranking.score).over(position_window),
            "next_position": lead("position", default=0).over(position_window),
        }
    ).where(col("next_position") != col("position"))
    return _price_winners(with_next_score, ads.columns, rules, ranking)


def _auction_large_requests(
    ads: DataFrame, rules: AuctionRules, ranking: Ranking
) -> DataFrame:
    if rules.slots is not None:
        winners = top_n_per_group(
            ads.distinct(), ["request_id"], ranking.order, rules.slots, "position"
        )
        return auction_short_requests(winners.drop("position"), rules, ranking)

    ranked = with_rank(stage(ads.distinct()), ["request_id"], ranking.order)
    ranked = stage(
        ranked.select(*ads.columns, col("rank").cast("int").alias("position"))
    )
    next_scores = ranked.select(
        "request_id",
        (col("position") - 1).alias("position"),
        ranking.score.alias("next_score"),
    )
    with_next_score = ranked.join(next_scores, ["request_id", "position"], "left")
    return _price_winners(with_next_score, ads.columns, rules, ranking)


def _price_winners(
    winners: DataFrame, columns: Sequence[str], rules: AuctionRules, ranking: Ranking
) -> DataFrame:
    next_score = col("next_score")
    price = rules.price(
        col("bid"), col("predicted_ctr"), next_score, next_score.isNull()
    )
    return winners.select(
        *columns,
        "position",
        ranking.score.alias("rank_score"),
        next_score,
        price.alias("price"),
    )
