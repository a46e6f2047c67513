"""Bid simulation on scored impressions, using the logged ``bid_amount`` as the market price."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, greatest, lit, when

from slotwise.functions.bids import AUCTION_TYPES, BidRule
from slotwise.functions.elementwise import maximum, where
from slotwise.functions.money import (
    CLICK_VALUE,
    TOLERANCE,
    per_unit,
    return_on_investment,
    sum_or_zero,
)
from slotwise.functions.nested import aliased_columns
from slotwise.functions.pacing import Fields, PidPacer
from slotwise.operators.ordering import with_rank, with_running_totals
from slotwise.operators.paced_replay import Offer, PacedReplay
from slotwise.operators.quantiles import exact_median
from slotwise.operators.reshape import aggregate_rows, stack
from slotwise.operators.skew import MAX_GROUP_ROWS, apply_by_group_size, lookup_join
from slotwise.sources.workspace import stage

TIME_ORDER = ("shown_at", "impression_id")
# Multiplier that each value-based strategy applies to an impression's expected value.
STRATEGY_FACTORS = {"truthful": 1.0, "conservative": 0.7, "aggressive": 1.3}
# Summing the whole log accumulates more rounding error than one campaign, so use a larger tolerance.
OVERALL_TOLERANCE = 1e-6


def filter_biddable(scored: DataFrame) -> DataFrame:
    """Return the impressions that have both a predicted CTR and a market price."""
    return scored.where(col("y_prob").isNotNull() & col("bid_amount").isNotNull())


def _profit_metrics(won: Column, click_value: float) -> dict[str, Column]:
    clicks = count_if(won & (col("click") == 1))
    cost = sum_or_zero(when(won, col("bid_amount")))
    revenue = clicks * float(click_value)
    return {
        "total_clicks": clicks,
        "total_cost": cost,
        "total_revenue": revenue,
        "total_profit": revenue - cost,
        "avg_cpc": per_unit(cost, clicks),
        "roi": return_on_investment(revenue, cost),
    }


def _win_metrics(won: Column) -> dict[str, Column]:
    return {
        "total_impressions": count("*"),
        "won_impressions": count_if(won),
        "win_rate": per_unit(count_if(won), count("*")),
    }


def replay_bids(scored: DataFrame, rule: BidRule = BidRule()) -> DataFrame:
    """Compute each impression's bid, outcome, cost and profit with no budget constraint."""
    ctr, price = col("y_prob"), col("bid_amount")
    won = rule.bid(ctr) >= price
    clicked = won & col("click").eqNullSafe(1)
    cost = when(won, price).otherwise(0.0)
    return filter_biddable(scored).select(
        "impression_id",
        ctr.alias("predicted_ctr"),
        rule.expected_value(ctr).alias("expected_value"),
        rule.bid(ctr).alias("bid"),
        won.alias("won"),
        cost.alias("cost"),
        clicked.alias("clicked"),
        (when(clicked, float(rule.click_value)).otherwise(0.0) - cost).alias("profit"),
    )


def compare_auction_types(scored: DataFrame, rule: BidRule = BidRule()) -> DataFrame:
    """Return the ``replay_bids`` totals under each auction type's bid rule."""

    def build_metrics(auction_type: str) -> dict:
        won = replace(rule, auction_type=auction_type).bid(col("y_prob")) >= col(
            "bid_amount"
        )
        return (
            {"auction_type": auction_type}
            | _win_metrics(won)
            | _profit_metrics(won, rule.click_value)
        )

    return aggregate_rows(filter_biddable(scored), map(build_metrics, AUCTION_TYPES))


def profit_by_scoring(
    scored: DataFrame,
    ctr_estimates: Mapping[str, Column],
    click_value: float = CLICK_VALUE,
) -> DataFrame:
    """Compute each campaign's profit from bidding the expected value under each CTR estimate."""
    unpivoted = stack(
        filter_biddable(scored),
        ctr_estimates,
        "scoring",
        "rate",
        ["campaign_id", "bid_amount", "click"],
    )
    won = col("rate") * float(click_value) >= col("bid_amount")
    metrics = _profit_metrics(won, click_value)
    return unpivoted.groupBy("campaign_id", "scoring").agg(
        count_if(won).alias("won"),
        *[
            metrics[f"total_{name}"].alias(name)
            for name in ("clicks", "cost", "profit")
        ],
    )


def _strategy_wins(impressions: DataFrame, click_value: float) -> dict[str, Column]:
    expected_value = col("y_prob") * float(click_value)
    bids = {
        strategy: expected_value * factor
        for strategy, factor in STRATEGY_FACTORS.items()
    }
    bids["uniform"] = lit(exact_median(impressions, [], "bid_amount").first()["median"])
    return {strategy: bid >= col("bid_amount") for strategy, bid in bids.items()}


def _strategy_totals(
    df: DataFrame, wins: dict[str, Column], click_value: float
) -> DataFrame:
    return aggregate_rows(
        df,
        [
            {
                "strategy": name,
                "total_impressions": count_if(won),
                **_profit_metrics(won, click_value),
            }
            for name, won in wins.items()
        ],
    )


def compare_bidding_strategies(
    scored: DataFrame, click_value: float = CLICK_VALUE
) -> DataFrame:
    """Compare the profit of each value-based strategy with a flat bid at the median price."""
    impressions = filter_biddable(scored)
    return _strategy_totals(
        impressions, _strategy_wins(impressions, click_value), click_value
    )


def compare_budgeted_strategies(
    scored: DataFrame, budget: float, click_value: float = CLICK_VALUE
) -> DataFrame:
    """Compare the bidding strategies, stopping each at the first win that would exceed ``budget``."""
    impressions = filter_biddable(scored).select(
        *TIME_ORDER, "y_prob", "bid_amount", "click"
    )
    wins = _strategy_wins(impressions, click_value)
    costs = {
        name: when(won, col("bid_amount")).otherwise(0.0) for name, won in wins.items()
    }
    cumulative_spend = with_running_totals(impressions, [], TIME_ORDER, costs)
    limit = budget + OVERALL_TOLERANCE
    wins_within_budget = {
        name: won & (col(name) <= limit) for name, won in wins.items()
    }
    return _strategy_totals(
        cumulative_spend, wins_within_budget, click_value
    ).withColumn("budget", lit(float(budget)))


def plan_budget_capped_bids(
    scored: DataFrame,
    campaigns: DataFrame,
    rule: BidRule = BidRule(),
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Plan bids up front, using the minimum bid once their running total exceeds ``trial_budget``."""
    keys = ["campaign_id"]
    impressions = scored.dropna(subset="y_prob").select(*keys, *TIME_ORDER, "y_prob")
    budgets = campaigns.dropna(subset="trial_budget").select(*keys, "trial_budget")
    amounts = {"planned_total": rule.unclipped(col("y_prob"))}
    add_running_totals = partial(
        with_running_totals, keys=keys, order=TIME_ORDER, amounts=amounts
    )
    planned = apply_by_group_size(
        lookup_join(impressions, budgets, keys, "inner"),
        keys,
        partial(add_running_totals, small_groups=True),
        lambda large_df: add_running_totals(stage(large_df)),
        max_group_rows,
        census=impressions,
    )
    over_budget = col("planned_total") > maximum(col("trial_budget"), 0.0) + TOLERANCE
    return planned.select(
        "impression_id",
        "campaign_id",
        "planned_total",
        over_budget.alias("masked"),
        when(over_budget, float(rule.min_bid))
        .otherwise(rule.bid(col("y_prob")))
        .alias("bid"),
    )


def _with_periods(df: DataFrame, periods: int, *, small_groups: bool) -> DataFrame:
    """Split rows into equal-sized periods (``step``) and add each period's running bid total."""
    ranked = with_rank(df, ["campaign_id"], TIME_ORDER, small_groups=small_groups)
    rows_per_period = greatest(floor(col("group_size") / periods), lit(1))
    step = floor((col("rank") - 1) / rows_per_period).cast("int")
    with_step = ranked.select(*df.columns, step.alias("step"))
    planned = with_running_totals(
        with_step if small_groups else stage(with_step),
        ["campaign_id", "step"],
        TIME_ORDER,
        # No spend has been observed before the first period, so its bids are never masked.
        {"planned": when(col("step") > 0, col("value")).otherwise(0.0)},
        small_groups=small_groups,
    )
    return planned.drop("planned_overall")


def _budget_capped_offer(rule: BidRule, row: Fields, state: Fields) -> Offer:
    remaining_budget = maximum(row["budget"] - state["spent"], 0.0)
    over_budget = row["planned"] * state["multiplier"] > remaining_budget + TOLERANCE
    bid = where(
        over_budget, rule.min_bid, rule.limited(row["value"] * state["multiplier"])
    )
    return Offer(bid, bid + TOLERANCE >= row["bid_amount"], row["bid_amount"])


def replay_paced_bids(
    scored: DataFrame,
    campaigns: DataFrame,
    rule: BidRule = BidRule(),
    periods: int = 10,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Replay each campaign's bidding against its ``trial_budget``, paced by a PID controller.

    A campaign's impressions are split into ``periods`` equal-sized periods; any remainder forms
    additional periods. Bids are rescaled at the start of each period and drop to the minimum once
    the period's running total of planned bids exceeds the remaining budget.
    """
    budgets = campaigns.where(col("trial_budget") > 0).select(
        "campaign_id", col("trial_budget").alias("budget")
    )
    unclipped_bid = rule.unclipped(col("y_prob")).alias("value")
    impressions = filter_biddable(scored).select(
        "campaign_id", *TIME_ORDER, unclipped_bid, "bid_amount", "click"
    )
    replay = PacedReplay(
        keys=["campaign_id"],
        order=TIME_ORDER,
        pacer=PidPacer(periods),
        inputs=["value", "planned", "bid_amount"],
        offer=partial(_budget_capped_offer, rule),
    )

    def replay_small_groups(df: DataFrame) -> DataFrame:
        return replay.small_groups(_with_periods(df, periods, small_groups=True))

    def replay_large_groups(df: DataFrame) -> DataFrame:
        with_step = _with_periods(stage(df), periods, small_groups=False)
        return replay.large_groups(with_step, max_group_rows)

    with_budget = lookup_join(impressions, budgets, replay.keys, "inner")
    replayed = apply_by_group_size(
        with_budget,
        replay.keys,
        replay_small_groups,
        replay_large_groups,
        max_group_rows,
        census=impressions,
    )
    return replayed.withColumnRenamed("step", "period").drop("value", "planned")


def summarize_paced_bids(
    replayed: DataFrame, click_value: float = CLICK_VALUE
) -> DataFrame:
    """Aggregate ``replay_paced_bids`` output into wins, profit and budget utilization per campaign."""
    totals = {**_win_metrics(col("won")), **_profit_metrics(col("won"), click_value)}
    totals["budget_utilization"] = totals["total_cost"] / F.max("budget")
    return replayed.groupBy("campaign_id").agg(*aliased_columns(totals))
