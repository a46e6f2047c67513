"""Jobs that backtest bid rules against scored impressions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slotwise.functions.bids import BidRule
from slotwise.functions.money import CLICK_VALUE, sum_or_zero
from slotwise.operators import bidding
from slotwise.sources.tables import read_table


def bid_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    click_value: float = CLICK_VALUE,
    auction_type: str = BidRule.auction_type,
    shading: float = BidRule.shading,
    min_bid: float = BidRule.min_bid,
    max_bid: float = BidRule.max_bid,
) -> DataFrame:
    """Replay expected-value bids against logged prices and return each impression's outcome."""
    rule = BidRule(click_value, auction_type, shading, min_bid, max_bid)
    return bidding.replay_bids(read_table(spark, data_dir, "scored_impressions"), rule)


def bid_replay_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    click_value: float = CLICK_VALUE,
    shading: float = BidRule.shading,
    min_bid: float = BidRule.min_bid,
    max_bid: float = BidRule.max_bid,
) -> DataFrame:
    """Summarize second-price, first-price and VCG bid replays with no budget constraint."""
    scored_df = read_table(spark, data_dir, "scored_impressions")
    rule = BidRule(click_value, shading=shading, min_bid=min_bid, max_bid=max_bid)
    return bidding.compare_auction_types(scored_df, rule)


def bidding_strategy_revenue(
    spark: SparkSession, data_dir: str, *, click_value: float = CLICK_VALUE
) -> DataFrame:
    """Compare the profit of truthful, conservative, aggressive and uniform bidding."""
    scored_df = read_table(spark, data_dir, "scored_impressions")
    return bidding.compare_bidding_strategies(scored_df, click_value)


def bidding_strategy_budgeted(
    spark: SparkSession,
    data_dir: str,
    *,
    budget_share: float = 0.05,
    click_value: float = CLICK_VALUE,
) -> DataFrame:
    """Compare bidding strategies, each capped at a share of the biddable impressions' cost."""
    scored_df = read_table(spark, data_dir, "scored_impressions")
    total_cost = (
        bidding.filter_biddable(scored_df)
        .agg(sum_or_zero(col("bid_amount")))
        .first()[0]
    )
    return bidding.compare_budgeted_strategies(
        scored_df, budget_share * total_cost, click_value
    )


def budget_masked_bids(
    spark: SparkSession,
    data_dir: str,
    *,
    click_value: float = CLICK_VALUE,
    auction_type: str = BidRule.auction_type,
    shading: float = BidRule.shading,
    min_bid: float = BidRule.min_bid,
    max_bid: float = BidRule.max_bid,
) -> DataFrame:
    """Precompute bids, using the minimum bid once a campaign's planned total exceeds its budget."""
    return bidding.plan_budget_capped_bids(
        read_table(spark, data_dir, "scored_impressions"),
        read_table(spark, data_dir, "campaigns"),
        BidRule(click_value, auction_type, shading, min_bid, max_bid),
    )


def _paced_bids(
    spark: SparkSession, data_dir: str, rule: BidRule, periods: int
) -> DataFrame:
    return bidding.replay_paced_bids(
        read_table(spark, data_dir, "scored_impressions"),
        read_table(spark, data_dir, "campaigns"),
        rule,
        periods,
    )


def paced_bid_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    click_value: float = CLICK_VALUE,
    auction_type: str = BidRule.auction_type,
    shading: float = BidRule.shading,
    min_bid: float = BidRule.min_bid,
    max_bid: float = BidRule.max_bid,
    periods: int = 10,
) -> DataFrame:
    """Replay each campaign's bids under its trial budget with a per-period pacing multiplier."""
    rule = BidRule(click_value, auction_type, shading, min_bid, max_bid)
    return _paced_bids(spark, data_dir, rule, periods).select(
        "impression_id", "campaign_id", "period", "multiplier", "bid", "won", "cost"
    )


def paced_replay_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    click_value: float = CLICK_VALUE,
    auction_type: str = BidRule.auction_type,
    shading: float = BidRule.shading,
    min_bid: float = BidRule.min_bid,
    max_bid: float = BidRule.max_bid,
    periods: int = 10,
) -> DataFrame:
    """Report each campaign's wins, profit and budget utilization under paced bidding."""
    rule = BidRule(click_value, auction_type, shading, min_bid, max_bid)
    paced_bids_df = _paced_bids(spark, data_dir, rule, periods)
    return bidding.summarize_paced_bids(paced_bids_df, click_value)
