"""Jobs for daily campaign budget enforcement and intraday pacing."""

from pyspark.sql import DataFrame, SparkSession

from slotwise.functions.bids import MAX_PACED_BID, MIN_BID
from slotwise.functions.pacing import PidPacer, SmoothedPacer
from slotwise.operators import campaign_days
from slotwise.operators.auction import AuctionRules
from slotwise.operators.backtest import backtest_campaigns, evaluate_backtest
from slotwise.sources.tables import read_table


def budget_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject logged impressions in time order against each campaign's daily budget."""
    decisions_df = campaign_days.gate_impressions(
        read_table(spark, data_dir, "ad_impressions"),
        read_table(spark, data_dir, "campaigns"),
    )
    return decisions_df.select(
        "impression_id", "campaign_id", "day", "accepted", "spend_so_far"
    )


def _paced_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_days.gate_paced_impressions(
        read_table(spark, data_dir, "ad_impressions"),
        read_table(spark, data_dir, "campaigns"),
    )


def campaign_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly spend, clicks and impression share per campaign and day."""
    return campaign_days.hourly_trajectories(_paced_decisions(spark, data_dir))


def campaign_day_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's end-of-day metrics against its budget and target cost per click."""
    return campaign_days.day_outcomes(_paced_decisions(spark, data_dir))


def pacing_smoothed(
    spark: SparkSession, data_dir: str, *, alpha: float = SmoothedPacer.alpha
) -> DataFrame:
    """Compute each campaign's hourly bid multiplier by exponential smoothing."""
    decisions_df = _paced_decisions(spark, data_dir)
    return campaign_days.pacing_schedule(decisions_df, SmoothedPacer(alpha=alpha)).drop(
        "round_spend"
    )


def pacing_pid(
    spark: SparkSession,
    data_dir: str,
    *,
    proportional: float = PidPacer.proportional,
    integral: float = PidPacer.integral,
    derivative: float = PidPacer.derivative,
) -> DataFrame:
    """Compute each campaign's hourly bid multiplier with a PID controller on its spend."""
    pacer = PidPacer(
        proportional=proportional, integral=integral, derivative=derivative
    )
    decisions_df = _paced_decisions(spark, data_dir)
    return campaign_days.pacing_schedule(decisions_df, pacer).drop("total_spend")


def value_bids(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = SmoothedPacer.alpha,
    min_bid: float = MIN_BID,
    max_bid: float = MAX_PACED_BID,
) -> DataFrame:
    """Compute a bid per scored impression from its campaign's click value and pacing multiplier."""
    return campaign_days.paced_bids(
        read_table(spark, data_dir, "scored_impressions"),
        read_table(spark, data_dir, "campaigns"),
        _paced_decisions(spark, data_dir),
        SmoothedPacer(alpha=alpha),
        (min_bid, max_bid),
    )


def paced_campaign_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    reserve_price: float = AuctionRules.reserve_price,
    increment: float = AuctionRules.increment,
    alpha: float = SmoothedPacer.alpha,
    min_bid: float = MIN_BID,
    max_bid: float = MAX_PACED_BID,
) -> DataFrame:
    """Backtest paced value bids per campaign against logged competitors in single-slot auctions."""
    return backtest_campaigns(
        read_table(spark, data_dir, "auction_bids"),
        read_table(spark, data_dir, "campaigns"),
        AuctionRules(reserve_price, increment, slots=1),
        SmoothedPacer(alpha=alpha),
        bid_limits=(min_bid, max_bid),
    )


def paced_backtest_targets(
    spark: SparkSession,
    data_dir: str,
    *,
    reserve_price: float = AuctionRules.reserve_price,
    increment: float = AuctionRules.increment,
    alpha: float = SmoothedPacer.alpha,
    min_bid: float = MIN_BID,
    max_bid: float = MAX_PACED_BID,
) -> DataFrame:
    """Report which campaigns meet their budget utilization and cost targets when paced."""
    hourly_df = paced_campaign_backtest(
        spark,
        data_dir,
        reserve_price=reserve_price,
        increment=increment,
        alpha=alpha,
        min_bid=min_bid,
        max_bid=max_bid,
    )
    return evaluate_backtest(hourly_df, read_table(spark, data_dir, "campaigns"))
