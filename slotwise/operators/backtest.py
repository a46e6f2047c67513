"""Backtest paced value bidding: each campaign alone against logged competitors, for one slot."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    first,
    get,
    hour,
    lead,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from slotwise.functions.bids import MAX_PACED_BID, MIN_BID, paced_value_bid
from slotwise.functions.money import sum_or_zero
from slotwise.functions.pacing import Fields, Pacer, SmoothedPacer, pacer_states
from slotwise.operators.auction import (
    MAX_REQUEST_ROWS,
    AuctionRules,
    expected_revenue,
    is_eligible,
)
from slotwise.operators.campaign_days import (
    CAMPAIGN_DAY,
    aggregate_hourly_arrays,
    explode_hourly_arrays,
    paced_campaigns,
)
from slotwise.operators.ordering import top_n_per_group
from slotwise.operators.paced_replay import Offer, PacedReplay
from slotwise.operators.skew import MAX_GROUP_ROWS, apply_by_group_size, lookup_join
from slotwise.sources.workspace import stage

# A campaign meets its targets if it spends at least MIN_UTILIZATION of its budget, and the relative
# deviation of its cost per click from the target is below MAX_CPA_DEVIATION.
MIN_UTILIZATION = 0.9
MAX_CPA_DEVIATION = 0.2


def pair_with_top_competitor(
    candidates: DataFrame, max_request_rows: int = MAX_REQUEST_ROWS
) -> DataFrame:
    """Pair each campaign's first eligible row per request with the best ad of any other campaign.

    The competitor is always one of the request's top two campaigns, which avoids a pairwise join.
    """
    ads = candidates.where(is_eligible())
    competitor = col("rival")
    paired = apply_by_group_size(
        ads,
        ["request_id"],
        _competitors_in_small_requests,
        _competitors_in_large_requests,
        max_request_rows,
    )
    return paired.select(
        "request_id",
        "campaign_id",
        "first.requested_at",
        "first.predicted_ctr",
        competitor.isNull().alias("unopposed"),
        (-competitor["negated_score"]).alias("rival_score"),
        competitor["bid"].alias("rival_bid"),
    )


def _aggregate_campaign_entries(ads: DataFrame) -> DataFrame:
    return ads.groupBy("request_id", "campaign_id").agg(
        F.min(struct("list_index", "requested_at", "predicted_ctr")).alias("first"),
        F.min(struct((-expected_revenue()).alias("negated_score"), "bid")).alias(
            "best"
        ),
    )


def _competitors_in_small_requests(ads: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("request_id").orderBy("best", "campaign_id")
    top_ad = first("best").over(rank_window)
    runner_up = lead("best").over(rank_window)
    competitor = when(row_number().over(rank_window) == 1, runner_up).otherwise(top_ad)
    return _aggregate_campaign_entries(ads.repartition("request_id")).withColumn(
        "rival", competitor
    )


def _competitors_in_large_requests(ads: DataFrame) -> DataFrame:
    entries = stage(_aggregate_campaign_entries(ads))
    top_two = (
        top_n_per_group(entries, ["request_id"], ["best", "campaign_id"], 2, "place")
        .groupBy("request_id")
        .agg(sort_array(collect_list(struct("best", "campaign_id"))).alias("leaders"))
    )
    is_top_campaign = col("leaders")[0]["campaign_id"] == col("campaign_id")
    competitor = get("leaders", is_top_campaign.cast("int"))["best"]
    return (
        lookup_join(entries, top_two, ["request_id"])
        .withColumn("rival", competitor)
        .drop("leaders")
    )


def _offer_against_competitor(
    rules: AuctionRules, bid_limits: tuple[float, float], row: Fields, state: Fields
) -> Offer:
    ctr = row["predicted_ctr"]
    competitor_score = row["rival_score"]
    bid = paced_value_bid(row["click_value"], ctr, state["multiplier"], *bid_limits)
    outranks = (bid * ctr > competitor_score) | (
        (bid * ctr == competitor_score) & (bid <= row["rival_bid"])
    )
    return Offer(
        bid,
        row["unopposed"] | outranks,
        rules.price(bid, ctr, competitor_score, row["unopposed"]),
    )


def backtest_campaigns(
    candidates: DataFrame,
    campaigns: DataFrame,
    rules: AuctionRules = AuctionRules(slots=1),
    pacer: Pacer = SmoothedPacer(),
    max_group_rows: int = MAX_GROUP_ROWS,
    bid_limits: tuple[float, float] = (MIN_BID, MAX_PACED_BID),
) -> DataFrame:
    """Simulate each campaign's hourly results as if it had bid its paced expected value."""
    day = col("requested_at").cast("date")
    sizing_df = candidates.withColumn("day", day)
    opportunities = lookup_join(
        pair_with_top_competitor(candidates),
        paced_campaigns(campaigns),
        ["campaign_id"],
        "inner",
        sizing_df,
    ).withColumns({"day": day, "step": hour("requested_at")})
    replay = PacedReplay(
        keys=CAMPAIGN_DAY,
        order=["requested_at", "request_id"],
        pacer=pacer,
        inputs=[
            "click_value",
            "predicted_ctr",
            "unopposed",
            "rival_score",
            "rival_bid",
        ],
        offer=partial(_offer_against_competitor, rules, bid_limits),
    )
    replay_large = partial(replay.large_groups, max_group_rows=max_group_rows)
    replayed = apply_by_group_size(
        opportunities,
        CAMPAIGN_DAY,
        replay.small_groups,
        replay_large,
        max_group_rows,
        sizing_df,
    )

    hourly_metrics = {
        "round_auctions": count("*"),
        "round_impressions": count_if("won"),
        "round_spend": F.sum("cost"),
        "expected_clicks": sum_or_zero(when(col("won"), col("predicted_ctr"))),
    }
    daily_df = aggregate_hourly_arrays(
        replayed, [*CAMPAIGN_DAY, "budget"], col("step"), hourly_metrics
    )
    daily_df = daily_df.withColumn(
        "state", pacer_states(pacer, col("round_spend"), col("budget"))
    )
    return (
        explode_hourly_arrays(daily_df, CAMPAIGN_DAY, [*hourly_metrics, "state"])
        .withColumn("total_spend", col("state.spent"))
        .withColumn("pacing_multiplier", col("state.multiplier"))
        .drop("state")
    )


def evaluate_backtest(hourly_df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Check whether each campaign from ``backtest_campaigns`` met its targets over all its days."""
    totals = hourly_df.groupBy("campaign_id").agg(
        count_if(col("round") == 0).alias("days"),
        F.sum("round_spend").alias("total_spend"),
        F.sum("expected_clicks").alias("expected_clicks"),
    )
    utilization = col("total_spend") / (col("days") * col("budget"))
    cost_per_click = try_divide("total_spend", "expected_clicks")
    target = col("click_value")
    is_near_target = F.abs(cost_per_click - target) < MAX_CPA_DEVIATION * target
    return totals.join(paced_campaigns(campaigns), "campaign_id").select(
        *totals.columns,
        utilization.alias("budget_utilization"),
        cost_per_click.alias("expected_cpa"),
        target.alias("target_cpa"),
        (utilization >= MIN_UTILIZATION).alias("spends_budget"),
        is_near_target.eqNullSafe(True).alias("cpa_on_target"),
    )
