"""Tests for auction ranking, pricing and daily settlement."""

import random

import pytest

from slotwise.operators.auction import (
    AuctionRules,
    run_auctions,
    exclude_exhausted_campaigns,
)
from slotwise.sources.tables import create_local_df, read_table
from tests import by_hand
from tests.support import assert_rows_equal, get_physical_plan, store, read_rows

FIVE_ADS = [
    ("a", 2.0, 0.1),
    ("b", 3.0, 0.2),
    ("c", 1.5, 0.3),
    ("d", 5.0, 0.05),
    ("e", 4.0, 0.15),
]


def create_single_request_df(spark, ads):
    schema = "request_id long, list_index int, campaign_id string, bid double, predicted_ctr double"
    return create_local_df(
        spark, [(1, list_index, *ad) for list_index, ad in enumerate(ads)], schema
    )


@pytest.mark.parametrize(
    ("ads", "slots", "winners", "prices"),
    [
        (FIVE_ADS, None, "becda", [3.0, 3.01, 0.25 / 0.3 + 0.01, 4.01, 0.1]),
        (FIVE_ADS, 2, "be", [3.0, 0.1]),
        (
            [("a", 4.0, 0.125), ("b", 2.0, 0.25), ("c", 2.0, 0.25)],
            3,
            "bca",
            [2.0, 2.0, 0.1],
        ),
        (
            [("a", 9.0, 0.0), ("b", 9.0, -0.1), ("c", None, 0.5), ("d", 0.04, 0.5)],
            3,
            "d",
            [0.04],
        ),
    ],
    ids=[
        "second prices",
        "last slot pays reserve",
        "ties",
        "ineligible and below reserve",
    ],
)
def test_auction_returns_expected_winners_and_prices(
    spark, ads, slots, winners, prices
):
    result = run_auctions(
        create_single_request_df(spark, ads),
        AuctionRules(slots=slots),
        carry=["campaign_id"],
    )
    positions = range(1, len(prices) + 1)
    assert_rows_equal(
        result.select("position", "campaign_id", "price"),
        zip(positions, winners, prices),
    )


def test_excludes_only_campaigns_with_known_exhausted_budgets(spark):
    budgets = [("a", 0.0), ("b", -1.0), ("c", None), ("d", 0.01), ("other", 0.0)]
    campaigns = create_local_df(
        spark, budgets, "campaign_id string, remaining_budget double"
    )
    eligible_bids = exclude_exhausted_campaigns(
        create_single_request_df(spark, FIVE_ADS), campaigns
    )
    assert_rows_equal(eligible_bids.select("campaign_id"), ["c", "d", "e"])


def test_auction_rules_require_at_least_one_slot():
    with pytest.raises(ValueError, match="at least one slot"):
        AuctionRules(slots=0)


@pytest.mark.parametrize("slots", [2, None])
def test_splitting_large_requests_across_tasks_preserves_results(
    spark, tiny_tables, slots
):
    bids = read_table(spark, tiny_tables, "auction_bids")
    rules = AuctionRules(slots=slots)
    assert_rows_equal(
        run_auctions(bids, rules, max_request_rows=4),
        run_auctions(bids, rules).collect(),
    )


def test_default_plan_has_one_shuffle_and_predicate_pushdown(spark, tiny_tables):
    plan = get_physical_plan(
        run_auctions(read_table(spark, tiny_tables, "auction_bids"))
    )
    assert plan.count("Exchange") == 1
    assert "GreaterThan(predicted_ctr,0.0)" in plan
    assert "restaurant_id" not in plan
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def expected_auction_results(folder):
    return list(
        by_hand.reference_daily_auctions(
            read_rows(folder, "auction_bids"), read_rows(folder, "campaigns")
        )
    )
