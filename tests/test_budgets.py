"""Tests for the budget gate, pacing controllers and closed-loop bidding."""

import random

import pytest
from pyspark.sql.functions import lit

from slotwise.functions.bids import BidRule, paced_value_bid
from slotwise.functions.pacing import PidPacer, SmoothedPacer, pacer_states
from slotwise.operators import budget_gate
from slotwise.operators.backtest import backtest_campaigns, pair_with_top_competitor
from slotwise.operators.bidding import plan_budget_capped_bids, replay_paced_bids
from slotwise.operators.budget_gate import apply_budget_gate
from slotwise.operators.campaign_days import gate_impressions
from slotwise.plans import bidding, bidding_sql, budgets, budgets_sql
from slotwise.sources.tables import create_local_df, read_table
from slotwise.sources.workspace import stage
from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    records,
    store,
    read_rows,
)

PACED_COLUMNS = (
    "impression_id",
    "campaign_id",
    "period",
    "multiplier",
    "bid",
    "won",
    "cost",
)


@pytest.mark.parametrize("max_group_rows", [10_000, 40], ids=["in one task", "sliced"])
def test_budget_gate_accepts_cheaper_charges_after_rejection(spark, max_group_rows):
    rng = random.Random(3)
    groups = {
        "hot": (3000, 300.0),
        "open": (200, None),
        "broke": (200, 0.0),
        "small": (9, 2.0),
    }
    rows, expected = [], []
    for key, (size, budget) in groups.items():
        prices = [
            rng.choice([0.0, 60.0, *[round(rng.random(), 2)] * 30]) for _ in range(size)
        ]
        prices[size * 2 // 3] = -1.5
        cumulative_spend = 0.0
        for i, price in enumerate(prices):
            accepted = budget is None or cumulative_spend + price <= budget + 1e-7
            cumulative_spend += price * accepted
            rows.append((key, i, price, budget))
            expected.append((key, i, accepted, cumulative_spend))
    rng.shuffle(rows)
    charges = create_local_df(
        spark, rows, "key string, turn int, price double, budget double"
    )
    decisions = apply_budget_gate(
        charges, ["key"], ["turn"], max_group_rows=max_group_rows
    )
    assert_rows_equal(
        decisions.select("key", "turn", "accepted", "spend_so_far"), expected
    )


def test_budget_gate_prunes_unaffordable_charges_in_later_passes(spark, monkeypatch):
    def stage_and_count(df):
        staged_df = stage(df)
        if "price" in staged_df.columns:
            row_counts.append(staged_df.count())
        return staged_df

    row_counts = []
    monkeypatch.setattr(budget_gate, "stage", stage_and_count)
    rows = [("hot", i, 0.25 if i % 1000 == 999 else 1.0, 10.5) for i in range(4000)]
    charges = create_local_df(
        spark, rows, "key string, turn int, price double, budget double"
    )
    decisions = apply_budget_gate(charges, ["key"], ["turn"], max_group_rows=100)
    accepted_indices = {*range(10), 999, 1999}
    assert_rows_equal(
        decisions.select("turn", "accepted"),
        [(i, i in accepted_indices) for i in range(4000)],
    )
    assert row_counts[:2] == [4000, 4000] and max(row_counts[2:]) < 1000


@pytest.mark.parametrize("max_group_rows", [10_000, 5], ids=["in one task", "sliced"])
def test_groups_within_budget_skip_python_udf(spark, max_group_rows):
    rows = [
        (key, n, 1.0, budget, 2.0)
        for key, budget in (("a", None), ("b", 12.0))
        for n in range(10)
    ]
    schema = "key string, turn int, price double, budget double, spent double"
    charges = create_local_df(spark, rows, schema)
    decisions = apply_budget_gate(
        charges, ["key"], ["turn"], already_spent="spent", max_group_rows=max_group_rows
    )
    assert "Arrow" not in get_physical_plan(decisions)
    assert_rows_equal(decisions, [(*row, True, row[1] + 3.0) for row in rows])


def test_smoothed_pacer_adjusts_toward_even_pacing():
    def multiplier_at_noon(spend):
        return SmoothedPacer().advance(SmoothedPacer.initial, 11, spend, 100.0)[
            "multiplier"
        ]

    assert [
        multiplier_at_noon(0.0),
        multiplier_at_noon(50.0),
        multiplier_at_noon(80.0),
    ] == pytest.approx([1.3, 1.0, 0.82])


def test_pid_pacer_raises_bids_after_underspending():
    state = PidPacer(steps=10).advance(PidPacer.initial, 0, 5.0, 100.0)
    assert state["multiplier"] == pytest.approx(1 + (0.5 + 0.1 + 0.05) * 5 / 10)


@pytest.mark.parametrize(
    "pacer", [SmoothedPacer(), PidPacer()], ids=["smoothed", "pid"]
)
def test_controllers_stay_in_bounds_and_agree_in_spark_and_numpy(spark, pacer):
    spends = [0.0] * 14 + [500.0] * 10
    state, expected = pacer.initial, []
    for step, spend in enumerate(spends):
        state = pacer.advance(state, step, spend, 100.0)
        expected.append(state["multiplier"])
    states = pacer_states(pacer, lit(spends), lit(100.0))
    assert spark.range(1).select(states["multiplier"]).first()[0] == expected
    assert (min(expected), max(expected)) == (0.1, 3.0)


def test_bid_rules():
    assert BidRule().bid(0.1) == BidRule(auction_type="vcg").bid(0.1) == 0.5
    assert BidRule(auction_type="first_price").bid(0.1) == pytest.approx(0.35)
    assert (BidRule().bid(0.0), BidRule(click_value=1000).bid(0.5)) == (0.01, 50.0)
    assert (paced_value_bid(4.0, 0.25, 2.0), paced_value_bid(120.0, 0.5, 3.0)) == (
        2.0,
        10.0,
    )
    with pytest.raises(ValueError, match="dutch"):
        BidRule(auction_type="dutch")


@pytest.mark.parametrize("job", [bidding.paced_bid_replay, bidding.budget_masked_bids])
def test_shading_bids_by_half_equals_halving_click_value(spark, awkward_tables, job):
    shaded_bids = job(spark, awkward_tables, auction_type="first_price", shading=0.5)
    assert_rows_equal(
        shaded_bids, job(spark, awkward_tables, click_value=2.5).collect()
    )


def test_bid_limits_and_pricing_options_propagate_to_summaries_and_backtest(
    spark, awkward_tables
):
    fixed_bid_options = {"min_bid": 0.25, "max_bid": 0.25}
    bids = records(budgets.value_bids(spark, awkward_tables, **fixed_bid_options))
    assert {row["bid"] for row in bids} == {0.25}
    replay_summary = records(
        bidding.bid_replay_summary(spark, awkward_tables, **fixed_bid_options)
    )
    assert len({row["won_impressions"] for row in replay_summary}) == 1
    paced_summary = records(
        bidding.paced_replay_summary(spark, awkward_tables, **fixed_bid_options)
    )
    assert all(
        row["total_cost"] <= 0.25 * row["won_impressions"] for row in paced_summary
    )
    high_price_options = {"reserve_price": 1e9, "increment": 1e9, **fixed_bid_options}
    hourly_rows = records(
        budgets.paced_campaign_backtest(spark, awkward_tables, **high_price_options)
    )
    assert all(
        row["round_spend"] == 0.25 * row["round_impressions"] for row in hourly_rows
    )


def expected_paced_bids(folder, periods=10):
    tables = read_rows(folder, "scored_impressions"), read_rows(folder, "campaigns")
    return list(by_hand.reference_paced_bids(*tables, periods))


def test_paced_bids_match_reference(spark, any_tables):
    assert_rows_equal(
        bidding.paced_bid_replay(spark, any_tables), expected_paced_bids(any_tables)
    )


def test_paced_bids_match_reference_for_oversized_campaigns(spark, awkward_tables):
    paced_bids = replay_paced_bids(
        read_table(spark, awkward_tables, "scored_impressions"),
        read_table(spark, awkward_tables, "campaigns"),
        periods=3,
        max_group_rows=60,
    )
    assert_rows_equal(
        paced_bids.select(*PACED_COLUMNS),
        expected_paced_bids(awkward_tables, periods=3),
    )


def test_paced_summary_aggregates_bids_by_campaign(spark, any_tables):
    scored_rows = read_rows(any_tables, "scored_impressions")
    click_by_impression = {row["impression_id"]: row["click"] for row in scored_rows}
    budget_by_campaign = {
        row["campaign_id"]: row["trial_budget"]
        for row in read_rows(any_tables, "campaigns")
    }
    bids = [dict(zip(PACED_COLUMNS, row)) for row in expected_paced_bids(any_tables)]
    expected = []
    for campaign_id, rows in by_hand.group_by(
        bids, lambda row: row["campaign_id"]
    ).items():
        wins, cost = [row for row in rows if row["won"]], sum(
            row["cost"] for row in rows
        )
        clicks = sum(click_by_impression[row["impression_id"]] for row in wins)
        profit = 5.0 * clicks - cost
        volume_metrics = (
            campaign_id,
            len(rows),
            len(wins),
            len(wins) / len(rows),
            clicks,
        )
        ratios = (
            cost / max(clicks, 1),
            profit / max(cost, 1e-9),
            cost / budget_by_campaign[campaign_id],
        )
        expected.append((*volume_metrics, cost, 5.0 * clicks, profit, *ratios))
        assert cost <= budget_by_campaign[campaign_id] + 1e-7
    assert_rows_equal(bidding.paced_replay_summary(spark, any_tables), expected)


def test_backtest_matches_reference(spark, any_tables):
    expected = by_hand.reference_backtest(
        read_rows(any_tables, "auction_bids"), read_rows(any_tables, "campaigns")
    )
    assert_rows_equal(budgets.paced_campaign_backtest(spark, any_tables), expected)


def test_top_competitors_are_unchanged_for_oversized_requests(spark, awkward_tables):
    bids = read_table(spark, awkward_tables, "auction_bids")
    assert_rows_equal(
        pair_with_top_competitor(bids, max_request_rows=2),
        pair_with_top_competitor(bids).collect(),
    )


def test_backtest_targets_aggregate_hourly_results(spark, any_tables):
    campaigns = {row["campaign_id"]: row for row in read_rows(any_tables, "campaigns")}
    hourly_rows = by_hand.reference_backtest(
        read_rows(any_tables, "auction_bids"), list(campaigns.values())
    )
    expected = []
    for campaign_id, rows in by_hand.group_by(hourly_rows, lambda row: row[0]).items():
        days = len(rows) // 24
        spend = sum(row[5] for row in rows)
        clicks = sum(row[6] for row in rows)
        click_value = campaigns[campaign_id]["value_per_click"]
        utilization = spend / days / campaigns[campaign_id]["daily_budget"]
        cpc = spend / clicks if clicks else None
        target_cpc = 5.0 if click_value is None else click_value
        on_target = cpc is not None and abs(cpc - target_cpc) < 0.2 * target_cpc
        expected.append(
            (
                campaign_id,
                days,
                spend,
                clicks,
                utilization,
                cpc,
                target_cpc,
                utilization >= 0.9,
                on_target,
            )
        )
    assert_rows_equal(budgets.paced_backtest_targets(spark, any_tables), expected)


def test_budget_capped_bids_match_sql_for_oversized_campaigns(spark, awkward_tables):
    scored_df = read_table(spark, awkward_tables, "scored_impressions")
    campaigns = read_table(spark, awkward_tables, "campaigns")
    capped_bids = plan_budget_capped_bids(scored_df, campaigns, max_group_rows=60)
    assert_matches_sql(capped_bids, bidding_sql.BUDGET_CAPPED_BIDS, awkward_tables)


def test_impressions_are_deduplicated_in_oversized_campaign_days(spark, awkward_tables):
    impressions = read_table(spark, awkward_tables, "ad_impressions")
    campaigns = read_table(spark, awkward_tables, "campaigns")
    decisions = gate_impressions(
        impressions.union(impressions), campaigns, max_group_rows=40
    )
    columns = ["impression_id", "campaign_id", "day", "accepted", "spend_so_far"]
    assert_matches_sql(
        decisions.select(*columns), budgets_sql.GATE_DECISIONS, awkward_tables
    )


def test_backtest_matches_reference_for_oversized_campaign_days(
    spark, awkward_tables, tmp_path
):
    bids = [
        row
        | {
            "requested_at": row["requested_at"].replace(
                hour=[0, 1, 3][row["request_id"] % 3]
            )
        }
        for row in read_rows(awkward_tables, "auction_bids")
    ]
    result = backtest_campaigns(
        read_table(
            spark, store(tmp_path, "auction_bids", bids, awkward_tables), "auction_bids"
        ),
        read_table(spark, awkward_tables, "campaigns"),
        max_group_rows=30,
    )
    assert_rows_equal(
        result, by_hand.reference_backtest(bids, read_rows(awkward_tables, "campaigns"))
    )
