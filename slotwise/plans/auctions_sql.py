"""DuckDB reference queries for the auction jobs."""

from slotwise.plans.shared_sql import CLICK_COUNT_EXPR, uniform_hash_sql

ELIGIBLE_ADS = f"""(
    SELECT DISTINCT *, bid * predicted_ctr AS rank_score,
        ({uniform_hash_sql("'42:' || request_id || ':' || list_index")} < predicted_ctr)::INT AS click
    FROM auction_bids WHERE bid IS NOT NULL AND predicted_ctr > 0
)"""
_FUNDED_ADS = f"""(
    SELECT * FROM {ELIGIBLE_ADS} LEFT JOIN campaigns USING (campaign_id)
    WHERE coalesce(remaining_budget, 1) > 0
)"""


def _winners_sql(
    ads: str,
    order: str = "rank_score DESC, bid",
    auction: str = "request_id",
    slots: str = "3",
    reserve: str = "0.1",
    increment: str = "0.01",
) -> str:
    return f"""(
    SELECT *, least(bid, coalesce(
        lead(rank_score) OVER (PARTITION BY {auction} ORDER BY position) / predicted_ctr
            + {increment},
        {reserve}
    )) AS price
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY {auction} ORDER BY {order}, list_index)::INT AS position
        FROM {ads} QUALIFY position <= {slots}
    ))"""


def _random_order(seed: str) -> str:
    return f"md5('order:' || {seed} || ':' || request_id || ':' || list_index)"


_PLATFORM_METRICS = f"""
    count(price) AS impressions, {CLICK_COUNT_EXPR} AS clicks, coalesce(sum(price), 0) AS total_revenue,
    total_revenue / greatest(clicks, 1) AS avg_cpc, 5::DOUBLE * clicks AS social_welfare,
    (social_welfare - total_revenue) / greatest(total_revenue, 1e-9) AS advertiser_roi,
    clicks / greatest(impressions, 1) AS avg_ctr
"""

SLOT_WINNERS = f"""
SELECT request_id, position, list_index, campaign_id, restaurant_id, rank_score, price
FROM {_winners_sql(_FUNDED_ADS)}
"""

ALL_PRICES = f"""
SELECT request_id, list_index, campaign_id, position, rank_score, price, position = 1 AS shown
FROM {_winners_sql(ELIGIBLE_ADS, slots="position")}
"""

CAMPAIGN_TOTALS = f"""
SELECT campaign_id, count(*) AS impressions, {CLICK_COUNT_EXPR} AS clicks, sum(price) AS spend,
    5::DOUBLE * clicks AS revenue, spend / greatest(clicks, 1) AS avg_cpc,
    revenue AS social_welfare, (revenue - spend) / greatest(spend, 1e-9) AS advertiser_roi
FROM {_winners_sql(ELIGIBLE_ADS)} GROUP BY campaign_id
"""

PLATFORM_TOTALS = f"SELECT {_PLATFORM_METRICS} FROM {_winners_sql(ELIGIBLE_ADS)}"

BUDGETED_CAMPAIGN_TOTALS = f"""
WITH RECURSIVE wins AS MATERIALIZED (
    SELECT campaign_id, price, click, coalesce(remaining_budget + 1e-7, 'inf') AS cap,
        row_number() OVER (PARTITION BY campaign_id ORDER BY requested_at, request_id, position)
            AS turn
    FROM {_winners_sql(_FUNDED_ADS)}
), decided AS (
    SELECT DISTINCT campaign_id, 0::BIGINT AS turn, false AS accepted, 0::DOUBLE AS spent FROM wins
    UNION ALL
    SELECT w.campaign_id, w.turn, spent + price <= cap, spent + if(spent + price <= cap, price, 0)
    FROM decided d JOIN wins w ON w.campaign_id = d.campaign_id AND w.turn = d.turn + 1
)
SELECT campaign_id, count(*) FILTER (accepted) AS impressions,
    count(*) FILTER (NOT accepted) AS refused, count(*) FILTER (accepted AND click = 1) AS clicks,
    arg_max(spent, turn) AS spend, 5::DOUBLE * clicks AS revenue,
    spend / greatest(clicks, 1) AS avg_cpc,
    (revenue - spend) / greatest(spend, 1e-9) AS advertiser_roi
FROM decided JOIN wins USING (campaign_id, turn) GROUP BY campaign_id
"""

_STRATEGY_ORDERS = {
    "random": _random_order("42"),
    "pure_bid": "bid DESC",
    "pure_ctr": "predicted_ctr DESC",
    "quality": "rank_score DESC, bid",
}

STRATEGY_TOTALS = " UNION ALL ".join(
    f"SELECT '{strategy}' AS strategy, {_PLATFORM_METRICS} FROM {_winners_sql(ELIGIBLE_ADS, order)}"
    for strategy, order in _STRATEGY_ORDERS.items()
)

_ADS_PER_SEED = f"(SELECT *, unnest(range(50))::INT AS seed FROM {ELIGIBLE_ADS})"

REVENUE_LIFTS = f"""
WITH quality AS (
    SELECT coalesce(sum(price), 0) AS revenue FROM {_winners_sql(ELIGIBLE_ADS)}
), revenues AS (
    SELECT seed, (SELECT revenue FROM quality) AS quality_revenue,
        coalesce(sum(price), 0) AS random_revenue
    FROM (SELECT unnest(range(50))::INT AS seed)
    LEFT JOIN {_winners_sql(_ADS_PER_SEED, _random_order("seed"), "seed, request_id")} USING (seed)
    GROUP BY seed
)
SELECT *, if(random_revenue > 0, (quality_revenue - random_revenue) / random_revenue, NULL) AS lift,
    avg(lift) OVER () AS mean_lift, stddev_pop(lift) OVER () AS std_lift,
    min(lift) OVER () AS min_lift, max(lift) OVER () AS max_lift
FROM revenues
"""

_ADS_PER_STEP = f"""(
    SELECT * REPLACE (pow(bid, 1 - step / 20) * pow(predicted_ctr, step / 20) AS rank_score)
    FROM (SELECT *, unnest(range(21))::INT AS step FROM {ELIGIBLE_ADS} WHERE bid >= 0)
)"""

WEIGHT_TOTALS = f"""
SELECT *, row_number() OVER (ORDER BY total_revenue DESC, step) = 1 AS is_best FROM (
    SELECT step, step / 20 AS weight, {_PLATFORM_METRICS}
    FROM (SELECT unnest(range(21))::INT AS step)
    LEFT JOIN {_winners_sql(_ADS_PER_STEP, "round(rank_score, 9) DESC, bid", "step, request_id")}
    USING (step) GROUP BY step
)
"""

_RULE_COLUMNS = "reserve_cents, increment_cents, slots"
_RULE_GRID = """(
    SELECT * FROM unnest([5, 10, 20, 50]) r(reserve_cents), unnest([1, 5]) i(increment_cents),
        unnest([1, 3, 0]) s(slots)
)"""
_WINNERS_PER_RULE = _winners_sql(
    f"(SELECT * FROM {ELIGIBLE_ADS}, {_RULE_GRID})",
    auction=f"{_RULE_COLUMNS}, request_id",
    slots="if(slots = 0, position, slots)",
    reserve="reserve_cents / 100",
    increment="increment_cents / 100",
)

RULE_TOTALS = f"""
SELECT {_RULE_COLUMNS}, {_PLATFORM_METRICS}
FROM {_RULE_GRID} LEFT JOIN {_WINNERS_PER_RULE} USING ({_RULE_COLUMNS}) GROUP BY {_RULE_COLUMNS}
"""
