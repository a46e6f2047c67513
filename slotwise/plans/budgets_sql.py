"""DuckDB reference queries for the budget jobs that have no feedback loop."""

from slotwise.plans.shared_sql import clip_sql


def campaign_day_ctes(time_column: str) -> str:
    """Build budget decision, hourly total and pacing CTEs, dated and ordered by ``time_column``."""
    smoothed_update_expr = """m * (0.7 + 0.3 * (greatest(daily_budget - total_spend, 0)
        / greatest(1 - (h.round + 1) / 24, 1e-6) / daily_budget))"""
    pid_update_expr = """m + (0.5 * error + 0.1 * (error_sum + error) + 0.05 * (error - last_error))
        / greatest(daily_budget / 24, 1e-9)"""
    return f"""
WITH RECURSIVE charges AS MATERIALIZED (
    SELECT impression_id, campaign_id, {time_column}::DATE AS day, hour({time_column})::INT AS round, click,
        bid_amount AS price, daily_budget,
        if(daily_budget IS NULL, 'inf'::DOUBLE, greatest(daily_budget, 0) + 1e-7) AS cap,
        row_number() OVER (PARTITION BY campaign_id, day ORDER BY {time_column}, impression_id) AS turn
    FROM (SELECT DISTINCT * FROM ad_impressions WHERE bid_amount >= 0)
    LEFT JOIN campaigns USING (campaign_id)
), turns AS (
    SELECT DISTINCT campaign_id, day, 0::BIGINT AS turn, false AS accepted, 0::DOUBLE AS spent
    FROM charges
    UNION ALL
    SELECT c.campaign_id, c.day, c.turn, spent + price <= cap,
        spent + if(spent + price <= cap, price, 0)
    FROM turns t
    JOIN charges c ON c.campaign_id = t.campaign_id AND c.day = t.day AND c.turn = t.turn + 1
), decisions AS MATERIALIZED (
    SELECT * FROM turns JOIN charges USING (campaign_id, day, turn)
), paced_days AS (
    SELECT DISTINCT campaign_id, day, daily_budget FROM charges WHERE daily_budget > 0
), activity AS (
    SELECT campaign_id, day, round, daily_budget, count(price) AS round_auctions,
        count(*) FILTER (accepted) AS round_impressions,
        coalesce(sum(price) FILTER (accepted), 0) AS round_spend,
        count(*) FILTER (accepted AND click = 1) AS round_clicks
    FROM (SELECT *, unnest(range(24))::INT AS round FROM paced_days)
    LEFT JOIN decisions USING (campaign_id, day, round, daily_budget)
    GROUP BY ALL
), hours AS MATERIALIZED (
    SELECT *, sum(round_spend) OVER so_far AS total_spend,
        (sum(round_clicks) OVER so_far)::BIGINT AS total_clicks,
        (sum(round_impressions) OVER so_far)::BIGINT AS total_impressions,
        total_spend / daily_budget AS budget_utilization,
        total_spend / greatest(total_clicks, 1) AS actual_cpa,
        total_impressions / greatest(sum(round_auctions) OVER so_far, 1) AS impression_share,
        daily_budget / 24 - round_spend AS error
    FROM activity WINDOW so_far AS (PARTITION BY campaign_id, day ORDER BY round)
), smoothed AS (
    SELECT campaign_id, day, -1 AS round, 1::DOUBLE AS m FROM paced_days
    UNION ALL
    SELECT h.campaign_id, h.day, h.round, {clip_sql(smoothed_update_expr, 0.1, 3)}
    FROM smoothed s
    JOIN hours h ON h.campaign_id = s.campaign_id AND h.day = s.day AND h.round = s.round + 1
), steered AS (
    SELECT campaign_id, day, -1 AS round, 1::DOUBLE AS m, 0::DOUBLE AS error_sum,
        0::DOUBLE AS last_error
    FROM paced_days
    UNION ALL
    SELECT h.campaign_id, h.day, h.round, {clip_sql(pid_update_expr, 0.1, 3)}, error_sum + error, error
    FROM steered s
    JOIN hours h ON h.campaign_id = s.campaign_id AND h.day = s.day AND h.round = s.round + 1
)
"""


_DAYS = campaign_day_ctes("shown_at")

GATE_DECISIONS = f"""{_DAYS}
SELECT impression_id, campaign_id, day, accepted, spent AS spend_so_far FROM decisions
"""

TRAJECTORIES = f"{_DAYS} SELECT * EXCLUDE (daily_budget, error) FROM hours"

DAY_OUTCOMES = f"""{_DAYS}
SELECT campaign_id, day, daily_budget, coalesce(value_per_click, 5) AS target_cpa, total_spend,
    total_clicks, budget_utilization, actual_cpa, impression_share
FROM hours JOIN campaigns USING (campaign_id, daily_budget) WHERE round = 23
"""

SMOOTHED_MULTIPLIERS = f"""{_DAYS}
SELECT campaign_id, day, round, total_spend, m AS pacing_multiplier
FROM hours JOIN smoothed USING (campaign_id, day, round)
"""

PID_MULTIPLIERS = f"""{_DAYS}
SELECT campaign_id, day, round, round_spend, m AS pacing_multiplier
FROM hours JOIN steered USING (campaign_id, day, round)
"""

PACED_VALUE_BIDS = f"""{_DAYS}
SELECT impression_id, coalesce(c.value_per_click, 5) AS value_per_click,
    coalesce(m, 1) AS pacing_multiplier,
    {clip_sql("coalesce(c.value_per_click, 5) * y_prob * pacing_multiplier", 0.01, 10)} AS bid
FROM scored_impressions i
LEFT JOIN campaigns c USING (campaign_id)
LEFT JOIN smoothed s
    ON s.campaign_id = i.campaign_id AND s.day = shown_at::DATE AND s.round = hour(shown_at) - 1
WHERE y_prob IS NOT NULL
"""
