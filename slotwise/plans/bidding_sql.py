"""DuckDB reference queries for the bidding jobs that have no feedback loop."""

from slotwise.plans.shared_sql import clip_sql

_BIDDABLE = "(SELECT * FROM scored_impressions WHERE y_prob IS NOT NULL AND bid_amount IS NOT NULL)"
_PROFIT_METRICS = """
    count(*) FILTER (won AND click = 1) AS total_clicks,
    coalesce(sum(bid_amount) FILTER (won), 0) AS total_cost,
    5::DOUBLE * total_clicks AS total_revenue, total_revenue - total_cost AS total_profit,
    total_cost / greatest(total_clicks, 1) AS avg_cpc,
    total_profit / greatest(total_cost, 1e-9) AS roi
"""

BID_OUTCOMES = f"""
SELECT impression_id, y_prob AS predicted_ctr, 5 * y_prob AS expected_value,
    {clip_sql("5 * y_prob", 0.01, 50)} AS bid, bid >= bid_amount AS won,
    if(won, bid_amount, 0) AS cost, won AND click = 1 AS clicked, if(clicked, 5, 0) - cost AS profit
FROM {_BIDDABLE}
"""

AUCTION_TYPE_TOTALS = "UNION ALL".join(
    f"""
    SELECT '{auction_type}' AS auction_type, count(*) AS total_impressions,
        count(*) FILTER (won) AS won_impressions,
        won_impressions / greatest(total_impressions, 1) AS win_rate, {_PROFIT_METRICS}
    FROM (
        SELECT *, {clip_sql(f"{shading} * (5 * y_prob)", 0.01, 50)} >= bid_amount AS won
        FROM {_BIDDABLE}
    )
    """
    for auction_type, shading in {
        "second_price": 1,
        "first_price": 0.7,
        "vcg": 1,
    }.items()
)

_STRATEGY_BIDS = {
    "truthful": "5 * y_prob",
    "conservative": "0.7 * (5 * y_prob)",
    "aggressive": "1.3 * (5 * y_prob)",
    "uniform": f"(SELECT median(bid_amount) FROM {_BIDDABLE})",
}

STRATEGY_PROFITS = "UNION ALL".join(f"""
    SELECT '{strategy}' AS strategy, count(*) FILTER (won) AS total_impressions, {_PROFIT_METRICS}
    FROM (SELECT *, {bid_expr} >= bid_amount AS won FROM {_BIDDABLE})
    """ for strategy, bid_expr in _STRATEGY_BIDS.items())

_BUDGET = f"(SELECT 0.05 * coalesce(sum(bid_amount), 0) FROM {_BIDDABLE})"

BUDGETED_STRATEGY_PROFITS = "UNION ALL".join(f"""
    SELECT '{strategy}' AS strategy, count(*) FILTER (won) AS total_impressions, {_PROFIT_METRICS},
        {_BUDGET} AS budget
    FROM (
        SELECT *, sum(bid_amount) OVER (ORDER BY shown_at, impression_id) <= {_BUDGET} + 1e-6 AS won
        FROM {_BIDDABLE} WHERE {bid_expr} >= bid_amount
    )
    """ for strategy, bid_expr in _STRATEGY_BIDS.items())

BUDGET_CAPPED_BIDS = f"""
SELECT impression_id, campaign_id,
    sum(5 * y_prob) OVER (PARTITION BY campaign_id ORDER BY shown_at, impression_id)
        AS planned_total,
    planned_total > greatest(trial_budget, 0) + 1e-7 AS masked,
    if(masked, 0.01, {clip_sql("5 * y_prob", 0.01, 50)}) AS bid
FROM scored_impressions JOIN campaigns USING (campaign_id)
WHERE y_prob IS NOT NULL AND trial_budget IS NOT NULL
"""
