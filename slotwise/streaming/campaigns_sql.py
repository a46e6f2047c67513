"""DuckDB reference SQL for the pacing stream's output after all impressions are processed."""

from slotwise.plans.budgets_sql import campaign_day_ctes

PACED_BALANCES_SQL = f"""{campaign_day_ctes("logged_at")}
SELECT * EXCLUDE (round, m), m AS pacing_multiplier FROM (
    SELECT campaign_id, day, count(*) FILTER (accepted) AS accepted,
        count(*) FILTER (NOT accepted) AS refused, max(spent) AS spend, max(round) - 1 AS round
    FROM decisions WHERE daily_budget > 0 GROUP BY campaign_id, day
) JOIN smoothed USING (campaign_id, day, round)
"""
