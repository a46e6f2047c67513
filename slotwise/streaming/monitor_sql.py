"""DuckDB reference SQL for the calibration monitor's output after all scores are processed."""

from slotwise.plans.shared_sql import (
    CLICK_COUNT_EXPR,
    calibration_error_sql,
    mean_log_loss_sql,
)

DAILY_CALIBRATION_SQL = f"""
SELECT shown_at::DATE AS day, count(*) AS row_count, {CLICK_COUNT_EXPR} AS clicks, avg(y_prob) AS mean_pred,
    {mean_log_loss_sql("y_prob")} AS logloss, {calibration_error_sql("y_prob")} AS ece,
    ece < 0.03 AS on_target
FROM scored_impressions WHERE y_prob IS NOT NULL GROUP BY 1
"""
