"""DuckDB reference queries for the calibration jobs."""

from slotwise.plans.shared_sql import (
    calibration_error_sql,
    logit_sql,
    mean_log_loss_sql,
    score_bin_sql,
)

SCORED = "(SELECT * FROM scored_impressions WHERE y_prob IS NOT NULL)"
SCORES_PER_MODEL = f"""(
    SELECT click, unnest(['deep', 'logistic', 'boosted_trees']) AS model,
        unnest([y_prob, lr_prob, gbt_prob]) AS score
    FROM {SCORED} JOIN baseline_scores USING (impression_id)
    WHERE split = 'test' AND lr_prob IS NOT NULL AND gbt_prob IS NOT NULL
)"""

# Damped Newton's method with a fixed step size of 0.5, so no line search is needed.
_PLATT_CTES = f"""
WITH RECURSIVE examples AS MATERIALIZED (
    SELECT click, {logit_sql("y_prob")} AS z FROM {SCORED} WHERE split = 'val'
), steps AS (
    SELECT 0 AS step, 0::DOUBLE AS a, 0::DOUBLE AS b FROM examples
    HAVING min(z) FILTER (click = 1) < max(z) FILTER (click = 0)
        AND min(z) FILTER (click = 0) < max(z) FILTER (click = 1)
    UNION ALL
    SELECT step + 1, a + (w * gz - wz * g) / (w * wzz - wz * wz) / 2,
        b + (wzz * g - wz * gz) / (w * wzz - wz * wz) / 2
    FROM (
        SELECT step, a, b, sum(click - p) AS g, sum((click - p) * z) AS gz, sum(p * (1 - p)) AS w,
            sum(p * (1 - p) * z) AS wz, sum(p * (1 - p) * z * z) AS wzz
        FROM (SELECT *, 1 / (1 + exp(-(a * z + b))) AS p FROM steps JOIN examples ON step < 70)
        GROUP BY step, a, b
    )
), line AS (
    SELECT coalesce(arg_max(a, step), 1) AS slope, coalesce(arg_max(b, step), 0) AS intercept
    FROM steps
), calibrated AS (
    SELECT *, if(y_prob IS NULL, NULL, 1 / (1 + exp(
        -((SELECT slope FROM line) * {logit_sql("y_prob")} + (SELECT intercept FROM line))
    ))) AS calibrated_prob
    FROM scored_impressions
)
"""

CALIBRATED_SCORES = (
    f"{_PLATT_CTES} SELECT impression_id, split, calibrated_prob FROM calibrated"
)

CALIBRATION_GAIN = f"""{_PLATT_CTES}
SELECT (SELECT slope FROM line) AS slope, (SELECT intercept FROM line) AS intercept,
    count(*) AS test_rows, {calibration_error_sql("y_prob")} AS ece_before,
    {calibration_error_sql("calibrated_prob")} AS ece_after,
    100 * (ece_before - ece_after) / greatest(ece_before, 1e-9) AS reduction_pct,
    ece_after < 0.03 AS passed
FROM calibrated WHERE split = 'test' AND y_prob IS NOT NULL
"""

PROFIT_BY_SCORING = f"""{_PLATT_CTES}
SELECT campaign_id, scoring, count(*) FILTER (5 * rate >= bid_amount) AS won,
    count(*) FILTER (5 * rate >= bid_amount AND click = 1) AS clicks,
    coalesce(sum(bid_amount) FILTER (5 * rate >= bid_amount), 0) AS cost,
    5 * clicks - cost AS profit
FROM (
    SELECT *, unnest(['raw', 'calibrated']) AS scoring, unnest([y_prob, calibrated_prob]) AS rate
    FROM calibrated WHERE split = 'test' AND y_prob IS NOT NULL AND bid_amount IS NOT NULL
) GROUP BY campaign_id, scoring
"""

LEAST_SQUARES_LOSS = f"""
WITH examples AS (
    SELECT *, {logit_sql("y_prob", "1e-6")} AS z FROM {SCORED}
), line AS (
    SELECT regr_slope(click, z) AS slope, regr_intercept(click, z) AS intercept
    FROM examples WHERE split = 'val' HAVING min(z) < max(z)
)
SELECT (SELECT slope FROM line) AS slope, (SELECT intercept FROM line) AS intercept,
    count(*) AS test_rows, avg(adjusted) AS mean_adjusted,
    {mean_log_loss_sql("y_prob", "1e-6")} AS logloss_before,
    {mean_log_loss_sql("adjusted", "1e-6")} AS logloss_after
FROM (
    SELECT *, (SELECT 1 / (1 + exp(-(slope * z + intercept))) FROM line) AS adjusted
    FROM examples WHERE split = 'test'
)
"""

EQUAL_WIDTH_BINS = f"""
SELECT split, bin, bin * 0.1::DOUBLE AS lower_edge, (bin + 1) * 0.1::DOUBLE AS upper_edge,
    count(y_prob) AS row_count, avg(y_prob) AS mean_pred, avg(click) AS mean_true,
    coalesce(abs(mean_true - mean_pred) * row_count / sum(row_count) OVER (PARTITION BY split), 0)
        AS ece_term
FROM (SELECT DISTINCT split, unnest(range(10))::INT AS bin FROM {SCORED})
LEFT JOIN (SELECT *, {score_bin_sql("y_prob")} AS bin FROM {SCORED}) USING (split, bin)
GROUP BY split, bin
"""

EQUAL_FREQUENCY_BINS = f"""
WITH sorted AS (
    SELECT model, list(score ORDER BY score) AS s, count(*) - 1 AS top
    FROM {SCORES_PER_MODEL} GROUP BY model
), deciles AS (
    SELECT model, list_transform(range(1, 10), lambda k: s[k * top // 10 + 1] + k * top % 10 / 10
        * (s[(k * top + 9) // 10 + 1] - s[k * top // 10 + 1])) AS edges
    FROM sorted
)
SELECT model, len(list_filter(edges, lambda edge: edge < score))::INT AS bin,
    count(*) AS row_count, avg(score) AS mean_pred, avg(click) AS mean_true
FROM {SCORES_PER_MODEL} JOIN deciles USING (model) GROUP BY 1, 2
"""
