"""DuckDB reference queries for the evaluation jobs."""

from slotwise.plans.auctions_sql import REVENUE_LIFTS
from slotwise.plans.calibration_sql import CALIBRATION_GAIN, SCORED, SCORES_PER_MODEL
from slotwise.plans.shared_sql import auc_sql, calibration_error_sql, mean_log_loss_sql

_CALIBRATION_METRICS = f"""
    count(*) AS row_count, avg(y_prob) AS mean_pred, avg(click) AS mean_true,
    {calibration_error_sql("y_prob")} AS ece
"""


def _ndcg_sql(relation: str, keys: str) -> str:
    return f"""
    SELECT {keys}, count(*) AS row_count, coalesce(
        sum(click / log2(place + 1)) FILTER (place <= 10)
        / nullif(sum(click / log2(ideal_place + 1)) FILTER (ideal_place <= 10), 0), 0) AS ndcg
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY {keys} ORDER BY y_prob DESC, impression_id) AS place,
            row_number() OVER (PARTITION BY {keys} ORDER BY click DESC) AS ideal_place
        FROM {relation}
    ) GROUP BY {keys}
    """


_GROUPED = f"""(
    SELECT *, unnest(['user_id', 'campaign_id']) AS group_column,
        unnest([user_id, campaign_id]) AS group_value
    FROM {SCORED}
)"""

NDCG_BY_GROUP = f"""
{_ndcg_sql(_GROUPED, "group_column, group_value")} HAVING count(*) >= 2 AND group_value IS NOT NULL
"""

_BY_CATEGORY = f"""(
    SELECT *, unnest(['restaurant_cuisine', 'campaign_city']) AS segment_column,
        coalesce(unnest([restaurant_cuisine, campaign_city]), 'nan') AS segment
    FROM {SCORED}
)"""
_TOP_SEGMENTS_FILTER = "row_number() OVER (PARTITION BY segment_column ORDER BY row_count DESC, segment) <= 20"

AUC_BY_CATEGORY = f"""
SELECT * FROM {auc_sql(_BY_CATEGORY, "segment_column, segment", "y_prob")}
QUALIFY {_TOP_SEGMENTS_FILTER} AND row_count >= 10
"""

CALIBRATION_BY_CATEGORY = f"""
SELECT segment_column, segment, {_CALIBRATION_METRICS} FROM {_BY_CATEGORY} GROUP BY 1, 2
QUALIFY {_TOP_SEGMENTS_FILTER} AND row_count >= 50
"""

_BY_NUMBER = f"""(
    SELECT * FROM (
        SELECT *, unnest(['ad_position', 'bid_amount']) AS segment_column,
            unnest([ad_position::DOUBLE, bid_amount]) AS x
        FROM {SCORED}
    ) WHERE x IS NOT NULL
)"""

AUC_BY_RANK_QUARTILE = f"""
WITH banded AS (
    SELECT *, greatest(ceil(
        4 * (row_number() OVER (PARTITION BY segment_column ORDER BY x, impression_id) - 1)
        / greatest(count(*) OVER (PARTITION BY segment_column) - 1, 1)
    ), 1)::INT AS quartile
    FROM {_BY_NUMBER}
)
SELECT segment_column, quartile, row_count, min(x) AS min_value, max(x) AS max_value, auc
FROM {auc_sql("banded", "segment_column, quartile", "y_prob")}
JOIN banded USING (segment_column, quartile) GROUP BY ALL
"""

CALIBRATION_BY_VALUE_QUARTILE = f"""
WITH edges AS (
    SELECT DISTINCT segment_column, unnest(quantile_cont(x, [0, 0.25, 0.5, 0.75, 1])) AS lower_edge
    FROM {_BY_NUMBER} GROUP BY segment_column
), buckets AS (
    SELECT *, (row_number() OVER rising)::INT AS bucket, lead(lower_edge) OVER rising AS upper_edge
    FROM edges WINDOW rising AS (PARTITION BY segment_column ORDER BY lower_edge)
)
SELECT segment_column, bucket, lower_edge, upper_edge, {_CALIBRATION_METRICS}
FROM {_BY_NUMBER} JOIN buckets USING (segment_column)
WHERE (x > lower_edge OR bucket = 1) AND x <= upper_edge GROUP BY 1, 2, 3, 4
"""

_AS_ONE_GROUP = f"(SELECT *, 'all' AS whole FROM {SCORED})"

QUALITY_REPORT = f"""
SELECT 'auc' AS metric, 'all' AS segment_column, 'all' AS segment, auc AS value
FROM {auc_sql(SCORED, "", "y_prob")}
UNION ALL SELECT 'logloss', 'all', 'all', {mean_log_loss_sql("y_prob")} FROM {SCORED}
UNION ALL SELECT 'global_ndcg', 'all', 'all', coalesce(max(ndcg), 0)
FROM ({_ndcg_sql(_AS_ONE_GROUP, "whole")})
UNION ALL SELECT 'mean_user_ndcg', 'all', 'all', coalesce(avg(ndcg), 0)
FROM ({NDCG_BY_GROUP}) WHERE group_column = 'user_id'
UNION ALL SELECT 'segment_auc', segment_column, segment, auc FROM ({AUC_BY_CATEGORY})
UNION ALL SELECT 'segment_auc', segment_column, quartile::VARCHAR, auc FROM ({AUC_BY_RANK_QUARTILE})
UNION ALL SELECT 'segment_ece', segment_column, segment, ece FROM ({CALIBRATION_BY_CATEGORY})
UNION ALL SELECT 'segment_ece', segment_column, bucket::VARCHAR, ece
FROM ({CALIBRATION_BY_VALUE_QUARTILE})
"""

MODEL_QUALITY = f"""
SELECT model, coalesce(row_count, 0) AS row_count, auc, logloss,
    auc - max(auc) FILTER (model = 'logistic') OVER () AS auc_over_logistic
FROM (SELECT unnest(['deep', 'logistic', 'boosted_trees']) AS model)
LEFT JOIN {auc_sql(SCORES_PER_MODEL, "model", "score")} USING (model)
LEFT JOIN (
    SELECT model, {mean_log_loss_sql("score", "1e-6")} AS logloss FROM {SCORES_PER_MODEL} GROUP BY model
) USING (model)
"""

ROC_CURVES = f"""
SELECT DISTINCT model, dense_rank() OVER falling AS point_no, score AS threshold,
    (sum(click) OVER falling)::BIGINT AS true_positives,
    (sum(1 - click) OVER falling)::BIGINT AS false_positives,
    true_positives / nullif(sum(click) OVER (PARTITION BY model), 0) AS tpr,
    false_positives / nullif(sum(1 - click) OVER (PARTITION BY model), 0) AS fpr
FROM {SCORES_PER_MODEL} WINDOW falling AS (PARTITION BY model ORDER BY score DESC)
"""

TREE_AUC_BY_BUCKET = f"""
WITH head AS (
    SELECT restaurant_cuisine FROM ad_impressions
    WHERE split = 'train' AND restaurant_cuisine IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5
), tested AS (
    SELECT DISTINCT impression_id, coalesce(click, 0) AS click, gbt_prob, ad_position,
        if(restaurant_cuisine IN (SELECT * FROM head), 'top_5', 'long_tail') AS cuisine
    FROM ad_impressions JOIN baseline_scores USING (impression_id)
    WHERE split = 'test' AND gbt_prob IS NOT NULL
), bucketed AS (
    SELECT *, 'cuisine' AS breakdown, cuisine AS bucket FROM tested
    UNION ALL SELECT *, 'position', ad_position::VARCHAR FROM tested WHERE ad_position IS NOT NULL
)
SELECT * FROM {auc_sql("bucketed", "breakdown, bucket", "gbt_prob")}
"""

_DEEP_AND_TREES = f"""(
    SELECT * FROM {SCORED} JOIN baseline_scores USING (impression_id)
    WHERE split = 'test' AND gbt_prob IS NOT NULL
)"""


def _auc_gain_sql(segment_column: str) -> str:
    return f"""
    SELECT {segment_column}, row_count, deep.auc AS deep_auc, trees.auc AS gbt_auc,
        deep.auc - trees.auc AS auc_gain
    FROM {auc_sql("segmented", segment_column, "y_prob")} deep
    JOIN {auc_sql("segmented", segment_column, "gbt_prob")} trees USING ({segment_column}, row_count)
    """


GAIN_BY_USER_ACTIVITY = f"""
WITH segmented AS (
    SELECT *, ['low', 'mid', 'high', 'high'][
        3 * (row_number() OVER (ORDER BY coalesce(activity, 0), impression_id) - 1)
        // greatest(count(*) OVER () - 1, 1) + 1
    ] AS user_segment
    FROM {_DEEP_AND_TREES} LEFT JOIN (
        SELECT user_id, count(*) AS activity FROM ad_impressions WHERE split = 'train' GROUP BY 1
    ) USING (user_id)
) {_auc_gain_sql("user_segment")}
"""

GAIN_BY_CUISINE = f"""
WITH segmented AS (SELECT *, coalesce(restaurant_cuisine, 'nan') AS cuisine FROM {_DEEP_AND_TREES})
{_auc_gain_sql("cuisine")} ORDER BY row_count DESC, cuisine LIMIT 10
"""

RELEASE_CHECKS = f"""
WITH validation AS (
    SELECT * FROM {SCORED} WHERE split = 'val'
), matched AS (
    SELECT * FROM {SCORED} JOIN baseline_scores USING (impression_id)
    WHERE split = 'test' AND lr_prob IS NOT NULL
), gain AS (
    SELECT auc - (SELECT auc FROM {auc_sql("matched", "", "lr_prob")}) AS gain
    FROM {auc_sql("matched", "", "y_prob")}
)
SELECT 'val_auc' AS check_name, auc AS value, coalesce(auc >= 0.78, false) AS passed
FROM {auc_sql("validation", "", "y_prob")}
UNION ALL SELECT 'test_ece', ece_after, passed FROM ({CALIBRATION_GAIN})
UNION ALL SELECT 'revenue_lift', mean_lift, coalesce(mean_lift BETWEEN 0.18 AND 0.35, false)
FROM ({REVENUE_LIFTS}) WHERE seed = 0
UNION ALL SELECT 'auc_gain', gain, coalesce(gain >= 0.02, false) FROM gain
"""
