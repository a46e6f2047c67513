"""DuckDB reference queries for the jobs that use a saved model."""

from itertools import combinations

from slotwise.plans.shared_sql import auc_sql, logit_sql

_CATEGORICAL_FEATURES = ("cuisine", "city", "time_of_day")


def _layer_units_sql(layer: str) -> str:
    return f"(SELECT list(model_layers ORDER BY unit) FROM model_layers WHERE layer = '{layer}')"


def _hidden_layer_sql(units: str, inputs: str) -> str:
    return f"""list_transform({units}, lambda u: greatest(0,
        (list_dot_product(u.weights, {inputs}) + u.bias - u.norm_mean) / sqrt(u.norm_var + 1e-5)
        * u.norm_scale + u.norm_shift
    ))"""


def _scoring_sql(source: str, position: str) -> str:
    """Build a subquery adding model terms, ``probability`` and ``calibrated`` to encoded rows."""
    embedding_joins = " ".join(
        f"""JOIN (
            SELECT *, max(code) OVER () AS last_code FROM model_embeddings WHERE feature = '{name}'
        ) e{index} ON e{index}.code = least(greatest(r.{name}, 0), e{index}.last_code)"""
        for index, name in enumerate(_CATEGORICAL_FEATURES)
    )
    return f"""(
    WITH embedded AS (
        SELECT r.*, [{position}, bid_amount, norm_rating, cuisine_match]::DOUBLE[] AS numbers,
            e0.embedding AS a, e1.embedding AS b, e2.embedding AS c,
            e0.linear_weight + e1.linear_weight + e2.linear_weight AS looked_up,
            {_layer_units_sql("dense_linear")}[1] AS dense, {_layer_units_sql("hidden_1")} AS first_units,
            {_layer_units_sql("hidden_2")} AS second_units, {_layer_units_sql("tower_out")}[1] AS top,
            {_layer_units_sql("platt")}[1] AS platt
        FROM {source} r {embedding_joins}
    ), first_layer AS (
        SELECT *, {_hidden_layer_sql("first_units", "a || b || c || numbers")} AS first_output FROM embedded
    ), terms AS (
        SELECT *, looked_up + list_dot_product(dense.weights, numbers) + dense.bias AS linear_term,
            list_dot_product(a, b) + list_dot_product(a, c) + list_dot_product(b, c)
                AS pairwise_term,
            list_dot_product(top.weights, {_hidden_layer_sql("second_units", "first_output")}) + top.bias
                AS tower_term
        FROM first_layer
    )
    SELECT *, 1 / (1 + exp(-(linear_term + pairwise_term + tower_term))) AS probability, coalesce(
        1 / (1 + exp(-(platt.weights[1] * {logit_sql("probability")} + platt.bias))), probability
    ) AS calibrated
    FROM terms
    )"""


def _category_code_sql(feature: str, column: str) -> str:
    return f"""coalesce((
        SELECT code FROM model_embeddings WHERE feature = '{feature}' AND value_name = i.{column}
    ), 0) AS {feature}"""


_ENCODED_IMPRESSIONS_SQL = f"""(
    SELECT impression_id, split, ad_position, coalesce(click, 0) AS click,
        {_category_code_sql("cuisine", "restaurant_cuisine")}, {_category_code_sql("city", "restaurant_city")},
        {_category_code_sql("time_of_day", "time_of_day")}, coalesce(bid_amount, 0) AS bid_amount,
        coalesce(norm_rating, 0) AS norm_rating, coalesce(cuisine_match, 0) AS cuisine_match
    FROM ad_impressions i
)"""
_TEST_IMPRESSIONS_SQL = (
    f"(SELECT * FROM {_ENCODED_IMPRESSIONS_SQL} WHERE split = 'test')"
)

SCORE_TERMS_SQL = f"""
SELECT impression_id, linear_term, pairwise_term, tower_term, probability
FROM {_scoring_sql(_ENCODED_IMPRESSIONS_SQL, "coalesce(ad_position, 0)")}
"""

HOLDOUT_SCORES_SQL = f"""
SELECT DISTINCT impression_id, shown_at, user_id, campaign_id, restaurant_cuisine, campaign_city,
    ad_position, bid_amount, split, coalesce(click, 0) AS click, probability AS y_prob
FROM ad_impressions JOIN ({SCORE_TERMS_SQL}) USING (impression_id) WHERE split IN ('val', 'test')
"""

DEBIASED_SCORES_SQL = f"""
SELECT impression_id, ad_position, probability AS neutral_proba, calibrated AS debiased_pred_proba
FROM {_scoring_sql(_ENCODED_IMPRESSIONS_SQL, "1")}
"""

_POSITION_SWEEP_SQL = (
    f"(SELECT *, unnest(range(1, 11))::INT AS moved_to FROM {_TEST_IMPRESSIONS_SQL})"
)

POSITION_EFFECT_SQL = f"""
SELECT moved_to AS ad_position, avg(probability) AS mean_raw,
    (SELECT avg(calibrated) FROM {_scoring_sql(_TEST_IMPRESSIONS_SQL, "1")}) AS mean_debiased,
    max(mean_raw) OVER () - min(mean_raw) OVER () AS raw_spread
FROM (SELECT unnest(range(1, 11))::INT AS moved_to)
LEFT JOIN {_scoring_sql(_POSITION_SWEEP_SQL, "moved_to")} USING (moved_to) GROUP BY moved_to
"""

PAIRWISE_CONTRIBUTION_SQL = f"""
WITH scored AS MATERIALIZED (
    SELECT click, linear_term + pairwise_term + tower_term AS whole,
        linear_term + tower_term AS ablated
    FROM {_scoring_sql(_TEST_IMPRESSIONS_SQL, "coalesce(ad_position, 0)")}
)
SELECT *, full_auc - ablated_auc AS auc_drop FROM (
    SELECT row_count, auc AS full_auc,
        (SELECT auc FROM {auc_sql("scored", "", "ablated")}) AS ablated_auc
    FROM {auc_sql("scored", "", "whole")}
)
"""

FEATURE_STRENGTHS_SQL = """
SELECT *, row_number() OVER (ORDER BY strength DESC, feature)::INT AS strength_rank FROM (
    SELECT feature, 'sparse' AS kind, sqrt(sum(list_dot_product(embedding, embedding))) AS strength
    FROM model_embeddings GROUP BY feature
    UNION ALL
    SELECT unnest(['ad_position', 'bid_amount', 'norm_rating', 'cuisine_match']), 'dense',
        abs(unnest(weights))
    FROM model_layers WHERE layer = 'dense_linear'
)
"""

_PAIR_TERMS_SQL = "UNION ALL".join(f"""
    SELECT '{feature_a}' AS feature_a, '{feature_b}' AS feature_b,
        list_dot_product(a.embedding, b.embedding) AS term
    FROM {_ENCODED_IMPRESSIONS_SQL} r
    JOIN model_embeddings a ON a.feature = '{feature_a}' AND a.code = r.{feature_a}
    JOIN model_embeddings b ON b.feature = '{feature_b}' AND b.code = r.{feature_b}
    """ for feature_a, feature_b in combinations(_CATEGORICAL_FEATURES, 2))

PAIR_STRENGTHS_SQL = f"""
SELECT feature_a, feature_b, max(a.strength * b.strength) AS norm_product, avg(term) AS mean_term,
    avg(abs(term)) AS mean_abs_term,
    row_number() OVER (ORDER BY mean_abs_term DESC, feature_a, feature_b)::INT AS strength_rank
FROM ({_PAIR_TERMS_SQL})
JOIN ({FEATURE_STRENGTHS_SQL}) a ON a.feature = feature_a JOIN ({FEATURE_STRENGTHS_SQL}) b ON b.feature = feature_b
GROUP BY feature_a, feature_b
"""

_REQUESTS_CTE = """
WITH flagged AS (
    SELECT DISTINCT *, coalesce(list_transform(candidates, lambda c: c.business_id IS NULL
        OR c.campaign_id IS NULL OR c.restaurant_id IS NULL OR coalesce(c.bid, c.bid_amount) IS NULL
    ), []) AS flags
    FROM ad_requests
), checked AS (
    SELECT *, CASE WHEN len(flags) = 0 THEN 'empty'
        WHEN list_contains(flags, true) THEN 'bad_candidate'
        WHEN requested_at IS NULL THEN 'no_time'
        WHEN user_id IS NULL THEN 'no_user' ELSE 'ok' END AS status
    FROM flagged
), served AS (
    SELECT request_id, list_index, coalesce(c.cuisine, user_profile.cuisine, 0) AS cuisine,
        coalesce(c.city, page_context.city, user_profile.city, 0) AS city,
        coalesce(page_context.time_of_day, 0) AS time_of_day,
        coalesce(page_context.ad_position, 1)::DOUBLE AS ad_position,
        coalesce(c.bid, c.bid_amount) AS bid_amount, coalesce(c.norm_rating, 0) AS norm_rating,
        coalesce(c.cuisine_match, 0)::DOUBLE AS cuisine_match, c.restaurant_id AS restaurant
    FROM (
        SELECT *, unnest(candidates) AS c, generate_subscripts(candidates, 1)::INT - 1 AS list_index
        FROM checked WHERE status = 'ok'
    )
)
"""

REQUEST_STATUSES_SQL = f"""{_REQUESTS_CTE}
SELECT request_id, status, len(flags)::INT AS candidate_count,
    len(list_filter(flags, lambda flag: flag))::INT AS bad_candidates,
    list_position(flags, true) - 1 AS first_bad_index
FROM checked
"""

SERVING_FEATURES_SQL = f"{_REQUESTS_CTE} SELECT * EXCLUDE (restaurant) FROM served"

CLAMPED_CODES_SQL = _REQUESTS_CTE + "UNION ALL".join(f"""
    SELECT *, (clamped_low + clamped_high) / greatest(served, 1) AS clamped_share FROM (
        SELECT *, (SELECT count(*) FROM served) AS served,
            (SELECT count(*) FROM served WHERE {name} < 0) AS clamped_low,
            (SELECT count(*) FROM served WHERE {name} >= vocab_size) AS clamped_high
        FROM (
            SELECT feature, count(*)::INT AS vocab_size FROM model_embeddings
            WHERE feature = '{name}' GROUP BY feature
        )
    )
    """ for name in _CATEGORICAL_FEATURES)

PRICED_LISTINGS_SQL = f"""{_REQUESTS_CTE}, rated AS (
    SELECT request_id, list_index, restaurant, bid_amount AS bid,
        greatest(calibrated, 1e-12) AS predicted_ctr
    FROM {_scoring_sql("served", "1")} QUALIFY max(calibrated) OVER (PARTITION BY request_id) > 0
)
SELECT request_id, (row_number() OVER ranked)::INT AS position, restaurant, predicted_ctr,
    least(bid, coalesce(lead(bid * predicted_ctr) OVER ranked / predicted_ctr + 0.01, 0.1)) AS price
FROM rated
WINDOW ranked AS (PARTITION BY request_id ORDER BY bid * predicted_ctr DESC, bid, list_index)
"""

OUTCOME_TOTALS_SQL = f"""
WITH answers AS (
    SELECT request_id, count(*) AS ads, sum(predicted_ctr) AS clicks, sum(price) AS prices
    FROM ({PRICED_LISTINGS_SQL}) GROUP BY request_id
), outcomes AS MATERIALIZED (
    SELECT *, if(status != 'ok', status, if(ads IS NULL, 'zero_rates', 'served')) AS outcome
    FROM ({REQUEST_STATUSES_SQL}) LEFT JOIN answers USING (request_id)
)
SELECT outcome, count(request_id) AS requests,
    count(request_id) / greatest((SELECT count(*) FROM outcomes), 1) AS request_share,
    coalesce(sum(candidate_count), 0)::BIGINT AS candidates,
    coalesce(sum(ads), 0)::BIGINT AS listings, coalesce(sum(clicks), 0) AS expected_clicks,
    coalesce(sum(prices), 0) AS total_price
FROM unnest(['served', 'zero_rates', 'empty', 'bad_candidate', 'no_time', 'no_user']) o(outcome)
LEFT JOIN outcomes USING (outcome) GROUP BY outcome
"""
