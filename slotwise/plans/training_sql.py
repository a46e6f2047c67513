"""DuckDB reference query for the only training job with a unique solution."""

# The intercept is found by bisection.
DECLARED_SCORES_SQL = """
WITH RECURSIVE effects AS MATERIALIZED (
    SELECT impression_id, coalesce(click, 0) AS click,
        coalesce(restaurant_city = campaign_city, false)::INT AS city_match,
        2 * coalesce(cuisine_match, 0) + 1.2 * coalesce(norm_rating, 0) + 3 / ad_position
            - 0.8 * coalesce(price_distance, 0) + 0.5 * coalesce(is_evening, 0) + city_match
            + 0.6 * ln(1 + greatest(review_count::DOUBLE, 0))
            + 0.8 * coalesce(cuisine_match * is_evening, 0) AS z
    FROM ad_impressions LEFT JOIN businesses USING (business_id) WHERE ad_position >= 1
), guesses AS (
    SELECT 0::DOUBLE AS guess, 64::DOUBLE AS reach FROM effects HAVING min(click) < max(click)
    UNION ALL
    SELECT guess + reach * sign(sum(click - 1 / (1 + exp(-(guess + z))))), reach / 2
    FROM guesses JOIN effects ON reach > 1e-13 GROUP BY guess, reach
)
SELECT impression_id, city_match, intercept, 1 / (1 + exp(-(intercept + z))) AS declared_ctr
FROM (SELECT *, (SELECT arg_min(guess, reach) FROM guesses) AS intercept FROM effects)
"""
