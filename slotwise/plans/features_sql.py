"""DuckDB reference queries for the feature jobs."""

from slotwise.plans.shared_sql import (
    SPECIFIC_CATEGORIES_EXPR,
    PRICE_RANGE_EXPR,
    parse_timestamp_sql,
    trim_sql,
)

_SCALED_FEATURES = """
    rating_vs_city_avg restaurant_log_review_count price_range avg_rating_given
    user_log_review_count account_age_years
""".split()
_SCALERS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, avg({name}) AS mean,
        if(stddev_pop({name}) = 0, 1, stddev_pop({name})) AS scale FROM described_reviews"""
    for name in _SCALED_FEATURES
)


def _interaction_features_sql(interactions: str, id_column: str) -> str:
    return f"""
    SELECT {id_column}, coalesce(r.city, 'Unknown') AS city,
        coalesce(primary_cuisine, 'Other') AS primary_cuisine,
        coalesce(if(u.review_count >= 3, t.top_cuisine_preference, NULL), c.top_cuisine, 'Other')
            AS top_cuisine_preference,
        CASE WHEN hour(moment) < 5 THEN 'late_night' WHEN hour(moment) < 11 THEN 'morning'
            WHEN hour(moment) < 15 THEN 'lunch' WHEN hour(moment) < 20 THEN 'evening'
            ELSE 'night' END AS time_of_day,
        dayname(moment) AS day_of_week, (isodow(moment) >= 6)::INT AS is_weekend,
        coalesce(price_missing, 1) AS price_missing,
        coalesce(rating_vs_city_avg, 0) AS rating_vs_city_avg,
        coalesce(r.log_review_count, 0) AS restaurant_log_review_count,
        coalesce(price_range, 2) AS price_range,
        coalesce(avg_rating_given, 3.5) AS avg_rating_given,
        coalesce(u.log_review_count, 0) AS user_log_review_count,
        coalesce(account_age_years, 0) AS account_age_years
    FROM {interactions}
    LEFT JOIN priced r USING (business_id)
    LEFT JOIN users u USING (user_id)
    LEFT JOIN tastes t USING (user_id)
    LEFT JOIN city_cuisines c ON c.city = coalesce(r.city, 'Unknown')
    """


def _code_lookup_sql(feature: str, value_expr: str) -> str:
    return (
        f"(SELECT code FROM codes WHERE feature = '{feature}' AND value = {value_expr})"
    )


_PROFILE_CTES = f"""
WITH valid_businesses AS (
    SELECT business_id, coalesce(nullif({trim_sql("city")}, ''), 'Unknown') AS city, stars,
        review_count, {PRICE_RANGE_EXPR} AS stated_price, {SPECIFIC_CATEGORIES_EXPR} AS entries
    FROM businesses
    WHERE businesses.city IS NOT NULL AND stars IS NOT NULL AND review_count IS NOT NULL
), longest_entries AS (
    SELECT business_id, first(entry ORDER BY length(entry) DESC, lower(entry) DESC, place) AS entry
    FROM (
        SELECT business_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM valid_businesses
    ) GROUP BY business_id
), restaurants AS (
    SELECT business_id, city, coalesce(entry, 'Other') AS raw_cuisine,
        if(count(*) OVER (PARTITION BY raw_cuisine) < 50, 'Other', raw_cuisine) AS primary_cuisine,
        stars - avg(stars) OVER (PARTITION BY city) AS rating_vs_city_avg,
        ln(1 + greatest(review_count::DOUBLE, 0)) AS log_review_count, stated_price
    FROM valid_businesses LEFT JOIN longest_entries USING (business_id)
), priced AS (
    SELECT *, (stated_price IS NULL)::INT AS price_missing, coalesce(
        stated_price,
        nullif(median(stated_price) OVER (PARTITION BY city, primary_cuisine), 0),
        nullif(median(stated_price) OVER (PARTITION BY city), 0),
        nullif(median(stated_price) OVER (PARTITION BY primary_cuisine), 0),
        nullif(median(stated_price) OVER (), 0),
        2
    ) AS price_range
    FROM restaurants
), city_cuisines AS (
    SELECT city, primary_cuisine AS top_cuisine, count(*) AS business_count
    FROM restaurants GROUP BY city, primary_cuisine
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY business_count DESC, top_cuisine) = 1
), valid_reviews AS (
    SELECT *, {parse_timestamp_sql("review_date")} AS moment FROM reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
        AND moment IS NOT NULL
), users AS (
    SELECT user_id, count(stars) AS review_count,
        coalesce(avg(stars), (SELECT avg(stars) FROM valid_reviews), 3.5) AS avg_rating_given,
        ln(1 + count(stars)) AS log_review_count,
        floor((epoch((SELECT coalesce(max(moment), now()::TIMESTAMP) FROM valid_reviews))
            - epoch(since)) / 86400) / 365.25 AS account_age_years
    FROM (SELECT user_id, {parse_timestamp_sql("member_since")} AS since FROM site_users)
    LEFT JOIN valid_reviews USING (user_id)
    WHERE since IS NOT NULL GROUP BY user_id, since
), tastes AS (
    SELECT user_id, primary_cuisine AS top_cuisine_preference,
        count(primary_cuisine) AS cuisine_reviews
    FROM users LEFT JOIN (valid_reviews JOIN restaurants USING (business_id)) USING (user_id)
    GROUP BY user_id, primary_cuisine
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY cuisine_reviews DESC, primary_cuisine
    ) = 1
), codes AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value)::INT - 1 AS code
    FROM (
        SELECT unnest(['primary_cuisine', 'top_cuisine_preference']) AS feature, value
        FROM (SELECT primary_cuisine AS value FROM restaurants UNION SELECT 'Other')
        UNION SELECT 'city_encoded', city FROM restaurants
        UNION SELECT 'city_encoded', 'Unknown'
    )
    UNION ALL SELECT 'time_of_day',
        unnest(['morning', 'lunch', 'evening', 'night', 'late_night']), unnest(range(5))::INT
    UNION ALL SELECT 'day_of_week',
        unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']),
        unnest(range(7))::INT
), described_reviews AS ({_interaction_features_sql("valid_reviews", "review_id")}
), scalers AS ({_SCALERS})
"""

RESTAURANT_FEATURES = (
    f"{_PROFILE_CTES} SELECT * EXCLUDE (stated_price) FROM restaurants"
)

IMPUTED_PRICES = (
    f"{_PROFILE_CTES} SELECT business_id, price_range, price_missing FROM priced"
)

MEDIAN_PRICES = f"""{_PROFILE_CTES}
SELECT ['city_cuisine', 'city', 'cuisine', 'all'][grouping(city, primary_cuisine) + 1] AS level,
    coalesce(city, '') AS city, coalesce(primary_cuisine, '') AS primary_cuisine,
    count(*) AS business_count, count(stated_price) AS priced_count,
    median(stated_price) AS median_price
FROM restaurants GROUP BY CUBE (city, primary_cuisine) HAVING count(*) > 0
"""

CITY_CUISINES = f"{_PROFILE_CTES} SELECT * FROM city_cuisines"

USER_FEATURES = f"{_PROFILE_CTES} SELECT * FROM users"

USER_CUISINES = f"{_PROFILE_CTES} SELECT * FROM tastes"

VOCABULARIES = f"{_PROFILE_CTES} SELECT * FROM codes"

INTERACTION_FEATURES = f"{_PROFILE_CTES} SELECT * FROM described_reviews"

STORE_CONFIGURATION = f"""{_PROFILE_CTES}
SELECT feature, 'sparse' AS feature_type, count(*) AS vocab_size, 8 AS embedding_dim,
    NULL::DOUBLE AS scaler_mean, NULL::DOUBLE AS scaler_scale
FROM codes GROUP BY feature
UNION ALL SELECT unnest(['price_missing', 'is_weekend']), 'dense', NULL, 0, NULL, NULL
UNION ALL SELECT feature, 'dense', NULL, 0, mean, scale FROM scalers
"""

_KNOWN_IMPRESSIONS = """(
    SELECT impression_id, user_id, business_id, shown_at AS moment FROM ad_impressions
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL
)"""
_STANDARDIZED_COLUMNS = ", ".join(
    f"(SELECT (d.{name} - mean) / scale FROM scalers WHERE feature = '{name}') AS {name}"
    for name in _SCALED_FEATURES
)

TRANSFORMED_IMPRESSIONS_SQL = f"""{_PROFILE_CTES}
SELECT impression_id, {_code_lookup_sql("primary_cuisine", "d.primary_cuisine")} AS primary_cuisine,
    {_code_lookup_sql("city_encoded", "d.city")} AS city_encoded,
    {_code_lookup_sql("top_cuisine_preference", "d.top_cuisine_preference")} AS top_cuisine_preference,
    {_code_lookup_sql("time_of_day", "d.time_of_day")} AS time_of_day,
    {_code_lookup_sql("day_of_week", "d.day_of_week")} AS day_of_week,
    is_weekend, price_missing, {_STANDARDIZED_COLUMNS}
FROM ({_interaction_features_sql(_KNOWN_IMPRESSIONS, "impression_id")}) d
"""

ENRICHED_IMPRESSIONS_SQL = f"""{_PROFILE_CTES}
SELECT impression_id, coalesce(rating_vs_city_avg, 0) AS fe_rating_vs_city_avg,
    coalesce(r.log_review_count, 0) AS fe_restaurant_log_review_count,
    coalesce(price_range, 2) AS fe_price_range, coalesce(price_missing, 1) AS fe_price_missing,
    {_code_lookup_sql("primary_cuisine", "coalesce(primary_cuisine, 'Other')")} AS fe_primary_cuisine_idx,
    {_code_lookup_sql("city_encoded", "coalesce(city, 'Unknown')")} AS fe_city_idx,
    coalesce(avg_rating_given, 3.5) AS fe_avg_rating_given,
    coalesce(u.log_review_count, 0) AS fe_user_log_review_count,
    coalesce(account_age_years, 0) AS fe_account_age_years,
    {_code_lookup_sql("top_cuisine_preference", "coalesce(top_cuisine_preference, 'Other')")}
        AS fe_top_cuisine_preference_idx
FROM ad_impressions
LEFT JOIN priced r USING (business_id)
LEFT JOIN users u USING (user_id)
LEFT JOIN tastes USING (user_id)
"""

MATCH_FEATURES_SQL = f"""{_PROFILE_CTES}, visited_cities AS (
    SELECT user_id, city, count(*) AS visits, sum(price_range) AS prices
    FROM valid_reviews JOIN priced USING (business_id) GROUP BY user_id, city
), homes AS (
    SELECT user_id, first(city ORDER BY visits DESC, city) AS home,
        sum(prices) / sum(visits) AS usual_price
    FROM visited_cities GROUP BY user_id
), usual_cuisines AS (
    SELECT user_id, primary_cuisine AS usual_cuisine
    FROM valid_reviews JOIN priced USING (business_id) GROUP BY user_id, primary_cuisine
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, primary_cuisine) = 1
)
SELECT impression_id,
    coalesce(nullif(primary_cuisine, 'Other') = usual_cuisine, false)::INT AS cuisine_match,
    coalesce(nullif(city, 'Unknown') = home, false)::INT AS city_match,
    abs(price_range - usual_price) AS price_distance
FROM (SELECT impression_id, user_id, business_id FROM ad_impressions)
LEFT JOIN priced USING (business_id)
LEFT JOIN homes USING (user_id) LEFT JOIN usual_cuisines USING (user_id)
"""
