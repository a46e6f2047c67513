"""DuckDB reference queries for the reporting jobs."""

from itertools import product

from slotwise.plans.shared_sql import (
    CLICK_COUNT_EXPR,
    SPECIFIC_CATEGORIES_EXPR,
    PRICE_RANGE_EXPR,
    canonical_city_sql,
    trim_sql,
)

_CATEGORIES_CTE = f"""
WITH memberships AS (
    SELECT DISTINCT business_id, unnest({SPECIFIC_CATEGORIES_EXPR}) AS category FROM businesses
), ranked AS (
    SELECT category, count(*) AS restaurant_count,
        row_number() OVER (ORDER BY count(*) DESC, category)::INT AS category_rank
    FROM memberships GROUP BY category
)
"""

TOP_CATEGORIES_SQL = f"{_CATEGORIES_CTE} SELECT * FROM ranked WHERE category_rank <= 30"

CUMULATIVE_COVERAGE_SQL = f"""{_CATEGORIES_CTE}, unions AS (
    SELECT *, (
        SELECT count(DISTINCT business_id) FROM memberships JOIN ranked larger USING (category)
        WHERE larger.category_rank <= ranked.category_rank
    ) AS covered FROM ranked
)
SELECT *, lag(coverage, 1, 0) OVER (ORDER BY category_rank) < 0.8 AS needed_for_80
FROM (SELECT *, covered / (SELECT count(*) FROM businesses) AS coverage FROM unions)
"""

HISTOGRAMS_SQL = """
WITH measured AS (
    SELECT 'stars' AS measure, 25 AS bins, stars AS x FROM businesses WHERE stars IS NOT NULL
    UNION ALL SELECT 'review_count', 80, review_count FROM businesses WHERE review_count IS NOT NULL
    UNION ALL
    SELECT 'log_review_count', 80, ln(1 + greatest(review_count::DOUBLE, 0)) FROM businesses
), ranges AS (
    SELECT measure, bins, min(x) AS low, max(x) - min(x) AS span FROM measured GROUP BY ALL
), placed AS (
    SELECT measure, if(span = 0, 0, least(floor(bins * (x - low) / span), bins - 1))::INT AS bin, x
    FROM measured JOIN ranges USING (measure, bins)
)
SELECT measure, bin, low + bin * span / bins AS lower_edge,
    low + (bin + 1) * span / bins AS upper_edge, count(x) AS business_count
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges) LEFT JOIN placed USING (measure, bin)
GROUP BY ALL
"""

PRICE_COUNTS_SQL = f"""
SELECT coalesce(({PRICE_RANGE_EXPR})::HUGEINT::VARCHAR, 'missing') AS price_range,
    count(*) AS restaurant_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM businesses GROUP BY 1
"""

_CITIES_CTE = f"""
WITH spellings AS (
    SELECT coalesce(nullif({trim_sql("city")}, ''), 'Unknown') AS raw,
        {canonical_city_sql("raw")} AS normalized
    FROM businesses
)
"""

TOP_CITIES_SQL = f"""{_CITIES_CTE}
SELECT variant, city, count(*) AS restaurant_count,
    row_number() OVER (PARTITION BY variant ORDER BY count(*) DESC, city)::INT AS city_rank
FROM (
    SELECT 'raw' AS variant, raw AS city FROM spellings
    UNION ALL SELECT 'normalized', normalized FROM spellings
) GROUP BY variant, city QUALIFY city_rank <= 20
"""

ALIAS_HITS_SQL = f"""{_CITIES_CTE}
SELECT *, (SELECT count(*) FROM spellings WHERE raw = canonical_city) AS canonical_count
FROM (
    SELECT raw AS city_alias, normalized AS canonical_city, count(*) AS alias_count
    FROM spellings WHERE raw <> normalized GROUP BY ALL
)
"""

_NUMERIC_COLUMNS = "stars review_count latitude longitude is_open price_range".split()
_PAIRWISE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS pair_count,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM numbers WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in product(_NUMERIC_COLUMNS, repeat=2)
)

CORRELATIONS_SQL = f"WITH numbers AS (SELECT *, {PRICE_RANGE_EXPR} AS price_range FROM businesses) {_PAIRWISE_CORRELATIONS_SQL}"

PROFILE_SUMMARY_SQL = f"""{_CITIES_CTE}, covering AS ({CUMULATIVE_COVERAGE_SQL})
SELECT (SELECT count(*) FROM businesses) AS business_rows,
    (SELECT count(*) FROM reviews) AS review_rows,
    (SELECT count(*) FROM site_users) AS user_rows,
    coalesce(min(category_rank) FILTER (coverage >= 0.8), count(*)) AS categories_for_80,
    coalesce(min(coverage) FILTER (coverage >= 0.8), max(coverage), 0) AS coverage_at_80,
    (SELECT 100 * avg((({PRICE_RANGE_EXPR}) IS NULL)::INT) FROM businesses) AS price_missing_pct,
    (SELECT count(DISTINCT raw) FROM spellings) AS raw_cities,
    (SELECT count(DISTINCT normalized) FROM spellings) AS normalized_cities
FROM covering
"""

_DISTINCT_IMPRESSIONS_SQL = "(SELECT DISTINCT * FROM ad_impressions)"

CTR_BY_CUISINE_SQL = f"""
SELECT coalesce(restaurant_cuisine, 'Other') AS cuisine, count(*) AS impressions,
    {CLICK_COUNT_EXPR} AS clicks, clicks / impressions AS ctr
FROM {_DISTINCT_IMPRESSIONS_SQL} GROUP BY 1
"""

MOST_CLICKED_RESTAURANTS_SQL = f"""
SELECT business_id, count(*) AS impressions, {CLICK_COUNT_EXPR} AS clicks,
    row_number() OVER (ORDER BY clicks DESC, business_id)::INT AS click_rank
FROM {_DISTINCT_IMPRESSIONS_SQL} WHERE business_id IS NOT NULL GROUP BY business_id QUALIFY click_rank <= 6
"""

DASHBOARD_SUMMARY_SQL = f"""
SELECT count(*) AS impressions, {CLICK_COUNT_EXPR} AS clicks, clicks / greatest(impressions, 1) AS ctr,
    coalesce(sum(bid_amount), 0) AS revenue, revenue / greatest(clicks, 1) AS avg_cpc
FROM {_DISTINCT_IMPRESSIONS_SQL}
"""

HOURLY_WINDOWS_SQL = f"""
SELECT campaign_id, date_trunc('hour', shown_at) AS window_start, count(*) AS impressions,
    {CLICK_COUNT_EXPR} AS clicks, coalesce(sum(bid_amount), 0) AS spend, clicks / impressions AS ctr,
    spend / greatest(clicks, 1) AS avg_cpc
FROM (SELECT DISTINCT * FROM ad_impressions) WHERE logged_at <= shown_at + INTERVAL 1 HOUR
GROUP BY 1, 2
"""
