"""DuckDB reference queries for the preparation jobs."""

from slotwise.plans.shared_sql import (
    CLICK_COUNT_EXPR,
    canonical_city_sql,
    parse_timestamp_sql,
    trim_sql,
    uniform_hash_sql,
)

LINE_STATUSES_SQL = f"""
WITH documents AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line END::JSON AS document,
        '$.' || replace(source_file, '.json', '_id') AS id_path
    FROM dump_lines
), identified AS (
    SELECT *, CASE WHEN json_type(document, id_path) = 'VARCHAR'
        THEN json_extract_string(document, id_path) END AS record_id
    FROM documents
), latest AS (
    SELECT * FROM identified WHERE record_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY source_file, record_id)
), kept_businesses AS (
    SELECT * FROM latest WHERE source_file = 'business.json' AND list_contains(list_transform(
        string_split(json_extract_string(document, '$.categories'), ','),
        lambda entry: lower({trim_sql("entry")})
    ), 'restaurants')
), kept_reviews AS (
    SELECT * FROM latest WHERE source_file = 'review.json'
    AND json_extract_string(document, '$.business_id') IN (SELECT record_id FROM kept_businesses)
), kept AS (
    SELECT line_id, {canonical_city_sql(trim_sql("json_extract_string(document, '$.city')"))} AS city
    FROM kept_businesses
    UNION ALL SELECT line_id, NULL FROM kept_reviews
    UNION ALL SELECT line_id, NULL FROM latest WHERE source_file = 'user.json'
    AND record_id IN (SELECT json_extract_string(document, '$.user_id') FROM kept_reviews)
)
SELECT identified.line_id, source_file, record_id,
    CASE WHEN record_id IS NULL THEN 'malformed'
        WHEN identified.line_id NOT IN (SELECT line_id FROM latest) THEN 'superseded'
        WHEN kept.line_id IS NOT NULL THEN 'kept' ELSE 'out_of_scope' END AS outcome,
    city
FROM identified LEFT JOIN kept ON identified.line_id = kept.line_id
"""

_AUDITED_COLUMNS = {
    "businesses": ("business_id", "city", "categories", "stars", "review_count"),
    "reviews": ("review_id", "user_id", "business_id", "stars", "review_date"),
    "site_users": ("user_id", "member_since"),
}


def _column_audit_sql(table: str, column: str) -> str:
    is_date = column in ("review_date", "member_since")
    bad_date_expr = (
        f"{column} IS NOT NULL AND {parse_timestamp_sql(column)} IS NULL"
        if is_date
        else "false"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count,
        100 * null_count / nullif(row_count, 0) AS missing_pct,
        count(*) FILTER ({bad_date_expr}) AS bad_date_count,
        '{column}' = 'categories' OR null_count + bad_date_count = 0 AS passed
    FROM {table}
    """


COLUMN_AUDIT_SQL = "UNION ALL".join(
    _column_audit_sql(table, column)
    for table, columns in _AUDITED_COLUMNS.items()
    for column in columns
)

SPLIT_SIZES_SQL = f"""
SELECT split_name, count(impression_id) AS row_count, {CLICK_COUNT_EXPR} AS clicks,
    clicks / nullif(row_count, 0) AS ctr,
    min(shown_at) AS first_shown_at, max(shown_at) AS last_shown_at
FROM (SELECT unnest(['train', 'val', 'test', 'trainval', 'unassigned']) AS split_name)
LEFT JOIN (
    SELECT *, unnest(CASE WHEN split IN ('train', 'val') THEN [split, 'trainval']
        WHEN split = 'test' THEN ['test'] ELSE ['unassigned'] END) AS split_name
    FROM ad_impressions
) USING (split_name)
GROUP BY split_name
"""

_CONTEXT_FEATURES = (
    "ad_position time_of_day day_of_week cuisine_match is_evening is_weekend".split()
)

CONTEXT_PROFILE_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS feature, coalesce({name}::VARCHAR, 'nan') AS value, count(*) AS row_count,
        {CLICK_COUNT_EXPR} AS clicks, count(*) - count(click) AS unlabelled, clicks / row_count AS ctr,
        count(*) / sum(count(*)) OVER () AS row_share
    FROM ad_impressions GROUP BY 2
    """ for name in _CONTEXT_FEATURES)

TEMPORAL_SPLITS_SQL = """
WITH cuts AS (
    SELECT times[(70 * len(times) + 99) // 100] AS train_end,
        times[(85 * len(times) + 99) // 100] AS val_end
    FROM (SELECT list(shown_at ORDER BY shown_at) AS times FROM ad_impressions)
)
SELECT impression_id, shown_at,
    CASE WHEN shown_at <= (SELECT train_end FROM cuts) THEN 'train'
        WHEN shown_at <= (SELECT val_end FROM cuts) THEN 'val' ELSE 'test' END AS new_split
FROM ad_impressions
"""

SAMPLED_REVIEWS_SQL = "UNION ALL".join(f"""(
    SELECT {size} AS max_reviews, *
    FROM (SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews)
    ORDER BY md5('42:' || review_id), review_id LIMIT {size}
    )""" for size in (500_000, 1000))

SAMPLED_IMPRESSIONS_SQL = f"""
SELECT impression_id, split, click FROM ad_impressions
WHERE split IN ('train', 'val') AND {uniform_hash_sql("'42:' || impression_id")} < 0.15
"""

_CATEGORICAL_COLUMNS = """
    restaurant_city restaurant_cuisine campaign_id campaign_city campaign_cuisine time_of_day
    day_of_week
""".split()
_NUMERIC_COLUMNS = """
    ad_position bid_amount norm_rating price_distance cuisine_match is_evening is_weekend
""".split()

_LABEL_ENCODING_EXPRS = [
    f"dense_rank() OVER (ORDER BY coalesce({c}, 'nan')) - 1 AS {c}"
    for c in _CATEGORICAL_COLUMNS
]
_FILL_NULL_EXPRS = [
    f"coalesce({name}, 0)::DOUBLE AS {name}" for name in _NUMERIC_COLUMNS
]

ENCODED_IMPRESSIONS_SQL = f"""
SELECT impression_id, split, {", ".join(_LABEL_ENCODING_EXPRS + _FILL_NULL_EXPRS)}, coalesce(click, 0) AS click
FROM ad_impressions
"""

FEATURE_CONFIGURATION_SQL = " UNION ALL ".join(
    [f"""SELECT '{name}' AS feature, 'sparse' AS feature_type,
            greatest(count(DISTINCT coalesce({name}, 'nan')), 1) AS vocab_size, 8 AS embedding_dim
        FROM ad_impressions""" for name in _CATEGORICAL_COLUMNS]
    + [f"SELECT '{name}', 'dense', NULL, 0" for name in _NUMERIC_COLUMNS]
)

_FIT_ROWS_WINDOW = "FILTER (split IN ('train', 'val')) OVER ()"
_SCALING_EXPRS = [
    f"""({name} - avg({name}) {_FIT_ROWS_WINDOW})
        / coalesce(nullif(stddev_pop({name}) {_FIT_ROWS_WINDOW}, 0), 1) AS {name}"""
    for name in _NUMERIC_COLUMNS
    if name != "cuisine_match"
]

STANDARDIZED_IMPRESSIONS_SQL = (
    f"SELECT impression_id, split, {', '.join(_SCALING_EXPRS)} FROM ad_impressions"
)
