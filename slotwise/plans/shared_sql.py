"""DuckDB expressions shared by the reference queries of several jobs."""


def trim_sql(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\p{Z}\t\n\v\f\r\x{85}]"
    return f"regexp_replace({text}, '^{whitespace}+|{whitespace}+$', '', 'g')"


def canonical_city_sql(city: str) -> str:
    """Build SQL that maps an already trimmed city name to its canonical form."""
    return f"""CASE {city} WHEN 'St. Louis' THEN 'Saint Louis'
        WHEN 'St. Petersburg' THEN 'Saint Petersburg' WHEN 'Phx' THEN 'Phoenix' ELSE {city} END"""


def parse_timestamp_sql(text: str) -> str:
    """Build SQL that parses a date or timestamp string, returning null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
        THEN try_cast({text} AS TIMESTAMP) END"""


def uniform_hash_sql(text: str) -> str:
    """Build SQL that hashes a string to a number in [0, 1) using MD5."""
    return f"(('0x' || substr(md5({text}), 1, 8))::BIGINT / 4294967296)"


def clip_sql(value: str, low: float | str, high: float | str) -> str:
    """Build SQL that clips a value to [low, high] as a double."""
    return f"least(greatest({value}, ({low})::DOUBLE), ({high})::DOUBLE)"


def logit_sql(score: str, epsilon: str = "1e-7") -> str:
    """Build SQL for the logit of a clipped probability."""
    clipped = clip_sql(score, epsilon, f"1 - {epsilon}")
    return f"ln({clipped} / (1 - {clipped}))"


def mean_log_loss_sql(score: str, epsilon: str = "1e-7") -> str:
    """Build a SQL aggregate for the mean log loss of a clipped probability against ``click``."""
    clipped = clip_sql(score, epsilon, f"1 - {epsilon}")
    return f"avg(-ln(if(click = 1, {clipped}, 1 - {clipped}))) FILTER ({score} IS NOT NULL)"


def score_bin_sql(score: str) -> str:
    """Build SQL that assigns a score to an equal-width bin, numbered 0 to 9."""
    return f"len(list_filter(range(1, 10), lambda edge: edge * 0.1::DOUBLE <= {score}))::INT"


def calibration_error_sql(score: str) -> str:
    """Build a SQL aggregate for the expected calibration error of a score against ``click``."""
    bin_errors = [
        f"abs(coalesce(sum(click - {score}) FILTER ({score_bin_sql(score)} = {bin_index}), 0))"
        for bin_index in range(10)
    ]
    return f"(({' + '.join(bin_errors)}) / greatest(count(*), 1))"


def auc_sql(source: str, keys: str, score: str) -> str:
    """Build a subquery for ``row_count`` and average-rank AUC by ``keys`` (overall if empty)."""
    key_prefix = f"{keys}," if keys else ""
    return f"""(
        SELECT {key_prefix} count(*) AS row_count,
            (sum(place * click) - sum(click) * (sum(click) + 1) / 2)
                / nullif(sum(click) * sum(1 - click), 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {key_prefix} true ORDER BY {score})
                + (count(*) OVER (PARTITION BY {key_prefix} {score}) - 1) / 2 AS place
            FROM {source}
        ) {f"GROUP BY {keys}" if keys else ""}
    )"""


CLICK_COUNT_EXPR = "count(*) FILTER (click = 1)"

SPECIFIC_CATEGORIES_EXPR = f"""list_filter(
    list_transform(string_split(categories, ','), lambda entry: {trim_sql("entry")}),
    lambda entry: entry <> '' AND lower(entry) <> 'restaurants'
)"""

PRICE_RANGE_EXPR = rf"""list_filter([trunc(try_cast(regexp_extract(
    trim(trim({trim_sql("attributes['RestaurantsPriceRange2']")}, ''''), '"'),
    '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
) AS DOUBLE)) + 0], lambda price: isfinite(price))[1]"""
