"""Transform sponsored listing requests into ranked and priced listings.

A request stores its candidates in a single row, so they are known to fit in one task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    greatest,
    isnull,
    lit,
    posexplode,
    transform,
    when,
    zeroifnull,
)

from slotwise.functions.money import per_unit, sum_or_zero
from slotwise.operators.auction import (
    AuctionRules,
    auction_short_requests,
    quality_ranking,
)
from slotwise.operators.encoding import FeatureSet
from slotwise.operators.reshape import aggregate_rows
from slotwise.operators.skew import apply_by_group_size

# Lower bound on served CTRs, because pricing divides by them.
MIN_CLICK_RATE = 1e-12
# Scoring up to this many duplicates of a request is cheaper than an extra shuffle to deduplicate.
MAX_COPIES = 100
REQUIRED_CANDIDATE_FIELDS = ("business_id", "campaign_id", "restaurant_id")
LISTING_FIELDS = ("request_id", "list_index", "restaurant", "bid")
# Possible request outcomes: served, dropped after scoring, or rejected as invalid.
OUTCOMES = ("served", "zero_rates", "empty", "bad_candidate", "no_time", "no_user")


def _candidate_bid(candidate: Column) -> Column:
    return coalesce(candidate["bid"], candidate["bid_amount"])


def _is_invalid_candidate(candidate: Column) -> Column:
    is_invalid = _candidate_bid(candidate).isNull()
    for name in REQUIRED_CANDIDATE_FIELDS:
        is_invalid |= candidate[name].isNull()
    return is_invalid


def _candidate_count() -> Column:
    return coalesce(array_size("candidates"), lit(0))


def request_status() -> Column:
    """Return ``ok`` or the first rejection reason. Any invalid candidate rejects the request."""
    return (
        when(_candidate_count() == 0, "empty")
        .when(exists("candidates", _is_invalid_candidate), "bad_candidate")
        .when(col("requested_at").isNull(), "no_time")
        .when(col("user_id").isNull(), "no_user")
        .otherwise("ok")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's status, total and invalid candidate counts, and first invalid index."""
    first_invalid = array_position(
        transform("candidates", _is_invalid_candidate), True
    ).cast("int")
    invalid_count = coalesce(
        array_size(F.filter("candidates", _is_invalid_candidate)), lit(0)
    )
    return requests.select(
        "request_id",
        request_status().alias("status"),
        _candidate_count().alias("candidate_count"),
        invalid_count.alias("bad_candidates"),
        when(first_invalid > 0, first_invalid - 1).alias("first_bad_index"),
    ).distinct()


def each_request_once(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``."""
    return requests.dropDuplicates(["request_id"])


def deduplicate_heavy_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate only the requests that occur more than ``MAX_COPIES`` times."""
    return apply_by_group_size(
        requests, ["request_id"], lambda df: df, each_request_once, MAX_COPIES
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that pass validation."""
    return requests.where(request_status() == "ok")


def scorable_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests for scoring, with heavily duplicated ones reduced to one row."""
    return valid_requests(deduplicate_heavy_requests(requests))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests, with their status as ``reason``."""
    return requests.withColumn("reason", request_status()).where(col("reason") != "ok")


def explode_candidates(requests: DataFrame) -> DataFrame:
    """Explode to one row per ``candidate``, with its ``list_index``, ``restaurant`` and ``bid``."""
    exploded = requests.select(
        "*", posexplode("candidates").alias("list_index", "candidate")
    )
    candidate = col("candidate")
    return exploded.drop("candidates").withColumns(
        {"restaurant": candidate["restaurant_id"], "bid": _candidate_bid(candidate)}
    )


def coalesce_feature(candidates: DataFrame, name: str) -> Column:
    """Coalesce a field from the candidate, page context, then user profile; null if absent."""
    sources = [
        col(source)[name]
        for source in ("candidate", "page_context", "user_profile")
        if name in candidates.schema[source].dataType.names
    ]
    return coalesce(*sources, lit(None))


def with_serving_features(candidates: DataFrame, features: FeatureSet) -> DataFrame:
    """Add each model feature via ``coalesce_feature``, using 0 for missing or unparseable values.

    The bid always comes from the candidate. The position comes from the page and defaults to 1.
    """
    position = coalesce("page_context.ad_position", lit(1))
    overrides = {"bid_amount": col("bid"), "ad_position": position}

    def build_feature(name: str, data_type: str) -> Column:
        raw_value = (
            overrides[name] if name in overrides else coalesce_feature(candidates, name)
        )
        return coalesce(raw_value.try_cast(data_type), lit(0)).alias(name)

    codes = [build_feature(name, "int") for name in features.sparse]
    return candidates.select(
        "*", *codes, *[build_feature(name, "double") for name in features.dense]
    )


def count_out_of_vocab_codes(
    df: DataFrame, vocab_sizes: Mapping[str, int]
) -> DataFrame:
    """Count the served codes outside the model's vocabulary for each categorical feature."""

    def build_metrics(name: str) -> dict:
        low_count = count_if(col(name) < 0)
        high_count = count_if(col(name) >= vocab_sizes[name])
        return {
            "feature": name,
            "vocab_size": vocab_sizes[name],
            "served": count("*"),
            "clamped_low": low_count,
            "clamped_high": high_count,
            "clamped_share": per_unit(low_count + high_count, count("*")),
        }

    return aggregate_rows(df, map(build_metrics, vocab_sizes))


def zero_ctr_requests(scored: DataFrame) -> DataFrame:
    """Return the requests where no candidate has a positive click ``rate``, with a ``reason``."""
    max_rates = scored.groupBy("request_id").agg(F.max("rate").alias("rate"))
    return max_rates.where(col("rate") <= 0).select(
        "request_id", lit("zero_rates").alias("reason")
    )


def price_listings(
    scored: DataFrame, rules: AuctionRules = AuctionRules(slots=None)
) -> DataFrame:
    """Deduplicate, rank and price ``explode_candidates`` rows scored with a click ``rate``.

    Other columns are preserved. Requests in ``zero_ctr_requests`` get no listings.
    """
    columns = scored.drop("rate").columns
    floored_ctr = greatest("rate", lit(MIN_CLICK_RATE))
    ads = (
        scored.repartition("request_id")
        .groupBy(*columns)
        .agg(F.max("rate").alias("rate"))
        .withColumn("best_rate", F.max("rate").over(Window.partitionBy("request_id")))
        .where(col("best_rate") > 0)
        .select(*columns, floored_ctr.alias("predicted_ctr"))
    )
    return auction_short_requests(ads, rules, quality_ranking())


def request_outcomes(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per request with its ``outcome``, candidate count and listing totals."""
    listing_totals = listings.groupBy("request_id").agg(
        count("*").alias("listings"),
        F.sum("predicted_ctr").alias("expected_clicks"),
        F.sum("price").alias("total_price"),
    )
    outcome = (
        when(col("status") != "ok", col("status"))
        .when(isnull("listings"), "zero_rates")
        .otherwise("served")
    )
    joined = validate_requests(requests).join(listing_totals, "request_id", "left")
    return joined.select(
        *listing_totals.columns, "candidate_count", outcome.alias("outcome")
    )


def outcome_totals(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``request_outcomes`` to one row for each of ``OUTCOMES``, including empty ones."""

    def build_metrics(outcome: str) -> dict:
        has_outcome = col("outcome") == outcome
        return {
            "outcome": outcome,
            "requests": count_if(has_outcome),
            "request_share": per_unit(count_if(has_outcome), count("*")),
            "candidates": zeroifnull(F.sum(when(has_outcome, col("candidate_count")))),
            "listings": zeroifnull(F.sum(when(has_outcome, col("listings")))),
            "expected_clicks": sum_or_zero(when(has_outcome, col("expected_clicks"))),
            "total_price": sum_or_zero(when(has_outcome, col("total_price"))),
        }

    return aggregate_rows(outcomes, map(build_metrics, OUTCOMES))
