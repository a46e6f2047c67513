"""Run auctions day by day, so that exhausted budgets affect later winners and prices.

Budgets make campaigns interdependent: when one drops out, its competitors pay less. Settling once
a day preserves that effect while still auctioning all of a day's requests in parallel.
"""

from datetime import date
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from slotwise.functions.draws import checksum
from slotwise.functions.money import TOLERANCE
from slotwise.operators.auction import (
    AD_COLUMNS,
    AuctionRules,
    is_eligible,
    run_auctions,
)
from slotwise.operators.skew import lookup_join
from slotwise.sources import files
from slotwise.sources.tables import create_local_df
from slotwise.sources.workspace import stage

BALANCE_SCHEMA = """
    campaign_id string, budget double, impressions bigint, spend double, total_spend double,
    balance double, exhausted boolean
"""


def run_daily_auctions(
    candidates: DataFrame,
    campaigns: DataFrame,
    ledger_path: str,
    rules: AuctionRules = AuctionRules(),
    end_date: date | None = None,
) -> DataFrame:
    """Run each day's auctions through ``end_date`` and return every campaign's end-of-day balances.

    Each day's balances form one partition of the table at ``ledger_path``, derived from the
    previous partition. A rerun recomputes from the first day whose bids changed, or from the start
    if budgets or rules changed, so it matches a fresh run and never charges a day twice. A campaign
    that starts a day with budget remaining participates for that entire day.
    """
    spark = candidates.sparkSession
    ads = _with_request_day(candidates)
    balances = _opening_balances(campaigns)
    checksums_by_day = dict(ads.groupBy("day").agg(checksum(*ads.columns)).collect())
    # Late-arriving rows can move requests to an earlier day, leaving a stored day with no bids.
    stored_days = (
        name.removeprefix("day=") for name in files.list_directory(spark, ledger_path)
    )
    all_days = {*checksums_by_day, *map(date.fromisoformat, stored_days)}
    days = sorted(day for day in all_days if end_date is None or day <= end_date)

    (budget_checksum,) = balances.agg(checksum(*balances.columns)).first()
    input_hash = sha256(repr((rules, budget_checksum)).encode())
    partition_paths = {day: files.join_path(ledger_path, f"day={day}") for day in days}
    marker_paths = {}
    for day in days:
        input_hash.update(repr((day, checksums_by_day.get(day))).encode())
        # An empty success marker, written last and named with a hash of all inputs up to this day.
        marker_paths[day] = files.join_path(
            partition_paths[day], f"_settled_{input_hash.hexdigest()}"
        )
    pending_days = [day for day in days if not files.exists(spark, marker_paths[day])]

    pending_ads = stage(ads.where(col("day").isin(pending_days)), "day")
    for day in days:
        if day in pending_days:
            settled = _settle_day(pending_ads.where(col("day") == day), balances, rules)
            settled.write.parquet(partition_paths[day], mode="overwrite")
            files.write_bytes(spark, marker_paths[day], b"")
        balances = spark.read.schema(BALANCE_SCHEMA).parquet(partition_paths[day])

    ledger_schema = f"{BALANCE_SCHEMA}, day date"
    if not days:
        return create_local_df(spark, [], ledger_schema)
    return (
        spark.read.schema(ledger_schema)
        .option("basePath", ledger_path)
        .parquet(*partition_paths.values())
    )


def _with_request_day(candidates: DataFrame) -> DataFrame:
    """Return eligible candidates with the ``day`` of their request's earliest row, eligible or not.

    Only requests whose rows span midnight need a lookup.
    """
    row_date = col("requested_at").cast("date")
    multi_day_requests = (
        candidates.groupBy("request_id")
        .agg(F.min(row_date).alias("first_day"), F.max(row_date).alias("last_day"))
        .where(col("first_day") < col("last_day"))
    )
    with_first_day = lookup_join(
        candidates.where(is_eligible()), multi_day_requests, ["request_id"]
    )
    return with_first_day.select(
        *AD_COLUMNS, "campaign_id", coalesce("first_day", row_date).alias("day")
    )


def _is_exhausted(budget: Column, spent: Column) -> Column:
    return budget.isNotNull() & (budget - spent <= TOLERANCE)


def _opening_balances(campaigns: DataFrame) -> DataFrame:
    budget = col("remaining_budget")
    spent = lit(0.0)
    return campaigns.select(
        "campaign_id",
        budget.alias("budget"),
        spent.alias("total_spend"),
        _is_exhausted(budget, spent).alias("exhausted"),
    )


def _settle_day(
    candidates: DataFrame, balances: DataFrame, rules: AuctionRules
) -> DataFrame:
    exhausted_campaigns = balances.where("exhausted").select("campaign_id")
    active_candidates = lookup_join(
        candidates, exhausted_campaigns, ["campaign_id"], "left_anti"
    )
    charges = run_auctions(
        active_candidates, rules, carry=["campaign_id"], census=candidates
    ).select("campaign_id", "price", col("price").alias("total_spend"))
    budget = col("budget")
    spent = col("total_spend")
    return (
        balances.select("campaign_id", "budget", "total_spend")
        .unionByName(charges, allowMissingColumns=True)
        .groupBy("campaign_id")
        .agg(
            F.max("budget").alias("budget"),
            count("price").alias("impressions"),
            coalesce(F.sum("price"), lit(0.0)).alias("spend"),
            F.sum("total_spend").alias("total_spend"),
        )
        .withColumn(
            "balance", when(budget.isNotNull(), greatest(budget - spent, lit(0.0)))
        )
        .withColumn("exhausted", _is_exhausted(budget, spent))
    )
