"""Daily budget enforcement, hourly metrics and pacing for each campaign and day."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from slotwise.functions.bids import MAX_PACED_BID, MIN_BID, paced_value_bid
from slotwise.functions.calendar import HOURS_PER_DAY
from slotwise.functions.money import CLICK_VALUE, per_unit, sum_or_zero
from slotwise.functions.nested import aliased_columns
from slotwise.functions.pacing import Pacer, SmoothedPacer, pacer_states
from slotwise.operators.budget_gate import apply_budget_gate
from slotwise.operators.ordering import cumulative_window
from slotwise.operators.skew import MAX_GROUP_ROWS, lookup_join

CAMPAIGN_DAY = ["campaign_id", "day"]


def click_value() -> Column:
    """Return the campaign's ``value_per_click``, or the default if it is null."""
    return coalesce(col("value_per_click"), lit(CLICK_VALUE))


def paced_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return ``budget`` and ``click_value`` for campaigns with a positive daily budget."""
    return campaigns.where(col("daily_budget") > 0).select(
        "campaign_id",
        col("daily_budget").alias("budget"),
        click_value().alias("click_value"),
    )


def _apply_daily_budgets(
    impressions: DataFrame, budgets: DataFrame, how: str, max_group_rows: int
) -> DataFrame:
    charges = impressions.where(col("bid_amount") >= 0).select(
        "impression_id",
        "campaign_id",
        col("shown_at").cast("date").alias("day"),
        "shown_at",
        col("bid_amount").alias("price"),
        "click",
    )
    return apply_budget_gate(
        lookup_join(charges, budgets, ["campaign_id"], how),
        CAMPAIGN_DAY,
        ["shown_at", "impression_id"],
        max_group_rows=max_group_rows,
    )


def gate_impressions(
    impressions: DataFrame, campaigns: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Accept or reject impressions in time order against each campaign's daily budget.

    Duplicates count once. Campaigns that are missing from ``campaigns`` or have a null budget are
    unlimited; negative budgets are treated as 0.
    """
    budget = when(col("daily_budget") < 0, 0.0).otherwise(col("daily_budget"))
    budgets = campaigns.select("campaign_id", budget.alias("budget"))
    return _apply_daily_budgets(impressions, budgets, "left", max_group_rows)


def gate_paced_impressions(
    impressions: DataFrame, campaigns: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Apply daily budgets as in ``gate_impressions``, keeping only the ``paced_campaigns``."""
    return _apply_daily_budgets(
        impressions, paced_campaigns(campaigns), "inner", max_group_rows
    )


def aggregate_hourly_arrays(
    df: DataFrame, keys: Sequence[str], hour: Column, metrics: Mapping[str, Column]
) -> DataFrame:
    """Aggregate each metric into an array of 24 hourly values per group, with 0 for empty hours."""
    hourly = df.groupBy(*keys, hour.alias("hour")).agg(*aliased_columns(metrics))
    by_hour = map_from_entries(collect_list(struct("hour", struct(*metrics))))
    daily = hourly.groupBy(*keys).agg(by_hour.alias("by_hour"))

    def build_hourly_array(name: str) -> Column:
        return transform(
            sequence(lit(0), lit(HOURS_PER_DAY - 1)),
            lambda index: coalesce(try_element_at("by_hour", index)[name], lit(0)),
        )

    return daily.select(
        *keys, *[build_hourly_array(name).alias(name) for name in metrics]
    )


def explode_hourly_arrays(
    daily: DataFrame, keys: Sequence[str], array_columns: Sequence[str]
) -> DataFrame:
    """Explode ``aggregate_hourly_arrays`` output into one row per hour, indexed by ``round``."""
    hourly = daily.select(
        *keys, posexplode(arrays_zip(*array_columns)).alias("round", "hour")
    )
    return hourly.select(*keys, "round", "hour.*")


def accepted_spend() -> Column:
    """Return an aggregate expression that sums the charges accepted by the budget gate."""
    return sum_or_zero(when(col("accepted"), col("price")))


def _activity_metrics() -> dict[str, Column]:
    return {
        "round_auctions": count("*"),
        "round_impressions": count_if("accepted"),
        "round_spend": accepted_spend(),
        "round_clicks": count_if(col("accepted") & (col("click") == 1)),
    }


def _performance_metrics(
    auctions: Column, impressions: Column, spend: Column, clicks: Column
) -> dict[str, Column]:
    return {
        "budget_utilization": spend / col("budget"),
        "actual_cpa": per_unit(spend, clicks),
        "impression_share": per_unit(impressions, auctions),
    }


def hourly_trajectories(decisions: DataFrame) -> DataFrame:
    """Compute each campaign's hourly activity and its cumulative metrics for the day."""
    keys = [*CAMPAIGN_DAY, "budget"]
    metrics = _activity_metrics()
    daily = aggregate_hourly_arrays(decisions, keys, F.hour("shown_at"), metrics)
    auctions, impressions, spend, clicks = (
        F.sum(name).over(cumulative_window(keys, ["round"])) for name in metrics
    )
    totals = {
        "total_spend": spend,
        "total_clicks": clicks,
        "total_impressions": impressions,
    }
    return (
        explode_hourly_arrays(daily, keys, list(metrics))
        .withColumns(
            {**totals, **_performance_metrics(auctions, impressions, spend, clicks)}
        )
        .drop("budget")
    )


def day_outcomes(decisions: DataFrame) -> DataFrame:
    """Compute each campaign's end-of-day metrics, with its budget and target cost per click."""
    auctions, impressions, spend, clicks = _activity_metrics().values()
    totals = {"total_spend": spend, "total_clicks": clicks}
    return (
        decisions.groupBy(*CAMPAIGN_DAY, "budget", "click_value")
        .agg(
            *aliased_columns(
                {**totals, **_performance_metrics(auctions, impressions, spend, clicks)}
            )
        )
        .withColumnsRenamed({"budget": "daily_budget", "click_value": "target_cpa"})
    )


def _pacing_days(decisions: DataFrame, pacer: Pacer) -> DataFrame:
    daily = aggregate_hourly_arrays(
        decisions,
        [*CAMPAIGN_DAY, "budget"],
        F.hour("shown_at"),
        {"round_spend": accepted_spend()},
    )
    return daily.withColumn(
        "state", pacer_states(pacer, col("round_spend"), col("budget"))
    )


def pacing_schedule(decisions: DataFrame, pacer: Pacer) -> DataFrame:
    """Compute the multiplier that the pacer would have set after each hour of accepted spend."""
    hourly = explode_hourly_arrays(
        _pacing_days(decisions, pacer), CAMPAIGN_DAY, ["round_spend", "state"]
    )
    return hourly.withColumns(
        {
            "total_spend": col("state.spent"),
            "pacing_multiplier": col("state.multiplier"),
        }
    ).drop("state")


def paced_bids(
    scored: DataFrame,
    campaigns: DataFrame,
    decisions: DataFrame,
    pacer: Pacer = SmoothedPacer(),
    bid_limits: tuple[float, float] = (MIN_BID, MAX_PACED_BID),
) -> DataFrame:
    """Compute each scored impression's bid using the pacing multiplier in effect for its hour."""
    multipliers = _pacing_days(decisions, pacer).select(
        *CAMPAIGN_DAY, "state.multiplier"
    )
    active_multiplier = coalesce(get("multiplier", F.hour("shown_at") - 1), lit(1.0))
    impressions = scored.where(col("y_prob").isNotNull())
    impressions = impressions.withColumn("day", col("shown_at").cast("date"))
    click_values = campaigns.select("campaign_id", "value_per_click")
    with_click_value = lookup_join(impressions, click_values, ["campaign_id"])
    return lookup_join(
        with_click_value, multipliers, CAMPAIGN_DAY, census=impressions
    ).select(
        "impression_id",
        click_value().alias("value_per_click"),
        active_multiplier.alias("pacing_multiplier"),
        paced_value_bid(
            click_value(), col("y_prob"), active_multiplier, *bid_limits
        ).alias("bid"),
    )
