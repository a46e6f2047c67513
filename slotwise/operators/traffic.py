"""Ad traffic aggregates. Duplicate impressions are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, make_dt_interval

from slotwise.functions.calendar import truncate_to_hour
from slotwise.functions.money import click_count, per_unit, sum_or_zero
from slotwise.functions.restaurant import OTHER_CUISINE
from slotwise.operators.ordering import top_n_per_group

# Allowed lateness: the maximum logging delay for an impression to count in its hourly window.
LATE_AFTER_MINUTES = 60


def distinct_impressions(impressions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate impressions, selecting only the ID and ``columns`` to keep the shuffle small."""
    return impressions.select("impression_id", *columns).distinct()


def _volume_aggregates() -> list[Column]:
    return [count("*").alias("impressions"), click_count().alias("clicks")]


def _with_ctr(counts: DataFrame) -> DataFrame:
    return counts.withColumn("ctr", per_unit(col("clicks"), col("impressions")))


def summary_metrics(deduplicated: DataFrame) -> DataFrame:
    """Return impressions, clicks, revenue, CTR and CPC. Unclicked impressions are also charged."""
    totals = _with_ctr(
        deduplicated.agg(
            *_volume_aggregates(), sum_or_zero(col("bid_amount")).alias("revenue")
        )
    )
    cost_per_click = per_unit(col("revenue"), col("clicks"))
    return totals.select(
        "impressions", "clicks", "ctr", "revenue", cost_per_click.alias("avg_cpc")
    )


def click_rate_by_cuisine(deduplicated: DataFrame) -> DataFrame:
    """Return impressions, clicks and CTR per declared cuisine, grouping nulls under ``Other``."""
    cuisine = coalesce("restaurant_cuisine", lit(OTHER_CUISINE))
    return _with_ctr(
        deduplicated.groupBy(cuisine.alias("cuisine")).agg(*_volume_aggregates())
    )


def most_clicked_restaurants(deduplicated: DataFrame, top_n: int = 6) -> DataFrame:
    """Return the ``top_n`` restaurants by ad clicks."""
    counts = (
        deduplicated.dropna(subset="business_id")
        .groupBy("business_id")
        .agg(*_volume_aggregates())
    )
    return top_n_per_group(
        counts, [], [desc("clicks"), "business_id"], top_n, "click_rank"
    )


def is_late(minutes: int = LATE_AFTER_MINUTES) -> Column:
    """Return whether an impression was logged more than ``minutes`` after it was shown."""
    return col("logged_at") > col("shown_at") + make_dt_interval(mins=lit(minutes))


def hourly_windows(
    deduplicated: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Aggregate by campaign and event-time hour, merging in the ``earlier`` totals if given."""
    increments = deduplicated.select(
        "campaign_id",
        truncate_to_hour(col("shown_at")).alias("window_start"),
        lit(1).alias("impressions"),
        col("click").eqNullSafe(1).cast("int").alias("clicks"),
        col("bid_amount").alias("spend"),
    )
    if earlier is not None:
        increments = increments.union(earlier.select(*increments.columns))
    totals = increments.groupBy("campaign_id", "window_start").agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        sum_or_zero(col("spend")).alias("spend"),
    )
    return _with_ctr(totals).withColumn(
        "avg_cpc", per_unit(col("spend"), col("clicks"))
    )
