"""Jobs that profile the restaurant tables and report on ad traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from slotwise.functions.nested import aliased_columns
from slotwise.operators import profiling, traffic
from slotwise.sources.tables import read_table, write_tables
from slotwise.sources.workspace import resolve_output_dir, stage


def top_categories(spark: SparkSession, data_dir: str, *, count: int = 30) -> DataFrame:
    """List the categories with the most restaurants."""
    return profiling.largest_categories(
        read_table(spark, data_dir, "businesses"), count
    )


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative restaurant coverage by category rank to measure the long tail."""
    return profiling.cumulative_coverage(read_table(spark, data_dir, "businesses"))


def business_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of ratings, review counts and log-transformed review counts."""
    return profiling.histograms(read_table(spark, data_dir, "businesses"))


def price_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count restaurants by price level, including those with a missing price."""
    return profiling.price_counts(read_table(spark, data_dir, "businesses"))


def top_cities(spark: SparkSession, data_dir: str, *, count: int = 20) -> DataFrame:
    """List the cities with the most restaurants, before and after normalizing city names."""
    return profiling.largest_cities(read_table(spark, data_dir, "businesses"), count)


def city_alias_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which known city aliases occur and how many restaurants each affects."""
    return profiling.city_alias_counts(read_table(spark, data_dir, "businesses"))


def business_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of numeric restaurant attributes to find redundant features."""
    return profiling.correlations(read_table(spark, data_dir, "businesses"))


def restaurant_profile_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all profiling reports for the restaurant tables and return summary metrics."""
    businesses, reviews, users = (
        read_table(spark, data_dir, name)
        for name in ("businesses", "reviews", "site_users")
    )
    reports = {
        "top_categories": profiling.largest_categories(businesses),
        "category_coverage": profiling.cumulative_coverage(businesses),
        "histograms": profiling.histograms(businesses),
        "price_counts": profiling.price_counts(businesses),
        "city_counts": profiling.city_counts(businesses),
        "top_cities": profiling.largest_cities(businesses),
        "city_aliases": profiling.city_alias_counts(businesses),
        "correlations": profiling.correlations(businesses),
    }
    tables = write_tables(
        reports, resolve_output_dir(spark, output_dir, "restaurant_profile")
    )

    categories_for_80 = tables["category_coverage"].where("needed_for_80")
    price_missing_pct = when(
        col("price_range") == "missing", col("share_pct")
    ).otherwise(0.0)
    metrics = {
        "business_rows": businesses.agg(F.count("*")),
        "review_rows": reviews.agg(F.count("*")),
        "user_rows": users.agg(F.count("*")),
        "categories_for_80": categories_for_80.agg(F.count("*")),
        "coverage_at_80": categories_for_80.agg(coalesce(F.max("coverage"), lit(0.0))),
        "price_missing_pct": tables["price_counts"].agg(F.sum(price_missing_pct)),
        "raw_cities": tables["city_counts"].agg(count_if(col("variant") == "raw")),
        "normalized_cities": tables["city_counts"].agg(
            count_if(col("variant") == "normalized")
        ),
    }
    scalars = {name: metric_df.scalar() for name, metric_df in metrics.items()}
    return spark.range(1, numPartitions=1).select(*aliased_columns(scalars))


def _read_distinct_impressions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return traffic.distinct_impressions(
        read_table(spark, data_dir, "ad_impressions"), *columns
    )


def ctr_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ad click-through rate (CTR) by restaurant cuisine."""
    impressions = _read_distinct_impressions(
        spark, data_dir, "restaurant_cuisine", "click"
    )
    return traffic.click_rate_by_cuisine(impressions)


def top_restaurants_by_clicks(
    spark: SparkSession, data_dir: str, *, count: int = 6
) -> DataFrame:
    """List the restaurants whose ads got the most clicks."""
    impressions = _read_distinct_impressions(spark, data_dir, "business_id", "click")
    return traffic.most_clicked_restaurants(impressions, count)


def campaign_hourly_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    late_after_minutes: int = traffic.LATE_AFTER_MINUTES
) -> DataFrame:
    """Compute the ``stream_campaign_windows`` aggregates in batch mode for backfills or audits."""
    columns = ["campaign_id", "shown_at", "logged_at", "bid_amount", "click"]
    impressions = _read_distinct_impressions(spark, data_dir, *columns)
    return traffic.hourly_windows(
        impressions.where(~traffic.is_late(late_after_minutes))
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the ad dashboard's tables and return its summary metrics."""
    columns = ["restaurant_cuisine", "business_id", "bid_amount", "click"]
    impressions = stage(
        _read_distinct_impressions(spark, data_dir, *columns).select(*columns)
    )
    tables = {
        "headline": traffic.summary_metrics(impressions),
        "ctr_by_cuisine": traffic.click_rate_by_cuisine(impressions),
        "top_restaurants": traffic.most_clicked_restaurants(impressions),
    }
    return write_tables(tables, resolve_output_dir(spark, output_dir, "dashboard"))[
        "headline"
    ]
