"""Data profiling for the business table: categories, cities, prices and numeric attributes."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    floor,
    format_string,
    inline,
    least,
    lit,
    min_by,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from slotwise.functions.nested import aliased_columns, to_struct
from slotwise.functions.restaurant import (
    CITY_ALIASES,
    canonical_city,
    clean_city,
    log1p_count,
    specific_categories,
)
from slotwise.operators.ordering import top_n_per_group, with_running_totals
from slotwise.operators.reshape import aggregate_rows, stack
from slotwise.operators.restaurants import extract_price
from slotwise.operators.skew import lookup_join
from slotwise.sources.tables import create_local_df
from slotwise.sources.workspace import checkpoint

COVERAGE_TARGET = 0.8
HISTOGRAM_BINS = {"stars": 25, "review_count": 80, "log_review_count": 80}
NUMERIC_ATTRIBUTES = (
    "stars",
    "review_count",
    "latitude",
    "longitude",
    "is_open",
    "price_range",
)


def _row_count(businesses: DataFrame) -> Column:
    return businesses.agg(count("*")).scalar()


def _explode_categories(businesses: DataFrame) -> DataFrame:
    categories = array_distinct(specific_categories(col("categories")))
    return businesses.select("business_id", explode(categories).alias("category"))


def _category_sizes(businesses: DataFrame) -> DataFrame:
    return (
        _explode_categories(businesses)
        .groupBy("category")
        .agg(count("*").alias("restaurant_count"))
    )


def largest_categories(businesses: DataFrame, n: int = 30) -> DataFrame:
    """Return the top ``n`` categories by restaurant count."""
    order = [desc("restaurant_count"), "category"]
    return top_n_per_group(_category_sizes(businesses), [], order, n, "category_rank")


def cumulative_coverage(businesses: DataFrame) -> DataFrame:
    """Count the distinct restaurants covered by each category and all higher-ranked categories.

    Each restaurant is attributed to its largest category. A running total of those counts in rank
    order gives the cumulative distinct count without computing any unions.
    """
    sizes = checkpoint(_category_sizes(businesses))
    largest_first = [-col("restaurant_count"), col("category")]
    newly_covered = (
        lookup_join(_explode_categories(businesses), sizes, ["category"], "inner")
        .groupBy("business_id")
        .agg(min_by("category", struct(*largest_first)).alias("category"))
        .groupBy("category")
        .agg(count("*").alias("newly_covered"))
    )
    marginal_coverage = checkpoint(
        sizes.join(newly_covered, "category", "left").fillna({"newly_covered": 0})
    )
    amounts = {"rank": lit(1), "covered": col("newly_covered")}
    total_count = _row_count(businesses)
    coverage_before = (col("covered") - col("newly_covered")) / total_count
    return with_running_totals(marginal_coverage, [], largest_first, amounts).select(
        "category",
        "restaurant_count",
        col("rank").cast("int").alias("category_rank"),
        "covered",
        (col("covered") / total_count).alias("coverage"),
        (coverage_before < COVERAGE_TARGET).alias("needed_for_80"),
    )


def histograms(businesses: DataFrame) -> DataFrame:
    """Compute equal-width histograms of ratings and review counts, including empty bins."""
    measures = {
        "stars": col("stars").cast("double"),
        "review_count": col("review_count").cast("double"),
        "log_review_count": log1p_count(col("review_count")),
    }
    values = stack(businesses, measures, "measure", "value").where(
        col("value").isNotNull()
    )
    bins_by_measure = create_map(
        *[lit(item) for pair in HISTOGRAM_BINS.items() for item in pair]
    )
    num_bins = bins_by_measure[col("measure")]
    low = col("low")
    span = col("high") - col("low")

    # One row per measure.
    ranges = checkpoint(
        values.groupBy("measure").agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    bin_index = coalesce(
        floor(try_divide(num_bins * (col("value") - low), span)), lit(0)
    )
    bin_counts = (
        values.join(broadcast(ranges), "measure")
        .groupBy("measure", least(bin_index, num_bins - 1).cast("int").alias("bin"))
        .count()
    )
    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), num_bins - 1)))
    return all_bins.join(bin_counts, ["measure", "bin"], "left").select(
        "measure",
        "bin",
        (low + col("bin") * span / num_bins).alias("lower_edge"),
        (low + (col("bin") + 1) * span / num_bins).alias("upper_edge"),
        coalesce("count", lit(0)).alias("business_count"),
    )


def price_counts(businesses: DataFrame) -> DataFrame:
    """Count restaurants per price level, labelling null prices as ``missing``."""
    price = col("price")
    counts = businesses.groupBy(extract_price(businesses).alias("price")).count()
    label = when(price.isNull(), "missing").otherwise(format_string("%.0f", price))
    return counts.select(
        label.alias("price_range"),
        col("count").alias("restaurant_count"),
        (100.0 * col("count") / _row_count(businesses)).alias("share_pct"),
    )


def _raw_city_counts(businesses: DataFrame) -> DataFrame:
    return businesses.groupBy(clean_city(col("city")).alias("spelling")).count()


def city_counts(businesses: DataFrame) -> DataFrame:
    """Count restaurants per city for the ``raw`` and ``normalized`` (aliases merged) variants."""
    variants = {"raw": col("spelling"), "normalized": canonical_city(col("spelling"))}
    return (
        stack(_raw_city_counts(businesses), variants, "variant", "city", keep=["count"])
        .groupBy("variant", "city")
        .agg(F.sum("count").alias("restaurant_count"))
    )


def largest_cities(businesses: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` cities by restaurant count for each variant of ``city_counts``."""
    order = [desc("restaurant_count"), "city"]
    return top_n_per_group(city_counts(businesses), ["variant"], order, n, "city_rank")


def city_alias_counts(businesses: DataFrame) -> DataFrame:
    """Count restaurants under the alias and canonical spellings of each city alias in the data."""

    def count_spelling(city: str) -> Column:
        return F.sum(when(col("spelling") == city, col("count")).otherwise(0))

    aliases = [
        {
            "city_alias": alias,
            "canonical_city": canonical,
            "alias_count": count_spelling(alias),
            "canonical_count": count_spelling(canonical),
        }
        for alias, canonical in CITY_ALIASES.items()
    ]
    return aggregate_rows(_raw_city_counts(businesses), aliases).where(
        col("alias_count") > 0
    )


def correlations(businesses: DataFrame) -> DataFrame:
    """Compute the Pearson correlation matrix of ``NUMERIC_ATTRIBUTES``, dropping nulls pairwise."""
    numeric_df = businesses.withColumn("price_range", extract_price(businesses)).select(
        *aliased_columns(
            {name: col(name).cast("double") for name in NUMERIC_ATTRIBUTES}
        )
    )

    # One row per pair keeps the aggregate small enough for codegen. Mirrored cells share
    # that row, which also makes the matrix exactly symmetric.
    pairs = list(combinations_with_replacement(NUMERIC_ATTRIBUTES, 2))
    values = [
        to_struct({"pair": n, "y": col(y), "x": col(x)})
        for n, (y, x) in enumerate(pairs)
    ]
    denominator = sqrt(regr_sxx("y", "x") * regr_syy("y", "x"))
    aggregates = {
        "pair_count": regr_count("y", "x"),
        "correlation": try_divide(regr_sxy("y", "x"), denominator),
    }
    pair_stats = (
        numeric_df.select(inline(array(*values)))
        .groupBy("pair")
        .agg(*aliased_columns(aggregates))
    )
    cells = {(n, *cell) for n, pair in enumerate(pairs) for cell in (pair, pair[::-1])}
    matrix = create_local_df(
        businesses.sparkSession,
        sorted(cells),
        "pair int, feature_a string, feature_b string",
    )
    return (
        matrix.join(pair_stats, "pair", "left").drop("pair").fillna({"pair_count": 0})
    )
