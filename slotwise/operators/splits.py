"""Train, validation and test splits of the impression log, and log sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from slotwise.functions import draws
from slotwise.functions.money import click_count
from slotwise.operators.audit import require_columns
from slotwise.operators.encoding import FeatureSet, as_label, fill_null_features
from slotwise.operators.ordering import with_rank, with_running_totals
from slotwise.operators.reshape import aggregate_rows, as_category, stack
from slotwise.sources.workspace import checkpoint

SPLITS = ("train", "val", "test")
# Maps each training or evaluation dataset to the splits it contains.
SPLIT_SETS = {name: (name,) for name in SPLITS} | {"trainval": ("train", "val")}


def filter_splits(impressions: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows whose ``split`` exactly matches one of ``split_names``."""
    return impressions.where(col("split").isin(*split_names))


def training_sets(
    df: DataFrame, features: FeatureSet, *set_names: str
) -> list[DataFrame]:
    """Return the named ``SPLIT_SETS``, filling null features and labels. Raise if any is empty."""
    require_columns(df, ["split", "click", *features.names], "the training log")
    filled = fill_null_features(df, features).withColumn("click", as_label())
    datasets = [filter_splits(filled, *SPLIT_SETS[name]) for name in set_names]
    if empty_sets := [
        name for name, dataset in zip(set_names, datasets) if dataset.isEmpty()
    ]:
        raise ValueError(f"The training log has no rows in: {', '.join(empty_sets)}")
    return datasets


def split_summary(impressions: DataFrame) -> DataFrame:
    """Return the size, click rate and time range of each split, ``trainval`` and ``unassigned``."""
    split = col("split")
    per_split = impressions.groupBy("split").agg(
        count("*").alias("rows"),
        click_count().alias("clicks"),
        F.min("shown_at").alias("first"),
        F.max("shown_at").alias("last"),
    )
    split_filters = {
        name: split.isin(*split_names) for name, split_names in SPLIT_SETS.items()
    }
    split_filters["unassigned"] = split.isNull() | ~split.isin(*SPLITS)

    def build_aggregates(name: str) -> dict:
        row_count, clicks, first_shown_at, last_shown_at = (
            when(split_filters[name], col(column))
            for column in ("rows", "clicks", "first", "last")
        )
        return {
            "split_name": name,
            "row_count": coalesce(F.sum(row_count), lit(0)),
            "clicks": coalesce(F.sum(clicks), lit(0)),
            "ctr": F.sum(clicks) / F.sum(row_count),
            "first_shown_at": F.min(first_shown_at),
            "last_shown_at": F.max(last_shown_at),
        }

    return aggregate_rows(per_split, map(build_aggregates, split_filters))


def value_profile(impressions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the row count, missing label count and click rate for each value of each feature."""
    feature_exprs = {name: as_category(name) for name in features}
    total_rows = impressions.agg(count("*")).scalar()
    return (
        stack(impressions, feature_exprs, "feature", "value", keep=["click"])
        .groupBy("feature", "value")
        .agg(
            count("*").alias("row_count"),
            click_count().alias("clicks"),
            count_if(col("click").isNull()).alias("unlabelled"),
        )
        .withColumn("ctr", col("clicks") / col("row_count"))
        .withColumn("row_share", col("row_count") / total_rows)
    )


def split_by_time(
    impressions: DataFrame, train_pct: int = 70, val_pct: int = 15
) -> DataFrame:
    """Add ``new_split``, assigning rows chronologically to train, validation and test.

    Only per-timestamp counts are shuffled to find the two cutoffs. Equal timestamps share a split.
    """
    shown_at = col("shown_at")
    counts = checkpoint(impressions.groupBy("shown_at").count())
    running_totals = with_running_totals(
        counts, [], ["shown_at"], {"rows": col("count")}
    )

    def get_cutoff(pct: int) -> Column:
        return F.min(when(100 * col("rows") >= pct * col("rows_overall"), shown_at))

    cutoffs_df = running_totals.agg(
        array(get_cutoff(train_pct), get_cutoff(train_pct + val_pct))
    )
    cutoffs = checkpoint(cutoffs_df).scalar()
    new_split = (
        when(shown_at <= cutoffs[0], "train")
        .when(shown_at <= cutoffs[1], "val")
        .otherwise("test")
    )
    return impressions.withColumn("new_split", new_split)


def sample_fraction(
    df: DataFrame, id_column: str, fraction: float, seed: int
) -> DataFrame:
    """Take a deterministic Bernoulli sample of IDs, keeping all rows for each sampled ID."""
    return df.where(draws.uniform(seed, col(id_column)) < fraction)


def sample_exactly(
    df: DataFrame, id_column: str, sample_size: int, seed: int
) -> DataFrame:
    """Return one row for each of the ``sample_size`` lowest-hash IDs, numbered by ``sample_rank``.

    Hashes are uniform, so a pre-filter leaves only somewhat more than ``sample_size`` IDs to
    shuffle and rank. If it leaves too few, it is retried with a larger sampling fraction.
    """
    id_count = df.agg(approx_count_distinct(id_column)).first()[0]
    fraction = 1.5 * sample_size / max(id_count, 1)
    while True:
        candidates = sample_fraction(df, id_column, fraction, seed).dropDuplicates(
            [id_column]
        )
        candidates = checkpoint(
            candidates.withColumn("_draw", draws.digest(seed, col(id_column)))
        )
        if fraction >= 1 or candidates.count() >= sample_size:
            break
        fraction *= 2
    ranked = with_rank(candidates, [], ["_draw", id_column]).where(
        col("rank") <= sample_size
    )
    return ranked.select(*df.columns, col("rank").alias("sample_rank"))
