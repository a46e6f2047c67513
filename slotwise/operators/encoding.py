"""Feature encoding: integer codes for categorical columns and standard scaling for numeric ones."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, lit, nanvl, stddev_pop

from slotwise.operators.ordering import with_rank
from slotwise.operators.reshape import as_category, stack
from slotwise.operators.skew import lookup_join
from slotwise.sources.workspace import checkpoint

EMBEDDING_DIM = 8
CONFIGURATION_SCHEMA = (
    "feature string, feature_type string, vocab_size bigint, embedding_dim int"
)


@dataclass(frozen=True)
class FeatureSet:
    """The names of a model's categorical (sparse) and numeric (dense) features.

    Features in ``from_store`` are read from the feature store rather than from a log or request.
    """

    sparse: tuple[str, ...]
    dense: tuple[str, ...]
    from_store: tuple[str, ...] = ()

    def __or__(self, other: "FeatureSet") -> "FeatureSet":
        """Return the union of both sets. For shared names, the feature store takes precedence."""
        field_pairs = zip(astuple(self), astuple(other))
        return FeatureSet(
            *(tuple(dict.fromkeys(left + right)) for left, right in field_pairs)
        )

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, sparse features first."""
        return self.sparse + self.dense

    def present_in(self, df: DataFrame) -> "FeatureSet":
        """Return the features that are columns of ``df``; raise ``ValueError`` if there are none."""
        present = FeatureSet(
            tuple(name for name in self.sparse if name in df.columns),
            tuple(name for name in self.dense if name in df.columns),
        )
        if not present.names:
            raise ValueError(
                f"The table has none of the features {', '.join(self.names)}"
            )
        return present

    def configuration(
        self, vocab_sizes: Mapping[str, int], embedding_dim: int
    ) -> dict[str, dict]:
        """Return each feature's type, vocabulary size and embedding dimension."""
        return {
            name: {
                "type": "sparse" if name in self.sparse else "dense",
                "vocab_size": vocab_sizes.get(name),
                "embedding_dim": embedding_dim if name in self.sparse else 0,
            }
            for name in self.names
        }


# Impression log columns used as features by the click models.
IMPRESSION_FEATURES = FeatureSet(
    sparse=(
        "restaurant_city",
        "restaurant_cuisine",
        "campaign_id",
        "campaign_city",
        "campaign_cuisine",
        "time_of_day",
        "day_of_week",
    ),
    dense=(
        "ad_position",
        "bid_amount",
        "norm_rating",
        "price_distance",
        "cuisine_match",
        "is_evening",
        "is_weekend",
    ),
)
# The baselines exclude cuisine_match (whether the cuisine matches the user's preference).
BASELINE_FEATURES = FeatureSet(
    IMPRESSION_FEATURES.sparse,
    tuple(name for name in IMPRESSION_FEATURES.dense if name != "cuisine_match"),
)


def as_number(name: str) -> Column:
    """Cast a column to double, replacing null, NaN and unparseable values with 0."""
    return coalesce(nanvl(col(name).try_cast("double"), lit(0.0)), lit(0.0))


def as_label(name: str = "click") -> Column:
    """Cast a label column to int, replacing null and unparseable values with 0."""
    return coalesce(col(name).try_cast("int"), lit(0))


def fill_null_features(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Fill nulls with a dedicated category in sparse features and with 0 in dense features."""
    categories = {name: as_category(name) for name in features.sparse}
    return df.withColumns(
        categories | {name: as_number(name) for name in features.dense}
    )


def value_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Count rows per ``feature`` and ``value`` for all the categorical columns in a single pass."""
    values = stack(
        df, {name: as_category(name) for name in columns}, "feature", "value"
    )
    return values.groupBy("feature", "value").count()


def vocabulary_sizes(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the exact distinct count of each column, with a minimum of 1."""
    sizes = dict.fromkeys(columns, 1)
    if columns:
        sizes.update(value_counts(df, columns).groupBy("feature").count().collect())
    return sizes


def build_vocabulary(values: DataFrame) -> DataFrame:
    """Assign each distinct ``value`` of a ``feature`` a zero-based ``code``, in code point order."""
    distinct_values = checkpoint(values.select("feature", "value").distinct())
    ranked = with_rank(distinct_values, ["feature"], ["value"])
    return ranked.select("feature", "value", (col("rank") - 1).alias("code"))


def encode_categories(
    df: DataFrame, vocabularies: Mapping[str, DataFrame], suffix: str = ""
) -> DataFrame:
    """Encode each column using its ``value``-to-``code`` vocabulary; unknown values become null.

    The code replaces the column, or is added as ``<name><suffix>`` if ``suffix`` is given.
    """
    encoded = df
    for name, vocabulary in vocabularies.items():
        encoded = lookup_join(
            encoded,
            vocabulary.select("value", "code").toDF(name, "_code"),
            [name],
            census=df,
        )
        encoded = encoded.withColumn(name + suffix, col("_code")).drop("_code")
    return encoded


def get_feature_codes(vocabulary: DataFrame, feature: str) -> DataFrame:
    """Filter ``build_vocabulary`` output to a single feature."""
    return vocabulary.where(col("feature") == feature)


class ScalingParams(NamedTuple):
    """A column's mean and population standard deviation (1 if constant); ``None`` if no values."""

    mean: float | None
    scale: float | None


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalingParams]:
    """Compute each column's scaling parameters from its non-null values in a single pass."""
    stats = df.agg(array(*[array(avg(name), stddev_pop(name)) for name in columns]))
    return {
        name: ScalingParams(mean, 1.0 if stddev == 0 else stddev)
        for name, (mean, stddev) in zip(columns, stats.first()[0])
    }


def standardize(df: DataFrame, scaling: Mapping[str, ScalingParams]) -> DataFrame:
    """Center and scale the columns. Nulls stay null."""
    return df.withColumns(
        {
            name: (col(name).cast("double") - lit(mean)) / lit(scale)
            for name, (mean, scale) in scaling.items()
        }
    )
