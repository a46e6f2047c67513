"""A model's categorical vocabulary, stored as a table so that it scales to any size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, map_from_arrays

from slotwise.operators.encoding import (
    get_feature_codes,
    build_vocabulary,
    value_counts,
    encode_categories,
)
from slotwise.operators.skew import lookup_join
from slotwise.sources.tables import create_local_df
from slotwise.sources.workspace import stage


@dataclass(frozen=True)
class Vocabulary:
    """A stored table of ``feature``, ``value`` and ``code``, and each feature's vocabulary size.

    Out-of-vocabulary values also map to code 0.
    """

    codes: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def of(cls, codes: DataFrame, features: Sequence[str]) -> "Vocabulary":
        """Create a vocabulary from a stored table of contiguous, zero-based codes."""
        counts = dict(codes.groupBy("feature").count().collect())
        return cls(codes, {name: counts.get(name, 0) for name in features})

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Vocabulary":
        """Assign each distinct value a code starting at 1, reserving code 0 for unseen values."""
        oov_rows = [(name, None, 0) for name in features]
        codes = create_local_df(
            df.sparkSession, oov_rows, "feature string, value string, code int"
        )
        if features:
            observed_codes = build_vocabulary(value_counts(df, features))
            codes = codes.union(
                observed_codes.withColumn("code", (col("code") + 1).cast("int"))
            )
        return cls.of(stage(codes), features)

    @property
    def offsets(self) -> dict[str, int]:
        """Each feature's starting offset in the id space shared by all features."""
        return dict(zip(self.sizes, accumulate(self.sizes.values(), initial=0)))

    def with_ids(self) -> DataFrame:
        """Return the code table with a global ``id`` column."""
        offsets = map_from_arrays(
            lit(list(self.offsets)), lit(list(self.offsets.values()))
        )
        return self.codes.withColumn(
            "id", offsets[col("feature")] + col("code").cast("long")
        )

    def clamped(self, name: str) -> Column:
        """Clamp a feature's code column to the valid range."""
        return least(greatest(name, lit(0)), lit(self.sizes[name] - 1))

    def ids(self) -> list[Column]:
        """Return the global id of each feature's clamped code."""
        return [
            self.clamped(name).cast("long") + offset
            for name, offset in self.offsets.items()
        ]

    def encode(self, df: DataFrame, unlisted: int = 0) -> DataFrame:
        """Replace each feature's string values with their codes."""
        lookups = {name: get_feature_codes(self.codes, name) for name in self.sizes}
        return encode_categories(df, lookups).fillna(unlisted, subset=list(self.sizes))

    def decode(self, df: DataFrame) -> DataFrame:
        """Clamp each feature's codes and replace them with their string values."""
        for name in self.sizes:
            lookup = (
                get_feature_codes(self.codes, name)
                .select("code", "value")
                .toDF(name, "_value")
            )
            joined = lookup_join(
                df.withColumn(name, self.clamped(name)), lookup, [name]
            )
            df = joined.withColumn(name, col("_value")).drop("_value")
        return df
