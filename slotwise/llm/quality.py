"""Quality filtering: reject documents that are outliers within their language and source.

Two base rules reject texts that are too short or too repetitive. Each remaining text is converted
to a feature vector of transformed statistics. A minimum covariance determinant (MCD) model is
fitted per language and source, and is robust as long as fewer than half of the texts are outliers.
A text is rejected if its Mahalanobis distance from that model exceeds a chi-square threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    ln,
    sqrt,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from slotwise.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_models,
    squared_distance,
)
from slotwise.llm.text import document_key, pack_rows
from slotwise.llm.text_statistics import COUNTS, text_statistics
from slotwise.operators.skew import lookup_join
from slotwise.sources.workspace import stage

# Each feature is (numerator, denominator, variance-stabilising transform, minimum standard
# deviation). Without that minimum, a source that rarely contains digits would reject a text for a
# single date. Length is excluded because it is not a quality defect.
# The repetition minimums are set so that a text of almost entirely duplicate lines exceeds the
# threshold for that alone, while prose with one third duplicate lines is kept.
QUALITY_FEATURES = (
    ("word_chars", "n_words", ln, 0.07),
    ("n_symbols", "n_words", sqrt, 0.07),
    ("n_dup_lines", "n_lines", sqrt, 0.13),
    ("n_repeat_words", "n_words", sqrt, 0.2),
    ("n_capitals", "word_chars", sqrt, 0.12),
    ("n_digits", "word_chars", sqrt, 0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for outlier detection.

    ``tail_share`` is the fraction of a normal distribution that would be rejected. A language and
    source pair with fewer than ``min_documents`` texts falls back to the language-level model.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail_share: float = 1e-4
    min_documents: int = 30

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.tail_share < 1:
            raise ValueError(
                "Texts need at least one word, and the tail share lies within (0, 1)"
            )


def _stratum_id(*columns: str) -> Column:
    """Hash the columns into a stratum id, treating null as a distinct value."""
    return xxhash64(to_json(array(*[col(name).cast("string") for name in columns])))


def _row_key() -> Column:
    content_hash = xxhash64("row.text", _stratum_id("row.lang", "row.source"))
    return document_key("row.doc_id", content_hash).alias("key")


def _feature_vector() -> Column:
    """Return features scaled by their minimum standard deviations, or null if a base rule fails."""
    features = [
        transform(try_divide(numerator, denominator)) / min_stddev
        for numerator, denominator, transform, min_stddev in QUALITY_FEATURES
    ]
    return when(~col("base_failed"), array(*features))


def _compute_quality_results(docs: DataFrame, rules: QualityRules) -> DataFrame:
    stats_df = pack_rows(docs).select(
        _row_key(),
        _stratum_id("row.lang", "row.source").alias("own"),
        _stratum_id("row.lang").alias("language"),
        text_statistics("row.text").alias("counts"),
    )
    is_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    features_df = (
        stage(stats_df.select("key", "own", "language", "counts.*"))
        .withColumn("base_failed", is_short | is_repetitive)
        .withColumn("point", _feature_vector())
    )

    dimensions = len(QUALITY_FEATURES)
    both_strata = explode(array("own", "language")).alias("stratum")
    points = features_df.where(~col("base_failed")).select(both_strata, "point")
    models = fit_robust_models(points, dimensions)

    stratum_sizes = models.select(col("stratum").alias("own"), "size")
    scoring_stratum = when(col("size") >= rules.min_documents, col("own")).otherwise(
        col("language")
    )
    assigned_df = lookup_join(features_df, stratum_sizes, ["own"]).withColumn(
        "stratum", scoring_stratum
    )
    max_distance = chi_square_quantile(1 - rules.tail_share, dimensions) ** 0.5
    distance_sq = squared_distance(col("point"), col("model"), dimensions)
    return (
        lookup_join(assigned_df, models.select("stratum", "model"), ["stratum"])
        .withColumn("distance", sqrt(distance_sq))
        .withColumn("kept", ~col("base_failed") & (col("distance") <= max_distance))
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance`` for each row.

    The distance is null when a base rule fails, which includes null or empty text. A null ``lang``
    or ``source`` is treated as a distinct value. Duplicate rows count individually and get the same
    result. Other columns are ignored, and empty input produces empty output. Text is read once.
    """
    base_counts, extra_counts = COUNTS[:5], COUNTS[5:]
    return _compute_quality_results(docs, rules).select(
        "key.doc_id", *base_counts, "base_failed", "kept", "distance", *extra_counts
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    rejected_keys = stage(
        _compute_quality_results(docs, rules)
        .where(~col("kept"))
        .select("key")
        .distinct()
    )
    return (
        pack_rows(docs)
        .select("row", _row_key())
        .join(rejected_keys, "key", "left_anti")
        .select("row.*")
    )
