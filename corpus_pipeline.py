"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. See the underlying operators for how nulls, ties
and duplicate rows are handled. Empty input produces empty output at every stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotwise.llm.exact_dedup import drop_exact_duplicates
from slotwise.llm.jobs import TRAINING_MIX, token_digests
from slotwise.llm.mixing import mix_sources
from slotwise.llm.quality import drop_low_quality
from slotwise.llm.simhash import drop_near_duplicates
from slotwise.sources.tables import read_table
from slotwise.sources.workspace import run_staged_steps


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and outliers within each language and source."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per SimHash cluster (3-word shingles, Hamming distance at most 3)."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, TRAINING_MIX)


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each row of the mix, and compute the count and digest of its token IDs."""
    return token_digests(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sentencepiece", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each result is staged as Parquet in the shared directory and released once the next is written.
    """
    steps = (partial(step, spark, sf_dir=sf_dir) for _, step in STAGES)
    *_, tokenized_df = run_staged_steps(read_table(spark, sf_dir, "documents"), steps)
    return tokenized_df
