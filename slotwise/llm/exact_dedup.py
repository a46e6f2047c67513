"""Exact deduplication that avoids shuffling the largest duplicate groups.

A Misra-Gries summary finds candidate hot digests, and an exact recount verifies them and picks the
row to keep for each. These winners are broadcast, so duplicates of a hot key are dropped map-side.
The remaining digests, none of which is hot, are deduplicated in a shuffle. Everything runs in the
JVM.

Texts are duplicates if they match after removing whitespace; null is treated as empty. The text
with the most code points is kept, with ties broken by the smallest ``doc_id`` (nulls last). If rows
tie on both, exactly one is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    unhex,
    when,
)

from slotwise.llm.text import WHITE_SPACE, pack_rows, to_valid_utf8
from slotwise.sources.workspace import stage

# A digest is a hot key above this fraction of the rows. The summary has 1 / fraction counters,
# which also bounds the broadcast size; Spark allows at most 10,000.
HOT_KEY_FRACTION = 1e-4
# Maximum number of partial summaries that a single task has to merge.
MAX_SUMMARIES = 2048
COMMON_WHITESPACE = " \n"


def _dedup_columns(id_col: str, text_col: str) -> list[Column]:
    """Build the dedup key ``digest`` and the sort key ``claim``, whose lowest value is kept."""
    original = stripped = to_valid_utf8(text_col)
    # Checking for a character is several times cheaper than a replace that matches nothing.
    has_rare = lit(False)
    for ch in sorted(set(WHITE_SPACE) - set(COMMON_WHITESPACE)):
        stripped = replace(stripped, lit(ch))
        has_rare = has_rare | col(text_col).contains(ch)
    stripped = when(has_rare, stripped).otherwise(original)
    for ch in COMMON_WHITESPACE:
        stripped = replace(stripped, lit(ch))
    sort_key = struct(
        (-length(original)).alias("shortness"),
        isnull(id_col).alias("lacks_id"),
        col(id_col).alias("doc_id"),
        F.hash(original).alias("spacing"),
    )
    return [unhex(sha2(stripped, 256)).alias("digest"), sort_key.alias("claim")]


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Stage each row's dedup columns with a unique id, so tie-breaking is stable across retries."""
    row_id = monotonically_increasing_id().alias("serial")
    return stage(docs.select(*_dedup_columns("doc_id", "text"), row_id))


def _hot_key_winners(digests: DataFrame, frequent_share: float) -> DataFrame:
    """Return the ``winner`` and exact ``group_size`` of each hot digest, with a broadcast hint."""
    # Hex-encode the digests: freqItems compares keys by value, which byte arrays do not support.
    hex_digests = digests.select(F.hex("digest").alias("name")).coalesce(MAX_SUMMARIES)
    summary = hex_digests.freqItems(["name"], frequent_share).toDF("names")
    candidates = summary.select(explode("names").alias("name"))
    candidates = candidates.select(unhex("name").alias("digest"))
    exact_counts = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            F.min(struct("claim", "serial")).alias("winner"),
            count("*").alias("group_size"),
        )
    )
    is_hot_key = col("group_size") > max(1.0, frequent_share * digests.count())
    return broadcast(stage(exact_counts.where(is_hot_key)))


def exact_duplicate_groups(
    docs: DataFrame, frequent_share: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Text is read once and never shuffled. Other columns are ignored; empty input gives empty output.
    """
    digests = _compute_digests(docs)
    winners = _hot_key_winners(digests, frequent_share)
    hot_rows = digests.join(winners, "digest")

    digest_window = Window.partitionBy("digest")
    cold_rows = digests.join(winners, "digest", "left_anti").withColumns(
        {
            "winner": F.min(struct("claim", "serial")).over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return hot_rows.unionByName(cold_rows).select(
        "claim.doc_id",
        col("winner.claim.doc_id").alias("keep_id"),
        "group_size",
        (col("serial") == col("winner.serial")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, frequent_share: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return one row per duplicate group, with all columns unchanged."""
    winners = _hot_key_winners(_compute_digests(docs), frequent_share)
    candidates = (
        pack_rows(docs)
        .select("row", *_dedup_columns("row.doc_id", "row.text"))
        .join(winners, "digest", "left")
        .where(isnull("winner") | (col("claim") == col("winner.claim")))
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("claim"))
    return (
        candidates.withColumn("place", row_number)
        .where(col("place") == 1)
        .select("row.*")
    )
