"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Each source's documents are hashed into shards and concatenated in a seeded order. The budget is
split into fixed-size blocks, which are apportioned to sources by target and then to each source's
shards by size, giving every shard an integer quota. A shard samples that many consecutive blocks,
starting at a seeded block and wrapping around if the quota exceeds its size. Every word in a source
therefore has about the same sampling probability, and each shard splits at most two documents.

Large sources are split into many shards. Targets and quotas are DataFrames, so there is no limit on
the number of sources. The result depends only on the rows and the seed, not on file layout,
partitioning or executors.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    nullifzero,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from slotwise.llm.apportionment import (
    capped_share_columns,
    exact_sum,
    sainte_lague,
    allocate_seats,
)
from slotwise.llm.blocks import apply_in_blocks
from slotwise.llm.text import SPACE_PATTERN, pack_rows, word_count
from slotwise.operators.ordering import cumulative_window, with_rank
from slotwise.operators.skew import lookup_join
from slotwise.sources.tables import create_local_df
from slotwise.sources.workspace import stage

# Shards are sized so that the corpus fills at most this many. This bounds the number of
# multi-shard sources, which are broadcast.
FULL_SHARDS = 32_768
MIN_SHARD_DOCUMENTS = 256
# Reduce the block size until the smallest target spans this many blocks, for an error near 0.5%.
MIN_BLOCKS_PER_SOURCE = 200
SHARD_KEYS = ["origin", "shard"]

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """Configuration for how much to sample from each source.

    ``weights`` is either a mapping from source to weight (unlisted sources get zero) or a sequence
    assigned cyclically to the sources in code point order, nulls last. The total target is
    ``budget`` times the corpus word count, and no word is sampled more than ``max_epochs`` times.
    """

    weights: Weights
    budget: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.budget < 0:
            raise ValueError(
                "A mix needs weights, and neither they nor the budget may be negative"
            )
        if self.max_epochs < 1 or self.block_words < 1:
            raise ValueError(
                "A mix needs at least one epoch, and blocks at least one word"
            )


class _Quotas(NamedTuple):
    """Shard counts of multi-shard sources, per-shard ``words`` and ``quota``, and block size."""

    split_sources: DataFrame
    shards: DataFrame
    block_words: int


def _source_key(source_col: str) -> Column:
    """Build a null-safe join key from the source column."""
    return struct(col(source_col).cast("string").alias("source")).alias("origin")


def _with_word_counts(docs: DataFrame, seed: int) -> DataFrame:
    return pack_rows(docs).select(
        "row",
        "row.doc_id",
        _source_key("row.source"),
        word_count("row.text").alias("size"),
        xxhash64(lit(seed), "row.doc_id", "row.text").alias("draw"),
    )


def _assign_weights(totals: DataFrame, weights: Weights) -> DataFrame:
    """Index the sources in code point order as ``party`` and assign each a ``weight``."""
    source_name = col("origin.source")
    ranked_df = with_rank(totals, [], [isnull(source_name), source_name])
    sources = ranked_df.select(
        "origin", "source_size", (col("rank") - 1).alias("party")
    )
    if not isinstance(weights, Mapping):
        weight_array = lit(list(map(float, weights)))
        return sources.withColumn("weight", weight_array[col("party") % len(weights)])
    weights_df = create_local_df(
        totals.sparkSession, weights.items(), "source string, weight double"
    )
    joined_df = lookup_join(
        sources, weights_df.select(_source_key("source"), "weight"), ["origin"]
    )
    return joined_df.fillna(0.0, subset="weight")


def _source_quotas(
    sources: DataFrame, corpus_words: int, mix: Mix
) -> tuple[DataFrame, int]:
    """Return the sources with ``target`` and block quota ``seats``, and the block size in words."""
    max_words = col("source_size") * mix.max_epochs
    (target,) = capped_share_columns(
        sources, col("weight"), max_words, mix.budget * corpus_words
    )
    min_target, total_target = sources.agg(
        F.min(nullifzero(target)), exact_sum(target)
    ).first()
    block_words = int(
        max(1, min(mix.block_words, (min_target or 0) // MIN_BLOCKS_PER_SOURCE))
    )
    allocated_df = allocate_seats(
        sources,
        target,
        floor(max_words / block_words),
        round(total_target / block_words),
    )
    return allocated_df.withColumn("target", target), block_words


def _shard_quotas(
    shard_sizes: pa.Array,
    seats: pa.Array,
    targets: pa.Array,
    block: int,
    max_epochs: int,
) -> pa.Array:
    """Apportion each source's blocks across its shards."""

    def allocate_blocks(
        sizes: list[int], num_blocks: int, target: float
    ) -> Iterator[int]:
        limits = [max_epochs * size for size in sizes]
        quotas = sainte_lague(sizes, num_blocks, [limit // block for limit in limits])
        # Use the shards' trailing partial blocks only when there are not enough full blocks.
        shortfall = (target if target == sum(limits) else num_blocks * block) - sum(
            quotas
        ) * block
        for limit, quota in zip(limits, quotas):
            yield quota + (shortfall > 0)
            shortfall -= limit % block

    sources = zip(shard_sizes.to_pylist(), seats.to_pylist(), targets.to_pylist())
    return pa.array(
        [list(allocate_blocks(*source)) for source in sources], pa.list_(pa.int64())
    )


def _with_shard(doc_sizes: DataFrame, split_sources: DataFrame) -> DataFrame:
    joined_df = doc_sizes.join(broadcast(split_sources), "origin", "left")
    return joined_df.withColumn("shard", zeroifnull(pmod("draw", "shards")))


def _allocate_quotas(doc_sizes: DataFrame, mix: Mix) -> _Quotas:
    agg_exprs = count("*").alias("rows"), F.sum("size").alias("source_size")
    totals = stage(doc_sizes.groupBy("origin").agg(*agg_exprs))
    num_rows, num_words = (
        total or 0 for total in totals.agg(F.sum("rows"), F.sum("source_size")).first()
    )
    sources, block_words = _source_quotas(
        stage(_assign_weights(totals, mix.weights)), num_words, mix
    )

    num_shards = ceil(col("rows") / max(MIN_SHARD_DOCUMENTS, num_rows / FULL_SHARDS))
    split_sources = totals.where(num_shards > 1).select(
        "origin", num_shards.alias("shards")
    )
    shard_sizes = (
        _with_shard(doc_sizes, split_sources)
        .groupBy(*SHARD_KEYS)
        .agg(F.sum("size").alias("words"))
    )
    sorted_shards = sort_array(collect_list(struct("shard", "words")))
    apportion = partial(_shard_quotas, block=block_words, max_epochs=mix.max_epochs)
    quotas = apply_in_blocks(
        apportion, "array<long>", col("words"), col("seats"), col("target")
    )
    shards = (
        shard_sizes.groupBy("origin")
        .agg(
            sorted_shards["shard"].alias("shard"), sorted_shards["words"].alias("words")
        )
        .join(sources, "origin")
        .withColumn("quota", quotas)
        .withColumn("shards", arrays_zip("shard", "words", "quota"))
        .select("origin", "source_size", "target", inline("shards"))
    )
    return _Quotas(split_sources, stage(shards), block_words)


def _sample_documents(doc_sizes: DataFrame, quotas: _Quotas, mix: Mix) -> DataFrame:
    """Add each row's full ``copies``, partial ``excerpts`` and total sampled words (``taken``)."""
    shard_words = greatest("words", lit(1))
    size = col("size")
    block_words = quotas.block_words
    target_words = least(col("quota") * block_words, col("words") * mix.max_epochs)
    first_block = pmod(
        xxhash64(lit(mix.seed), *SHARD_KEYS), ceil(shard_words / block_words)
    )
    sample_ranges = quotas.shards.select(
        "*",
        floor(target_words / shard_words).alias("laps"),
        (first_block * block_words).alias("arc_start"),
        (first_block * block_words + target_words % shard_words).alias("arc_end"),
    )
    shard_window = cumulative_window(SHARD_KEYS, ["draw", "doc_id", "size"])
    offsets_df = (
        _with_shard(doc_sizes, quotas.split_sources).withColumn(
            "offset", F.sum(size).over(shard_window) - size
        )
        # If there are too many ranges to broadcast, this join reuses the window's shuffle.
        .join(sample_ranges, SHARD_KEYS)
    )

    def get_overlap(offset: Column) -> Column:
        start = greatest(col("arc_start") - offset, lit(0))
        return struct(
            start.alias("start"), least(col("arc_end") - offset, size).alias("end")
        )

    # After its full epochs, a shard samples one more range, which may wrap around to its start.
    overlaps = array(
        get_overlap(col("offset") + col("words")), get_overlap(col("offset"))
    )
    spans = F.filter(overlaps, lambda span: span.start < span.end)
    extra_words = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    is_full_copy = (col("extra") == size) & (size > 0)
    return (
        offsets_df.withColumn("spans", spans)
        .withColumn("extra", extra_words)
        .withColumns(
            {
                "taken": col("laps") * size + col("extra"),
                "copies": when(
                    size > 0, col("laps") + is_full_copy.cast("long")
                ).otherwise(0),
                "excerpts": F.filter("spans", lambda _: ~is_full_copy),
            }
        )
    )


def plan_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the sampling plan for each row of ``docs``. Text is read once and never shuffled.

    The output has ``doc_id``, ``size`` in words, the source's ``source_size`` and ``target``, the
    sampled word count ``taken``, ``source``, the number of full ``copies``, and additional
    ``excerpts`` as zero-based, end-exclusive word ranges. Each target is capped at ``max_epochs``
    times the source size, and the excess is redistributed to the other sources by weight. Null is
    treated as a separate source. Texts with no words are never sampled, duplicate rows count
    individually, other columns are ignored, and empty input produces empty output.
    """
    doc_sizes = stage(_with_word_counts(docs, mix.seed).drop("row"))
    return _sample_documents(doc_sizes, _allocate_quotas(doc_sizes, mix), mix).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "origin.source",
        "copies",
        "excerpts",
    )


def mix_sources(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the corpus planned by ``plan_mix``: one row per copy or excerpt, same columns.

    Excerpts keep the document's id and whitespace; ``n_chars``, if present, is recomputed.
    """
    doc_sizes = _with_word_counts(docs, mix.seed)
    plan_df = _sample_documents(
        doc_sizes, _allocate_quotas(stage(doc_sizes.drop("row")), mix), mix
    )
    spans = concat(array_repeat(lit(None), col("copies").cast("int")), "excerpts")
    sampled_df = plan_df.select("row", explode(spans).alias("span"))

    words = regexp_extract_all(
        "row.text", lit(f"[^{SPACE_PATTERN}]+{SPACE_PATTERN}*"), 0
    )
    start = col("span.start").cast("int")
    end = col("span.end").cast("int")
    text = array_join(F.slice(words, start + 1, end - start), "")
    excerpt = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        excerpt = excerpt.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    row = when(isnull("span"), col("row")).otherwise(excerpt)
    return sampled_df.select(row.alias("row")).select("row.*")
