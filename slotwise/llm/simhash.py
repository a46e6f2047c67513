"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints that differ in at most ``d`` bits differ in at most ``d`` blocks. Distinct
fingerprints are therefore bucketed on every combination of ``blocks - d`` blocks, and the Hamming
distance is verified within each bucket. Oversized buckets are split the same way, using the bits
that still vary among their members, until all buckets fit the size limit. No matching pair is
missed, and each bucket emits only the edges needed to preserve its connected components.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from slotwise.llm.blocks import (
    block_slices,
    apply_in_blocks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from slotwise.llm.components import EDGE_SCHEMA, connected_components, spanning_stars
from slotwise.llm.text import Words, document_key, pack_rows, split_words, to_valid_utf8
from slotwise.operators.ordering import get_shuffle_partitions
from slotwise.operators.skew import salted_join
from slotwise.sources.workspace import stage

BITS = 64
# Number of fingerprints per batch when verifying candidate buckets.
VERIFY_BATCH_SIZE = 8192
# Number of shingles materialized as Python objects at a time.
HASH_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimHashRules:
    """Configuration for near-duplicate matching and candidate generation.

    ``blocks`` and ``max_bucket`` affect performance only. Six blocks give 20 keys of about 32 bits
    per fingerprint, which keeps random collisions rare for up to billions of texts.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    blocks: int = 6
    max_bucket: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < self.blocks <= BITS:
            raise ValueError(
                "Shingles need a word, and blocks must outnumber the differing bits"
            )
        if self.max_bucket < 2**self.max_distance:
            raise ValueError(
                "Buckets cannot be split below 2 ** max_distance fingerprints"
            )


def _shingle_hashes(words: Words, width: int, seed: int) -> np.ndarray:
    """Return shingle hashes by word position; only positions that start a shingle are valid."""

    def hash_shingles(shingles: Iterable[bytes]) -> np.ndarray:
        return np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64)

    flat_words = words.flat.cast(pa.large_binary())
    lengths = np.diff(words.offsets)
    hashes = np.zeros(len(flat_words), np.uint64)
    num_shingles = len(flat_words) - width + 1
    if num_shingles > 0:
        shifted = [flat_words.slice(shift, num_shingles) for shift in range(width)]
        joined = pc.binary_join_element_wise(*shifted, pa.scalar(b" ", flat_words.type))
        for start in range(0, num_shingles, HASH_BATCH_SIZE):
            batch = joined.slice(start, HASH_BATCH_SIZE).to_numpy(zero_copy_only=False)
            hashes[start : start + len(batch)] = hash_shingles(batch.tolist())
    short_text_ids = np.flatnonzero((lengths > 0) & (lengths < width))
    if len(short_text_ids):
        starts = words.offsets[short_text_ids]
        offsets = lengths_to_offsets(lengths[short_text_ids])
        short_texts = Words(
            words.flat.take(concat_ranges(starts, lengths[short_text_ids])), offsets
        )
        hashes[starts] = hash_shingles(short_texts.passages(offsets[:-1], offsets[1:]))
    return hashes


def _compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    counts = np.where(lengths > 0, lengths - np.minimum(lengths, shingle_words) + 1, 0)
    hashes = _shingle_hashes(words, shingle_words, seed)[
        concat_ranges(words.offsets[:-1], counts)
    ]

    has_shingles = counts > 0
    starts = lengths_to_offsets(counts)[:-1][has_shingles]
    thresholds = (counts[has_shingles] // 2).astype(np.uint64)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(BITS, dtype=np.uint64):
        bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), starts)
        fingerprints[has_shingles] |= (bit_counts > thresholds).astype(np.uint64) << bit
    return pa.array(fingerprints.view(np.int64))


def fingerprint(text: Column | str, rules: SimHashRules = SimHashRules()) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. ASCII
    letters are lowercased first. A text shorter than a shingle is treated as one shingle, and a
    text with no words has a fingerprint of zero.
    """
    fingerprint_fn = partial(
        _compute_fingerprints, shingle_words=rules.shingle_words, seed=rules.seed
    )
    return apply_in_blocks(fingerprint_fn, "long", to_valid_utf8(text))


def _key_masks(rules: SimHashRules) -> Column:
    """Return one bitmask per combination of blocks on which near-duplicates may match."""
    block_masks = [
        sum(1 << bit for bit in range(first_bit, BITS, rules.blocks))
        for first_bit in range(rules.blocks)
    ]
    masks = [
        sum(subset)
        for subset in combinations(block_masks, rules.blocks - rules.max_distance)
    ]
    return lit(np.array(masks, np.uint64).view(np.int64).tolist()).cast("array<long>")


def _round_robin_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_masks`` bitmasks."""
    single_bits = array(*[shiftleft(lit(1).cast("long"), bit) for bit in range(BITS)])
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(bits) != 0)
    return transform(
        sequence(lit(0), lit(num_masks - 1)),
        lambda mask_index: aggregate(
            F.filter(set_bits, lambda _, index: index % num_masks == mask_index),
            lit(0).cast("long"),
            lambda mask, bit: mask.bitwiseOR(bit),
        ),
    )


def _split_buckets(members_df: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint in a ``bucket`` to one sub-bucket per mask."""
    exploded_df = members_df.select(
        "bucket", "fingerprint", explode(masks).alias("mask")
    )
    bucket_key = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return exploded_df.select(bucket_key.alias("bucket"), "fingerprint")


def _build_candidate_buckets(fingerprints: DataFrame, rules: SimHashRules) -> DataFrame:
    """Build buckets of at most ``max_bucket`` fingerprints that cover every near-duplicate pair."""
    # Size-based partitioning would give too few partitions once rows are exploded to one per key.
    repartitioned_df = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    members_df = _split_buckets(
        repartitioned_df.withColumn("bucket", lit(0)), _key_masks(rules)
    )
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    completed_dfs = []
    while True:
        bucket_stats_df = members_df.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits
        )
        oversized_df = stage(bucket_stats_df.where(col("size") > rules.max_bucket))
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, members_df)
        masks_df = oversized_df.withColumn(
            "masks", _round_robin_masks(col("varying"), rules.max_distance + 1)
        )
        joined_df = salted_join(members_df, masks_df, ["bucket"])
        completed_dfs.append(
            joined_df.where(isnull("size")).select(*members_df.columns)
        )
        members_df = stage(
            _split_buckets(joined_df.where(isnotnull("size")), col("masks"))
        )


def _verify_candidate_pairs(buckets: pa.Array, max_distance: int) -> pa.RecordBatch:
    values = buckets.flatten().to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(buckets))
    remaining_in_bucket = (
        offsets[1:][offsets_to_segment_ids(offsets)] - np.arange(len(values)) - 1
    )
    indices = np.arange(len(values))
    src_nodes = []
    dst_nodes = []
    for shift in range(1, remaining_in_bucket.max() + 1):
        indices = indices[remaining_in_bucket[indices] >= shift]
        differing_bits = (values[indices] ^ values[indices + shift]).view(np.uint64)
        match_indices = indices[np.bitwise_count(differing_bits) <= max_distance]
        src_nodes.append(values[match_indices])
        dst_nodes.append(values[match_indices + shift])
    return spanning_stars(np.concatenate(src_nodes), np.concatenate(dst_nodes))


def hamming_components(
    fingerprints: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return the component ``label`` of each ``fingerprint`` within ``max_distance`` of another.

    Identical fingerprints are deduplicated first and do not count as matches.
    """
    max_distance = rules.max_distance

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["members"], VERIFY_BATCH_SIZE):
                yield _verify_candidate_pairs(batch["members"][block], max_distance)

    distinct_df = stage(fingerprints.select("fingerprint").dropna().distinct())
    buckets = _build_candidate_buckets(distinct_df, rules).groupBy("bucket")
    members = collect_list("fingerprint").alias("members")
    candidates_df = buckets.agg(members).where(size("members") > 1)
    return connected_components(
        candidates_df.mapInArrow(verify_batches, EDGE_SCHEMA)
    ).toDF("fingerprint", "label")


def _row_key(id_col: str, text_col: str) -> Column:
    return document_key(id_col, xxhash64(text_col)).alias("key")


def _with_group_representative(docs: DataFrame, rules: SimHashRules) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative's key (``first``)."""
    fingerprints_df = docs.select(
        _row_key("doc_id", "text"), fingerprint("text", rules).alias("fingerprint")
    )
    staged_df = stage(fingerprints_df)
    labelled_df = salted_join(
        staged_df, hamming_components(staged_df, rules), ["fingerprint"]
    )
    labelled_df = stage(
        labelled_df.withColumn("label", coalesce("label", "fingerprint"))
    )
    representative_key = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias(
        "first"
    )
    groups_df = labelled_df.groupBy("label").agg(
        representative_key, count("*").alias("size")
    )
    groups_df = stage(groups_df.where(col("size") > 1).drop("size"))
    return salted_join(labelled_df, groups_df, ["label"]).withColumn(
        "first", coalesce("first", "key")
    )


def near_duplicate_groups(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    The component id is the smallest ``doc_id`` in the row's connected component, including its
    own; it is null only if every id in the component is null. Duplicate rows are preserved, texts
    with no words are matched like any other, and other columns are ignored. Empty input produces
    empty output.
    """
    return _with_group_representative(docs, rules).select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, unchanged, choosing the smallest id."""
    duplicate_keys_df = (
        _with_group_representative(docs, rules)
        .where(col("key") != col("first"))
        .select("key")
    )
    # Duplicate rows are pruned map-side, before the single shuffle this window and the join share.
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("tie_break"))
    other_columns = col("row").withField("text", lit(""))
    return (
        pack_rows(docs)
        .select("row", _row_key("row.doc_id", "row.text"))
        .withColumn("tie_break", F.hash(other_columns.cast("string")))
        .withColumn("repeat", row_number)
        .where(col("repeat") == 1)
        .join(stage(duplicate_keys_df), "key", "left_anti")
        .select("row.*")
    )
